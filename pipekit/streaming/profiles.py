"""Streaming merge of the profile change feed into the versioned profile table.

Each micro-batch is applied with ``foreachBatch``: its change batches are merged in batch_id
order, one table version each, and the applied batch ids are stored in the table's commits, so a
micro-batch replayed after a crash changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipekit.operators.versioned import VersionedTable
from pipekit.plans.tables import merge_profile_batches


def merge_micro_batches(spark: SparkSession, table: VersionedTable, quarantine_path: str):
    """A ``foreachBatch`` function merging each micro-batch into ``table``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_profile_batches(spark, table, batch, f"{quarantine_path}/micro_batch={batch_id}")

    return process


def stream_profile_changes(spark: SparkSession, changes_stream: DataFrame, table: VersionedTable,
                           checkpoint_path: str, quarantine_path: str) -> None:
    query = (changes_stream.writeStream.foreachBatch(merge_micro_batches(spark, table, quarantine_path))
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
