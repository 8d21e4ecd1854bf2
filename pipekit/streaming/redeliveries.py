"""First deliveries of live events, with a memory that outlives the micro-batch and the job.

A broker may deliver a message again, within the same micro-batch or days later. Every micro-batch therefore leaves the
event ids it has seen in a folder of its own. The next ones read only folders that are young enough to matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pipekit.streaming.sources import read_batches

_SEEN = "event_id string, last_seen long"
_PROGRESS = "batch_id long, last_seen long"
_POSITION = ["msg_timestamp", "msg_topic", "msg_partition", "msg_offset"]


def user_events(parsed: DataFrame) -> DataFrame:
    """Parsed messages that are not corrupt and name an event and a user.

    Persist ``parsed`` first: Spark moves a filter below the parsing and would parse every message again for each condition.
    """
    return parsed.where("not corrupt and event_id is not null and user_id is not null")


def first_deliveries(spark: SparkSession, events: DataFrame, batch_id: int, path: str, memory: dt.timedelta) -> DataFrame:
    """Rows of the micro-batch ``events`` that are no redeliveries.

    A row is a redelivery when an earlier one, redelivery or not, has its event_id and came at most ``memory`` before it.
    Rows are ordered by broker time, topic, partition and offset; micro-batches must follow one another in that order too.
    The ids go to ``path``. A micro-batch that runs again replaces its own folder and gives the same rows.
    """
    memory_micros, seen = memory // dt.timedelta(microseconds=1), F.unix_micros("msg_timestamp")
    earlier = read_batches(spark, _PROGRESS, f"{path}/progress", [batch_id - 1] if batch_id else []).collect()
    written = Observation()
    (events.groupBy("event_id").agg(F.max(seen).alias("last_seen")).observe(written, F.max("last_seen").alias("newest"))
     .write.mode("overwrite").parquet(f"{path}/seen/batch_id={batch_id}"))
    newest = written.get["newest"]
    horizon = max([b.last_seen for b in earlier] + ([] if newest is None else [newest]), default=0) - memory_micros
    kept = [(b.batch_id, b.last_seen) for b in earlier if b.last_seen >= horizon]
    own = [] if newest is None else [(batch_id, newest)]
    spark.createDataFrame(kept + own, _PROGRESS).coalesce(1).write.mode("overwrite").parquet(f"{path}/progress/batch_id={batch_id}")

    before = F.lag(seen).over(Window.partitionBy("event_id").orderBy(*_POSITION))
    first = events.withColumn("_before", before).where(F.col("_before").isNull() | (seen - F.col("_before") > memory_micros)).drop("_before")
    known = read_batches(spark, _SEEN, f"{path}/seen", [b.batch_id for b in earlier]).alias("known")
    again = (F.col("new.event_id") == F.col("known.event_id")) & (seen - F.col("known.last_seen") <= memory_micros)
    return first.alias("new").join(known, again, "left_anti")
