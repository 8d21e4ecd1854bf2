"""How many events a watermarked replay of the event history would treat as late.

The streaming job keeps each one-minute window open until the watermark - the newest event time
seen so far minus a two-minute delay - passes the window's end. A row whose event time is behind
the watermark it meets is late, and a late row whose window has already closed is dropped from the
closed-window output. This report replays the event table in arrival order (the order of the rows
in its files, files in name order), one row per trigger, and counts per event date the rows that
would be late and those whose window would already be closed, so that the delay can be chosen from
the data instead of guessed.

The watermark a row meets is a running maximum over arrival order. One ordered window over the
whole table would run in a single task, so the running maximum is taken in two levels:

1. rows are cut into blocks of ``block_rows`` consecutive rows of one file, and one partially
   aggregated pass gives the newest event time per block (one row per block, written once to the
   session's checkpoint folder). When that table has more rows than the broadcast bound, blocks
   are merged (on the small table, not the events) until it fits;
2. a window over the block table, ordered by file and block, numbers the blocks and carries the
   newest event time of all earlier blocks into each block. It runs in one task over the block
   table, which holds at most the broadcast bound of rows unless the files alone outnumber it;
3. the carry-in and block number join the events map-side (broadcast of the size-checked block
   table), and a window partitioned by block number and ordered by row position adds the newest
   event time of earlier rows of the block. The events are shuffled once, keyed by one long, and
   no task holds more than one block however skewed users or dates are. Only with more files than
   the bound does the join become a shuffle join on (file, block), whose partitioning the window
   then reuses.

Rows without event time are counted under a null date; they neither move the watermark nor are late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipekit.operators.joins import BROADCAST_MAX_ROWS
from pipekit.session import checkpoint_root, checkpointed, table_path

REPORT_COLUMNS = ["event_date", "event_rows", "late_rows", "closed_window_rows", "late_share",
                  "max_delay_seconds"]


def read_in_arrival_order(spark: SparkSession, path: str, time_column: str = "timestamp") -> DataFrame:
    """Event time of every row of a Parquet table with its arrival position: the file it is stored
    in and its index within that file."""
    return spark.read.parquet(path).select(
        F.col(time_column).alias("event_time"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    )


def watermark_met(rows: DataFrame, block_rows: int = 1 << 20,
                  max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Each row with ``newest_before``: the newest event time among all rows that arrived before it.

    ``rows`` has ``event_time``, ``file_path`` and ``row_index``; arrival order is (file_path,
    row_index). The result keeps the columns of ``rows`` except ``file_path``.
    """
    checkpoint_root(rows.sparkSession)
    keys = ["file_path", "block"]
    per_block = (rows.groupBy("file_path", F.expr(f"row_index div {int(block_rows)}").alias("block"))
                 .agg(F.max("event_time").alias("block_newest")).transform(checkpointed))
    blocks = per_block.count()
    factor = -(-blocks // max(1, max_broadcast_rows))
    if factor > 1:
        # Coarser blocks keep the block table within the broadcast bound; blocks grow instead.
        per_block = (per_block.groupBy("file_path", F.expr(f"block div {factor}").alias("block"))
                     .agg(F.max("block_newest").alias("block_newest")).transform(checkpointed))
        block_rows *= factor
        blocks = per_block.count()
    in_order = Window.orderBy(*keys)
    carry = per_block.select(
        *keys, F.row_number().over(in_order).alias("block_no"),
        F.max("block_newest").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("carry_in"),
    ).transform(checkpointed)
    blocked = rows.withColumn("block", F.expr(f"row_index div {int(block_rows)}"))
    if blocks <= max_broadcast_rows:
        # Map-side join; the window then shuffles the rows by one long instead of the file path.
        joined = blocked.join(F.broadcast(carry), keys, "inner").drop(*keys)
        partition = ["block_no"]
    else:
        # Too many files to broadcast their blocks: a shuffle join whose partitioning the window reuses.
        joined = blocked.join(carry.drop("block_no"), keys, "inner")
        partition = keys
    earlier_rows = Window.partitionBy(*partition).orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    met = joined.withColumn("newest_before", F.greatest(F.col("carry_in"), F.max("event_time").over(earlier_rows)))
    return met.drop("carry_in", "block_no", *keys)


def late_arrival_report(rows: DataFrame, delay_seconds: int = 120, window_seconds: int = 60,
                        block_rows: int = 1 << 20, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Per event date: rows, rows behind the watermark they meet, rows whose window had closed,
    the late share and the largest distance (seconds) between a late row's event time and the
    newest event time seen before it."""
    met = watermark_met(rows, block_rows, max_broadcast_rows)
    ts_us = F.unix_micros("event_time")
    watermark_us = F.unix_micros("newest_before") - F.lit(delay_seconds * 1_000_000)
    window_us = F.lit(window_seconds * 1_000_000)
    window_end_us = ts_us - F.pmod(ts_us, window_us) + window_us
    late = F.coalesce(ts_us < watermark_us, F.lit(False))
    closed = F.coalesce(window_end_us <= watermark_us, F.lit(False))
    delay = (F.unix_micros("newest_before") - ts_us) / F.lit(1_000_000.0)
    report = met.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("event_rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(closed, 1)).alias("closed_window_rows"),
        F.max(F.when(late, delay)).alias("max_delay_seconds"),
    )
    return report.select(
        "event_date", "event_rows", "late_rows", "closed_window_rows",
        (F.col("late_rows") / F.col("event_rows")).alias("late_share"), "max_delay_seconds",
    ).orderBy(F.col("event_date").asc_nulls_first())


def late_arrival_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_arrival_report(read_in_arrival_order(spark, table_path(root, "user_events")))
