"""Per-minute event counts per event type, in batch and as a watermarked stream.

The same aggregation serves both: batch over the whole history, and streaming with a
watermark, where the append sink receives each window once, after it closes, and an update
sink receives every changed window on every trigger.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

log = logging.getLogger(__name__)

WINDOW_COLUMNS = ["window_start", "window_end", "event_type", "event_count", "avg_value"]


def windowed_counts(events: DataFrame, time_column: str = "timestamp", key_column: str = "event_type",
                    value_column: str = "event_value", window: str = "1 minute",
                    watermark: str | None = None) -> DataFrame:
    """Tumbling-window counts and mean value per key; rows without event time are ignored."""
    df = events.filter(F.col(time_column).isNotNull())
    if watermark:
        df = df.withWatermark(time_column, watermark)
    agg = df.groupBy(F.window(F.col(time_column), window).alias("w"), F.col(key_column).alias("event_type")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg(value_column).cast("double").alias("avg_value"),
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "event_type", "event_count", "avg_value")


def write_latest_per_window(path: str):
    """A ``foreachBatch`` function writing each micro-batch under its batch id (a replay of a
    batch rewrites the same folder, so it is idempotent)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}")

    return write


def read_latest_per_window(spark: SparkSession, path: str) -> DataFrame:
    """The latest emitted row per (window_start, event_type) from an update-mode sink folder."""
    from pipekit.operators.dedup import keep_top

    rows = spark.read.parquet(path)
    return keep_top(rows, ["window_start", "event_type"], [F.col("batch_id").desc()]).select(*WINDOW_COLUMNS)


@dataclass
class WindowRun:
    closed_path: str
    updates_path: str
    rows_dropped_as_late: int
    queries: list


def note_late_rows(query: StreamingQuery, by_batch: dict[int, int]) -> None:
    """Add the late rows of every micro-batch that ``query`` still remembers (the last 100) to ``by_batch``."""
    for progress in query.recentProgress:
        late = sum(int(op["numRowsDroppedByWatermark"]) for op in progress["stateOperators"])
        by_batch[progress["batchId"]] = max(late, by_batch.get(progress["batchId"], 0))


def run_event_windows(stream: DataFrame, closed_path: str, updates_path: str, checkpoint_path: str,
                      watermark: str = "2 minutes", window: str = "1 minute",
                      available_now: bool = True, processing_time: str | None = None) -> WindowRun:
    """Start both sinks of the streaming job and wait for them (each has its own checkpoint and
    state): closed windows appended to Parquet, and every updated window to an update folder."""
    counts = windowed_counts(stream, window=window, watermark=watermark)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "1 minute"}
    closed = (counts.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint_path}/closed").trigger(**trigger).start(closed_path))
    updates = (counts.writeStream.outputMode("update").foreachBatch(write_latest_per_window(updates_path))
               .option("checkpointLocation", f"{checkpoint_path}/updates").trigger(**trigger).start())
    late_rows: dict[int, int] = {}
    try:
        while any([not q.awaitTermination(0.5) for q in (closed, updates)]):  # raises the error of either
            note_late_rows(closed, late_rows)
        note_late_rows(closed, late_rows)
    finally:
        for q in (closed, updates):
            q.stop()
    late = sum(late_rows.values())
    log.log(logging.WARNING if late else logging.INFO, "%d rows dropped as late on the way to %s", late, closed_path)
    return WindowRun(closed_path, updates_path, late, [closed, updates])


def read_closed_windows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*WINDOW_COLUMNS)
