"""Entry points of the streaming jobs over a table folder (tables stored as ``<root>/<name>.parquet``).

Each run streams the table as it stands (all rows available to the first trigger unless a
per-trigger limit applies), with ``availableNow`` triggers so a run ends when the input is
consumed, and returns the sink's content as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pipekit.operators.versioned import VersionedTable
from pipekit.session import read_table, table_path, work_dir
from pipekit.sources.messages import MESSAGE_SCHEMA, read_message_log_folder
from pipekit.streaming.message_log import (consume_message_log, event_messages, first_deliveries,
                                           live_event_windows, write_log_segments)
from pipekit.streaming.profiles import stream_profile_changes
from pipekit.streaming.sources import order_values, stage_batch, stream_parquet
from pipekit.streaming.windows import (WINDOW_COLUMNS, read_closed_windows, read_latest_per_window,
                                       run_event_windows, windowed_counts)

LIVE_TOPICS = ("clickstream.events", "clickstream.retry")
CLEAN_TOPIC = "clickstream.clean"
FILES_PER_TRIGGER = 8


def window_counts_batch_job(spark: SparkSession, root: str) -> DataFrame:
    return windowed_counts(read_table(spark, root, "user_events"))


def event_stream_windows_job(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "event_windows")
    stream = stream_parquet(spark, table_path(root, "user_events"))
    run = run_event_windows(stream, f"{base}/closed", f"{base}/updates", f"{base}/checkpoints")
    return read_closed_windows(spark, run.closed_path)


def stream_window_update_job(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "event_windows")
    stream = stream_parquet(spark, table_path(root, "user_events"))
    run = run_event_windows(stream, f"{base}/closed", f"{base}/updates", f"{base}/checkpoints")
    return read_latest_per_window(spark, run.updates_path)


def message_log_limit(rows: int, limit_at_scale_1: int = 10_000, rows_at_scale_1: int = 380_000) -> int:
    """Messages per trigger in proportion to the log size."""
    return max(1, int(round(limit_at_scale_1 * rows / rows_at_scale_1)))


def message_log_stream_job(spark: SparkSession, root: str, topics=LIVE_TOPICS,
                           first_run_batches: int = 3) -> DataFrame:
    base = work_dir(spark, "message_log_stream")
    log = read_table(spark, root, "topic_messages")
    limit = message_log_limit(log.count())
    files = min(limit, FILES_PER_TRIGGER)  # each file of a trigger is read by its own task
    write_log_segments(log, f"{base}/log", limit // files)
    sink, checkpoint = f"{base}/consumed", f"{base}/checkpoint"
    consume_message_log(spark, f"{base}/log", sink, checkpoint, topics, files, stop_after_batches=first_run_batches)
    consume_message_log(spark, f"{base}/log", sink, checkpoint, topics, files)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(sink)


def stream_message_windows_job(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "live_windows")
    counts = live_event_windows(stream_parquet(spark, table_path(root, "topic_messages")))
    query = (counts.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start(f"{base}/closed"))
    query.awaitTermination()
    return spark.read.parquet(f"{base}/closed").select(*WINDOW_COLUMNS)


def stream_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Each feed batch lands as a new folder and one availableNow trigger on the same checkpoint
    takes it in, so every micro-batch holds exactly one batch_id, in batch order."""
    base = work_dir(spark, "profile_stream")
    table = VersionedTable(spark, f"{base}/user_profiles")
    table.write(read_table(spark, root, "user_profiles"), bucket_by=["user_id"])
    changes = read_table(spark, root, "profile_updates")
    for batch_id in order_values(changes, "batch_id"):
        stage_batch(changes, f"{base}/feed", "batch_id", batch_id)
        stream = spark.readStream.schema(changes.schema).parquet(f"{base}/feed/*")
        stream_profile_changes(spark, stream, table, f"{base}/checkpoint", f"{base}/quarantine")
    return table.read()


def publish_stream_job(spark: SparkSession, root: str, topic: str = CLEAN_TOPIC) -> DataFrame:
    base = work_dir(spark, "publish_stream")
    messages = event_messages(stream_parquet(spark, table_path(root, "user_events")), topic)
    query = (messages.writeStream.format("parquet").outputMode("append").partitionBy("topic")
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start(f"{base}/topics"))
    query.awaitTermination()
    return read_message_log_folder(spark, f"{base}/topics").select("key", "value", "topic")


def stream_dedup_redeliveries_job(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "redeliveries")
    stream = stream_parquet(spark, table_path(root, "topic_messages"))
    query = (stream.writeStream.foreachBatch(first_deliveries(spark, f"{base}/first"))
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return spark.read.parquet(f"{base}/first").select("event_id", "topic", "partition", "offset", "timestamp")

