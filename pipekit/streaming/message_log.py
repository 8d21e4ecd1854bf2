"""Streaming over the message log: consumption with a per-trigger limit and checkpointed
positions, live windowed counts, publishing event rows, and removal of redeliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pipekit.operators.dedup import keep_top
from pipekit.sources.messages import MESSAGE_SCHEMA, encode_messages, parse_json_value
from pipekit.streaming.sources import path_exists
from pipekit.streaming.windows import windowed_counts


def write_log_segments(log: DataFrame, path: str, messages_per_segment: int) -> None:
    """Store a message log as segment files of at most ``messages_per_segment`` messages, each
    covering an offset range of one topic partition (so a file stream can be rate limited).

    Range partitioning on (topic, partition, offset) splits a hot topic partition into several
    offset ranges, each written by its own task."""
    ordered = (log.repartitionByRange("topic", "partition", "offset")
               .sortWithinPartitions("topic", "partition", "offset"))
    ordered.write.mode("errorifexists").option("maxRecordsPerFile", int(messages_per_segment)).parquet(path)


def consume_message_log(spark: SparkSession, segments_path: str, sink_path: str, checkpoint_path: str,
                        topics, max_files_per_trigger: int, stop_after_batches: int | None = None) -> int:
    """Consume the log into a Parquet sink, at most ``max_files_per_trigger`` segments per trigger.

    With ``stop_after_batches`` the query stops once that many micro-batches have committed (as
    an operator would stop a job), else when everything available is consumed. A new run on the same
    checkpoint continues after the last committed micro-batch. Returns the number of micro-batches
    committed since the checkpoint began.
    """
    stream = (spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", int(max_files_per_trigger))
              .parquet(segments_path).filter(F.col("topic").isin(list(topics))))
    query = (stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start(sink_path))
    committed = 0
    while not query.awaitTermination(0.2):  # raises the error of a failed query
        committed = _committed(query, committed)
        if stop_after_batches is not None and committed >= stop_after_batches:
            query.stop()
    return _committed(query, committed)


def _committed(query: StreamingQuery, known: int) -> int:
    return max([known] + [progress["batchId"] + 1 for progress in query.recentProgress])


def live_event_windows(messages: DataFrame, watermark: str = "2 minutes", window: str = "1 minute") -> DataFrame:
    """Parse messages, skip those that are not JSON objects or lack a numeric timestamp, and count
    per window and event type with a watermark on event time."""
    events = parse_json_value(messages).filter(~F.col("corrupt") & F.col("event_time").isNotNull())
    return windowed_counts(events, time_column="event_time", watermark=watermark, window=window)


def event_messages(events: DataFrame, topic: str) -> DataFrame:
    """Event rows with an event_id as messages keyed by user_id, JSON values with ISO-8601 UTC times."""
    rows = events.filter(F.col("event_id").isNotNull())
    return encode_messages(rows, topic, key_column="user_id",
                           value_columns=["event_id", "user_id", "event_type", "event_value", "timestamp"])


def first_deliveries(spark: SparkSession, output_path: str, watermark_delay_seconds: int = 3600):
    """A ``foreachBatch`` function keeping the first delivery of each event_id.

    Within a micro-batch the earliest message in (broker timestamp, topic, partition, offset)
    order wins; an event_id already emitted by an earlier micro-batch and still within the
    watermark (its first delivery is less than the delay behind the latest broker time seen) is
    dropped, and so are rows older than the watermark. Output of micro-batch n is written to its
    own folder, replaced on replay, and replays ignore their own earlier output.

    Each micro-batch also records the latest broker time it emitted in a one-row file, so the next
    one reads only the earlier outputs that can still hold rows within the watermark; the state
    read per micro-batch stays the size of one watermark delay, however long the stream runs.
    """
    marks_path = f"{output_path}/_latest_emitted"

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_json_value(batch).filter(F.col("event_id").isNotNull()).select(
            "event_id", F.col("msg_topic").alias("topic"), F.col("msg_partition").alias("partition"),
            F.col("msg_offset").alias("offset"), F.col("msg_timestamp").alias("timestamp"))
        first = keep_top(parsed, ["event_id"], [F.col("timestamp").asc(), F.col("topic").asc(),
                                                F.col("partition").asc(), F.col("offset").asc()])
        marks = []
        if path_exists(spark, marks_path):
            marks = [(r["batch_id"], r["latest"]) for r in spark.read.parquet(marks_path)
                     .filter(F.col("batch_id") < F.lit(batch_id)).filter(F.col("latest").isNotNull()).collect()]
        if marks:
            latest_seen = max(latest for _, latest in marks)
            horizon_value = latest_seen - dt.timedelta(seconds=watermark_delay_seconds)
            horizon = F.lit(horizon_value)
            live = [f"{output_path}/batch_id={b}" for b, latest in marks if latest >= horizon_value]
            first = first.filter(F.col("timestamp") >= horizon)
            if live:
                live_state = (spark.read.option("basePath", output_path).parquet(*live)
                              .filter(F.col("timestamp") >= horizon).select("event_id"))
                first = first.join(live_state, "event_id", "left_anti")
        target = f"{output_path}/batch_id={batch_id}"
        first.write.mode("overwrite").parquet(target)
        latest = spark.read.parquet(target).agg(F.max("timestamp").alias("latest"))
        latest.select(F.lit(batch_id).alias("batch_id"), "latest").write.mode("overwrite").parquet(
            f"{marks_path}/batch={batch_id}")

    return process
