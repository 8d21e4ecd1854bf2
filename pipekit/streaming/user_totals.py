"""Running totals per user from the live topic, published to a results topic whenever they change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.operators.dedup import keep_top
from pipekit.session import table_path, work_dir
from pipekit.sources.files import TIMESTAMP_TEXT_FORMAT
from pipekit.sources.messages import encode_messages, parse_json_value
from pipekit.streaming.redeliveries import first_deliveries, user_events
from pipekit.streaming.sources import stream_parquet

TOTALS_TOPIC = "user.totals"
TOTALS = "user_id string, total_events long, purchase_count long, total_value long, last_event timestamp"
EVENTS = "user_id string, event_type string, event_value int, event_time timestamp"
REDELIVERY_MEMORY = dt.timedelta(days=2)


def user_totals(events: DataFrame) -> DataFrame:
    """Events, purchases, summed value and latest event time of every user; works on a batch and on a stream."""
    return (events.groupBy("user_id")
            .agg(F.count("*").alias("total_events"), F.count_if(F.col("event_type") == "purchase").alias("purchase_count"),
                 F.sum(F.col("event_value").cast("long")).alias("total_value"), F.max("event_time").alias("last_event")))


def publish_user_totals(spark: SparkSession, messages: DataFrame, base: str) -> None:
    """Take in what is new in the stream ``messages`` and append a message to the results topic for every user it changes.

    One query stores events without redeliveries, then a second one adds them to the totals, which Spark keeps as the state
    of an aggregation. They take turns, so the second never sees files that a repeated micro-batch of the first replaces.
    ``base`` holds all data and checkpoints; a run that follows a crash or a stop continues there.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_json_value(batch).drop("msg_key", "properties").persist()
        try:
            (first_deliveries(spark, user_events(parsed), batch_id, f"{base}/redeliveries", REDELIVERY_MEMORY)
             .select("user_id", "event_type", "event_value", "event_time")
             .write.mode("overwrite").parquet(f"{base}/events/batch_id={batch_id}"))
        finally:
            parsed.unpersist()

    def publish(changed: DataFrame, batch_id: int) -> None:
        encode_messages(changed, TOTALS_TOPIC, "user_id").write.mode("overwrite").parquet(f"{base}/topic/batch_id={batch_id}")

    (messages.writeStream.foreachBatch(store).option("checkpointLocation", f"{base}/checkpoints/events")
     .trigger(availableNow=True).start().awaitTermination())
    events = spark.readStream.schema(EVENTS).parquet(f"{base}/events/*")
    (user_totals(events).writeStream.outputMode("update").foreachBatch(publish)
     .option("checkpointLocation", f"{base}/checkpoints/totals").trigger(availableNow=True).start().awaitTermination())


def latest_totals(spark: SparkSession, base: str) -> DataFrame:
    """The last message of every user in the results topic, as columns."""
    last = keep_top(spark.read.parquet(f"{base}/topic"), ["key"], [F.desc("batch_id")])
    return last.select(F.from_json("value", TOTALS, {"timestampFormat": TIMESTAMP_TEXT_FORMAT}).alias("v")).select("v.*")


def live_user_totals_job(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "user_totals")
    publish_user_totals(spark, stream_parquet(spark, table_path(root, "topic_messages")), base)
    return latest_totals(spark, base)
