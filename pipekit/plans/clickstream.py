"""Clickstream jobs: merge history and live topic into one deduplicated stream, and build the
clean event table checked against the event catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.functions import canonical_event_type, utc_date
from pipekit.operators.dedup import keep_top
from pipekit.operators.joins import broadcast_if_small
from pipekit.plans.deduplication import remaining_event_ties
from pipekit.session import checkpointed, read_table, work_dir
from pipekit.sources.files import write_parquet
from pipekit.sources.messages import parse_json_value

CLICKSTREAM_COLUMNS = ["event_id", "user_id", "event_type", "event_value", "event_time", "platform", "properties",
                       "source"]


def live_events(messages: DataFrame) -> DataFrame:
    """Events parsed from topic messages whose value is a JSON object, with their log position."""
    parsed = parse_json_value(messages).filter(~F.col("corrupt"))
    return parsed.select(
        "event_id", "user_id", "event_type", "event_value", "event_time",
        F.lit(None).cast("string").alias("platform"), "properties", F.lit("live").alias("source"),
        F.col("msg_topic").alias("__topic"), F.col("msg_partition").alias("__partition"),
        F.col("msg_offset").alias("__offset"),
    )


def history_events(events: DataFrame) -> DataFrame:
    return events.select(
        "event_id", "user_id", "event_type", "event_value", F.col("timestamp").alias("event_time"),
        "platform", "properties", F.lit("history").alias("source"),
        F.lit(None).cast("string").alias("__topic"), F.lit(None).cast("int").alias("__partition"),
        F.lit(None).cast("bigint").alias("__offset"),
    )


def unified_clickstream(events: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per event_id over history and live: the latest event_time (NULL lowest), ties to
    live, then to the earliest log position (topic, partition, offset), and within history to the greater
    user_id, event_type and event_value."""
    both = history_events(events).unionByName(live_events(messages)).filter(F.col("event_id").isNotNull())
    chosen = keep_top(both, ["event_id"], [
        F.col("event_time").desc_nulls_last(),
        (F.col("source") == F.lit("live")).desc(),
        F.col("__topic").asc_nulls_last(), F.col("__partition").asc_nulls_last(), F.col("__offset").asc_nulls_last(),
        F.col("user_id").desc_nulls_last(), F.col("event_type").desc_nulls_last(), F.col("event_value").desc_nulls_last(),
    ])
    return chosen.select(*CLICKSTREAM_COLUMNS)


def clean_events(events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Latest row per event_id with a canonical event type, joined to the catalog, with
    ``reject_reason`` (NULL for clean rows).

    Reasons, first match: missing_user_id, missing_timestamp, unknown_event_type,
    retired_event_type (retired_at <= timestamp), bad_event_value (NULL or outside 1..100).
    """
    canonical = events.withColumn("event_type", canonical_event_type(F.col("event_type")))
    latest = keep_top(canonical, ["event_id"], [
        F.col("timestamp").desc_nulls_last(), F.col("event_value").desc_nulls_last(),
        F.col("platform").asc_nulls_last(), *remaining_event_ties()])
    catalog = broadcast_if_small(event_types.select(F.col("event_type").alias("__type"), "category",
                                                     "retired_at"))
    joined = latest.join(catalog, latest["event_type"] == catalog["__type"], "left")
    reason = (F.when(F.col("user_id").isNull(), "missing_user_id")
              .when(F.col("timestamp").isNull(), "missing_timestamp")
              .when(F.col("__type").isNull(), "unknown_event_type")
              .when(F.col("retired_at") <= F.col("timestamp"), "retired_event_type")
              .when(~F.coalesce(F.col("event_value").between(1, 100), F.lit(False)), "bad_event_value"))
    return joined.select(
        "event_id", "user_id", "event_type", "event_value", "timestamp",
        F.lower(F.col("platform")).alias("platform"), "properties",
        utc_date(F.col("timestamp")).alias("event_date"), "category", reason.alias("reject_reason"),
    )


CLEAN_COLUMNS = ["event_id", "user_id", "event_type", "event_value", "timestamp", "platform", "properties",
                 "event_date", "category"]


def build_clean_events(spark: SparkSession, events: DataFrame, event_types: DataFrame, clean_path: str,
                       quarantine_path: str) -> DataFrame:
    """Write clean rows partitioned by event_date and rejected rows with their reason; both
    replace earlier output. Returns the clean table."""
    checked = clean_events(events, event_types).transform(checkpointed)
    write_parquet(checked.filter(F.col("reject_reason").isNull()).drop("reject_reason"), clean_path,
                  partition_by=["event_date"], rebalance=True)
    write_parquet(checked.filter(F.col("reject_reason").isNotNull()), quarantine_path)
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


def clickstream_union_job(spark: SparkSession, root: str) -> DataFrame:
    unified = unified_clickstream(read_table(spark, root, "user_events"), read_table(spark, root, "topic_messages"))
    path = work_dir(spark, "clickstream") + "/clickstream"
    write_parquet(unified, path)
    return spark.read.parquet(path).select(*CLICKSTREAM_COLUMNS)


def events_clean_build_job(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "clean_events")
    return build_clean_events(spark, read_table(spark, root, "user_events"), read_table(spark, root, "event_types"),
                              f"{base}/clean", f"{base}/quarantine")
