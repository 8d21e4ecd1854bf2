"""Deduplication jobs over the clickstream, landing and profile tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.operators import dedup
from pipekit.session import read_table


def remaining_event_ties() -> list:
    """Last tie-breakers for event rows, so the choice among rows equal on the ordering keys is
    reproducible: user_id, event_type, then the sorted property entries.

    Spark shuffles this last key with every row. A flat list of keys and values orders rows as the entries do and is smaller.
    """
    entries = F.array_sort(F.map_entries(F.col("properties")))
    flat = F.flatten(F.transform(entries, lambda entry: F.array(entry["key"], entry["value"])))
    return [F.col("user_id").asc_nulls_last(), F.col("event_type").asc_nulls_last(), flat.asc_nulls_last()]


def latest_events(events: DataFrame) -> DataFrame:
    """Most recent row per event_id; ties to the greater event_value, then platform ascending."""
    return dedup.keep_latest(events, ["event_id"], "timestamp", timestamp_desc=True,
                             tie_breakers=[F.col("event_value").desc_nulls_last(), F.col("platform").asc_nulls_last(),
                                           *remaining_event_ties()])


def oldest_events(events: DataFrame) -> DataFrame:
    """Earliest row per event_id; ties to the smaller event_value, then platform ascending."""
    return dedup.keep_latest(events, ["event_id"], "timestamp", timestamp_desc=False,
                             tie_breakers=[F.col("event_value").asc_nulls_last(), F.col("platform").asc_nulls_last(),
                                           *remaining_event_ties()])


def latest_change_per_user(changes: DataFrame) -> DataFrame:
    """Highest batch per user_id; ties to the latest changed_at (NULL lowest), then change_id."""
    return dedup.dedupe_by_priority(changes, ["user_id"], "batch_id", "desc",
                                    tie_breakers=[F.col("changed_at").desc_nulls_last(),
                                                  F.col("change_id").desc_nulls_last()])


def dedup_keep_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_events(read_table(spark, root, "user_events"))


def dedup_keep_oldest_job(spark: SparkSession, root: str) -> DataFrame:
    return oldest_events(read_table(spark, root, "user_events"))


def dedup_keep_first_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup.keep_first(read_table(spark, root, "landing_records"), ["id"])


def dedup_aggregate_job(spark: SparkSession, root: str) -> DataFrame:
    records = read_table(spark, root, "landing_records")
    return dedup.aggregate_duplicates(records, ["id"], {"timestamp": F.max, "source_system": F.count})


def dedup_mark_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup.mark_duplicates(read_table(spark, root, "profile_updates"), ["user_id", "batch_id"])


def dedup_by_priority_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_change_per_user(read_table(spark, root, "profile_updates"))


def dedup_exact_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup.dedupe_exact(read_table(spark, root, "user_events"))


def dedup_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup.find_duplicate_groups(read_table(spark, root, "landing_records"), ["id"], min_group_size=2)


def dedup_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return dedup.duplicate_summary(read_table(spark, root, "landing_records"), ["id"], min_group_size=2)
