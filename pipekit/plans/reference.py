"""Jobs that enrich the clickstream with the user and country reference tables.

Events are first reduced per (user, day, event type) with a map-side combined aggregate; only
that much smaller table is joined to the profiles, so a hot account never crosses a shuffle as
a large group. The country list is broadcast once its row count is checked; the profile join is
left to adaptive execution, which broadcasts it at run time only when it is measured small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.functions import canonical_event_type, strip_invisible, utc_date
from pipekit.operators.joins import broadcast_if_small
from pipekit.session import read_table, work_dir
from pipekit.sources.files import write_parquet


def profile_regions(profiles: DataFrame, countries: DataFrame) -> DataFrame:
    """user_id -> sales_region via the profile's trimmed, upper-cased country code."""
    p = profiles.select("user_id", F.upper(strip_invisible(F.col("country_code"))).alias("__cc"))
    c = broadcast_if_small(countries.select(F.col("country_code").alias("__cc"), "sales_region"))
    return p.join(c, "__cc", "left").select("user_id", "sales_region")


def regional_activity(events: DataFrame, profiles: DataFrame, countries: DataFrame) -> DataFrame:
    """Events per (sales_region, event_date, canonical event_type): rows, distinct users, value sum.

    Events without user, type or time are dropped; a missing profile, country code or country
    gives region 'UNKNOWN'.
    """
    clean = events.filter(F.col("user_id").isNotNull() & F.col("event_type").isNotNull()
                          & F.col("timestamp").isNotNull())
    per_user = clean.groupBy(
        "user_id", utc_date(F.col("timestamp")).alias("event_date"),
        canonical_event_type(F.col("event_type")).alias("event_type"),
    ).agg(F.count(F.lit(1)).alias("__events"), F.sum("event_value").alias("__value"))
    regions = profile_regions(profiles, countries)
    joined = per_user.join(regions, "user_id", "left").withColumn(
        "sales_region", F.coalesce(F.col("sales_region"), F.lit("UNKNOWN")))
    # Each user maps to exactly one region, so per-user rows of a group are distinct users.
    return joined.groupBy("sales_region", "event_date", "event_type").agg(
        F.sum("__events").cast("bigint").alias("events"),
        F.count(F.lit(1)).alias("users"),
        F.sum("__value").cast("bigint").alias("total_value"),
    )


def user_activity_summary(profiles: DataFrame, events: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per profile: tier, region, lifetime value and event activity of that exact user_id."""
    activity = events.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(canonical_event_type(F.col("event_type")) == F.lit("purchase")).alias("purchases"),
        F.max("timestamp").alias("last_event"),
    )
    c = broadcast_if_small(countries.select(F.col("country_code").alias("__cc"), "sales_region"))
    p = profiles.select("user_id", "tier", "lifetime_value",
                        F.upper(strip_invisible(F.col("country_code"))).alias("__cc"))
    return p.join(c, "__cc", "left").join(activity, "user_id", "left").select(
        "user_id", "tier", "sales_region", "lifetime_value",
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.col("purchases"), F.lit(0)).cast("bigint").alias("purchases"),
        "last_event",
    )


def batch_reference_etl_job(spark: SparkSession, root: str) -> DataFrame:
    result = regional_activity(read_table(spark, root, "user_events"), read_table(spark, root, "user_profiles"),
                               read_table(spark, root, "countries"))
    path = work_dir(spark, "reference_etl") + "/regional_activity"
    write_parquet(result, path, partition_by=["event_date"], rebalance=True)
    return spark.read.parquet(path).select("sales_region", "event_date", "event_type", "events", "users",
                                           "total_value")


def user_activity_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return user_activity_summary(read_table(spark, root, "user_profiles"), read_table(spark, root, "user_events"),
                                 read_table(spark, root, "countries"))
