"""Reports for the business: sales by day, unusual traffic and returning users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipekit.functions import canonical_event_type, utc_date
from pipekit.operators.dedup import keep_top
from pipekit.operators.joins import broadcast_if_small
from pipekit.plans.customers import UNKNOWN, profile_history
from pipekit.session import checkpointed, read_table, work_dir
from pipekit.sources.files import write_parquet

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
BASELINE_DAYS, LEAST_BASELINE_DAYS, UNUSUAL = 7, 5, 3.0


def purchases(events: DataFrame) -> DataFrame:
    """Latest version of every purchase: user_id, timestamp, amount and currency as text."""
    amount, currency = F.col("properties")["amount"], F.col("properties")["currency"]
    rows = events.select("event_id", "user_id", "event_type", "timestamp", amount.alias("amount"), currency.alias("currency"))
    order = ("timestamp", "user_id", "event_type", "amount", "currency")
    latest = keep_top(rows, ["event_id"], [F.desc_nulls_last(c) for c in order])
    return latest.where(F.col("timestamp").isNotNull() & (canonical_event_type("event_type") == "purchase"))


def sales_aggregates(events: DataFrame, history: DataFrame, countries: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per date, sales region, tier and currency; region and tier as at the purchase.

    A buyer has few profile versions but may have very many purchases. The versions are therefore the side that is
    copied where adaptive execution splits such a buyer. Periods of a user never overlap, so no purchase is counted twice.
    """
    known = lambda c: F.coalesce(F.when(c != "", c), F.lit(UNKNOWN))
    versions = history.select(F.col("user_id").alias("buyer"), "country_code", "tier", "valid_from", "valid_to")
    valid = ((F.col("user_id") == F.col("buyer")) & (F.col("timestamp") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to"))))
    regions = broadcast_if_small(countries.select(F.col("country_code").alias("known_code"), "sales_region"))
    sold = (purchases(events).join(versions, valid, "left")
            .join(regions, F.upper(F.trim("country_code")) == F.col("known_code"), "left"))
    revenue = F.sum(F.when(F.col("amount").rlike(PLAIN_DECIMAL), F.col("amount").try_cast("decimal(38,9)")))
    return (sold.groupBy(utc_date("timestamp").alias("date"), known(F.col("sales_region")).alias("sales_region"),
                         known(F.col("tier")).alias("tier"), known(F.upper(F.trim("currency"))).alias("currency"))
            .agg(F.count("*").alias("orders"), F.count_distinct("user_id").alias("buyers"), revenue.cast("double").alias("revenue")))


def traffic_anomalies(events: DataFrame, event_types: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Hours whose number of events departs from the same hour on the seven days before.

    Every hourly count is handed to its own hour and, as baseline, to the same hour of the next seven days. So hours
    without any event are judged as well, and no calendar of hours has to be built.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / 3_600_000_000) * 3600)
    types = broadcast_if_small(event_types.select("event_type"))
    counts = (events.where("timestamp is not null").select(canonical_event_type("event_type").alias("event_type"), hour.alias("at"))
              .groupBy("event_type", "at").agg(F.count("*").alias("n")).join(types, "event_type", "left_semi"))
    given = counts.select("event_type", "n", "at", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))).alias("days"))
    own, before = F.col("days") == 0, F.when(F.col("days") > 0, F.col("n"))
    hours = (given.groupBy("event_type", F.timestamp_seconds(F.unix_seconds("at") + 86400 * F.col("days")).alias("hour"))
             .agg(F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("events"), F.count(before).alias("days"),
                  F.sum(before).alias("total"), F.sum(before * before).alias("squares"))
             .where((F.col("days") >= LEAST_BASELINE_DAYS) & (F.unix_seconds("hour") + 3600 <= F.unix_seconds(F.lit(as_of)))))
    expected = F.col("total") / BASELINE_DAYS
    spread = F.sqrt(BASELINE_DAYS * F.col("squares") - F.col("total") * F.col("total")) / BASELINE_DAYS
    deviation = (F.col("events") - expected) / F.greatest(spread, F.sqrt(expected))
    return hours.select("event_type", "hour", "events", expected.alias("expected"), deviation.alias("deviation"),
                        (F.abs(deviation) > UNUSUAL).alias("is_anomaly"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """For users first active on a date, how many are active again each number of days later.

    Events are reduced to one row per user and day before anything is gathered by user, so a user with very many
    events weighs no more than the days they were active on.
    """
    days = events.where("user_id is not null and timestamp is not null").select("user_id", utc_date("timestamp").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    active = (days.select(first.alias("cohort_date"), F.date_diff("day", first).alias("day_offset"))
              .groupBy("cohort_date", "day_offset").agg(F.count("*").alias("active_users")))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return active.select("cohort_date", "day_offset", size.alias("cohort_size"), "active_users",
                         (F.col("active_users") / size).alias("retention"))


# ---------------------------------------------------------------- entry points over a table folder

DEFAULT_AS_OF = dt.datetime(2026, 11, 16, tzinfo=dt.timezone.utc)


def sales_aggregates_job(spark: SparkSession, root: str) -> DataFrame:
    history = profile_history(read_table(spark, root, "user_profiles"), read_table(spark, root, "profile_updates"))
    sales = sales_aggregates(read_table(spark, root, "user_events"), history.transform(checkpointed), read_table(spark, root, "countries"))
    path = work_dir(spark, "sales") + "/daily"
    write_parquet(sales, path, partition_by=["date"], rebalance=True)
    return spark.read.parquet(path).select(*sales.columns)


def traffic_anomalies_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return traffic_anomalies(read_table(spark, root, "user_events"), read_table(spark, root, "event_types"), as_of)


def retention_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return retention_cohorts(read_table(spark, root, "user_events"))
