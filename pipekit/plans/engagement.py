"""Engagement jobs over the clickstream: inactivity sessions per user and the daily session funnel.

A session is a run of one user's events in which no two consecutive events are more than
``SESSION_GAP_MINUTES`` apart (a gap of exactly that length still continues the session). Events
are the latest version of each event_id that has a user and a time; event types are read in their
canonical spelling, and the event catalog says which types are conversions.

Scale: a single account can hold a large share of all events, and sessionising by user would
send all of them to one task. The events are first reduced per (user, gap-long time bucket) with a
map-side combined aggregate; two events of one bucket are less than one gap apart, so a bucket
never spans two sessions and the reduction is exact. Only these bucket summaries, at most one per
user and half hour, reach Spark's session-window aggregate, where each summary covers its own
time span plus the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.functions import canonical_event_type, utc_date
from pipekit.operators.joins import broadcast_if_small
from pipekit.plans.deduplication import latest_events
from pipekit.session import read_table

SESSION_GAP_MINUTES = 30

# The funnel's steps, in order: a session reaches a step when it also holds all earlier steps.
FUNNEL_STEPS = ("page_view", "add_to_cart", "purchase")

_COUNTS = {"page_views": "page_view", "add_to_carts": "add_to_cart", "purchases": "purchase"}

SESSION_COLUMNS = ["user_id", "session_start", "session_end", "duration_seconds", "events", "page_views",
                   "add_to_carts", "purchases", "conversions"]


def session_events(events: DataFrame, event_types: DataFrame) -> DataFrame:
    """user_id, timestamp, canonical event_type and is_conversion of the latest version of each
    event that has a user and a time. Types missing from the catalog are not conversions."""
    latest = latest_events(events).filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    typed = latest.select("user_id", "timestamp", canonical_event_type(F.col("event_type")).alias("event_type"))
    catalog = broadcast_if_small(event_types.select(F.col("event_type").alias("__type"),
                                                    F.col("is_conversion").alias("__conversion")))
    return typed.join(catalog, typed["event_type"] == catalog["__type"], "left").select(
        "user_id", "timestamp", "event_type", F.coalesce(F.col("__conversion"), F.lit(False)).alias("is_conversion"))


def sessions(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session of ``events`` (user_id, timestamp, event_type, is_conversion): first and
    last event time, duration, event count and counts of the funnel's event types and conversions."""
    gap_us = int(gap_minutes) * 60 * 1_000_000
    micros = F.unix_micros(F.col("timestamp"))
    bucket = micros - F.pmod(micros, F.lit(gap_us))
    pieces = events.groupBy("user_id", bucket.alias("__bucket")).agg(
        F.min("timestamp").alias("__first"),
        F.max("timestamp").alias("__last"),
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col("event_type") == F.lit(t)).alias(name) for name, t in _COUNTS.items()],
        F.count_if(F.col("is_conversion")).alias("conversions"),
    )
    # A summary's session window runs from its first event to its last event plus the gap, so two
    # summaries merge exactly when the later one starts at most one gap after the earlier one ends.
    span_us = F.unix_micros(F.col("__last")) - F.unix_micros(F.col("__first")) + F.lit(gap_us)
    span = F.make_interval(secs=span_us.cast("decimal(18,0)") / F.lit(1_000_000))
    merged = pieces.groupBy("user_id", F.session_window(F.col("__first"), span).alias("__session")).agg(
        F.min("__first").alias("session_start"),
        F.max("__last").alias("session_end"),
        *[F.sum(c).alias(c) for c in ["events", *_COUNTS, "conversions"]],
    )
    duration = (F.unix_micros(F.col("session_end")) - F.unix_micros(F.col("session_start"))) / F.lit(1_000_000.0)
    return merged.select(
        "user_id", "session_start", "session_end", duration.alias("duration_seconds"),
        *[F.col(c).cast("bigint").alias(c) for c in ["events", *_COUNTS, "conversions"]],
    )


def session_funnel(session_rows: DataFrame) -> DataFrame:
    """Per UTC date of session start: sessions, sessions reaching each funnel step (a step counts
    only with all earlier steps in the same session), converting sessions and the step rates."""
    viewed = F.col("page_views") > 0
    carted = viewed & (F.col("add_to_carts") > 0)
    purchased = carted & (F.col("purchases") > 0)
    daily = session_rows.groupBy(utc_date(F.col("session_start")).alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(viewed).alias("viewed"),
        F.count_if(carted).alias("carted"),
        F.count_if(purchased).alias("purchased"),
        F.count_if(F.col("conversions") > 0).alias("converted"),
    )

    def ratio(num: str, den: str):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den))

    return daily.select(
        "session_date", "sessions", "viewed", "carted", "purchased", "converted",
        ratio("carted", "viewed").alias("view_to_cart_rate"),
        ratio("purchased", "carted").alias("cart_to_purchase_rate"),
        ratio("converted", "sessions").alias("conversion_rate"),
    )


def session_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return sessions(session_events(read_table(spark, root, "user_events"), read_table(spark, root, "event_types")))


def funnel_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    return session_funnel(session_activity_job(spark, root))
