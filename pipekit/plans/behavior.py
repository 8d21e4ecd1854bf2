"""Daily metrics per user in a versioned table laid out by date, kept up to date from the live topic.

Live messages may bring new events or later versions of old ones, which then leave the user and date they counted for.
The job recomputes the dates that its messages can have changed, compares them with the table, replaces the dates that
differ and publishes their changed rows. Adding the same messages again finds no difference and commits nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.functions import utc_date
from pipekit.operators.versioned import VersionedTable
from pipekit.plans.clickstream import live_events, unified_clickstream
from pipekit.session import checkpointed, read_table, work_dir
from pipekit.sources.messages import append_to_message_log, encode_messages

METRICS = ["total_events", "purchase_count", "avg_event_value", "max_event_value", "first_event", "last_event"]
COLUMNS = ["user_id", "date", *METRICS]
BEHAVIOR_TOPIC = "user.behavior.daily"


def daily_behavior(clickstream: DataFrame) -> DataFrame:
    """One row per (user_id, UTC date) of the timed events in ``clickstream``; a null user_id is a user of its own."""
    return (clickstream.where("event_time is not null").groupBy("user_id", utc_date("event_time").alias("date"))
            .agg(F.count("*").alias("total_events"), F.count_if(F.col("event_type") == "purchase").alias("purchase_count"),
                 F.avg("event_value").alias("avg_event_value"), F.max("event_value").alias("max_event_value"),
                 F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")))


def reachable_dates(events: DataFrame, messages: DataFrame) -> list[dt.date]:
    """Dates whose metrics ``messages`` can change: those of their events, and of the events they replace."""
    live = live_events(messages).where("event_id is not null").select("event_id", "event_time")
    replaced = events.join(live.select("event_id"), "event_id", "left_semi").select("event_id", F.col("timestamp").alias("event_time"))
    dates = live.unionByName(replaced).where("event_time is not null").select(utc_date("event_time").alias("date")).distinct()
    return sorted(r.date for r in dates.collect())


def fold_live_events(table: VersionedTable, events: DataFrame, messages: DataFrame, topic_path: str) -> list[dt.date]:
    """Bring ``table`` up to date with ``messages`` and publish changed rows; returns the dates replaced.

    ``events`` is the history and ``messages`` all live messages since. A version of an event later than another one
    replaces it, so for the dates from the earliest one on, older history need not be read. A row that disappears is
    published with no events.
    """
    dates = reachable_dates(events, messages)
    if not dates:
        return []
    start = dt.datetime.combine(dates[0], dt.time(), dt.timezone.utc)
    fresh = daily_behavior(unified_clickstream(events.where(F.col("timestamp") >= F.lit(start)), messages)).where(F.col("date").isin(dates))
    fresh, before = fresh.transform(checkpointed), table.read_parts(dates)
    same_row = reduce(lambda a, b: a & b, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in ("user_id", "date")))
    differs = ~F.struct(*(f"new.{c}" for c in METRICS)).eqNullSafe(F.struct(*(f"old.{c}" for c in METRICS)))
    changed = (fresh.alias("new").join(before.alias("old"), same_row, "full_outer").where(differs)
               .select(*(F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in ("user_id", "date")),
                       *(F.coalesce(f"new.{c}", F.lit(0)).alias(c) if c.endswith(("events", "count")) else F.col(f"new.{c}")
                         for c in METRICS)).transform(checkpointed))
    replaced = sorted(r.date for r in changed.select("date").distinct().collect())
    if replaced:
        table.replace_parts(fresh.where(F.col("date").isin(replaced)), replaced, "FOLD", {"dates": len(replaced)})
        append_to_message_log(encode_messages(changed, BEHAVIOR_TOPIC, "user_id"), topic_path)
    return replaced


def user_behavior_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the table from the event history, fold the live topic in, and return the latest version."""
    base = work_dir(spark, "user_behavior")
    events, messages = read_table(spark, root, "user_events"), read_table(spark, root, "topic_messages")
    table = VersionedTable(spark, f"{base}/daily")
    table.write(daily_behavior(unified_clickstream(events, messages.limit(0))), partition_by="date")
    fold_live_events(table, events, messages, f"{base}/topics")
    return table.read().select(*COLUMNS)
