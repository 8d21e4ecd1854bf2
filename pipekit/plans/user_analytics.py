"""User-analytics job: validate the event history, compute per-user and per-event-type metrics,
write three outputs (user metrics, event metrics, raw events partitioned by event type).

The input is scanned once per output rather than cached: each aggregate reads only the columns it
needs, which at scale is cheaper than holding the whole history in executor memory.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pipekit.operators.quality import quality_report
from pipekit.session import read_table, work_dir
from pipekit.sources.files import write_parquet

log = logging.getLogger(__name__)

REPORT_CONFIG = {
    "null_checks": ["user_id", "event_type", "timestamp"],
    "check_completeness": True,
    "completeness_threshold": 0.99,
}


def user_metrics(events: DataFrame) -> DataFrame:
    """One row per user_id (NULL one group): activity counts, value statistics, first/last event."""
    return events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_type") == F.lit("purchase")).alias("purchase_count"),
        F.avg("event_value").cast("double").alias("avg_event_value"),
        F.max("event_value").alias("max_event_value"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )


def event_metrics(events: DataFrame) -> DataFrame:
    """One row per event_type as given: count and mean value, most frequent first."""
    return events.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.avg("event_value").cast("double").alias("avg_value"),
    ).orderBy(F.col("event_count").desc(), F.col("event_type").asc_nulls_last())


def write_raw_events(events: DataFrame, path: str) -> None:
    """Write every event row into a dataset partitioned by event_type, replacing earlier content.

    Rows are rebalanced before the write so a hot event type is split over several tasks.
    """
    write_parquet(events, path, mode="overwrite", partition_by=["event_type"], rebalance=True)


def read_raw_events(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read the event_type-partitioned dataset back with the original schema and column order."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def _write_observed(df: DataFrame, name: str, write) -> int:
    observation = Observation(name)
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])


def run_user_analytics(spark: SparkSession, events: DataFrame, output_dir: str) -> DataFrame:
    """Run the job; returns one row per output: ``output`` and ``rows`` written.

    The quality report is written next to the outputs; failed checks are logged and do not stop
    the run. Every output replaces the previous run's, so a rerun never doubles anything.
    """
    report = quality_report(events, REPORT_CONFIG)
    write_parquet(report, f"{output_dir}/quality_report", mode="overwrite", coalesce=1)
    for row in spark.read.parquet(f"{output_dir}/quality_report").filter(~F.col("passed")).collect():
        log.warning("quality check failed: %s %s metric=%s", row["check"], row["column"], row["metric"])
    counts = [
        ("user_metrics", _write_observed(user_metrics(events), "user_metrics",
                                         lambda d: write_parquet(d, f"{output_dir}/user_metrics"))),
        ("event_metrics", _write_observed(event_metrics(events), "event_metrics",
                                          lambda d: write_parquet(d, f"{output_dir}/event_metrics", coalesce=1))),
        ("raw_events", _write_observed(events, "raw_events",
                                       lambda d: write_raw_events(d, f"{output_dir}/raw_events"))),
    ]
    return spark.createDataFrame(counts, "output string, rows bigint")


# ---------------------------------------------------------------- entry points over a table folder

def user_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return user_metrics(read_table(spark, root, "user_events"))


def event_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return event_metrics(read_table(spark, root, "user_events"))


def user_analytics_job(spark: SparkSession, root: str) -> DataFrame:
    return run_user_analytics(spark, read_table(spark, root, "user_events"), work_dir(spark, "user_analytics"))


def raw_events_partitioned_job(spark: SparkSession, root: str) -> DataFrame:
    events = read_table(spark, root, "user_events")
    path = work_dir(spark, "raw_events") + "/raw_events"
    write_raw_events(events, path)
    return read_raw_events(spark, path, events)
