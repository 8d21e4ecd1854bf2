"""Integration job: publish one day of curated metrics to consumers as JSON messages keyed by
entity type, appended to a topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.plans.landing import DEFAULT_AS_OF
from pipekit.plans.transform import read_curated, run_transform
from pipekit.session import read_table, work_dir
from pipekit.sources.messages import append_to_message_log, encode_messages, read_message_log_folder

CURATED_TOPIC = "curated.metrics"


def consumer_view(curated: DataFrame) -> DataFrame:
    """The consumer projection: type, date text, count and average."""
    return curated.select(
        F.col("entity_type").alias("type"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("record_count").alias("count"),
        F.col("avg_value").alias("average"),
    )


def curated_messages(curated: DataFrame, topic: str = CURATED_TOPIC) -> DataFrame:
    """One message per curated row: key = entity type, value = JSON of the consumer view."""
    return encode_messages(consumer_view(curated), topic, key_column="type")


def publish_curated(spark: SparkSession, curated_path: str, log_path: str, run_date: dt.date | None = None,
                    topic: str = CURATED_TOPIC) -> None:
    """Read the run date's curated rows (only that partition) and append them to the topic."""
    append_to_message_log(curated_messages(read_curated(spark, curated_path, run_date), topic), log_path)


def curated_publish_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        run_date: dt.date | None = None, topic: str = CURATED_TOPIC) -> DataFrame:
    base = work_dir(spark, "integration")
    run_transform(spark, read_table(spark, root, "landing_records"), f"{base}/curated", as_of, run_date)
    publish_curated(spark, f"{base}/curated", f"{base}/topics", run_date, topic)
    return read_message_log_folder(spark, f"{base}/topics").select("key", "value", "topic")
