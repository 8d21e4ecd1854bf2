"""Data-quality jobs over the clickstream, landing and profile tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.functions import canonical_event_type, parse_decimal_text
from pipekit.operators import quality
from pipekit.operators.schema import avro_record_to_struct, schema_differences, spelling_report
from pipekit.operators.schema_records import LANDING_AVSC
from pipekit.session import read_table, work_dir
from pipekit.sources.files import write_parquet

EMAIL_PATTERN = r"^[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}$"
# A number written with comma thousands separators, such as 1,250.00.
THOUSANDS_TEXT = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?$"
USER_ID_PATTERN = r"^user_[0-9]{10}$"

EVENTS_REPORT_CONFIG = {
    "null_checks": ["user_id", "event_type", "timestamp"],
    "duplicate_keys": {"columns": ["event_id"], "tolerance": 0.001},
    "value_ranges": {"event_value": {"min": 1, "max": 100}},
    "pattern_checks": {"user_id": USER_ID_PATTERN},
    "check_completeness": True,
    "completeness_threshold": 0.95,
    "referential": [{"column": "user_id", "reference": "user_profiles", "reference_column": "user_id"}],
    "score_threshold": 0.95,
}


def valid_event_rule() -> "F.Column":
    """user_id, event_type and timestamp present and event_value within 1..100."""
    return (F.col("user_id").isNotNull() & F.col("event_type").isNotNull() & F.col("timestamp").isNotNull()
            & F.col("event_value").between(1, 100))


def quality_nulls_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_nulls(read_table(spark, root, "user_events"))


def quality_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for table, keys in (("landing_records", ["id"]), ("user_events", ["event_id"]), ("profile_updates", ["change_id"])):
        stats = quality.check_duplicates(read_table(spark, root, table), keys)
        parts.append(stats.select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                                  "rows", "duplicates", "ratio"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_referential_integrity_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_referential_integrity(read_table(spark, root, "user_events"),
                                               read_table(spark, root, "user_profiles"), "user_id")


def quality_orphan_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(read_table(spark, root, "profile_updates"),
                               read_table(spark, root, "user_profiles"), "user_id")


def quality_value_range_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_value_range(read_table(spark, root, "user_events"), "event_value", 1, 100)


def quality_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_completeness(read_table(spark, root, "landing_records"), threshold=0.95)


def quality_pattern_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_pattern(read_table(spark, root, "user_profiles"), "email", EMAIL_PATTERN)


def quality_freshness_job(spark: SparkSession, root: str,
                          as_of: dt.datetime = dt.datetime(2026, 11, 16, tzinfo=dt.timezone.utc),
                          max_age: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    return quality.check_freshness(read_table(spark, root, "landing_records"), "timestamp", as_of, max_age,
                                   epoch_ms=True)


def quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    events = read_table(spark, root, "user_events")
    refs = {"user_profiles": read_table(spark, root, "user_profiles")}
    return quality.quality_report(events, EVENTS_REPORT_CONFIG, refs)


def quarantine_split_job(spark: SparkSession, root: str) -> DataFrame:
    events = read_table(spark, root, "user_events")
    flagged = quality.split_quarantine(events, valid_event_rule())
    base = work_dir(spark, "quarantine_split")
    write_parquet(flagged.filter(F.col("is_good")).drop("is_good"), f"{base}/good")
    write_parquet(flagged.filter(~F.col("is_good")).drop("is_good"), f"{base}/quarantine")
    good = spark.read.schema(events.schema).parquet(f"{base}/good").withColumn("is_good", F.lit(True))
    bad = spark.read.schema(events.schema).parquet(f"{base}/quarantine").withColumn("is_good", F.lit(False))
    return good.unionByName(bad)


def schema_conformance_job(spark: SparkSession, root: str) -> DataFrame:
    return schema_differences(read_table(spark, root, "landing_records"), avro_record_to_struct(LANDING_AVSC))


def enum_conformance_job(spark: SparkSession, root: str) -> DataFrame:
    return spelling_report(read_table(spark, root, "user_events"), "event_type",
                           read_table(spark, root, "event_types"), "event_type", canonical_event_type)


def value_text_classes(records: DataFrame) -> DataFrame:
    """Per source_system: how the landing records' ``data['value']`` text reads.

    Each record falls in one class, first match: ``missing`` (no data, no value key or a null value),
    ``empty`` (blank), ``not_applicable`` ('n/a' in any case), ``thousands_separator`` (such as
    '1,250.00'), ``other_text`` (any other text the curated transform cannot read) or readable.
    Readable values are further counted when written with an exponent ('1e3') or below zero. The
    unreadable share is the part of the records whose value the transform drops. One map-side
    combined aggregate over the records; a source holding most rows is no hotter than any other.
    """
    raw = F.col("data").getItem("value")
    text = F.trim(raw)
    number = parse_decimal_text(raw)
    klass = (F.when(raw.isNull(), "missing")
             .when(text == F.lit(""), "empty")
             .when(F.lower(text) == F.lit("n/a"), "not_applicable")
             .when(text.rlike(THOUSANDS_TEXT), "thousands_separator")
             .when(number.isNull(), "other_text"))
    df = records.select("source_system", klass.alias("__class"), number.alias("__number"), text.alias("__text"))
    per_source = df.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("__class").isNull()).alias("readable"),
        F.count_if(F.col("__number").isNotNull() & F.lower(F.col("__text")).contains("e")).alias("exponent_form"),
        F.count_if(F.col("__number") < 0).alias("negative"),
        *[F.count_if(F.col("__class") == F.lit(c)).alias(c)
          for c in ("missing", "empty", "not_applicable", "thousands_separator", "other_text")],
    )
    return per_source.withColumn("unreadable_share", (F.col("records") - F.col("readable")) / F.col("records"))


def landing_value_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return value_text_classes(read_table(spark, root, "landing_records"))
