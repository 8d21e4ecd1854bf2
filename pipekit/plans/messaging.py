"""Message-log jobs: decode and parse topic messages, validate payloads against the event
schema, publish table rows as messages and read bounded slices of the log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.operators.joins import broadcast_if_small
from pipekit.session import read_table, work_dir
from pipekit.sources import messages as msg
from pipekit.sources.files import write_parquet

# Reasons a payload breaks the event schema, in the order they are checked. After the first
# five (the value is not a JSON object at all) nothing else is checked.
ENVELOPE_REASONS = ("null_value", "empty_value", "invalid_utf8", "not_json", "not_object")
FIELD_REASONS = ("missing_event_id", "missing_user_id", "missing_timestamp", "bad_timestamp",
                 "bad_event_value", "unknown_event_type", "extra_field")
INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

PROFILE_TOPIC = "profiles.snapshot"
PROFILE_VALUE_COLUMNS = ("user_id", "tier", "country_code", "is_active", "lifetime_value")


def _absent_or_null(field: Column) -> Column:
    return field.isNull() | F.call_function("is_variant_null", field)


def _is_integer(field: Column) -> Column:
    return F.call_function("schema_of_variant", field).isin(list(INTEGER_VARIANT_TYPES))


def payload_violations(messages: DataFrame, event_types: DataFrame) -> DataFrame:
    """Messages whose payload breaks the event schema with ``reasons`` (array, in check order).

    The payload's fields are parsed once into VARIANTs, which tell their presence and JSON types. Of a repeated field
    the last one counts.
    The catalog of event types is broadcast when its measured size allows.
    """
    text = msg.value_text(F.col("value"))
    fields = F.from_json(text, ", ".join(f"{name} variant" for name in msg.EVENT_FIELDS))
    catalog = broadcast_if_small(event_types.select(F.col("event_type").alias("__catalog_type")).distinct())
    allowed = F.array(*[F.lit(f) for f in msg.EVENT_FIELDS])
    df = messages.select("topic", "partition", "offset", "value", text.alias("__text"), fields.alias("__v"))
    envelope = (F.when(F.col("value").isNull(), "null_value")
                .when(F.length("value") == 0, "empty_value")
                .when(~F.call_function("is_valid_utf8", F.col("__text")), "invalid_utf8")
                .when(~msg.is_json_text(F.col("__text")), "not_json")
                .when(~F.col("__text").rlike(r"^\s*\{"), "not_object"))
    df = df.withColumns({
        "__envelope": envelope,
        "__event_type": F.call_function("try_variant_get", F.col("__v.event_type"), F.lit("$"), F.lit("string")),
    })
    df = df.join(catalog, df["__event_type"] == catalog["__catalog_type"], "left")
    ts = F.col("__v.timestamp")
    ev = F.col("__v.event_value")
    checks = [
        ("missing_event_id", _absent_or_null(F.col("__v.event_id"))),
        ("missing_user_id", _absent_or_null(F.col("__v.user_id"))),
        ("missing_timestamp", _absent_or_null(ts)),
        ("bad_timestamp", ~_absent_or_null(ts) & ~_is_integer(ts)),
        ("bad_event_value", ~_absent_or_null(ev) & ~_is_integer(ev)),
        ("unknown_event_type", F.col("__catalog_type").isNull()),
        ("extra_field", F.exists(F.json_object_keys(F.col("__text")), lambda k: ~F.array_contains(allowed, k))),
    ]
    field_reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    reasons = F.when(F.col("__envelope").isNotNull(), F.array(F.col("__envelope"))).otherwise(field_reasons)
    return df.select("topic", "partition", "offset", "value", reasons.alias("reasons")).filter(F.size("reasons") > 0)


def conformance_report(violations: DataFrame) -> DataFrame:
    """One row per (message, reason)."""
    return violations.select("topic", "partition", "offset", F.explode("reasons").alias("reason"))


LATENCY_SLA_SECONDS = 30 * 60  # the pipelines' end-to-end latency objective: 30 minutes


def delivery_latency(messages: DataFrame, sla_seconds: int = LATENCY_SLA_SECONDS) -> DataFrame:
    """Delivery delay of the live topic per topic, partition and delivery (broker-time) date.

    The delay of a message is its broker time minus the event time in its JSON payload. Every
    delivery counts, redeliveries included, since each one reached consumers that late. Messages
    without a readable event time (corrupt payloads, missing or non-integer ``timestamp``) count in
    ``messages`` only. ``ahead_messages`` have a broker time before their event time (producer
    clocks ahead); ``over_sla_messages`` arrived more than ``sla_seconds`` after the event.

    One grouped aggregation with map-side partial aggregates: a heavy partition (one hot account
    writes to one partition) is combined inside every scan task before the small shuffle.
    """
    parsed = msg.parse_json_value(messages)
    delay = ((F.unix_micros("msg_timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0))
    timed = delay.isNotNull()
    out = parsed.groupBy(
        F.col("msg_topic").alias("topic"), F.col("msg_partition").alias("partition"),
        F.to_date("msg_timestamp").alias("delivery_date"),
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(timed, 1)).alias("timed_messages"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
        F.count(F.when(delay < 0, 1)).alias("ahead_messages"),
        F.count(F.when(delay > F.lit(float(sla_seconds)), 1)).alias("over_sla_messages"),
    )
    return out.withColumn("over_sla_share", F.try_divide(F.col("over_sla_messages"), F.col("timed_messages")))


def profile_messages(profiles: DataFrame, topic: str = PROFILE_TOPIC) -> DataFrame:
    """Profile rows as messages keyed by user_id with a ``source`` header."""
    return msg.encode_messages(profiles, topic, key_column="user_id", value_columns=list(PROFILE_VALUE_COLUMNS),
                               headers={"source": "profile_export"})


# ---------------------------------------------------------------- entry points over a table folder

def extract_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    return msg.extract_metadata(read_table(spark, root, "topic_messages"))


def parse_json_value_job(spark: SparkSession, root: str) -> DataFrame:
    return msg.parse_json_value(read_table(spark, root, "topic_messages"))


def json_conformance_job(spark: SparkSession, root: str) -> DataFrame:
    violations = payload_violations(read_table(spark, root, "topic_messages"), read_table(spark, root, "event_types"))
    path = work_dir(spark, "payload_quarantine") + "/quarantine"
    write_parquet(violations, path)
    return conformance_report(spark.read.parquet(path))


def publish_payload_job(spark: SparkSession, root: str, topic: str = PROFILE_TOPIC) -> DataFrame:
    log_path = work_dir(spark, "profile_topic") + "/topics"
    msg.append_to_message_log(profile_messages(read_table(spark, root, "user_profiles"), topic), log_path)
    return msg.read_message_log_folder(spark, log_path).select("key", "value", "topic", "headers")


def delivery_latency_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_latency(read_table(spark, root, "topic_messages"))


def message_log_batch_job(spark: SparkSession, root: str, topics=("clickstream.events",)) -> DataFrame:
    log = read_table(spark, root, "topic_messages")
    starts = msg.partition_midpoints(log, topics)
    return msg.slice_message_log(log, topics, starting_offsets=starts, ending_offsets="latest")
