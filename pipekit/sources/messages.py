"""The message log: topic records with binary key and value, as a broker delivers them.

A broker is reached through Spark's ``kafka`` source and sink when that package is on the
session. The same record layout stored as Parquet (a *message-log folder*, partitioned by topic)
serves backfills, tests and offline runs; every decoding, parsing and publishing step here works
on either, because both are DataFrames of the same schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipekit.functions.columns import INTEGER_TEXT
from pipekit.operators.joins import broadcast_if_small
from pipekit.sources.files import TIMESTAMP_TEXT_FORMAT

HEADER = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

# Event payload fields as text; numbers are checked and converted after parsing, so a
# numeric string and a JSON number can both be accepted where the schema allows it.
EVENT_PAYLOAD_TEXT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_value", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
])

EVENT_FIELDS = ("event_id", "user_id", "event_type", "timestamp", "event_value", "properties")


def value_text(value: Column) -> Column:
    """Message bytes as text (bytes kept as they are; invalid UTF-8 stays detectable)."""
    return value.cast("string")


def extract_metadata(df: DataFrame) -> DataFrame:
    """Readable message columns: key and value as text, metadata copied, headers left out."""
    return df.select(
        value_text(F.col("key")).alias("message_key"),
        value_text(F.col("value")).alias("message_value"),
        "topic", "partition", "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        "timestampType",
    )


# Closes the array that a payload is wrapped in; whatever follows the payload itself keeps it from being the last element.
_AFTER_PAYLOAD = "--end-of-value--"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_text(text: Column) -> Column:
    """True when the text is valid UTF-8 and holds one JSON value and nothing else.

    A JSON reader stops behind the first value, so the text is read as the first of two elements of an array. A key
    that repeats within an object is no fault.
    """
    wrapped = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_AFTER_PAYLOAD}"]')), "array<string>", _STRICT_JSON)
    return F.coalesce(F.call_function("is_valid_utf8", text) & (F.size(wrapped) == 2)
                      & (F.get(wrapped, F.lit(1)) == _AFTER_PAYLOAD), F.lit(False))


def is_json_object_text(text: Column) -> Column:
    """True when the text is valid UTF-8 and holds one JSON object and nothing else."""
    return is_json_text(text) & text.rlike(r"^\s*\{")


def parse_event_payload(df: DataFrame, value_column: str = "value") -> DataFrame:
    """Add ``__payload`` (parsed event struct, NULL when corrupt) and ``corrupt`` columns."""
    text = value_text(F.col(value_column))
    ok = F.coalesce(is_json_object_text(text), F.lit(False))
    parsed = F.from_json(text, EVENT_PAYLOAD_TEXT)
    return df.withColumns({"__payload": F.when(ok, parsed), "corrupt": ~ok})


def _payload_columns(p: str = "__payload") -> list[Column]:
    ev = F.col(f"{p}.event_value")
    ts = F.col(f"{p}.timestamp")
    return [
        F.col(f"{p}.event_id").alias("event_id"),
        F.col(f"{p}.user_id").alias("user_id"),
        F.col(f"{p}.event_type").alias("event_type"),
        F.when(ev.rlike(INTEGER_TEXT), ev.try_cast("int")).alias("event_value"),
        F.timestamp_millis(F.when(ts.rlike(INTEGER_TEXT), ts.try_cast("bigint"))).alias("event_time"),
        F.col(f"{p}.properties").alias("properties"),
    ]


def parse_json_value(df: DataFrame, value_column: str = "value", metadata_prefix: str = "msg_") -> DataFrame:
    """Parse JSON event payloads into typed columns, keeping message metadata under a prefix.

    The prefix keeps payload fields named ``key`` or ``timestamp`` from clashing with message
    metadata. ``corrupt`` flags values that are null, empty, not UTF-8, not JSON or not a JSON
    object; their payload columns are NULL. ``event_value`` accepts a JSON integer or a string
    holding only an integer; ``event_time`` comes from the epoch-millisecond ``timestamp``.
    """
    p = metadata_prefix
    parsed = parse_event_payload(df, value_column)
    return parsed.select(
        value_text(F.col("key")).alias(f"{p}key"),
        F.col("topic").alias(f"{p}topic"),
        F.col("partition").alias(f"{p}partition"),
        F.col("offset").alias(f"{p}offset"),
        F.col("timestamp").alias(f"{p}timestamp"),
        *_payload_columns(),
        "corrupt",
    )


def encode_messages(df: DataFrame, topic: str, key_column: str | None = None,
                    value_columns: Sequence[str] | None = None,
                    headers: Mapping[str, str] | None = None) -> DataFrame:
    """Rows as messages: ``key`` text, ``value`` = JSON object of ``value_columns`` (all by default).

    Key and value are built in one projection, so a key column that is also a value column
    never turns the value into the key's text. NULL fields are left out of the JSON.
    """
    cols = list(value_columns) if value_columns else df.columns
    value = F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": TIMESTAMP_TEXT_FORMAT})
    key = F.col(key_column).cast("string") if key_column else F.lit(None).cast("string")
    out = [key.alias("key"), value.alias("value"), F.lit(topic).alias("topic")]
    if headers:
        out.append(F.array(*[F.struct(F.lit(k).alias("key"), F.encode(F.lit(v), "UTF-8").alias("value"))
                             for k, v in headers.items()]).alias("headers"))
    return df.select(*out)


def append_to_message_log(messages: DataFrame, log_path: str) -> None:
    """Append messages to a message-log folder, one sub-folder per topic."""
    messages.write.mode("append").partitionBy("topic").parquet(log_path)


def read_message_log_folder(spark: SparkSession, log_path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a message-log folder written by :func:`append_to_message_log`."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(log_path)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str | None = None,
                     options: Mapping[str, str] | None = None) -> None:
    """Send messages to a broker with Spark's kafka sink (needs the spark-sql-kafka package)."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()


def _bounds_frame(spark: SparkSession, offsets, name: str) -> DataFrame | None:
    if offsets is None or isinstance(offsets, str):
        return None
    if isinstance(offsets, DataFrame):
        return offsets.toDF("topic", "partition", name)
    rows = [(t, int(p), int(o)) for (t, p), o in offsets.items()]
    schema = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                           T.StructField(name, T.LongType())])
    return spark.createDataFrame(rows, schema)


def slice_message_log(log: DataFrame, topics: Sequence[str], starting_offsets="earliest",
                      ending_offsets="latest") -> DataFrame:
    """Messages of ``topics`` with start <= offset < end in their partition.

    Offsets are ``'earliest'`` / ``'latest'``, a mapping ``{(topic, partition): offset}`` or a
    DataFrame ``(topic, partition, offset)``; partitions missing from a mapping are unbounded on
    that side. The bounds table has one row per topic partition and is broadcast when
    its measured size allows.
    """
    spark = log.sparkSession
    df = log.filter(F.col("topic").isin(list(topics)))
    for offsets, name, keep in ((starting_offsets, "__start", lambda o, b: o >= b),
                                (ending_offsets, "__end", lambda o, b: o < b)):
        bounds = _bounds_frame(spark, offsets, name)
        if bounds is None:
            continue
        df = df.join(broadcast_if_small(bounds), ["topic", "partition"], "left")
        df = df.filter(F.col(name).isNull() | keep(F.col("offset"), F.col(name))).drop(name)
    return df.select(*[c for c in log.columns])


def partition_midpoints(log: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Per topic partition: lo + floor((hi - lo) / 2) of its offsets, as a start-offset table."""
    per_partition = log.filter(F.col("topic").isin(list(topics))).groupBy("topic", "partition").agg(
        F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    return per_partition.select("topic", "partition",
                                (F.col("lo") + F.floor((F.col("hi") - F.col("lo")) / 2)).cast("bigint").alias("offset"))
