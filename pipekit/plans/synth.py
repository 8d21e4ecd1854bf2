"""Synthetic landing records and user events for tests and load runs.

Every value is a hash of (row index, seed), never ``rand()``, so the same parameters give the
same rows however the range is partitioned, and the work spreads over any number of tasks.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Word list used for the free-text fields of generated records.
WORDS = ("amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "harbor", "island", "juniper",
         "kestrel", "lagoon", "meadow", "nectar", "orchid", "prairie", "quartz", "river", "summit", "tundra")
SOURCE_SYSTEMS = ("system_a", "system_b", "system_c")
EVENT_TYPES = ("page_view", "click", "purchase", "search", "logout")
LANDING_SCHEMA = ("id string, timestamp bigint, source_system string, data map<string,string>, "
                  "metadata struct<version:string,ingestion_time:bigint>")


def _ms(ts: dt.datetime) -> int:
    ts = ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts
    return int(ts.timestamp() * 1000)


def _hash(index: Column, seed: int, salt: str) -> Column:
    return F.xxhash64(index, F.lit(int(seed)), F.lit(salt))


def _pick(values, index: Column, seed: int, salt: str) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(_hash(index, seed, salt), F.lit(len(values))) + 1).cast("int"))


def uuid_text(index: Column, seed: int) -> Column:
    """UUID-shaped lower-case hex text; distinct per index (the last 12 digits are the index)."""
    h1 = F.lpad(F.lower(F.hex(_hash(index, seed, "uuid-1"))), 16, "0")
    h2 = F.lpad(F.lower(F.hex(_hash(index, seed, "uuid-2"))), 16, "0")
    digits = F.concat(h1, F.substring(h2, 1, 4), F.lpad(F.lower(F.hex(index)), 12, "0"))
    return F.concat_ws("-", *[F.substring(digits, start, length)
                              for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def landing_columns(index: Column, seed: int, as_of_ms: int) -> list[Column]:
    """Landing-record columns generated from a row index."""
    return [
        uuid_text(index, seed).alias("id"),
        F.lit(as_of_ms).cast("bigint").alias("timestamp"),
        _pick(SOURCE_SYSTEMS, index, seed, "source").alias("source_system"),
        F.create_map(
            F.lit("field1"), _pick(WORDS, index, seed, "field1"),
            F.lit("field2"), (F.pmod(_hash(index, seed, "field2"), F.lit(100)) + 1).cast("string"),
            F.lit("field3"), F.concat(_pick(WORDS, index, seed, "mail"),
                                      F.pmod(_hash(index, seed, "mail-n"), F.lit(1000)).cast("string"),
                                      F.lit("@example.com")),
        ).alias("data"),
        F.struct(F.lit("v1.0").alias("version"), F.lit(as_of_ms).cast("bigint").alias("ingestion_time")).alias("metadata"),
    ]


def synth_landing(spark: SparkSession, n: int, seed: int, as_of: dt.datetime,
                  num_partitions: int | None = None) -> DataFrame:
    """``n`` landing records with distinct UUID ids, timestamp = as_of, three source systems and
    data keys field1 (a word), field2 (1..100 as text), field3 (an e-mail address)."""
    rows = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    return rows.select(*landing_columns(F.col("id"), seed, _ms(as_of)))


def synth_edge_cases(spark: SparkSession, as_of: dt.datetime) -> DataFrame:
    """The four landing-record edge cases, keyed by ``case``."""
    ms = _ms(as_of)
    day = 86_400_000
    cases = [
        ("null_metadata", ms, "system_a", {}, None),
        ("empty_data", ms, "system_b", {}, ("v1.0", ms)),
        ("old_timestamp", ms - 365 * day, "system_c", {"field1": "old_data"}, ("v0.9", ms)),
        ("future_timestamp", ms + day, "system_a", {"field1": "future_data"}, ("v1.1", ms)),
    ]
    rows = [(str(uuid.uuid5(uuid.NAMESPACE_URL, f"pipekit-edge-case/{c}")), ts, src, data, meta, c)
            for c, ts, src, data, meta in cases]
    return spark.createDataFrame(rows, LANDING_SCHEMA + ", case string")


def synth_duplicates(spark: SparkSession, n: int, rate: float, seed: int, as_of: dt.datetime,
                     num_partitions: int | None = None) -> DataFrame:
    """``n`` landing records in shuffled order: floor(n * (1 - rate)) originals with distinct ids,
    the rest copies of an earlier original (same id, source, data, metadata) with a strictly
    later timestamp. A copy's original is recomputed from its index, so no join is needed."""
    unique = int(n * (1 - rate))
    if unique <= 0 and n > 0:
        raise ValueError("rate leaves no original rows")
    ms = _ms(as_of)
    rows = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    is_copy = F.col("id") >= F.lit(unique)
    source_index = F.when(is_copy, F.pmod(_hash(F.col("id"), seed, "copy-of"), F.lit(max(unique, 1)))) \
        .otherwise(F.col("id"))
    cols = landing_columns(source_index, seed, ms)
    later = F.when(is_copy, F.lit(ms) + (F.col("id") - F.lit(unique) + 1) * 1000).otherwise(F.lit(ms))
    cols[1] = later.cast("bigint").alias("timestamp")
    shuffled = rows.select(*cols, _hash(F.col("id"), seed, "order").alias("__order"))
    return shuffled.orderBy("__order").drop("__order")


def synth_events(spark: SparkSession, n: int, users: int, seed: int, as_of: dt.datetime,
                 num_partitions: int | None = None) -> DataFrame:
    """``n`` sample events: user_0001..user_<users>, five event types, values 1..100, timestamps
    within the 1 440 minutes before as_of."""
    ms = _ms(as_of)
    rows = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    i = F.col("id")
    offset = F.pmod(_hash(i, seed, "time"), F.lit(1440 * 60 * 1000)) + 1
    return rows.select(
        F.format_string("user_%04d", (F.pmod(_hash(i, seed, "user"), F.lit(users)) + 1).cast("int")).alias("user_id"),
        _pick(EVENT_TYPES, i, seed, "type").alias("event_type"),
        (F.pmod(_hash(i, seed, "value"), F.lit(100)) + 1).cast("int").alias("event_value"),
        F.timestamp_millis(F.lit(ms) - offset).alias("timestamp"),
    )
