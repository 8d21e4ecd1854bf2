"""Schema conformance: declared record schemas (Avro ``.avsc`` JSON) against actual tables.

The declared schema is metadata, mapped to a Spark ``StructType`` on the driver. Checks that
need the data (NULLs in required fields, enum values, repeated keys) run as one aggregate.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipekit.operators.joins import broadcast_if_small

_PRIMITIVES = {
    "string": T.StringType(), "long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "float": T.FloatType(), "boolean": T.BooleanType(), "bytes": T.BinaryType(), "null": T.NullType(),
}
_LOGICAL = {"timestamp-millis": T.TimestampType(), "timestamp-micros": T.TimestampType(), "date": T.DateType()}


def avro_type_to_spark(avro_type, logical_types: bool = True) -> tuple[T.DataType, bool]:
    """Map an Avro type to (Spark type, nullable). Enums become strings; ``["null", X]`` is nullable X."""
    if isinstance(avro_type, list):
        branches = [b for b in avro_type if b != "null"]
        if len(branches) != 1:
            raise ValueError(f"only [null, X] unions are supported, got {avro_type!r}")
        return avro_type_to_spark(branches[0], logical_types)[0], "null" in avro_type
    if isinstance(avro_type, str):
        return _PRIMITIVES[avro_type], False
    kind = avro_type["type"]
    if logical_types and avro_type.get("logicalType") in _LOGICAL:
        return _LOGICAL[avro_type["logicalType"]], False
    if kind == "record":
        return avro_record_to_struct(avro_type, logical_types), False
    if kind == "enum":
        return T.StringType(), False
    if kind == "map":
        return T.MapType(T.StringType(), avro_type_to_spark(avro_type["values"], logical_types)[0]), False
    if kind == "array":
        return T.ArrayType(avro_type_to_spark(avro_type["items"], logical_types)[0]), False
    return avro_type_to_spark(kind, logical_types)


def avro_record_to_struct(record: Mapping | str, logical_types: bool = True) -> T.StructType:
    """An Avro record schema (dict or JSON text) as a ``StructType`` with nullability."""
    if isinstance(record, str):
        record = json.loads(record)
    fields = []
    for f in record["fields"]:
        dtype, nullable = avro_type_to_spark(f["type"], logical_types)
        fields.append(T.StructField(f["name"], dtype, nullable))
    return T.StructType(fields)


def enum_symbols(record: Mapping | str) -> dict[str, list[str]]:
    """Top-level enum fields of an Avro record and their symbols."""
    if isinstance(record, str):
        record = json.loads(record)
    out = {}
    for f in record["fields"]:
        t = f["type"]
        t = next((b for b in t if b != "null"), t) if isinstance(t, list) else t
        if isinstance(t, Mapping) and t.get("type") == "enum":
            out[f["name"]] = list(t["symbols"])
    return out


def _walk(struct: T.StructType, prefix: str = "") -> dict[str, T.StructField]:
    out = {}
    for f in struct.fields:
        path = f"{prefix}{f.name}"
        out[path] = f
        if isinstance(f.dataType, T.StructType):
            out.update(_walk(f.dataType, path + "."))
    return out


def _type_text(dtype: T.DataType) -> str:
    return dtype.simpleString()


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    return _type_text(a) == _type_text(b)


def _null_condition(path: str) -> Column:
    """A NULL at ``path`` whose enclosing structs are all present."""
    parts = path.split(".")
    cond = F.col(path).isNull()
    for i in range(1, len(parts)):
        cond = cond & F.col(".".join(parts[:i])).isNotNull()
    return cond


def schema_differences(df: DataFrame, declared: T.StructType, nested: bool = True) -> DataFrame:
    """One row per difference (``field``, ``kind``, ``expected``, ``actual``).

    Kinds: ``missing`` (declared, absent), ``extra`` (present, undeclared), ``type`` (other type)
    and ``nullable`` (declared required, and the data holds a NULL there). Nested struct fields
    are compared by dotted path when ``nested``. Data is scanned once, and only when some
    required field could hold NULLs.
    """
    spark = df.sparkSession
    if nested:
        want, have = _walk(declared), _walk(df.schema)
    else:
        want = {f.name: f for f in declared.fields}
        have = {f.name: f for f in df.schema.fields}
    rows = []
    candidates = []
    for path, f in want.items():
        parent = path.rsplit(".", 1)[0] if "." in path else None
        if parent is not None and (parent not in have or not isinstance(have[parent].dataType, T.StructType)):
            continue
        if path not in have:
            rows.append((path, "missing", _type_text(f.dataType), None))
            continue
        actual = have[path]
        if not _same_type(f.dataType, actual.dataType):
            if not (isinstance(f.dataType, T.StructType) and isinstance(actual.dataType, T.StructType)):
                rows.append((path, "type", _type_text(f.dataType), _type_text(actual.dataType)))
                continue
        if not f.nullable and actual.nullable:
            candidates.append(path)
    for path, f in have.items():
        parent = path.rsplit(".", 1)[0] if "." in path else None
        if parent is not None and (parent not in want or not isinstance(want[parent].dataType, T.StructType)):
            continue
        if path not in want:
            rows.append((path, "extra", None, _type_text(f.dataType)))
    schema = "field string, kind string, expected string, actual string"
    found = spark.createDataFrame(rows, schema)
    if not candidates:
        return found
    counts = df.agg(F.array(*[F.struct(F.lit(p).alias("field"), F.count_if(_null_condition(p)).alias("n"))
                              for p in candidates]).alias("__m")).select(F.inline("__m"))
    nullable = counts.filter(F.col("n") > 0).select(
        "field", F.lit("nullable").alias("kind"), F.lit("required").alias("expected"), F.lit("nullable").alias("actual"))
    return found.unionByName(nullable)


def enum_violations(df: DataFrame, column: str, symbols: Sequence[str]) -> Column:
    """Aggregate: rows whose ``column`` is not one of ``symbols`` (NULL included)."""
    return F.count_if(~F.coalesce(F.col(column).isin(list(symbols)), F.lit(False)))


def spelling_report(df: DataFrame, column: str, catalog: DataFrame, catalog_column: str, canonical) -> DataFrame:
    """Values of ``column`` not exactly in the catalog, by spelling, with row counts and the
    catalog entry their ``canonical`` form maps to (NULL when none).

    The input is first reduced to one row per spelling (map-side combined); the catalog is
    broadcast when its measured size allows.
    """
    spellings = df.groupBy(F.col(column).alias(column)).agg(F.count(F.lit(1)).alias("rows"))
    cat = broadcast_if_small(catalog.select(F.col(catalog_column).alias("__entry")).distinct())
    unknown = spellings.join(cat, spellings[column] == cat["__entry"], "left_anti")
    mapped = unknown.withColumn("__canonical", canonical(F.col(column)))
    cat2 = broadcast_if_small(catalog.select(F.col(catalog_column).alias("__entry")).distinct())
    joined = mapped.join(cat2, mapped["__canonical"] == cat2["__entry"], "left")
    return joined.select(column, "rows", F.col("__entry").alias("canonical"))

