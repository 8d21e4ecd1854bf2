"""File-format readers and writers.

Reads apply filters before projections so Catalyst turns equality filters on partition columns
into ``PartitionFilters`` (whole directories skipped), other filters into ``PushedFilters`` and
the projection into a pruned ``ReadSchema``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamp text with microseconds and a zone offset ('Z' in UTC), so text formats round-trip exactly.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class FormatUnavailableError(RuntimeError):
    """The session lacks the data-source package a format needs."""


def _equality(column: str, value):
    return F.col(column).isNull() if value is None else F.col(column) == F.lit(value)


def read_parquet(spark: SparkSession, path: str, partition_filters: Mapping | None = None,
                 columns: Sequence[str] | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, keep rows equal to every ``partition_filters`` value, then project ``columns``.

    Filter columns need not be among ``columns``. A ``None`` filter value selects the
    missing-value partition.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    for column, value in (partition_filters or {}).items():
        df = df.filter(_equality(column, value))
    if columns:
        df = df.select(*columns)
    return df


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] | None = None,
                  compression: str = "snappy", max_records_per_file: int | None = None,
                  coalesce: int | None = None, rebalance: bool = False, dynamic_overwrite: bool = False) -> None:
    """Write Parquet.

    ``rebalance`` asks adaptive execution for evenly sized output tasks (split when one partition
    value is hot) instead of one task per value; ``coalesce`` narrows to a fixed task count;
    ``dynamic_overwrite`` replaces only the partitions present in ``df``.
    """
    if coalesce:
        df = df.coalesce(coalesce)
    elif rebalance:
        df = df.hint("rebalance", *(partition_by or []))
    writer = df.write.mode(mode).option("compression", compression)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def file_stats(spark: SparkSession, path: str, partition_columns: Sequence[str],
               schema: T.StructType | None = None) -> DataFrame:
    """Per partition of a written dataset: ``rows``, ``files`` and ``max_file_rows``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path).select(*partition_columns).withColumn("__file", F.input_file_name())
    per_file = df.groupBy(*partition_columns, "__file").agg(F.count(F.lit(1)).alias("__rows"))
    return per_file.groupBy(*partition_columns).agg(
        F.sum("__rows").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.max("__rows").alias("max_file_rows"),
    )


def has_partitions(spark: SparkSession, path: str, partition_column: str) -> bool:
    """Whether the folder ``path`` exists and holds a partition of ``partition_column``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(f.getPath().getName().startswith(f"{partition_column}=") for f in fs.listStatus(folder))


def list_partitions(spark: SparkSession, path: str, partition_columns: Sequence[str],
                    schema: T.StructType | None = None) -> DataFrame:
    """One row per partition present in a partitioned dataset: its values and ``rows``.

    Only partition columns are selected, so the scan reads no data columns at all.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).groupBy(*partition_columns).agg(F.count(F.lit(1)).alias("rows"))


def read_csv(spark: SparkSession, path: str, header: bool = True, delimiter: str = ",",
             schema: T.StructType | None = None, infer_schema: bool = False, multiline: bool = False,
             options: Mapping[str, str] | None = None) -> DataFrame:
    """Read CSV with header, delimiter and a declared schema (or inference); ``options`` override.

    ``multiline`` reads quoted text that holds line breaks; each file is then read by one task, so write many files.
    Malformed rows are kept (PERMISSIVE); add ``_corrupt_record`` to the schema to see them.
    """
    reader = (spark.read.option("header", header).option("sep", delimiter).option("multiLine", multiline)
              .option("timestampFormat", TIMESTAMP_TEXT_FORMAT)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True, delimiter: str = ",",
              compression: str | None = None, options: Mapping[str, str] | None = None) -> None:
    """Write CSV, quoting as needed, white space and microseconds preserved."""
    writer = (df.write.mode(mode).option("header", header).option("sep", delimiter)
              .option("timestampFormat", TIMESTAMP_TEXT_FORMAT)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if compression:
        writer = writer.option("compression", compression)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool = False,
              options: Mapping[str, str] | None = None) -> DataFrame:
    """Read line-delimited JSON (or one JSON document per file with ``multiline``)."""
    reader = spark.read.option("multiLine", multiline).option("timestampFormat", TIMESTAMP_TEXT_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None,
               options: Mapping[str, str] | None = None) -> None:
    """Write line-delimited JSON; NULL fields are left out."""
    writer = df.write.mode(mode).option("timestampFormat", TIMESTAMP_TEXT_FORMAT)
    if compression:
        writer = writer.option("compression", compression)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.json(path)


def write_json_array_files(df: DataFrame, path: str, rows_per_file: int, bucket_column: str) -> None:
    """Write JSON as array documents, one array of at most about ``rows_per_file`` rows per file.

    Rows are spread over ``ceil(rows / rows_per_file)`` hash buckets of ``bucket_column``; each
    bucket becomes one file holding one JSON array, readable with ``read_json(multiline=True)``.
    """
    rows = df.count()
    buckets = max(1, -(-rows // max(1, rows_per_file)))
    lines = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                                {"timestampFormat": TIMESTAMP_TEXT_FORMAT}).alias("__json"),
                      F.pmod(F.xxhash64(F.col(bucket_column), F.monotonically_increasing_id()),
                             F.lit(buckets)).alias("__bucket"))
    arrays = lines.groupBy("__bucket").agg(
        F.concat(F.lit("["), F.concat_ws(",\n", F.collect_list("__json")), F.lit("]")).alias("value"))
    arrays.repartition("__bucket").write.mode("overwrite").partitionBy("__bucket").text(path)


def _avro_available(spark: SparkSession) -> bool:
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.AvroFileFormat")
        return True
    except Exception:
        return False


def read_avro(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read Avro files, optionally with a reader schema (JSON text). Needs the spark-avro package."""
    if not _avro_available(spark):
        raise FormatUnavailableError("Avro needs the org.apache.spark:spark-avro package on the session")
    reader = spark.read.format("avro")
    if schema:
        reader = reader.option("avroSchema", schema)
    return reader.load(path)


def write_avro(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "snappy",
               partition_by: Sequence[str] | None = None) -> None:
    """Write Avro files. Needs the spark-avro package."""
    if not _avro_available(df.sparkSession):
        raise FormatUnavailableError("Avro needs the org.apache.spark:spark-avro package on the session")
    writer = df.write.format("avro").mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
