"""Streaming inputs over Parquet folders and files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over a Parquet folder (new files are new rows) or a single file."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_file(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def order_values(df: DataFrame, order_column: str) -> list:
    """The distinct values of ``order_column`` in ascending order (one per feed batch, so few)."""
    return [r[0] for r in df.select(order_column).distinct().orderBy(order_column).collect()]


def stage_batch(df: DataFrame, path: str, order_column: str, value) -> str:
    """Write the rows of one ``order_column`` value as a new folder below ``path``, as a feed
    delivers one batch. The write runs in parallel over the input's partitions, however large the
    batch. Returns the folder."""
    rows = df.filter(df[order_column] == value) if value is not None else df.filter(df[order_column].isNull())
    folder = f"{path}/{order_column}-{value}"
    rows.write.mode("errorifexists").parquet(folder)
    return folder


def read_batches(spark: SparkSession, schema: str, path: str, batch_ids: list[int]) -> DataFrame:
    """What the given micro-batches wrote to their folders ``<path>/batch_id=<n>``."""
    folders = [f"{path}/batch_id={b}" for b in batch_ids]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
