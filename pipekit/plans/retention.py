"""Retention: move date partitions older than the retention period from the active zone to the
archive zone."""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.functions import utc_date
from pipekit.session import read_table, remember_written, work_dir, written_here
from pipekit.sources.files import has_partitions, list_partitions, write_parquet

log = logging.getLogger(__name__)


def archive_old_partitions(spark: SparkSession, active_path: str, archive_path: str, as_of: dt.date,
                           retention_days: int, partition_column: str = "event_date") -> list[dt.date]:
    """Move the files of partitions with ``partition_column`` < as_of - retention_days to the archive zone.

    Files join those already archived for their date, so late rows add to the archive; each file is renamed
    at once, so no row is ever in both zones or in none, and a rerun moves what is left. The missing-value
    partition stays active. Returns the dates moved.

    Both zones must be on one file system. Folders written by another process stay active; they are logged.
    """
    if not has_partitions(spark, active_path, partition_column):
        return []
    cutoff = as_of - dt.timedelta(days=retention_days)
    dates = [r[0] for r in list_partitions(spark, active_path, [partition_column])
             .filter(F.col(partition_column) < F.lit(cutoff)).select(partition_column).collect()]
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(active_path).getFileSystem(spark._jsc.hadoopConfiguration())
    moved = []
    for d in dates:
        name = f"{partition_column}={d.isoformat()}"
        source, target = f"{active_path.rstrip('/')}/{name}", f"{archive_path.rstrip('/')}/{name}"
        if not written_here(source):
            log.warning("%s was not written by this run and stays active", source)
            continue
        fs.mkdirs(hadoop_path(target))
        for file in fs.listStatus(hadoop_path(source)):
            if not fs.rename(file.getPath(), hadoop_path(f"{target}/{file.getPath().getName()}")):
                raise OSError(f"{file.getPath()} could not be moved to {target}")
        fs.delete(hadoop_path(source), False)
        moved.append(d)
    spark.catalog.refreshByPath(active_path)
    return moved


def zone_partitions(spark: SparkSession, active_path: str, archive_path: str,
                    partition_column: str = "event_date") -> DataFrame:
    """One row per date partition: date, zone ('active' or 'archive') and rows. A zone may be empty or absent."""
    empty = spark.createDataFrame([], f"`{partition_column}` date, zone string, rows bigint")
    found = [list_partitions(spark, path, [partition_column])
             .select(F.col(partition_column).cast("date").alias(partition_column), F.lit(zone).alias("zone"), "rows")
             for zone, path in (("active", active_path), ("archive", archive_path)) if has_partitions(spark, path, partition_column)]
    return reduce(DataFrame.unionByName, found, empty)


def retention_archive_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 11, 16),
                          retention_days: int = 7) -> DataFrame:
    base = work_dir(spark, "retention")
    active, archive = f"{base}/active/events", f"{base}/archive/events"
    events = read_table(spark, root, "user_events").withColumn("event_date", utc_date(F.col("timestamp")))
    write_parquet(events, active, partition_by=["event_date"], rebalance=True)
    remember_written(active)
    archive_old_partitions(spark, active, archive, as_of, retention_days)
    archive_old_partitions(spark, active, archive, as_of, retention_days)
    return zone_partitions(spark, active, archive)
