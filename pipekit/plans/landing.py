"""Landing job: take raw source records, hold back rows missing a required field, add ingestion
metadata and write the landed rows partitioned by ingestion date.

A rerun for the same run time replaces only its own ingestion-date partition, of landed and of quarantined
rows, so earlier days stay untouched and reruns never duplicate.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.operators.quality import QualityGateError, check_nulls, enforce_gate, gate_rules
from pipekit.session import checkpointed, read_table, work_dir
from pipekit.sources.files import read_parquet, write_parquet

REQUIRED_FIELDS = ("id", "timestamp", "source_system")
PIPELINE_VERSION = "v1.0"


def as_utc(ts: dt.datetime) -> dt.datetime:
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def first_missing_field(required=REQUIRED_FIELDS) -> Column:
    """Name of the first required field that is NULL, or NULL when all are present."""
    expr = None
    for name in reversed(required):
        expr = F.when(F.col(name).isNull(), F.lit(name)).otherwise(expr if expr is not None else F.lit(None))
    return expr


def land(records: DataFrame, as_of: dt.datetime, pipeline_version: str = PIPELINE_VERSION,
         required=REQUIRED_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Split records into (landed, quarantined).

    Landed rows keep every input column unchanged and gain ``ingestion_timestamp`` (= as_of),
    ``ingestion_date`` (its UTC date) and ``pipeline_version``. Quarantined rows gain
    ``missing_field`` and ``ingestion_date``. No deduplication happens here.
    """
    as_of = as_utc(as_of)
    missing = first_missing_field(required)
    landed = records.filter(missing.isNull()).withColumns({
        "ingestion_timestamp": F.lit(as_of).cast("timestamp"),
        "ingestion_date": F.lit(as_of.date()),
        "pipeline_version": F.lit(pipeline_version),
    })
    quarantined = records.withColumn("missing_field", missing).filter(F.col("missing_field").isNotNull()) \
        .withColumn("ingestion_date", F.lit(as_of.date()))
    return landed, quarantined


@dataclass
class LandingRun:
    landed_path: str
    quarantine_path: str
    ingestion_date: dt.date
    null_report: DataFrame
    duration_ms: int


def run_landing(spark: SparkSession, records: DataFrame, landed_path: str, quarantine_path: str,
                as_of: dt.datetime) -> LandingRun:
    """Land ``records``: null report, quarantine output, landed rows by ingestion_date."""
    start = time.monotonic()
    null_report = check_nulls(records, list(REQUIRED_FIELDS)).transform(checkpointed)
    landed, quarantined = land(records, as_of)
    date = as_utc(as_of).date()
    # all rows share the date, so its folder is written as it is: without a shuffle, and also when no row is left
    for rows, path in ((quarantined, quarantine_path), (landed, landed_path)):
        write_parquet(rows.drop("ingestion_date"), f"{path}/ingestion_date={date.isoformat()}")
    return LandingRun(landed_path, quarantine_path, date, null_report,
                      int((time.monotonic() - start) * 1000))


def read_landed(spark: SparkSession, landed_path: str, ingestion_date: dt.date, like: DataFrame) -> DataFrame:
    """Landed rows of one ingestion date (only that partition is read), in landing column order."""
    cols = like.columns + ["ingestion_timestamp", "ingestion_date", "pipeline_version"]
    return read_parquet(spark, landed_path, {"ingestion_date": ingestion_date}).select(*cols)


def path_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored below ``path`` (file-system metadata only)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def landing_run_metrics(spark: SparkSession, records: DataFrame, run: LandingRun) -> DataFrame:
    """One row describing a landing run: rows read, landed, quarantined, null cells among the
    required fields, duplicate landed ids, bytes written and duration. Distinct ids are counted in a scan of their own."""
    landed_flag = first_missing_field().isNull()
    null_cells = sum((F.col(c).isNull().cast("bigint") for c in REQUIRED_FIELDS), F.lit(0).cast("bigint"))
    stats = records.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(landed_flag).alias("records_landed"),
        F.count_if(~landed_flag).alias("records_quarantined"),
        F.sum(null_cells).cast("bigint").alias("null_violations"),
    )
    distinct_ids = records.where(landed_flag).agg(F.count_distinct("id"))
    bytes_written = path_bytes(spark, run.landed_path) + path_bytes(spark, run.quarantine_path)
    return stats.withColumns({
        "duplicate_ids": F.col("records_landed") - distinct_ids.scalar(),
        "bytes_written": F.lit(bytes_written).cast("bigint"),
        "duration_ms": F.lit(run.duration_ms).cast("bigint"),
    })


def gated_landing(spark: SparkSession, records: DataFrame, landed_path: str, quarantine_path: str,
                  as_of: dt.datetime) -> DataFrame:
    """Landing behind a fail-fast gate: required fields must hold no NULL and ids must not repeat.

    Returns the rule table; when a rule fails, raises :class:`QualityGateError` before anything
    is written.
    """
    rules = gate_rules(records, not_null=REQUIRED_FIELDS, unique=["id"]).transform(checkpointed)
    enforce_gate(rules)
    run_landing(spark, records, landed_path, quarantine_path, as_of)
    return rules


# ---------------------------------------------------------------- entry points over a table folder

DEFAULT_AS_OF = dt.datetime(2026, 11, 16, 0, 0, tzinfo=dt.timezone.utc)


def landing_ingest_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    records = read_table(spark, root, "landing_records")
    base = work_dir(spark, "landing")
    run = run_landing(spark, records, f"{base}/landed", f"{base}/quarantine", as_of)
    return read_landed(spark, run.landed_path, run.ingestion_date, records)


def run_metrics_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    records = read_table(spark, root, "landing_records")
    base = work_dir(spark, "landing")
    run = run_landing(spark, records, f"{base}/landed", f"{base}/quarantine", as_of)
    return landing_run_metrics(spark, records, run)


def quality_gate_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    records = read_table(spark, root, "landing_records")
    base = work_dir(spark, "gated_landing")
    rules = gate_rules(records, not_null=REQUIRED_FIELDS, unique=["id"]).transform(checkpointed)
    try:
        enforce_gate(rules)
        run_landing(spark, records, f"{base}/landed", f"{base}/quarantine", as_of)
    except QualityGateError:
        pass
    return rules
