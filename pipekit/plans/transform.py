"""Transform job: latest version of each landed record, aggregated per entity type and event
date into the curated table, plus the curated table's output validation.

The curated table is partitioned by ``date``; a run replaces only the partitions it computes
(dynamic partition overwrite), so reprocessing one date leaves every other date untouched and
a rerun gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.functions import parse_decimal_text, strip_invisible, utc_date_from_epoch_ms
from pipekit.operators.dedup import keep_top
from pipekit.operators.quality import QualityGateError
from pipekit.operators.schema import avro_record_to_struct, enum_symbols, enum_violations, schema_differences
from pipekit.operators.schema_records import CURATED_AVSC
from pipekit.plans.landing import DEFAULT_AS_OF, as_utc
from pipekit.session import checkpointed, read_table, work_dir
from pipekit.sources.files import write_parquet

ENTITY_TYPES = ("TYPE_A", "TYPE_B", "TYPE_C")
CURATED_KEY = ("entity_type", "date")


def latest_versions(records: DataFrame) -> DataFrame:
    """Per record id, the version with the greatest timestamp; ties to the later ingestion time.

    Rows without id or timestamp cannot be versioned and are left out. Adds ``date`` (UTC date of
    the epoch-millisecond timestamp).
    """
    usable = records.filter(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    latest = keep_top(usable, ["id"], [F.col("timestamp").desc(),
                                       F.col("metadata.ingestion_time").desc_nulls_last()])
    return latest.withColumn("date", utc_date_from_epoch_ms(F.col("timestamp")))


def curated_metrics(records: DataFrame, as_of: dt.datetime, run_date: dt.date | None = None) -> DataFrame:
    """Curated metrics per (entity_type, date) from landing records.

    entity_type = data['entity_type'] trimmed and upper-cased, kept only when it is a known type;
    value = data['value'] read as a decimal number (NULL when it is not one). The latest version
    of each id is chosen over all records, then ``run_date`` (if given) selects its date.
    """
    if run_date is not None:
        # a row from before the date never replaces one of the date
        midnight = dt.datetime.combine(run_date, dt.time(), dt.timezone.utc)
        records = records.filter(F.col("timestamp") >= int(midnight.timestamp() * 1000))
    latest = latest_versions(records)
    if run_date is not None:
        latest = latest.filter(F.col("date") == F.lit(run_date))
    typed = latest.select(
        F.upper(strip_invisible(F.col("data").getItem("entity_type"))).alias("entity_type"),
        "date",
        parse_decimal_text(F.col("data").getItem("value")).alias("value"),
        "timestamp",
    ).filter(F.col("entity_type").isin(list(ENTITY_TYPES)))
    return typed.groupBy("entity_type", "date").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sum("value").cast("double").alias("total_value"),
        F.avg("value").cast("double").alias("avg_value"),
        F.timestamp_millis(F.min("timestamp")).alias("min_timestamp"),
        F.timestamp_millis(F.max("timestamp")).alias("max_timestamp"),
    ).withColumn("processing_timestamp", F.lit(as_utc(as_of)).cast("timestamp"))


def duplicate_keys(curated: DataFrame) -> DataFrame:
    """(entity_type, date) values held by more than one row."""
    return curated.groupBy(*CURATED_KEY).count().filter(F.col("count") > 1)


def write_curated(curated: DataFrame, path: str, run_date: dt.date | None = None) -> None:
    """Replace the curated partitions present in ``curated``; files clustered by entity_type.

    With ``run_date``, ``curated`` holds that date alone, and its partition is replaced even by no rows.

    Fails before writing when a (entity_type, date) key appears twice.
    """
    curated = curated.transform(checkpointed)
    if duplicate_keys(curated).take(1):
        raise QualityGateError(["unique_entity_type_date"])
    if run_date is not None:
        write_parquet(curated.drop("date").coalesce(1).sortWithinPartitions("entity_type"),
                      f"{path}/date={run_date.isoformat()}", mode="overwrite")
        return
    ordered = curated.repartition("date").sortWithinPartitions("date", "entity_type")
    write_parquet(ordered, path, mode="overwrite", partition_by=["date"], dynamic_overwrite=True)


CURATED_COLUMNS = ["entity_type", "date", "record_count", "total_value", "avg_value", "min_timestamp",
                   "max_timestamp", "processing_timestamp"]


def read_curated(spark: SparkSession, path: str, run_date: dt.date | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    if run_date is not None:
        df = df.filter(F.col("date") == F.lit(run_date))
    return df.select(*CURATED_COLUMNS)


def run_transform(spark: SparkSession, records: DataFrame, curated_path: str, as_of: dt.datetime,
                  run_date: dt.date | None = None) -> DataFrame:
    """Compute and write the curated rows of ``run_date`` (all dates when None); returns them."""
    write_curated(curated_metrics(records, as_of, run_date), curated_path, run_date)
    return read_curated(spark, curated_path, run_date)


def reprocess_date(spark: SparkSession, records: DataFrame, curated_path: str, run_date: dt.date,
                   as_of: dt.datetime) -> DataFrame:
    """Rerun landing and transform for ``run_date``: every curated row of that date is replaced
    (stale rows of entity types that no longer occur included), other dates stay as they are.
    Repeatable: a second run gives the same table. Returns the whole curated table."""
    from pipekit.plans.landing import land

    landed, _ = land(records, as_of)
    run_transform(spark, landed, curated_path, as_of, run_date)
    return read_curated(spark, curated_path)


def curated_findings(curated: DataFrame, declared_avsc=CURATED_AVSC) -> DataFrame:
    """Output validation: top-level schema findings (``missing``, ``extra``, ``type``, count NULL)
    plus ``enum`` (rows outside the entity-type enum) and ``duplicate_key`` (excess rows per
    repeated key), the last two only when their count is above zero."""
    declared = avro_record_to_struct(declared_avsc)
    diffs = schema_differences(curated.limit(0), declared, nested=False).filter(F.col("kind") != "nullable")
    schema_rows = diffs.select("kind", "field", F.lit(None).cast("bigint").alias("count"))
    checks = []
    for column, symbols in enum_symbols(declared_avsc).items():
        if column in curated.columns:
            checks.append(F.struct(F.lit("enum").alias("kind"), F.lit(column).alias("field"),
                                   enum_violations(curated, column, symbols).alias("count")))
    key = [c for c in CURATED_KEY if c in curated.columns]
    if len(key) == len(CURATED_KEY):
        excess = F.count(F.lit(1)) - F.count_distinct(F.struct(*[F.col(c) for c in key]))
        checks.append(F.struct(F.lit("duplicate_key").alias("kind"), F.lit(",".join(key)).alias("field"),
                               excess.alias("count")))
    if not checks:
        return schema_rows
    data_rows = curated.agg(F.array(*checks).alias("__m")).select(F.inline("__m")).filter(F.col("count") > 0)
    return schema_rows.unionByName(data_rows)


def validate_curated(curated: DataFrame) -> DataFrame:
    """Findings of :func:`curated_findings`; raises :class:`QualityGateError` when there is any."""
    findings = curated_findings(curated).transform(checkpointed)
    failed = [f"{r['kind']}:{r['field']}" for r in findings.collect()]
    if failed:
        raise QualityGateError(failed)
    return findings


# ---------------------------------------------------------------- entry points over a table folder

def curated_metrics_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        run_date: dt.date | None = None) -> DataFrame:
    records = read_table(spark, root, "landing_records")
    return run_transform(spark, records, work_dir(spark, "curated") + "/curated", as_of, run_date)


def curated_output_validation_job(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    records = read_table(spark, root, "landing_records")
    curated = run_transform(spark, records, work_dir(spark, "curated") + "/curated", as_of)
    findings = curated_findings(curated).transform(checkpointed)
    try:
        validate_curated(curated)
    except QualityGateError:
        pass
    return findings
