"""Data-quality checks, compiled into as few Spark jobs as possible.

Each check is an aggregate expression. A report over one table evaluates its checks in a single
aggregate over a single scan; only repeated keys and referential rules need narrow passes of their
own over the key, which reduce the table to one row per key first (map-side combined), so a hot key
never travels as a large group.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipekit.session import checkpointed


class QualityGateError(RuntimeError):
    """Raised when a fail-fast rule is violated; the run must stop before writing."""

    def __init__(self, failed_rules: Sequence[str]):
        self.failed_rules = list(failed_rules)
        super().__init__("quality gate failed: " + ", ".join(self.failed_rules))


@dataclass(frozen=True)
class Metric:
    """One check result: an aggregate metric and the verdict derived from it."""

    check: str
    column: str | None
    metric: Column
    passed: Column


def _ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, 0 when the denominator is 0 (an empty table)."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def _rows_of(metrics: Sequence[Metric], df: DataFrame, metric_type: str = "double") -> DataFrame:
    """Evaluate all metrics in one aggregate and return one row per metric."""
    structs = [
        F.struct(
            F.lit(m.check).alias("check"),
            F.lit(m.column).cast("string").alias("column"),
            m.metric.cast(metric_type).alias("metric"),
            m.passed.alias("passed"),
        )
        for m in metrics
    ]
    return df.agg(F.array(*structs).alias("__m")).select(F.inline("__m"))


# ---------------------------------------------------------------- single-check expressions

def null_count(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def non_null_ratio(column: str) -> Column:
    return _ratio(F.count(F.col(column)), F.count(F.lit(1)))


def distinct_key_duplicates(key_columns: Sequence[str]) -> Column:
    """Rows minus distinct key values; NULL counts as one value (the key is wrapped in a struct)."""
    key = F.struct(*[F.col(k) for k in key_columns])
    return F.count(F.lit(1)) - F.count_distinct(key)


def out_of_range_condition(column: str, min_value=None, max_value=None, data_type: T.DataType | None = None) -> Column:
    """True for values below ``min_value`` or above ``max_value``; NULL is neither.

    Text columns are read as numbers; text that is not a number counts as out of range.
    """
    if min_value is None and max_value is None:
        raise ValueError(f"range check on {column!r} needs min_value, max_value or both")
    c = F.col(column)
    if isinstance(data_type, T.StringType):
        number = c.try_cast("double")
        unreadable = c.isNotNull() & number.isNull()
        c = number
    else:
        unreadable = F.lit(False)
    parts = []
    if min_value is not None:
        parts.append(c < F.lit(min_value))
    if max_value is not None:
        parts.append(c > F.lit(max_value))
    condition = parts[0] if len(parts) == 1 else (parts[0] | parts[1])
    return F.coalesce(condition, F.lit(False)) | unreadable


def pattern_mismatch_condition(column: str, pattern: str) -> Column:
    """True for non-null values in which the regular expression finds no match (not anchored)."""
    return ~F.col(column).rlike(pattern)


# ---------------------------------------------------------------- standalone checks

def check_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column``, ``null_count``. All columns in one scan."""
    cols = list(columns) if columns is not None else df.columns
    structs = [F.struct(F.lit(c).alias("column"), null_count(c).alias("null_count")) for c in cols]
    return df.agg(F.array(*structs).alias("__m")).select(F.inline("__m"))


def check_completeness(df: DataFrame, threshold: float = 0.95, columns: Sequence[str] | None = None) -> DataFrame:
    """Non-null share of every top-level column, 0 for an empty table; ``passed`` at >= threshold."""
    cols = list(columns) if columns is not None else df.columns
    structs = []
    for c in cols:
        ratio = non_null_ratio(c)
        structs.append(F.struct(F.lit(c).alias("column"), ratio.alias("completeness"),
                                (ratio >= F.lit(threshold)).alias("passed")))
    return df.agg(F.array(*structs).alias("__m")).select(F.inline("__m"))


def check_duplicates(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """One row: ``rows``, ``duplicates`` (rows minus distinct keys), ``ratio``."""
    keys = [key_columns] if isinstance(key_columns, str) else list(key_columns)
    rows = F.count(F.lit(1))
    dups = distinct_key_duplicates(keys)
    return df.agg(rows.alias("rows"), dups.alias("duplicates")).withColumn(
        "ratio", _ratio(F.col("duplicates"), F.col("rows")))


def check_value_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """One row: column, bounds, ``out_of_range`` count and ``nulls`` (reported apart)."""
    condition = out_of_range_condition(column, min_value, max_value, df.schema[column].dataType)
    return df.agg(
        F.lit(column).alias("column"),
        F.lit(min_value).cast("double").alias("min_value"),
        F.lit(max_value).cast("double").alias("max_value"),
        F.count_if(condition).alias("out_of_range"),
        null_count(column).alias("nulls"),
    )


def check_pattern(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """One row: column, pattern and the number of non-null values the pattern does not match."""
    return df.agg(
        F.lit(column).alias("column"),
        F.lit(pattern).alias("pattern"),
        F.count_if(pattern_mismatch_condition(column, pattern)).alias("mismatches"),
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value, combined map-side; the narrow input of referential checks."""
    return df.groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__rows"))


def orphan_key_counts(df: DataFrame, reference: DataFrame, key: str, reference_key: str | None = None) -> DataFrame:
    """Key values of ``df`` absent from ``reference`` with their row counts; NULL never matches."""
    ref = reference.select(F.col(reference_key or key).alias("__ref"))
    counts = key_counts(df, key)
    return counts.join(ref, counts["__key"] == ref["__ref"], "left_anti")


def check_referential_integrity(df: DataFrame, reference: DataFrame, key: str,
                                reference_key: str | None = None) -> DataFrame:
    """One row: ``orphans`` (rows whose key is not in the reference, NULL included),
    ``null_keys`` and ``distinct_orphan_keys`` (non-null)."""
    orphans = orphan_key_counts(df, reference, key, reference_key)
    return orphans.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("orphans"),
        F.coalesce(F.sum(F.when(F.col("__key").isNull(), F.col("__rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.col("__key")).alias("distinct_orphan_keys"),
    )


def orphan_rows(df: DataFrame, reference: DataFrame, key: str, reference_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key matches no reference key, NULL keys included, unchanged."""
    ref = reference.select(F.col(reference_key or key).alias("__ref"))
    return df.join(ref, df[key] == ref["__ref"], "left_anti")


def check_freshness(df: DataFrame, timestamp_column: str, as_of: _dt.datetime, max_age: _dt.timedelta,
                    epoch_ms: bool = False) -> DataFrame:
    """Is the newest record recent enough? Rows after ``as_of`` are counted apart and ignored.

    Returns ``newest``, ``age_seconds``, ``future_rows`` and ``passed`` (false when no row qualifies).
    """
    as_of_ms = int(as_of.replace(tzinfo=as_of.tzinfo or _dt.timezone.utc).timestamp() * 1000)
    c = F.col(timestamp_column)
    ms = c if epoch_ms else F.unix_millis(c)
    newest_ms = F.max(F.when(ms <= F.lit(as_of_ms), ms))
    age = F.floor((F.lit(as_of_ms) - newest_ms) / 1000).cast("bigint")
    return df.agg(
        F.timestamp_millis(newest_ms).alias("newest"),
        age.alias("age_seconds"),
        F.count_if(ms > F.lit(as_of_ms)).alias("future_rows"),
        F.coalesce(age <= F.lit(int(max_age.total_seconds())), F.lit(False)).alias("passed"),
    )


def split_quarantine(df: DataFrame, rule: Column, flag_column: str = "is_good") -> DataFrame:
    """Every row with a validity flag; a rule that is false or unknown (NULL) marks the row bad."""
    return df.withColumn(flag_column, F.coalesce(rule, F.lit(False)))


# ---------------------------------------------------------------- config-driven report

def report_metrics(df: DataFrame, config: Mapping) -> list[Metric]:
    """Compile a report config into aggregate metrics over ``df``.

    Config keys: ``null_checks`` (columns), ``duplicate_keys`` ({columns, tolerance}),
    ``value_ranges`` ({column: {min, max}}), ``pattern_checks`` ({column: pattern}),
    ``check_completeness`` (bool), ``completeness_threshold``, ``completeness_columns``.
    """
    metrics: list[Metric] = []
    for c in config.get("null_checks", []):
        n = null_count(c)
        metrics.append(Metric("nulls", c, n, n == 0))
    dup = config.get("duplicate_keys")
    if dup:
        keys = dup["columns"] if isinstance(dup, Mapping) else list(dup)
        tolerance = dup.get("tolerance", 0.0) if isinstance(dup, Mapping) else 0.0
        ratio = _ratio(distinct_key_duplicates(keys), F.count(F.lit(1)))
        metrics.append(Metric("duplicates", ",".join(keys), ratio, ratio <= F.lit(tolerance)))
    for c, bounds in config.get("value_ranges", {}).items():
        cond = out_of_range_condition(c, bounds.get("min"), bounds.get("max"), df.schema[c].dataType)
        n = F.count_if(cond)
        metrics.append(Metric("range", c, n, n == 0))
    for c, pattern in config.get("pattern_checks", {}).items():
        n = F.count_if(pattern_mismatch_condition(c, pattern))
        metrics.append(Metric("pattern", c, n, n == 0))
    if config.get("check_completeness"):
        threshold = config.get("completeness_threshold", 0.95)
        for c in config.get("completeness_columns", df.columns):
            ratio = non_null_ratio(c)
            metrics.append(Metric("completeness", c, ratio, ratio >= F.lit(threshold)))
    return metrics


def quality_report(df: DataFrame, config: Mapping, references: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run every configured check; one row per (check, column) plus a ``summary`` row.

    ``metric`` is a count for nulls, range, pattern and referential checks and a ratio for
    duplicates and completeness. The summary metric is passed checks / all checks, passed when it
    reaches ``score_threshold`` (default 0.95). Referential rules (``referential``: list of
    {column, reference, reference_column}) look their reference table up in ``references``.
    """
    metrics = report_metrics(df, config)
    # Distinct keys are counted in a scan of their own: it reads and shuffles the key alone, and the other checks shuffle
    # one row of counts per task instead of one per key.
    groups = [[m for m in metrics if (m.check == "duplicates") == by_key] for by_key in (False, True)]
    parts = [_rows_of(group, df) for group in groups if group]
    for rule in config.get("referential", []):
        ref = (references or {})[rule["reference"]]
        orphans = orphan_key_counts(df, ref, rule["column"], rule.get("reference_column"))
        n = F.coalesce(F.sum("__rows"), F.lit(0))
        parts.append(orphans.agg(F.lit("referential").alias("check"), F.lit(rule["column"]).alias("column"),
                                 n.cast("double").alias("metric"), (n == 0).alias("passed")))
    if not parts:
        raise ValueError("the report config holds no check")
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    # The report is a handful of rows; materialise it once so the summary does not rescan the table.
    report = report.transform(checkpointed)
    threshold = config.get("score_threshold", 0.95)
    score = _ratio(F.count_if(F.col("passed")), F.count(F.lit(1)))
    summary = report.agg(F.lit("summary").alias("check"), F.lit(None).cast("string").alias("column"),
                         score.alias("metric"), (score >= F.lit(threshold)).alias("passed"))
    return report.unionByName(summary)


def gate_rules(df: DataFrame, not_null: Sequence[str] = (), unique: Sequence[str] = ()) -> DataFrame:
    """Fail-fast rules: ``not_null_<col>`` in one aggregate and ``unique_<cols>`` in another that reads the key alone."""
    keys = [unique] if isinstance(unique, str) else list(unique)
    counted = [[(f"not_null_{c}", null_count(c)) for c in not_null],
               [("unique_" + "_".join(keys), distinct_key_duplicates(keys))] if keys else []]
    parts = [df.agg(F.array(*(F.struct(F.lit(rule).alias("rule"), n.alias("violations"), (n == 0).alias("passed"))
                              for rule, n in rules)).alias("__m")).select(F.inline("__m")) for rules in counted if rules]
    return reduce(DataFrame.unionByName, parts)


def enforce_gate(rules: DataFrame, rule_column: str = "rule") -> None:
    """Raise :class:`QualityGateError` naming the failed rules. ``rules`` is a small result table."""
    failed = [r[rule_column] for r in rules.filter(~F.col("passed")).select(rule_column).collect()]
    if failed:
        raise QualityGateError(failed)
