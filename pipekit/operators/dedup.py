"""Deduplication strategies.

Every function takes a DataFrame and returns a DataFrame; nothing is counted or collected.

Skew: a single key may hold a large share of all rows (a monitoring account, a hot record id).
* Top-1-per-key selections use ``row_number() == 1``; Spark plans a partial ``WindowGroupLimit``
  before the shuffle, so each map task forwards at most one row per key and a hot key never
  reaches the reducer as a large group.
* Group sizes are computed with a partial (map-side combined) aggregate and joined back, which
  adaptive execution can split when one key is hot; no whole group is ever held in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RANK = "__pipekit_rank"
_SIZE = "__pipekit_group_size"


def _cols(names: Sequence[str] | str) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def keep_top(df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order_by`` order. NULL keys form one group."""
    window = Window.partitionBy(*_cols(key_columns)).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def keep_latest(df: DataFrame, key_columns: Sequence[str], timestamp_column: str,
                timestamp_desc: bool = True, tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """Most recent (``timestamp_desc``) or oldest row per key.

    A NULL timestamp ranks after every real one in both directions, so a row without a time
    is chosen only when its key has no timed row. ``tie_breakers`` order rows with equal times.
    """
    ts = F.col(timestamp_column)
    first = ts.desc_nulls_last() if timestamp_desc else ts.asc_nulls_last()
    return keep_top(df, key_columns, [first, *tie_breakers])


def keep_first(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Any one whole row per key (NULL keys form one group); the cheapest deduplication."""
    return df.dropDuplicates(_cols(key_columns))


AggSpec = Callable[[str], Column] | str


def aggregate_duplicates(df: DataFrame, key_columns: Sequence[str], agg_functions: Mapping[str, AggSpec]) -> DataFrame:
    """Collapse each key group into one row with one aggregate per column.

    ``agg_functions`` maps a column name to an aggregate (a function such as ``F.max`` or its
    name, e.g. ``"count"``). Output columns keep their input names; other columns are dropped.
    """
    keys = _cols(key_columns)
    aggs = []
    for name, fn in agg_functions.items():
        func = getattr(F, fn) if isinstance(fn, str) else fn
        aggs.append(func(F.col(name)).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def group_sizes(df: DataFrame, key_columns: Sequence[str], size_column: str = "duplicate_count") -> DataFrame:
    """Rows per key value (NULL keys form one group), computed with a map-side combined aggregate."""
    return df.groupBy(*_cols(key_columns)).agg(F.count(F.lit(1)).alias(size_column))


def mark_duplicates(df: DataFrame, key_columns: Sequence[str], duplicate_flag_column: str = "is_duplicate") -> DataFrame:
    """Every input row plus a flag that is true when its key group holds more than one row.

    All members of a repeated group are flagged, the first included. NULL keys group together.
    """
    keys = _cols(key_columns)
    renamed = {k: f"__pipekit_key_{i}" for i, k in enumerate(keys)}
    sizes = group_sizes(df, keys, _SIZE).withColumnsRenamed(renamed)
    condition = [df[k].eqNullSafe(sizes[renamed[k]]) for k in keys]
    joined = df.join(sizes, condition, "inner")
    return joined.select(*[df[c] for c in df.columns], (F.col(_SIZE) > 1).alias(duplicate_flag_column))


def dedupe_by_priority(df: DataFrame, key_columns: Sequence[str], priority_column: str,
                       priority_order: str = "desc", tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """Highest (``desc``) or lowest (``asc``) priority row per key; NULL priority ranks last."""
    if priority_order not in ("desc", "asc"):
        raise ValueError("priority_order must be 'desc' or 'asc'")
    p = F.col(priority_column)
    first = p.desc_nulls_last() if priority_order == "desc" else p.asc_nulls_last()
    return keep_top(df, key_columns, [first, *tie_breakers])


def _map_to_entries(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Replace map columns by their sorted entry arrays, which support equality and hashing."""
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df, maps
    return df.withColumns({m: F.array_sort(F.map_entries(F.col(m))) for m in maps}), maps


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Drop rows identical in every column; two NULLs are equal, maps compare as sets of pairs.

    Map columns cannot be hashed or compared directly, so they are compared as their sorted
    entry arrays and rebuilt afterwards; a NULL map stays distinct from an empty map.
    """
    normalised, maps = _map_to_entries(df)
    distinct = normalised.distinct()
    if not maps:
        return distinct
    return distinct.withColumns({m: F.map_from_entries(F.col(m)) for m in maps}).select(*df.columns)


def find_duplicate_groups(df: DataFrame, key_columns: Sequence[str], min_group_size: int = 2) -> DataFrame:
    """Key values held by at least ``min_group_size`` rows, with ``duplicate_count``, largest first."""
    keys = _cols(key_columns)
    groups = group_sizes(df, keys).filter(F.col("duplicate_count") >= min_group_size)
    return groups.orderBy(F.col("duplicate_count").desc(), *[F.col(k).asc_nulls_last() for k in keys])


def duplicate_summary(df: DataFrame, key_columns: Sequence[str], min_group_size: int = 2) -> DataFrame:
    """One row: number of duplicate groups, rows in them, and rows a keep-one dedup removes."""
    groups = group_sizes(df, key_columns).filter(F.col("duplicate_count") >= min_group_size)
    return groups.agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.sum("duplicate_count").alias("duplicate_rows"),
    ).withColumn("excess_rows", F.col("duplicate_rows") - F.col("duplicate_groups"))
