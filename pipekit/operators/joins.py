"""Join helpers.

A broadcast join copies one side to every executor, so a side is broadcast only after its size is
measured: a reference catalog or a per-partition bounds table holds a few hundred rows, but
nothing in the data guarantees that. Beyond the bound the join stays a shuffle join (sort-merge,
with adaptive execution free to switch it at run time once it has measured both sides).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows, else ``df`` as it is.

    Project the side to the join's columns first, so the bound also limits its bytes. The check
    reads at most ``max_rows + 1`` rows of the side.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
