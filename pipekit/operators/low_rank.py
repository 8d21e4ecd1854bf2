"""Short vectors for the rows of a large sparse table, such that their dot products stand for those of the rows.

The best vectors are the rows' coordinates along the leading directions of the table's columns. They are found by subspace
iteration: a set of directions is multiplied by the table and its transpose, as joins and sums over the non-zero cells, until
it holds the leading ones. Only matrices whose size is the number of directions ever reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pipekit.operators.joins import broadcast_if_small
from pipekit.session import checkpointed


# Directions have up to 64 numbers a row, so this many rows take some 25 MB.
_BROADCAST_ROWS = 50_000


def _names(prefix: str, width: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(width)]


def _project_rows(cells: DataFrame, directions: DataFrame, width: int) -> DataFrame:
    """Coordinates a0, a1, … of every row along ``directions`` (a column's weights q0, q1, …), and its ``total``."""
    sums = [(F.sum(F.col("n") * F.col(q)) / F.sum("n")).alias(a) for q, a in zip(_names("q", width), _names("a", width))]
    return cells.join(broadcast_if_small(directions, _BROADCAST_ROWS), "column").groupBy("row").agg(*sums, F.sum("n").alias("total"))


def _moments(table: DataFrame, columns: list[str]) -> np.ndarray:
    """Matrix of the products of all pairs of ``columns``, summed over the table."""
    def of_part(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(columns), len(columns)))
        for chunk in chunks:
            values = chunk[columns].to_numpy()
            total += values.T @ values
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    summed = table.mapInPandas(of_part, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    return summed.sort_values("cell")["value"].to_numpy().reshape(len(columns), len(columns))


def _combine(table: DataFrame, columns: list[str], weights: np.ndarray) -> DataFrame:
    """Directions q0, q1, … made of ``columns`` by ``weights``, one output for each column of that matrix."""
    names = _names("q", weights.shape[1])

    def of_part(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            made = pd.DataFrame(chunk[columns].to_numpy() @ weights, columns=names)
            made.insert(0, "column", chunk["column"].to_numpy())
            yield made

    return table.mapInPandas(of_part, ", ".join(["column string", *(f"{q} double" for q in names)]))


def embed_rows(cells: DataFrame, size: int = 8, tolerance: float = 0.01, directions: int = 64, max_rounds: int = 100) -> DataFrame:
    """Vectors of ``size`` numbers for the rows of a table given by its ``cells`` (row, column, n), each row scaled to sum 1.

    The squared differences between dot products of vectors and of rows, summed over all pairs of rows, exceed the smallest
    possible sum by at most the share ``tolerance``. The bound comes from how far the directions found still move when
    multiplied again; it takes for granted that the random start is not exactly square to a leading direction. A table with
    at most ``directions`` columns is solved exactly in one round. Raises an error if ``max_rounds`` do not suffice.
    Returns (row, embedding); the same cells give the same vectors.
    """
    cells = checkpointed(cells)
    if cells.isEmpty():
        return cells.select("row", F.array(F.lit(0.0)).alias("embedding"))
    width = directions
    start = [(F.xxhash64("column", F.lit(i)) / 2.0**63).alias(q) for i, q in enumerate(_names("q", width))]
    found = cells.select("column").distinct().select("column", *start).transform(checkpointed)
    for _ in range(max_rounds):
        q, b = _names("q", width), _names("b", width)
        rows = _project_rows(cells, found, width)
        back = [F.sum(F.col("n") / F.col("total") * F.col(a)).alias(c) for a, c in zip(_names("a", width), b)]
        moved = checkpointed(found.join(cells.join(rows, "row").groupBy("column").agg(*back), "column"))
        products = _moments(moved, q + b)
        own, cross, images = products[:width, :width], products[:width, width:], products[width:, width:]
        # orthonormal directions within the span, then those that the table only stretches
        scale, axes = np.linalg.eigh(own)
        real = scale > scale[-1] * 1e-12
        basis = axes[:, real] / np.sqrt(scale[real])
        stretch, turn = np.linalg.eigh(basis.T @ (cross + cross.T) / 2 @ basis)
        stretch, weights = np.maximum(stretch[::-1], 0), (basis @ turn)[:, ::-1]
        top, best = stretch[:size], weights[:, :size]
        moves = [w @ (images - t * (cross + cross.T) + t * t * own) @ w for t, w in zip(top, best.T)]
        off = np.sqrt(max(sum(moves), 0.0))
        if np.sum((top + off) ** 2 - top**2) <= tolerance * np.sum(stretch[size:] ** 2) + 1e-7 * np.sum(top**2):
            leading = _combine(moved, q, best)
            vectors = _project_rows(cells, leading, best.shape[1])
            missing = [F.lit(0.0)] * (size - best.shape[1])
            return vectors.select("row", F.array(*_names("a", best.shape[1]), *missing).alias("embedding"))
        kept = stretch > stretch[0] * 1e-10
        found = checkpointed(_combine(moved, b, weights[:, kept] / stretch[kept]))
        width = int(kept.sum())
    raise RuntimeError(f"{max_rounds} rounds did not bring the embeddings within {tolerance:.0%} of the best ones")
