"""Approximate nearest neighbours by a hash-prefix forest.

Every tree gives each vector a string of 64 bits, the sides of 64 random planes it lies on, and keeps the
vectors as an array sorted by these strings. The vectors that share the first bits with a query are then one
stretch of the array. A search goes down to the longest prefix that any vector shares with the query, then up
in all trees together, one bit at a time, until the stretches hold enough candidates, whose exact inner products
decide. Close vectors share long prefixes in some tree.

The index is divided into blocks of a bounded number of vectors, each with a forest of its own; queries meet
every block, and the best of all blocks are merged.

Vectors without structure are hard for any index: their nearest neighbours are hardly nearer than the rest. The
share of a block taken as candidates is set for such data, and may be much lower where vectors form clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipekit.session import read_table

TREES = 32
BITS = 64
CANDIDATE_SHARE = 0.75
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096


class PrefixForest:
    """Sorted hash strings of the rows of ``vectors`` in every tree."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self._planes = np.random.default_rng(7).normal(size=(vectors.shape[1], TREES * BITS))
        strings = self._strings(vectors)
        self._order = np.argsort(strings, axis=0, kind="stable").T.copy()
        self._sorted = np.take_along_axis(strings.T, self._order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """Hash string of each vector in each tree as a 64-bit number, first bit highest."""
        sides = np.packbits(vectors @ self._planes > 0, axis=1)
        return sides.reshape(len(vectors), TREES, BITS // 8).view(">u8")[:, :, 0].astype(np.uint64)

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query, at least ``wanted`` row numbers (or all) that share the longest prefixes."""
        strings = self._strings(queries)
        n = len(self.vectors)
        free = np.array([(1 << (BITS - depth)) - 1 for depth in range(BITS + 1)], dtype=np.uint64)
        low = np.empty((len(queries), TREES, BITS + 1), dtype=np.int32)
        high = np.empty_like(low)
        for tree in range(TREES):
            own = strings[:, tree, None]
            low[:, tree] = np.searchsorted(self._sorted[tree], own & ~free, "left")
            high[:, tree] = np.searchsorted(self._sorted[tree], own | free, "right")
        held = (high - low).sum(axis=1)
        for row in range(len(queries)):
            # no depth below this one can hold enough, even if no vector is found twice
            depth = int(np.flatnonzero(held[row] >= wanted)[-1]) if held[row, 0] >= wanted else 0
            found = np.zeros(n, dtype=bool)
            while True:
                for tree in range(TREES):
                    found[self._order[tree, low[row, tree, depth]:high[row, tree, depth]]] = True
                    if tree % 4 == 3 and np.count_nonzero(found) >= wanted:
                        break
                if depth == 0 or np.count_nonzero(found) >= wanted:
                    break
                depth -= 1
            yield np.flatnonzero(found)


def _vectors(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


def _search_block(k: int) -> Callable[[pa.Table], pa.Table]:
    def search(rows: pa.Table) -> pa.Table:
        asks = rows.column("asks").to_numpy()
        index, queries = rows.filter(pa.array(~asks)), rows.filter(pa.array(asks))
        out: list[tuple] = []
        if len(index) and len(queries):
            ids = index.column("vec_id").to_numpy()
            forest = PrefixForest(_vectors(index.column("embedding").combine_chunks()))
            wanted = min(len(ids), max(4 * k, int(CANDIDATE_SHARE * len(ids))))
            asked = _vectors(queries.column("embedding").combine_chunks())
            for query, vector, near in zip(queries.column("vec_id").to_pylist(), asked, forest.candidates(asked, wanted)):
                near = near[ids[near] != query]
                scores = np.einsum("ij,j->i", forest.vectors[near], vector)
                if len(near) > k:
                    best = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                    near, scores = near[best], scores[best]
                order = np.lexsort((ids[near], -scores))[:k]
                out.append((np.full(len(order), query), ids[near][order], scores[order]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0)] * 3
        return pa.table({"query_id": pa.array(columns[0].astype(np.int64)), "vec_id": pa.array(columns[1].astype(np.int64)),
                         "score": pa.array(columns[2].astype(np.float64))})
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``. A query never finds rows with its own id. Equal scores are
    ordered by the smaller id. Vectors that are null or zero, or hold a null, infinite or undefined component, take
    no part; vectors only meet queries of their own length. A query id that repeats is asked once, with its
    smallest vector. A query without any candidate has no row.
    """
    usable = ("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) "
              "and exists(embedding, x -> x <> 0)")
    index = vectors.where(usable).where("vec_id is not null").select("vec_id", "embedding")
    asked = queries.where(usable).where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = max(1, -(-index.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    columns = ("block", "query_block", F.size("embedding").alias("length"), "asks", "vec_id", "embedding")
    met = (index.withColumns({"asks": F.lit(False), "block": own(blocks)}).withColumn("query_block", every(query_blocks))
           .select(*columns)
           .unionByName(asked.withColumns({"asks": F.lit(True), "query_block": own(query_blocks)})
                        .withColumn("block", every(blocks)).select(*columns)))
    found = met.groupBy("block", "query_block", "length").applyInArrow(
        _search_block(k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
