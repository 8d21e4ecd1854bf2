"""Vectors compressed to one codebook index for each of their parts.

Vectors are cut into equal parts, and each part position has a codebook of a few entries. Every round assigns all
parts to their nearest entries and moves each entry to the mean of its parts. All sums and distances are whole
numbers, so the result does not depend on how the table is spread over tasks.

Entries move less from round to round. Each part therefore keeps, next to its own entry, a few of its next closest ones
with lower bounds of their distances, nearest first, and one outer bound for all others. After a move, the bounds
shrink by the distance that the entries moved. Where every bound still exceeds the exact distance to the own entry,
nothing has changed. Where only the outer bound holds, the few entries listed are compared exactly, and otherwise all
are. How many entries a batch lists from then on follows from how many its parts still needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.operators.joins import broadcast_if_small
from pipekit.session import read_table, work_dir

PARTS, ENTRIES, ROUNDS = 16, 64, 2
STEPS_OF_ONE = 256  # components become whole numbers of 1/256
LARGEST = 1 << 22  # whole-number components stay below, so that 64 bits hold every distance
BOUND_STEPS = 8  # bounds are kept in eighths of a component's unit
FIRST_LISTED = 8
SETTLED_SHARE = 0.95
ROWS_AT_ONCE = 2048
_BEYOND = np.int64((1 << 31) - 1)


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``parts`` to every row of ``entries``, all whole numbers."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * parts.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64  # both are exact
    x, c = parts.astype(kind), entries.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def _lower_bound(squared: np.ndarray) -> np.ndarray:
    return np.minimum(np.maximum(np.floor(np.sqrt(squared) * BOUND_STEPS) - 1, 0), _BEYOND - 1).astype(np.int64)


def _certainly_farther(bounds: np.ndarray, squared: np.ndarray) -> np.ndarray:
    return bounds * bounds > BOUND_STEPS ** 2 * squared


@dataclass
class Listed:
    """For each part its entry, its next closest entries with lower bounds in order, and the outer bound."""

    own: np.ndarray
    near: np.ndarray
    bounds: np.ndarray
    outer: np.ndarray
    squared: np.ndarray  # exact distance to the own entry


def compare_all(parts: np.ndarray, entries: np.ndarray, listed: int) -> Listed:
    """Nearest entry of every part by comparing all; of equally near ones the first."""
    rows, squared = np.arange(len(parts)), squared_distances(parts, entries)
    own = squared.argmin(axis=1)
    best = squared[rows, own]
    squared[rows, own] = -1  # sorts first
    order = np.argsort(squared, axis=1, kind="stable")[:, 1:listed + 2]
    bounds = _lower_bound(np.take_along_axis(squared, order, axis=1))
    missing = listed + 1 - order.shape[1]  # a short codebook is listed whole
    order, bounds = np.pad(order, ((0, 0), (0, max(0, missing)))), np.pad(bounds, ((0, 0), (0, max(0, missing))), constant_values=_BEYOND)
    return Listed(own, order[:, :listed], bounds[:, :listed], bounds[:, listed], best)


def follow_moves(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, before: Listed) -> tuple[Listed, int]:
    """Nearest entries after every entry moved by up to ``moved`` bound steps, and how many parts were compared with all."""
    own, near = before.own.copy(), before.near.copy()
    bounds = np.where(before.bounds == _BEYOND, _BEYOND, np.maximum(before.bounds - moved[near], 0))
    outer = np.where(before.outer == _BEYOND, _BEYOND, np.maximum(before.outer - moved.max(initial=0), 0))
    difference = parts - entries[own]
    squared = (difference * difference).sum(axis=1)

    # some listed entry may have come nearer: compare those listed exactly
    unsure = np.flatnonzero(~_certainly_farther(bounds.min(axis=1, initial=_BEYOND), squared) | ~_certainly_farther(outer, squared))
    some = np.concatenate([own[unsure, None], near[unsure]], axis=1)
    difference = parts[unsure, None, :] - entries[some]
    exact = (difference * difference).sum(axis=2)
    exact[:, 1:][before.bounds[unsure] == _BEYOND] = np.iinfo(np.int64).max  # places without an entry
    order = np.lexsort((some, exact), axis=1)
    some, exact = np.take_along_axis(some, order, axis=1), np.take_along_axis(exact, order, axis=1)
    own[unsure], near[unsure], squared[unsure] = some[:, 0], some[:, 1:], exact[:, 0]
    bounds[unsure] = np.where(exact[:, 1:] == np.iinfo(np.int64).max, _BEYOND, _lower_bound(exact[:, 1:]))

    # an entry not listed may be nearer still: compare all
    lost = unsure[~_certainly_farther(outer[unsure], squared[unsure])]
    if len(lost):
        anew = compare_all(parts[lost], entries, near.shape[1])
        own[lost], near[lost], bounds[lost], outer[lost], squared[lost] = anew.own, anew.near, anew.bounds, anew.outer, anew.squared
    order = np.argsort(bounds, axis=1, kind="stable")
    return Listed(own, np.take_along_axis(near, order, axis=1), np.take_along_axis(bounds, order, axis=1), outer, squared), len(lost)


def shorten(state: Listed, listed: int) -> Listed:
    """``state`` with fewer entries listed; the outer bound takes over those left out."""
    outer = np.minimum(state.outer, state.bounds[:, listed:].min(axis=1, initial=_BEYOND))
    return Listed(state.own, state.near[:, :listed], state.bounds[:, :listed], outer, state.squared)


def entries_needed(before: Listed, moved: np.ndarray) -> int:
    """How many listed entries cover those that may have come nearer than the own one, for nearly all parts."""
    unsure = ~_certainly_farther(np.maximum(before.bounds - moved[before.near], 0), before.squared[:, None])
    last = np.where(unsure.any(axis=1), unsure.shape[1] - unsure[:, ::-1].argmax(axis=1), 0)
    return max(1, int(np.quantile(last, SETTLED_SHARE, method="higher"))) if len(last) else 1


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    matrix = matrix.reshape(len(matrix), -1) if matrix.size else np.zeros((len(matrix), 0))
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel().astype(np.int32)))


_STATE = "components array<int>, own array<int>, near array<int>, bounds array<int>, outer array<int>, error long"


def _whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        numbers = np.floor(STEPS_OF_ONE * batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        if np.abs(numbers).max(initial=0) >= LARGEST:
            raise ValueError(f"vector components must stay below {LARGEST // STEPS_OF_ONE} in size")
        yield pa.RecordBatch.from_arrays([batch.column("kept"), _lists(numbers.reshape(batch.num_rows, -1))], ["kept", "components"])


def _assign_batches(shared, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assign all parts; ``shared`` holds the codebooks and how far each entry moved (None at first)."""
    def one(rows: pa.RecordBatch) -> pa.RecordBatch:
        books, moved = shared.value
        n = rows.num_rows
        components = _matrix(rows.column("components"), n).reshape(n, parts, -1)
        if moved is None:
            states = [compare_all(components[:, p], books[p], FIRST_LISTED) for p in range(parts)]
        else:
            own, near, bounds, outer = (_matrix(rows.column(c), n).reshape(n, parts, -1) for c in ("own", "near", "bounds", "outer"))
            states, needed = [], 1
            for p in range(parts):
                difference = components[:, p] - books[p][own[:, p, 0]]
                before = Listed(own[:, p, 0], near[:, p], bounds[:, p], outer[:, p, 0], (difference * difference).sum(axis=1))
                needed = max(needed, entries_needed(before, moved[p]))
                states.append(follow_moves(components[:, p], books[p], moved[p], before)[0])
            states = [shorten(state, needed) for state in states]
        stack = lambda name: _lists(np.stack([getattr(state, name) for state in states], axis=1))
        return pa.RecordBatch.from_arrays(
            [rows.column("kept"), rows.column("components"), *(stack(c) for c in ("own", "near", "bounds", "outer")),
             pa.array(sum(state.squared for state in states), pa.int64())],
            ["kept", "components", "own", "near", "bounds", "outer", "error"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                if shared.value[1] is None:
                    yield one(rows)
                    continue
                # batches written before may list different numbers of entries
                lengths = rows.column("near").value_lengths().to_numpy(zero_copy_only=False)
                for length in np.unique(lengths):
                    yield one(rows.filter(pa.array(lengths == length)))
    return assign


def _sum_batches(parts: int, entries: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each entry of this task's parts, their number and the sum of each component, entry after entry."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            components = _matrix(batch.column("components"), n).reshape(n * parts, -1)
            slot = (_matrix(batch.column("own"), n) + entries * np.arange(parts)).ravel()
            columns = [np.bincount(slot, minlength=parts * entries)]
            # below 2**53, the sums of one batch are exact
            columns += [np.bincount(slot, weights=c, minlength=parts * entries).astype(np.int64) for c in components.T]
            total = np.stack(columns, axis=1) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.int64()))], ["sums"])
    return sums


def _moved_books(assigned: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with every entry at the mean of its parts, rounded down; unused entries stay."""
    parts, entries, _ = books.shape
    sums = (assigned.select("components", "own").mapInArrow(_sum_batches(parts, entries), "sums array<bigint>")
            .select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect())
    sums = np.array([r.total for r in sums], np.int64).reshape(parts, entries, -1)
    counts = sums[:, :, :1]
    return np.where(counts > 0, sums[:, :, 1:] // np.maximum(counts, 1), books)


def _usable(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows with finite vectors of the most frequent length that can be cut into ``parts`` equal parts."""
    finite = vectors.where("vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    length = (finite.groupBy(F.size("vector").alias("length")).count().where(f"length > 0 and length % {parts} = 0")
              .orderBy(F.desc("count"), "length").first())
    return finite.where(F.size("vector") == (length.length if length else -1))


def compress_vectors(vectors: DataFrame, keep: list[str], id_col: str = "vec_id", vector_col: str = "embedding",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors of ``vectors`` and the codebooks they refer to.

    The first result has the columns ``keep`` of ``vectors``, ``code`` (index of each part's entry) and ``error``
    (squared distance to the entries in 1/256, over all parts). The second holds the entries by part. Codebooks start
    from the vectors with the smallest ids (null ids last, equal ids by vector); with fewer vectors than ``entries`` they
    are shorter. Vectors that are null or hold a null or non-finite component are left out, as are those of another
    length than most. Components of 16384 and more end with an error.
    """
    spark = vectors.sparkSession
    path = work_dir(spark, "vector-codes")
    given = _usable(vectors.select(F.struct(*keep).alias("kept"), F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), parts)
    kept_type = given.schema["kept"].dataType.simpleString()
    first = given.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").collect()
    kept_columns = [F.col(f"kept.`{c}`") for c in keep]
    if not first:
        return (given.select(*kept_columns, F.lit(None).cast("array<int>").alias("code"), F.lit(None).cast("long").alias("error")),
                np.zeros((parts, 0, 0), np.int64))

    books = np.floor(STEPS_OF_ONE * np.array([r.vector for r in first], np.float64)).astype(np.int64)
    books = books.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    state = given.select("kept", "vector").mapInArrow(_whole_numbers, f"kept {kept_type}, components array<int>")
    moved = None
    for turn in range(rounds + 1):
        shared = spark.sparkContext.broadcast((books, moved))
        assigned = state.mapInArrow(_assign_batches(shared, parts), f"kept {kept_type}, {_STATE}")
        if turn == rounds:
            assigned = assigned.select("kept", "own", "error")
        assigned.write.parquet(f"{path}/{turn}")
        state = spark.read.parquet(f"{path}/{turn}")
        if turn < rounds:
            new = _moved_books(state, books)
            moved = np.ceil(np.sqrt(((new - books) ** 2).sum(axis=2)) * BOUND_STEPS).astype(np.int64) + 1
            books = new
    return state.select(*kept_columns, F.col("own").alias("code"), "error"), books


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Code and error of every usable vector, the summed error of its label, and the digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, tables, "embeddings"), ["vec_id", "label"])
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda k: F.lpad(F.lower(F.hex(k)), 2, "0"))
    return (coded.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
                    F.lit(codebooks_digest(books)).alias("codebooks_sha256")))
