"""Benchmark passages inside documents, by MinHash containment over windows sized to the items.

A short item inside a long document hardly changes the document's own MinHash. Items are therefore
partitioned by size, and a document is sketched in overlapping windows of each size class, so that an
occurrence always fills a good part of some window: the two share a minimum under at least one of the
hash functions unless with a probability below one in ten thousand. The minima of the larger classes
are combined from those of small blocks, so every shingle is hashed once for each function. Candidates
are verified by the exact share of the item's shingles that the whole document contains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.llm.words import mix, shingles, word_hasher, words_of
from pipekit.session import checkpointed, read_table

CONTAINMENT = 0.8
HASHES = 48
BLOCK = 8
ITEMS_PER_PASS = 20_000

_SEEDS = mix(np.arange(1001, 1001 + 2 * HASHES, dtype=np.uint64)) | np.uint64(1)


def _ranks(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (values[None, :] ^ _SEEDS[rows, None]) * _SEEDS[rows + HASHES, None]


class ItemIndex:
    """Sketches of benchmark items by size class, with their shingles for the exact check."""

    def __init__(self, items: list[tuple[int, str]]):
        hashes = word_hasher()
        self.ids, self.shingles = [], []
        entries: dict[int, list[tuple[np.ndarray, int]]] = {}
        for item, text in items:
            own = np.unique(shingles(hashes(words_of(text))))
            if not len(own):
                continue
            blocks = 0 if len(own) <= BLOCK else 1 << int(np.ceil(np.log2(len(own) / BLOCK)))
            keys = own if not blocks else _ranks(own, np.arange(HASHES)).min(axis=1)
            entries.setdefault(blocks, []).append((keys, len(self.ids)))
            self.ids.append(item)
            self.shingles.append(own)
        self.classes = {blocks: _Lookup(found) for blocks, found in sorted(entries.items())}

    def matches(self, own: np.ndarray) -> list[tuple[int, float]]:
        """Items of which ``own``, the shingles of one document, holds the least share, with that share."""
        found = set()
        for blocks, lookup in self.classes.items():
            if blocks == 0:
                found |= lookup(own)
        if any(self.classes):
            padded = np.pad(own, (0, -len(own) % BLOCK), mode="edge")
            for rows in np.array_split(np.arange(HASHES), max(1, HASHES * len(own) >> 21)):
                minima, width = _ranks(padded, rows), 1
                while width < BLOCK:
                    minima, width = np.minimum(minima[:, 0::2], minima[:, 1::2]), 2 * width
                self._windows(minima, found)
        held = np.unique(own) if found else own
        shares = ((k, float(np.isin(self.shingles[k], held, assume_unique=True).mean())) for k in sorted(found))
        return [(self.ids[k], share) for k, share in shares if share >= CONTAINMENT]

    def _windows(self, minima: np.ndarray, found: set[int]) -> None:
        """Look up windows of twice a class's blocks, each half over the one before."""
        width = 1
        for blocks, lookup in self.classes.items():
            if blocks == 0:
                continue
            while width < blocks:
                if minima.shape[1] % 2:
                    minima = np.concatenate([minima, minima[:, -1:]], axis=1)
                minima, width = np.minimum(minima[:, 0::2], minima[:, 1::2]), 2 * width
            found |= lookup(np.minimum(minima[:, :-1], minima[:, 1:]) if minima.shape[1] > 1 else minima)


class _Lookup:
    """Items by key; a table of bits turns most absent keys away."""

    def __init__(self, found: list[tuple[np.ndarray, int]]):
        keys = np.concatenate([k for k, _ in found])
        items = np.repeat([i for _, i in found], [len(k) for k, _ in found])
        order = np.argsort(keys, kind="stable")
        self.keys, self.items = keys[order], items[order]
        self.mask = np.uint64((1 << int(np.ceil(np.log2(16 * len(keys) + 1)))) - 1)
        self.present = np.zeros(int(self.mask) + 1, dtype=bool)
        self.present[self._slot(keys)] = True

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(20)) & self.mask

    def __call__(self, keys: np.ndarray) -> set[int]:
        keys = np.unique(keys[self.present[self._slot(keys)]])
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        return {int(i) for a, b in zip(low[high > low], high[high > low]) for i in self.items[a:b]}


def _match_batches(index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = word_hasher()
        for batch in batches:
            rows, items, shares = [], [], []
            for row, text in enumerate(batch.column("text")):
                own = shingles(hashes(words_of(text.as_py())))
                for item, share in index.value.matches(own) if len(own) else ():
                    rows.append(row)
                    items.append(item)
                    shares.append(share)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()),
                 pa.array(shares, pa.float64())], ["id", "item_id", "containment"])
    return match


def _contains_none(index) -> Callable[[Column], Column]:
    """Condition that a text contains no item of ``index``; only the texts are sent to Python."""
    def free(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = word_hasher()
        for column in texts:
            own = (shingles(hashes(words_of(text.as_py()))) for text in column)
            yield pa.array([not len(s) or not index.value.matches(s) for s in own], pa.bool_())
    return F.arrow_udf(free, "boolean")


def _item_indexes(benchmark: DataFrame) -> Iterator:
    """Indexes over slices of about ``ITEMS_PER_PASS`` items, each sent to the tasks."""
    sc = benchmark.sparkSession.sparkContext
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        yield sc.broadcast(ItemIndex([(r.item_id, r.text) for r in own.collect()]))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Documents that contain benchmark items: ``id_col``, ``item_id``, ``containment`` (0.8 to 1).

    ``containment`` is the share of the item's distinct five-word shingles found in the document. Items of
    fewer than five words count as one shingle of all their words and match only such a whole text. Null and
    empty texts match nothing. Every slice of the items makes its own pass over the documents, so a benchmark
    collection of any size fits in memory.
    """
    texts = docs.where("text is not null").select(F.col(id_col).cast("long").alias("id"), "text")
    found = [texts.mapInArrow(_match_batches(index), "id long, item_id long, containment double")
             for index in _item_indexes(benchmark)]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text and any other columns) that contain no benchmark item.

    Null and empty texts contain none and stay. Where the items take several slices, the rows left by one are written
    before the next is loaded, so that a task never holds more than one.
    """
    for number, index in enumerate(_item_indexes(benchmark)):
        docs = (checkpointed(docs) if number else docs).where(_contains_none(index)(F.col("text")))
    return docs


def benchmark_matches_job(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_matches(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
