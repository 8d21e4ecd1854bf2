"""Fill-in-the-middle training texts by scattering the bytes of whole batches.

Each text is cut at two line ends into prefix, middle and suffix, and the parts are put in another order behind
sentinels, so that a model learns to write the middle from both sides. A batch of texts is one run of bytes. All
bytes of a part move by the same distance; the distances are noted where parts begin, as differences, and a running
sum gives every byte its own. One scatter then writes all texts of the batch. Restoring finds the sentinels, gets
the same distances and gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.llm.words import text_slices
from pipekit.session import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Cutting:
    """How texts are drawn: the seed, the percentage rearranged, and how many of those begin with the suffix."""

    seed: int = 7
    rearranged: int = 100
    suffix_first: int = 50

    def draws(self, id_col: str) -> list[Column]:
        """Four numbers below 2**32 for a document, the same in every run; a null id counts as an empty one."""
        name = F.concat(F.lit(f"{self.seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
        digest = F.sha2(name.cast("binary"), 256)
        return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


class _Texts:
    """The bytes of a column of texts end to end, and where each text begins and ends."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        self.bytes = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
        self.start, self.end = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]

    def find(self, pattern: bytes) -> np.ndarray:
        """Places where ``pattern`` begins, across all texts."""
        at = np.flatnonzero(self.bytes[:max(0, len(self.bytes) - len(pattern) + 1)] == pattern[0])
        for k, byte in enumerate(pattern[1:], 1):
            at = at[self.bytes[at + k] == byte]
        return at

    def first(self, pattern: bytes) -> np.ndarray:
        """Place of the first ``pattern`` that lies within each text, or -1."""
        found = self.find(pattern)
        at = np.append(found, len(self.bytes))[np.searchsorted(found, self.start)]
        return np.where(at + len(pattern) <= self.end, at, -1)

    def characters_before(self, places: np.ndarray) -> np.ndarray:
        """Characters of the batch that begin before each place."""
        begins = np.flatnonzero((self.bytes & 0xC0) != 0x80)
        return np.searchsorted(begins, places)


def _shifts(size: int, begins: list[np.ndarray], distances: list[np.ndarray]) -> np.ndarray:
    """Distance of every byte, given the places where parts begin in text order and the distance of each part."""
    steps = np.zeros(size + 1, np.int64)
    places, moves = np.stack(begins, axis=1).ravel(), np.stack(distances, axis=1).ravel()
    np.add.at(steps, places, np.diff(moves, prepend=0))
    return np.cumsum(steps[:-1])


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _cut_slice(rows: pa.RecordBatch, how: Cutting) -> dict[str, pa.Array]:
    texts = _Texts(rows.column("text"))
    h1, h2, h3, h4 = (rows.column(name).to_numpy(zero_copy_only=False) for name in ("h1", "h2", "h3", "h4"))
    start, end, size = texts.start, texts.end, texts.end - texts.start

    line_ends = texts.find(b"\n") + 1
    first = np.searchsorted(line_ends, start, "right")
    closed = np.searchsorted(line_ends, end, "right") - first
    last = np.append(texts.bytes, np.uint8(0))[end - 1]
    lines = closed + ((size > 0) & (last != 10))
    ends = np.append(line_ends, 0)
    place = lambda k: np.where(k == 0, start, np.where(k <= closed, ends[np.minimum(first + k - 1, len(line_ends))], end))
    a, b = h1 % (lines + 1), h2 % (lines + 1)
    a, b = place(np.minimum(a, b)), place(np.maximum(a, b))

    plain = (size == 0) | (h3 % 100 >= how.rearranged)
    for sentinel in (PREFIX, SUFFIX, MIDDLE):
        plain |= texts.first(sentinel) >= 0
    suffix_first = ~plain & (h4 % 100 < how.suffix_first)
    marks = [len(PREFIX), len(SUFFIX), len(MIDDLE)]
    out_size = size + np.where(plain, 0, sum(marks))
    out_start = np.cumsum(out_size) - out_size
    # where the sentinels go, and each part right behind its own
    prefix_at = out_start + np.where(suffix_first, marks[1] + end - b, 0)
    suffix_at = out_start + np.where(suffix_first, 0, marks[0] + a - start)
    middle_at = out_start + marks[0] + marks[1] + (a - start) + (end - b)
    stay = out_start - start
    moves = [np.where(plain, stay, prefix_at + marks[0] - start), np.where(plain, stay, middle_at + marks[2] - a),
             np.where(plain, stay, suffix_at + marks[1] - b)]

    out = np.empty(int(out_size.sum()), np.uint8)
    out[np.arange(len(texts.bytes)) + _shifts(len(texts.bytes), [start, a, b], moves)] = texts.bytes
    for at, sentinel in ((prefix_at, PREFIX), (suffix_at, SUFFIX), (middle_at, MIDDLE)):
        for k, byte in enumerate(sentinel):
            out[at[~plain] + k] = byte
    characters = [texts.characters_before(at) for at in (start, a, b)]
    return {"n": pa.array(lines, pa.int64()),
            "form": pa.array(np.where(plain, PLAIN, np.where(suffix_first, SUFFIX_FIRST, PREFIX_FIRST)), pa.string()),
            "prefix_chars": pa.array(characters[1] - characters[0], pa.int64(), mask=plain),
            "middle_chars": pa.array(characters[2] - characters[1], pa.int64(), mask=plain),
            "output": _strings(out, out_size)}


def _restore_slice(rows: pa.RecordBatch) -> dict[str, pa.Array]:
    texts = _Texts(rows.column("output"))
    form = rows.column("form").to_numpy(zero_copy_only=False)
    plain, suffix_first = form == PLAIN, form == SUFFIX_FIRST
    prefix_at, suffix_at, middle_at = (texts.first(sentinel) for sentinel in (PREFIX, SUFFIX, MIDDLE))
    if (np.minimum(np.minimum(prefix_at, suffix_at), middle_at)[~plain] < 0).any():
        raise ValueError("a rearranged text lacks one of its sentinels")
    prefix, suffix, middle = prefix_at + len(PREFIX), suffix_at + len(SUFFIX), middle_at + len(MIDDLE)
    prefix_size = np.where(suffix_first, middle_at, suffix_at) - prefix
    middle_size = texts.end - middle
    size = texts.end - texts.start - np.where(plain, 0, len(PREFIX) + len(SUFFIX) + len(MIDDLE))
    start = np.cumsum(size) - size
    a = np.where(plain, start, start + prefix_size)
    b = np.where(plain, start, a + middle_size)
    stay = texts.start - start
    moves = [np.where(plain, stay, prefix - start), np.where(plain, stay, middle - a), np.where(plain, stay, suffix - b)]
    total = int(size.sum())
    return {"text": _strings(texts.bytes[np.arange(total) + _shifts(total, [start, a, b], moves)], size)}


def _by_slices(make: Callable[[pa.RecordBatch], dict[str, pa.Array]],
               column: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, column, SLICE_BYTES):
                made = make(rows)
                yield pa.RecordBatch.from_arrays([rows.column(0), *made.values()], [rows.schema.names[0], *made])
    return run


def rearrange_for_infilling(docs: DataFrame, how: Cutting = Cutting(), id_col: str = "doc_id") -> DataFrame:
    """Rearranged text of every row of ``docs`` (``id_col``, text; other columns are ignored).

    Returns ``id_col``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``:
    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle for the form psm, ``<S>`` suffix ``<P>`` prefix ``<M>`` middle for
    spm. Null and empty texts, texts that hold a sentinel themselves and those beyond the rearranged percentage stay
    plain. Rows that repeat an id are cut by the same draws.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    drawn = docs.select(id_col, "text", *(draw.alias(f"h{k + 1}") for k, draw in enumerate(how.draws(id_col))))
    return drawn.mapInArrow(_by_slices(lambda rows: _cut_slice(rows, how), "text"),
                            f"`{id_col}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(rearranged: DataFrame, keep: str = "doc_id") -> DataFrame:
    """The exact texts (``keep``, text) behind rows of ``rearranged`` (``keep``, form, output)."""
    kind = rearranged.schema[keep].dataType.simpleString()
    return rearranged.select(keep, "form", "output").mapInArrow(
        _by_slices(_restore_slice, "output"), f"`{keep}` {kind}, text string")


def infilling_job(spark: SparkSession, tables: str) -> DataFrame:
    """Form, sizes and digests of every document's rearranged text, and the digest of the text restored from it."""
    made = rearrange_for_infilling(read_table(spark, tables, "documents"))
    facts = F.struct("doc_id", "n", "form", "prefix_chars", "middle_chars",
                     F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"))
    restored = restore_texts(made.select(facts.alias("facts"), "form", "output"), "facts")
    return restored.select("facts.*", F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"))
