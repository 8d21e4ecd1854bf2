"""Words of texts and per-word values inside Python tasks.

Texts repeat their words, so whatever depends on one word alone is computed once for each distinct
word a task meets and then looked up for whole texts at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5

_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 2**64) for k in range(64)], dtype=np.uint64)


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters, digits and underscores; none for a null or empty text."""
    return WORD.findall(text.lower()) if text else []


def text_slices(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows of ``batch`` with about ``most`` bytes of text in ``column`` each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1).tolist(), batch.num_rows]
    for first, last in zip(cuts[:-1], cuts[1:]):
        if last > first:
            yield batch.slice(first, last - first)


class _Numbering(dict):
    """Numbers words in order of first sight and keeps those whose value is still to be computed."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTable:
    """Value of every distinct word, computed in bulk on first sight.

    ``compute`` maps a list of words to an array with one row for each. The table starts afresh once
    it holds ``capacity`` words, which bounds its memory and changes no result.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], capacity: int = 1_000_000):
        self._compute, self._capacity = compute, capacity
        self._numbers, self._values = _Numbering(), None

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        if len(self._numbers) > self._capacity:
            self._numbers, self._values = _Numbering(), None
        at = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        if self._numbers.new:
            self._add(self._compute(self._numbers.new))
            self._numbers.new = []
        return self._values[at] if self._values is not None else self._compute([])

    def _add(self, values: np.ndarray) -> None:
        end = len(self._numbers)
        if self._values is None or end > len(self._values):
            grown = np.empty((max(1024, 2 * end), *values.shape[1:]), values.dtype)
            if self._values is not None:
                grown[: len(self._values)] = self._values
            self._values = grown
        self._values[end - len(values):end] = values


def hash_words(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    digests = b"".join(hashlib.blake2b(w.encode("utf-8", "surrogatepass"), digest_size=8).digest() for w in words)
    return np.frombuffer(digests, dtype="<u8").astype(np.uint64)


def word_hasher() -> WordTable:
    """Hashes of words by table. They cost little to compute, so the table stays small."""
    return WordTable(hash_words, capacity=200_000)


def shingles(word_hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``size`` words in text order.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    n = len(word_hashes)
    if n == 0:
        return word_hashes
    size = min(size, n)
    total = np.zeros(n - size + 1, dtype=np.uint64)
    for k in range(size):
        total += word_hashes[k:n - size + 1 + k] * _POWERS[k + 1]
    return mix(total + np.uint64(size))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
