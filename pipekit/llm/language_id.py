"""Languages of whole texts from hyperdimensional profiles.

Every letter has a random vector of signs. Three letters in a row are bound into one vector, the product of
their own, each rotated by its place, so that "the" and "het" have nothing in common. A text's profile is the sum of
all its bound vectors, and a language's prototype the sum of its texts' profiles at equal length. In so many
dimensions, random vectors are almost at right angles: the cosine between a text and a prototype tells how far they
use the same letter runs in the same proportions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.llm.words import mix
from pipekit.operators.joins import broadcast_if_small
from pipekit.session import read_table

DIMENSIONS = 1024
RUN_LETTERS = 3
TRAINING_DOCUMENTS = 2_000  # of each language, about
UNKNOWN = "und"

SLICE_LETTERS = 1 << 18
SLICE_TEXTS = 256
TILE_RUNS = 8192
UNIT = 1 << 20

_SPACE = 32


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letters_of(text: str | None) -> np.ndarray:
    """Lower-case letters as code points; everything between two words, before and after them is one space.

    Empty for a text without letters.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = np.concatenate([[False], _is_letter()[codes], [False]])
    if not letter.any():
        return np.zeros(0, np.int64)
    codes = np.where(letter, np.concatenate([[0], codes, [0]]), _SPACE)
    # of each gap keep the place behind a word; the first word gets one before it
    kept = letter | np.concatenate([[False], letter[:-1]])
    return np.concatenate([[_SPACE], codes[kept]]).astype(np.int64)


def _signs(letters: np.ndarray) -> np.ndarray:
    """Random signs of each letter as bits, the same in every process."""
    words = mix(mix(letters.astype(np.uint64)[:, None] + np.uint64(1)) + np.arange(1, DIMENSIONS // 64 + 1, dtype=np.uint64))
    return np.unpackbits(words.astype("<u8").view(np.uint8), axis=1)


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """Bound vector of every row of ``runs`` (letters in order): the product of signs is their exclusive or."""
    letters, at = np.unique(runs, return_inverse=True)
    signs, at = _signs(letters), at.reshape(runs.shape)
    bound = signs[at[:, 0]]
    for place in range(1, runs.shape[1]):
        bound ^= np.roll(signs, place, axis=1)[at[:, place]]
    return np.float32(1) - 2 * bound.astype(np.float32)


def profiles(texts: list[str | None]) -> np.ndarray:
    """Sum of the bound vectors of all letter runs of each text, a row of zeros for a text without letters."""
    letters = [letters_of(text) for text in texts]
    sizes = np.array([max(0, len(own) - RUN_LETTERS + 1) for own in letters])
    out = np.zeros((len(texts), DIMENSIONS), np.float64)
    if not sizes.any():
        return out
    shift = 21 * np.arange(RUN_LETTERS)[::-1]
    coded = np.concatenate([sum(own[k:len(own) - RUN_LETTERS + 1 + k] << s for k, s in enumerate(shift.tolist()))
                            for own, n in zip(letters, sizes) if n])
    numbers, distinct = pd.factorize(coded)
    owner = np.repeat(np.arange(len(texts)), sizes)
    for start in range(0, len(distinct), TILE_RUNS):
        tile = distinct[start:start + TILE_RUNS]
        inside = (numbers >= start) & (numbers < start + len(tile)) if len(distinct) > TILE_RUNS else slice(None)
        counts = np.bincount(owner[inside] * len(tile) + numbers[inside] - start, minlength=len(texts) * len(tile))
        vectors = run_vectors(tile[:, None] >> shift & ((1 << 21) - 1))
        out += counts.reshape(len(texts), -1).astype(np.float32) @ vectors
    return out


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with a bounded number of texts and about ``SLICE_LETTERS`` letters."""
    first, held = 0, 0
    for row, text in enumerate(batch.column("text")):
        held += len(text.as_py() or "")
        if held >= SLICE_LETTERS or row - first + 1 == SLICE_TEXTS:
            yield batch.slice(first, row - first + 1)
            first, held = row + 1, 0
    if first < batch.num_rows:
        yield batch.slice(first)


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


@dataclass
class LanguageModel:
    languages: list[str]
    prototypes: np.ndarray  # one row of length 1 for each language

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language of each text and its cosine with the prototype, 0 where that is negative.

        Texts without letters are of unknown language and score 0, as does every text if no language was learnt.
        Of equally near languages the first by name is taken.
        """
        own = profiles(texts)
        known = own.any(axis=1)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosines = _unit(own) @ self.prototypes.T
        best = cosines.argmax(axis=1)
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), known)]
        return names, np.where(known, np.clip(cosines[np.arange(len(texts)), best], 0, 1), 0.0)


def _bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the profiles of each language, in whole numbers, so that the order of texts has no effect."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows in _slices(batch):
            units = np.rint(UNIT * _unit(profiles(rows.column("text").to_pylist()))).astype(np.int64)
            numbers, names = pd.factorize(np.array(rows.column("lang").to_pylist(), object))
            for k, name in enumerate(names):
                sums[name] = sums.get(name, 0) + units[numbers == k].sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.int64()))],
                                     ["lang", "bundle"])


def learn_languages(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Prototypes from rows of ``labelled`` (doc_id, text, lang); rows without a language or text teach nothing.

    About ``most`` documents of each language are taken, all if there are fewer, by a hash of their ids. Only the
    languages' prototypes reach Spark's driver.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    shares = rows.groupBy("lang").agg((F.lit(float(most)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(1 << 30)) / float(1 << 30)
    taken = rows.withColumn("draw", draw).join(broadcast_if_small(shares), "lang").where("draw < share")
    bundles = taken.select("lang", "text").repartition("lang").mapInArrow(_bundle_batches, "lang string, bundle array<bigint>")
    found = sorted(bundles.collect())
    vectors = np.array([r.bundle for r in found], np.float64).reshape(-1, DIMENSIONS)
    return LanguageModel([r.lang for r in found], _unit(vectors))


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id") -> DataFrame:
    """Language of every row of ``docs`` (``id_col``, text): ``id_col``, ``lang_pred``, ``score`` from 0 to 1.

    Null texts and texts without letters are ``und`` with score 0. Other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "text").mapInArrow(_predict_batches(shared), f"`{id_col}` {kind}, lang_pred string, score double")


def _predict_batches(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _slices(batch):
                names, scores = shared.value.predict(rows.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 [rows.schema.names[0], "lang_pred", "score"])
    return predict


def held_out() -> Column:
    """True for the fifth of the documents whose language is never learnt."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learnt from those that are not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out()))
    return predict_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
