"""Text quality learnt from heuristics instead of labels.

Simple rules vote on each document: low, good or no opinion. Their votes overlap and disagree. Expectation
maximisation over the counts of all vote patterns estimates how far each rule can be trusted and, from that, the
probability that a document is good. These probabilities then train a linear scorer on hashed words and word
shapes, which also judges documents on which no rule has an opinion.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.llm.words import WordTable
from pipekit.session import read_table

WEIGHTS = 1 << 18
TRAINING_DOCUMENTS = 4_000
STEPS = 40
KEEP_FROM = 0.5

LOW, NO_OPINION, GOOD = 0, 1, 2

_RUNS = re.compile(r"(.)\1+")
_LETTER, _DIGIT = re.compile(r"[^\W\d_]"), re.compile(r"\d")


class _Characters(dict):
    """What ``of`` makes of each character, for ``str.translate``; computed on first sight."""

    def __init__(self, of: Callable[[str], str]):
        super().__init__()
        self._of = of

    def __missing__(self, code: int) -> str:
        self[code] = made = self._of(chr(code))
        return made


_KINDS = _Characters(lambda c: str(4 * c.isalnum() + 2 * c.isalpha() + c.isupper()))
_SHAPES = _Characters(lambda c: ("A" if c.isupper() else "a") if _LETTER.match(c) else "0" if _DIGIT.match(c) else c)


@lru_cache(maxsize=50_000)
def _kind_counts(kinds: str) -> tuple[int, int, int, int, bool]:
    """The first five traits of a token, by the kinds of its characters."""
    letters = sum(map(kinds.count, "2367"))
    return len(kinds), sum(map(kinds.count, "0123")), letters, sum(map(kinds.count, "1357")), not letters


def token_traits(tokens: list[str]) -> np.ndarray:
    """For each token: characters, symbols, letters, capitals, 1 without letters, 1 at a sentence's end or comma, number."""
    rows = []
    for token in tokens:
        counts = _kind_counts(token.translate(_KINDS))
        rows.append((*counts, not counts[4] and token[-1] in ".,;:?!" and token[-2:-1].isalnum(),
                     zlib.crc32(token.encode("utf-8", "surrogatepass"))))
    return np.array(rows, dtype=float).reshape(-1, 7)


def repeated_share(tokens: np.ndarray) -> float:
    """Share of token numbers equal to the one before."""
    return float((tokens[1:] == tokens[:-1]).mean()) if len(tokens) > 1 else 0.0


def votes(traits: np.ndarray) -> list[int]:
    """Votes of all rules on a text given by its tokens' traits, in the order of ``RULES``."""
    n = len(traits)
    if not n:
        return [LOW if rule == "no words" else NO_OPINION for rule in RULES]
    characters, symbols, letters, capitals, bare, closing, _ = traits.sum(axis=0)
    repeated = repeated_share(traits[:, 6])
    symbols, capitals, bare, closing = symbols / characters, capitals / max(1, letters), bare / n, closing / n
    return [NO_OPINION,
            LOW if symbols > 0.12 else NO_OPINION,
            LOW if repeated > 0.15 else NO_OPINION,
            LOW if capitals > 0.4 else NO_OPINION,
            LOW if bare > 0.15 else NO_OPINION,
            GOOD if 0.003 < symbols < 0.08 and capitals < 0.2 and repeated < 0.05 else NO_OPINION,
            GOOD if 0.03 < closing < 0.6 and bare < 0.05 and repeated < 0.05 else NO_OPINION]


RULES = ("no words", "many symbols", "repeated words", "capitals", "words without letters", "plain prose", "sentences")


def fit_rules(patterns: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, float]:
    """How each rule votes on low and on good documents, and the share of good ones, from all vote patterns.

    Returns chances by rule, true class (low, good) and vote. A rule without an opinion tells something too: one
    that knows good prose is silent on most low texts. The first guess takes every opinion as right four times in
    five.
    """
    cast = np.stack([patterns == vote for vote in (LOW, NO_OPINION, GOOD)], axis=2).astype(float)
    good = 1 / (1 + 4.0 ** -(patterns - NO_OPINION).sum(axis=1))
    for _ in range(steps):
        by_class = np.stack([np.einsum("p,pkv->kv", counts * p, cast) for p in (1 - good, good)], axis=1) + 0.5
        chances = by_class / by_class.sum(axis=2, keepdims=True)
        share = float((counts @ good + 1) / (counts.sum() + 2))
        good = posterior(patterns, chances, share)
    return chances, share


def posterior(patterns: np.ndarray, chances: np.ndarray, share: float) -> np.ndarray:
    """Probability that a document with these votes is good."""
    weight = np.log(chances[:, 1] / chances[:, 0])
    odds = weight[np.arange(patterns.shape[1]), patterns].sum(axis=1) + np.log(share / (1 - share))
    return 1 / (1 + np.exp(-np.clip(odds, -60, 60)))


def _weight_number(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) % (WEIGHTS - 2)


@lru_cache(maxsize=50_000)
def _shape_number(shape: str) -> int:
    return _weight_number("shape " + _RUNS.sub(r"\1", shape))


def _feature_ids(tokens: list[str]) -> np.ndarray:
    """Weight numbers of each token and of its shape (letters, digits and symbols without repeats)."""
    return np.array([(_weight_number(token.lower()), _shape_number(token.translate(_SHAPES))) for token in tokens],
                    dtype=np.int64).reshape(-1, 2)


def fit_scorer(texts: list[str], good: np.ndarray) -> np.ndarray:
    """Weights of a logistic model on the mean of a text's hashed features.

    The last weight is the constant; the one before it goes with the share of words that repeat the word before.
    """
    weights = np.zeros(WEIGHTS)
    if not texts:
        return weights
    table = WordTable(_feature_ids)
    parts = [table(text.split()) for text in texts]
    sizes = np.array([len(p) for p in parts])
    ids = np.concatenate(parts).reshape(-1)
    docs = np.repeat(np.arange(len(texts)), 2 * sizes)
    share = 1 / np.maximum(1, sizes)
    repeated = np.array([repeated_share(p[:, 0]) for p in parts])
    speed = np.full(WEIGHTS, 1e-6)
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(docs, weights[ids], len(texts)) * share + repeated * weights[-2] + weights[-1],
                                     -60, 60)))
        change = np.bincount(ids, ((good - p) * share)[docs], WEIGHTS) - 1e-3 * weights
        change[-2:] = (good - p) @ repeated, (good - p).sum()
        speed += change ** 2
        weights += 0.5 * change / np.sqrt(speed)
    return weights


def _vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    traits = WordTable(token_traits, capacity=500_000)
    for batch in batches:
        found = [votes(traits((text.as_py() or "").split())) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int8()))], ["votes"])


def _score_batches(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, chances, share = shared.value
        # one table, so that every word of a text is looked up once
        table = WordTable(lambda tokens: np.column_stack([token_traits(tokens), weights[_feature_ids(tokens)].sum(axis=1)]),
                          capacity=500_000)
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text"):
                tokens = (text.as_py() or "").split()
                own = table(tokens)
                found.append(votes(own[:, :7]))
                scores.append(own[:, 7].mean() + weights[-2] * repeated_share(own[:, 6]) if tokens else -60.0)
            by_rules = posterior(np.array(found, dtype=int).reshape(-1, len(RULES)), chances, share)
            by_words = 1 / (1 + np.exp(-np.clip(np.array(scores, dtype=float) + weights[-1], -60, 60)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(by_rules), pa.array(by_words)],
                                             ["id", "rules_score", "score"])
    return score


def sample_texts(docs: DataFrame, id_col: str, share: float) -> list[str]:
    """About ``share`` of the texts, chosen by a hash of id and text, so equal texts are not taken all at once."""
    chosen = F.pmod(F.xxhash64(id_col, "text"), F.lit(1_000_000)) < int(1_000_000 * share)
    return [r.text for r in docs.where(chosen & F.col("text").isNotNull()).select("text").collect()]


def score_quality(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Quality of every row of ``docs`` (``id_col``, text).

    Returns ``id_col``, ``rules_score`` (probability of a good text by the rules' votes), ``score`` (the same by the
    linear scorer) and ``keep`` (score of 0.5 or more). A text without words, null or empty, is low.
    What the rules' votes are worth comes from all documents; the scorer learns from about ``TRAINING_DOCUMENTS`` of them.
    """
    spark = docs.sparkSession
    patterns = (docs.select("text").mapInArrow(_vote_batches, "votes array<tinyint>").groupBy("votes").count().collect())
    seen = np.array([r.votes for r in patterns], dtype=int).reshape(-1, len(RULES))
    counts = np.array([r["count"] for r in patterns], dtype=float)
    chances, share = fit_rules(seen, counts)

    texts = sample_texts(docs, id_col, min(1, TRAINING_DOCUMENTS / max(1, counts.sum())))
    traits = WordTable(token_traits)
    own = np.array([votes(traits(text.split())) for text in texts], dtype=int).reshape(-1, len(RULES))
    weights = fit_scorer(texts, posterior(own, chances, share))

    shared = spark.sparkContext.broadcast((weights, chances, share))
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), "text")
            .mapInArrow(_score_batches(shared), f"id {kind}, rules_score double, score double")
            .withColumn("keep", F.col("score") >= KEEP_FROM).withColumnRenamed("id", id_col))


def quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, tables, "documents"))
