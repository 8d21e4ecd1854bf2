"""Toxic spans and document scores from a linear-chain conditional random field.

The field has two states, clean and toxic. A word's score for the toxic state is the sum of hashed
weights of the word, its beginnings and its end, which carries what was learnt over to other inflected
forms. Forward-backward marginals give the probability of every word in its context. A document's score
is a logistic function, fitted on the training documents, of its most certain toxic word, its expected
number of toxic words and its length: one doubtful word in a long text says little.

Labels come for whole documents. Words are labelled from them first: within a toxic document, the words
that share a form or beginning seen nearly only in toxic documents are toxic, all others clean.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.llm.words import WORD, WordTable, words_of
from pipekit.session import read_table

WEIGHTS = 1 << 18
TRAINING_DOCUMENTS = 10_000
STEPS = 40
SLICE_WORDS = 500_000
SPAN_PROBABILITY = 0.5
TEXTS_AT_ONCE = 500


def _forms(word: str) -> list[str]:
    """The word itself, its beginnings of four to seven letters and its last three letters."""
    return [word, *(f"{word[:k]}-" for k in range(4, 8) if k < len(word)), f"-{word[-3:]}"]


def _form_ids(words: list[str]) -> np.ndarray:
    """Weight numbers of each word's forms; unused places hold the number 0, whose weight stays 0."""
    out = np.zeros((len(words), 6), dtype=np.int32)
    for row, word in zip(out, words):
        for k, form in enumerate(_forms(word)):
            row[k] = 1 + zlib.crc32(form.encode("utf-8", "surrogatepass")) % (WEIGHTS - 1)
    return out


@dataclass
class ToxicityModel:
    weights: np.ndarray
    steps: np.ndarray  # log weights of the steps clean-clean, clean-toxic, toxic-clean, toxic-toxic
    start: float
    document: np.ndarray  # weights of the columns of document_features

    def word_scores(self, words: list[str]) -> np.ndarray:
        return self.weights[_form_ids(words)].sum(axis=1) if words else np.zeros(0)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that a document is toxic."""
        return 1 / (1 + np.exp(-np.clip(features @ self.document, -60, 60)))


def _carry(odds: np.ndarray, stay: float, enter: float, leave: float, remain: float) -> np.ndarray:
    """Log odds of the toxic state one step on."""
    weight = np.exp(np.clip(odds, -60, 60))
    return np.log((np.exp(enter) + np.exp(remain) * weight) / (np.exp(stay) + np.exp(leave) * weight))


def _chain(scores: np.ndarray, begins: np.ndarray, start: float, steps: tuple) -> np.ndarray:
    """Log odds of the recursion ``odds = score + carry(odds before)`` along all texts laid end to end.

    The sequence is cut into columns which advance together. A column starts from a guess; since the
    recursion forgets its start, following the true value of the column before only until it meets the
    values already found gives the exact result.
    """
    n = len(scores)
    if not n:
        return scores
    length = max(1, int(np.sqrt(n)))
    columns = -(-n // length)
    shaped = np.pad(scores, (0, length * columns - n)).reshape(columns, length).T.copy()
    fresh = np.pad(begins, (0, length * columns - n), constant_values=True).reshape(columns, length).T.copy()
    odds, before = np.empty_like(shaped), np.zeros(columns)
    for row in range(length):
        odds[row] = before = np.where(fresh[row], start, _carry(before, *steps)) + shaped[row]
    settled = False
    while not settled:
        before = np.r_[0.0, odds[-1, :-1]]
        for row in range(length):
            before = np.where(fresh[row], start, _carry(before, *steps)) + shaped[row]
            settled = np.abs(before - odds[row]).max() < 1e-9
            if settled:
                break
            odds[row] = before
    return odds.T.reshape(-1)[:n]


def chain_odds(model: ToxicityModel, scores: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward log odds of every word, and backward ones with the word's own score."""
    clean, enter, leave, remain = model.steps
    forward = _chain(scores, begins, model.start, (clean, enter, leave, remain))
    ends = np.r_[begins[1:], True]
    backward = _chain(scores[::-1], ends[::-1], 0.0, (clean, leave, enter, remain))[::-1]
    return forward, backward


def _begins(sizes: np.ndarray) -> np.ndarray:
    begins = np.zeros(int(sizes.sum()), dtype=bool)
    starts = np.cumsum(sizes) - sizes
    begins[starts[sizes > 0]] = True
    return begins


def _toxic_words(docs: list[np.ndarray], toxic: np.ndarray, names: list[str]) -> np.ndarray:
    """Whether each word of ``names`` stands for toxicity, by how its forms spread over documents.

    ``docs`` number the words of each document. Only forms that toxic documents repeat are counted in the others.
    """
    forms = lambda words: {form for word in np.unique(words).tolist() for form in _forms(names[word])[:-1]}
    in_toxic, in_clean = Counter(), Counter()
    for words in (w for w, label in zip(docs, toxic) if label):
        in_toxic.update(forms(words))
    repeated = {form for form, k in in_toxic.items() if k >= 2}
    for words in (w for w, label in zip(docs, toxic) if not label):
        in_clean.update(forms(words) & repeated)
    prior = 7 * toxic.mean()
    # a form is telling when toxic documents dominate it even after seven documents of the usual mix are added
    telling = {form for form in repeated if (in_toxic[form] + prior) / (in_toxic[form] + in_clean[form] + 7) > 0.4}
    return np.array([not telling.isdisjoint(_forms(name)[:-1]) for name in names], dtype=bool)


def _document_slices(sizes: np.ndarray) -> list[tuple[slice, slice]]:
    """Runs of whole documents with about ``SLICE_WORDS`` words each, as slices of the documents and of their words."""
    ends = np.r_[0, np.cumsum(sizes)]
    cuts = np.r_[0, np.flatnonzero(np.diff(ends[1:] // SLICE_WORDS)) + 1, len(sizes)]
    return [(slice(a, b), slice(ends[a], ends[b])) for a, b in zip(cuts[:-1], cuts[1:])]


def _expected_pairs(steps: np.ndarray, forward: np.ndarray, backward: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Expected number of each kind of step into the words ``following``, summed in slices."""
    total = np.zeros(4)
    for at in np.array_split(following, len(following) // 100_000 + 1):
        odds = np.stack([np.full(len(at), steps[0]), steps[1] + backward[at], steps[2] + forward[at - 1],
                         steps[3] + forward[at - 1] + backward[at]])
        if len(at):
            odds = np.exp(odds - odds.max(axis=0))
            total += (odds / odds.sum(axis=0)).sum(axis=1)
    return total


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit the field on documents with a toxic label of 0 or 1.

    Without documents of both labels, all documents get the score of the only label, or of clean ones.
    """
    labels = np.array(toxic, dtype=bool)
    model = ToxicityModel(np.zeros(WEIGHTS), np.zeros(4), -2.0, np.zeros(4))
    if len(labels) == 0 or labels.all() or not labels.any():
        model.document[3] = 20.0 if len(labels) and labels.all() else -20.0
        return model
    vocabulary: dict[str, int] = {}
    docs = [np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)), np.int32) for text in texts]
    names = list(vocabulary)
    sizes = np.array([len(own) for own in docs])
    begins, words = _begins(sizes), np.concatenate(docs)
    target = _toxic_words(docs, labels, names)[words] & np.repeat(labels, sizes)
    del docs, vocabulary
    forms = _form_ids(names)
    used, slices = forms > 0, _document_slices(sizes)

    pairs_seen = np.bincount((2 * target[:-1].astype(np.int8) + target[1:])[~begins[1:]], minlength=4).astype(float)
    speed, speed_steps = np.full(WEIGHTS, 1e-3), np.full(4, 1e-3)
    model.steps = np.log(np.maximum(pairs_seen, 1) / np.repeat(np.maximum(pairs_seen.reshape(2, 2).sum(1), 2), 2))
    for _ in range(STEPS):
        word_scores = model.weights[forms].sum(axis=1)
        per_word, pairs = np.zeros(len(names)), np.zeros(4)
        for _, part in slices:
            own = words[part]
            scores = word_scores[own]
            forward, backward = chain_odds(model, scores, begins[part])
            expected = 1 / (1 + np.exp(-np.clip(forward + backward - scores, -60, 60)))
            per_word += np.bincount(own, weights=target[part] - expected, minlength=len(names))
            pairs += _expected_pairs(model.steps, forward, backward, np.flatnonzero(~begins[part]))
        change = np.bincount(forms[used], weights=np.repeat(per_word, used.sum(1)), minlength=WEIGHTS).astype(float)
        change -= 0.05 * model.weights
        speed += change ** 2
        model.weights += 0.7 * change / np.sqrt(speed)
        change = pairs_seen - pairs
        speed_steps += change ** 2
        model.steps = model.steps + 0.2 * change / np.sqrt(speed_steps)
    word_scores = model.weights[forms].sum(axis=1)
    features = np.concatenate([document_features(word_odds(model, word_scores[words[part]], sizes[own]), sizes[own])
                               for own, part in slices])
    model.document = _fit_logistic(features, labels)
    return model


def word_odds(model: ToxicityModel, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Marginal log odds that each word is toxic; ``sizes`` are the word counts of the texts laid end to end."""
    if not len(scores):
        return scores
    forward, backward = chain_odds(model, scores, _begins(sizes))
    return np.clip(forward + backward - scores, -60, 60)


def document_features(odds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text: highest log odds, log of the expected toxic words, log of the length, and 1."""
    out = np.zeros((len(sizes), 4))
    out[:, 0], out[:, 3] = -10.0, 1.0
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    if len(starts):
        out[sizes > 0, 0] = np.clip(np.maximum.reduceat(odds, starts), -10, 10)
        out[sizes > 0, 1] = np.log1p(np.add.reduceat(1 / (1 + np.exp(-odds)), starts))
        out[:, 2] = np.log1p(sizes)
    return out


def _fit_logistic(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge penalty, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -60, 60)))
        curvature = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(curvature, x.T @ (labels - p) - 0.1 * weights)
    return weights


def toxic_spans(text: str, odds: np.ndarray) -> list[dict]:
    """Stretches of toxic words as character offsets of ``text`` with their highest probability."""
    lower = text.lower()
    at = None if len(lower) == len(text) else np.repeat(np.arange(len(text)), [len(c.lower()) for c in text])
    spans: list[dict] = []
    last = None
    wanted = np.flatnonzero(odds > np.log(SPAN_PROBABILITY / (1 - SPAN_PROBABILITY)))
    places = set(wanted.tolist())
    for k, match in enumerate(WORD.finditer(lower)):
        if k not in places:
            continue
        start, end = match.span() if at is None else (int(at[match.start()]), int(at[match.end() - 1]) + 1)
        p = float(1 / (1 + np.exp(-odds[k])))
        if last == k - 1 and spans:
            spans[-1]["end"], spans[-1]["probability"] = end, max(p, spans[-1]["probability"])
        else:
            spans.append({"start": start, "end": end, "probability": p})
        last = k
    return spans


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))


class _Scorer:
    """Scores texts in slices; words that return are scored once."""

    def __init__(self, model: ToxicityModel):
        self._model, self._table = model, WordTable(model.word_scores, capacity=200_000)

    def __call__(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """For each slice of ``texts`` the scores, the log odds of all words, and how many of them each text has."""
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            own = slice(start, start + TEXTS_AT_ONCE)
            parts = [self._table(words_of(text.as_py())) for text in texts[own]]
            sizes = np.array([len(p) for p in parts])
            odds = word_odds(self._model, np.concatenate(parts), sizes)
            yield own, self._model.score(document_features(odds, sizes)), odds, sizes


def _score_batches(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            for own, scores, odds, sizes in scorer(batch.column("text")):
                ends = np.cumsum(sizes)
                spans = [toxic_spans(text.as_py(), odds[end - size:end]) if size and odds[end - size:end].max() > 0 else []
                         for text, size, end in zip(batch.column("text")[own], sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[own], pa.array(scores, pa.float64()), pa.array(spans, _SPANS)], ["id", "score", "spans"])
    return score


def filter_toxic(docs: DataFrame, model: ToxicityModel, below: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (text and any other columns) whose text scores below ``below``.

    Null and empty texts score as clean ones do. Only the texts are sent to Python.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(shared.value)
        for column in texts:
            yield pa.array(np.concatenate([np.zeros(0), *(scores for _, scores, _, _ in scorer(column))]) < below)

    return docs.where(F.arrow_udf(clean, "boolean")(F.col("text")))


def sample_labelled(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> list:
    """About ``most`` rows (text, toxic) of ``labelled`` (doc_id, text, toxic); all if there are fewer.

    Rows are chosen by a hash of id and text, so equal texts are not taken all at once. Null texts teach nothing.
    """
    rows = labelled.where("toxic in (0, 1) and text is not null")
    share = min(1.0, most / max(1, rows.count()))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(share * 1_000_000))
    return rows.select("text", F.col("toxic").cast("int").alias("toxic")).collect()


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id") -> DataFrame:
    """Score every row of ``docs`` (``id_col``, text): ``id_col``, ``score``, ``spans``.

    ``score`` runs from 0 to 1; ``spans`` lists character offsets of toxic stretches with their probability.
    Null and empty texts hold no words: no spans, and the score of a clean text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), "text").mapInArrow(
        _score_batches(shared), f"id {kind}, score double, spans array<struct<start:int,end:int,probability:double>>"
    ).withColumnRenamed("id", id_col)


def held_out() -> Column:
    """True for the fifth of the documents whose labels are never learnt."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents that are not held out; null ids have no label."""
    learnt = labels.where(~held_out()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    rows = sample_labelled(docs.select("doc_id", "text").join(learnt, "doc_id"))
    return fit_toxicity([r.text for r in rows], [r.toxic for r in rows])


def toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score, prediction and toxic spans of every document."""
    docs = read_table(spark, tables, "documents")
    model = train_toxicity(docs, read_table(spark, tables, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
