"""Token counts under a unigram vocabulary, without producing tokens.

A unigram tokenizer splits a text into the vocabulary pieces of the greatest total score. Only the
number of pieces is wanted here, so the dynamic programme carries the best score and the piece count of
every position, and no path. An Aho-Corasick automaton lists all vocabulary pieces in one pass. Scores
are whole numbers, so sums are exact and ties fall as the tokenizer settles them: of splits with equal
scores that end at one position, the one whose last piece starts first.

No piece joins a word to the space after it, so a text is the sum of its words, each with the spaces
before it, and every distinct word is solved once.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pipekit.llm.words import WordTable
from pipekit.session import read_table

SPACE = "▁"
SCORE_UNIT = 4096
UNKNOWN_PENALTY = 10 * SCORE_UNIT
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def unigram_scores(model_file: str) -> dict[str, int]:
    """Pieces of a sentencepiece model with log probabilities in units of 1/4096.

    The model ranks its pieces; a piece's probability follows its rank by Zipf's law. Control, unknown and
    byte pieces never match text and are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    kept = [k for k in range(model.get_piece_size())
            if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    ranked = sorted(kept, key=lambda k: (-model.get_score(k), k))
    return {model.id_to_piece(k): -round(SCORE_UNIT * math.log(rank + 2)) for rank, k in enumerate(ranked)}


class PieceCounter:
    """Number of pieces in the best split of a word."""

    def __init__(self, scores: dict[str, int]):
        import ahocorasick

        crossing = next((p for p in scores if SPACE in p.lstrip(SPACE)), None)
        if crossing is not None:
            raise ValueError(f"piece {crossing!r} has a space after other characters")
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._single = {p for p in scores if len(p) == 1}

    def count(self, word: str) -> int:
        """Pieces of ``word``; a character outside the vocabulary counts its UTF-8 bytes."""
        n = len(word)
        ends: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        for end, match in self._pieces.iter(word):
            ends[end].append(match)
        best, pieces = [0] * (n + 1), [0] * (n + 1)
        for end in range(n):
            top, count = None, 0
            for length, score in sorted(ends[end], reverse=True):
                total = best[end + 1 - length] + score
                if top is None or total > top:
                    top, count = total, pieces[end + 1 - length] + 1
            if word[end] not in self._single:
                total = best[end] + self._unknown
                if top is None or total > top:
                    top, count = total, pieces[end] + len(word[end].encode("utf-8", "surrogatepass"))
            best[end + 1], pieces[end + 1] = top, count
        return pieces[n]

    def counts(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.count, words), np.int64, len(words))


def _count_batches(scores) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordTable(PieceCounter(scores.value).counts)
        for batch in batches:
            totals = []
            for text in batch.column("text"):
                text = text.as_py()
                totals.append(int(counts(_UNIT.findall(SPACE + text.replace(" ", SPACE))).sum()) if text else 0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(totals, pa.int64())], ["id", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col`` and ``n_tokens`` of every row of ``docs`` (text); null and empty texts have no tokens."""
    scores = docs.sparkSession.sparkContext.broadcast(unigram_scores(model_file))
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.selectExpr(f"`{id_col}` as id", "text")
            .mapInArrow(_count_batches(scores), f"id {kind}, n_tokens long").withColumnRenamed("id", id_col))


def token_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document; the vocabulary comes from the folder TOKENIZER_DIR."""
    return count_tokens(read_table(spark, tables, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
