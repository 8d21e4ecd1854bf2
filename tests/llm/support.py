"""Made-up texts for the tests of corpus operators."""

from __future__ import annotations

import random

SYLLABLES = ["ba", "ce", "di", "fo", "gu", "ha", "je", "ki", "lo", "mu", "na", "pe", "ri", "so", "tu", "va"]

#: Texts that real corpora hold and simple code trips over.
ODD_TEXTS = [None, "", " ", "\n\t ", "one", "two words", "a b c d", "İstanbul ÇAĞ ß ﬁ", "日本語のテキスト", "🙂 🙂 🙂 🙂 🙂 🙂",
             "same " * 3000, "x" * 200_000, "a\u00a0b\u2003c", "\x00 null \x00", "<|endoftext|> mid <|endoftext|>", "tail  \n "]


def words(seed: int, n: int) -> list[str]:
    """``n`` invented words, the same for the same seed."""
    draw = random.Random(seed)
    return ["".join(draw.choice(SYLLABLES) for _ in range(draw.randint(1, 4))) for _ in range(n)]


def prose(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


def edited(text: str, places: list[int]) -> str:
    """``text`` with the words at ``places`` replaced."""
    out = text.split(" ")
    for k in places:
        out[k] = f"edit{k}"
    return " ".join(out)


def documents(spark, texts, **extra):
    """Rows (doc_id, text, source) numbered from 0, with constant columns by name."""
    from pyspark.sql import functions as F

    rows = [(k, text, "ab"[k % 2]) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {name: F.lit(value) for name, value in extra.items()})
