import os
import random

from pipekit.llm import token_counts as tc
from tests.llm.support import ODD_TEXTS, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def split(word, scores, unknown):
    """The best split of ``word``, found piece by piece with its path; at equal scores the longest last piece."""
    best = [(0, [])]
    for end in range(1, len(word) + 1):
        options = [(best[start][0] + scores[word[start:end]], end - start, [*best[start][1], word[start:end]])
                   for start in range(end) if word[start:end] in scores]
        if word[end - 1] not in scores:
            options.append((best[end - 1][0] + unknown, 0, [*best[end - 1][1], *word[end - 1].encode()]))
        score, _, path = max(options, key=lambda o: (o[0], o[1]))
        best.append((score, path))
    return best[-1][1]


def test_counts_equal_those_of_the_full_splits():
    draw = random.Random(2)
    scores = {c: -draw.randint(5, 9) for c in "abc"} | {
        "".join(draw.choice("abc") for _ in range(draw.randint(2, 5))): -draw.randint(5, 20) for _ in range(60)}
    counter = tc.PieceCounter(scores)
    unknown = min(scores.values()) - tc.UNKNOWN_PENALTY
    for _ in range(500):
        word = "".join(draw.choice("abcéz") for _ in range(draw.randint(0, 14)))
        assert counter.count(word) == len(split(word, scores, unknown))


def test_whole_texts_count_as_one_word(spark):
    """Splitting at spaces changes no count."""
    scores = tc.unigram_scores(FILE)
    counter = tc.PieceCounter(scores)
    texts = [*(t for t in ODD_TEXTS if t is None or len(t) < 5000), *(prose(k, 40) for k in range(20)), "  two  spaces  "]
    rows = tc.count_tokens(documents(spark, texts, id=1, n_tokens=2), FILE).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [counter.count("▁" + t.replace(" ", "▁")) if t else 0 for t in texts]


def test_long_texts_and_empty_table(spark):
    docs = documents(spark, ["x" * 200_000, "same " * 50_000])
    assert all(r.n_tokens > 10_000 for r in tc.count_tokens(docs, FILE).collect())
    assert tc.count_tokens(docs.where("false"), FILE).count() == 0
