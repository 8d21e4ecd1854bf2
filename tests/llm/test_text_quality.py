from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from pipekit.llm import quality as ql
from pipekit.session import read_table
from tests.llm.support import ODD_TEXTS, documents, prose


def test_rules_accuracies_are_recovered_from_votes_alone():
    draw = np.random.default_rng(5)
    good = draw.random(20_000) < 0.7
    right = np.array([0.95, 0.8, 0.7, 0.9])
    spoken = draw.random((len(good), 4)) < 0.8
    votes = np.where(draw.random((len(good), 4)) < right, good[:, None], ~good[:, None]) * 2
    votes = np.where(spoken, votes, ql.NO_OPINION)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    chances, share = ql.fit_rules(patterns, counts.astype(float))
    assert share == pytest.approx(0.7, abs=0.03)
    assert chances[:, 1, ql.GOOD] / (1 - chances[:, 1, ql.NO_OPINION]) == pytest.approx(right, abs=0.04)


def test_agrees_with_the_labels(spark, tables):
    rows = (ql.quality_job(spark, tables).join(read_table(spark, tables, "labels"), "doc_id")
            .where("quality in (0, 1)").collect())
    assert np.mean([r.keep == (r.quality == 1) for r in rows]) > 0.85
    kept = [r.keep for r in rows if r.quality == 1]
    assert np.mean(kept) > 0.9


def test_odd_texts_and_empty_table(spark):
    docs = documents(spark, [*ODD_TEXTS, *(prose(k, 50).capitalize() + "." for k in range(30))], score=1, id=2, votes=3)
    rows = ql.score_quality(docs).orderBy("doc_id").collect()
    assert len(rows) == len(ODD_TEXTS) + 30
    assert all(0 <= r.score <= 1 and 0 <= r.rules_score <= 1 for r in rows)
    assert not any(r.keep for r in rows[:4])
    assert ql.score_quality(docs.where("false")).count() == 0


def test_each_text_is_looked_up_once_for_votes_and_score(monkeypatch):
    looked_up = []

    class Counted(ql.WordTable):
        def __call__(self, words):
            looked_up.append(len(words))
            return super().__call__(words)

    monkeypatch.setattr(ql, "WordTable", Counted)
    chances, share = ql.fit_rules(np.full((1, len(ql.RULES)), ql.GOOD), np.ones(1))
    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "text": [prose(1, 30), prose(2, 40)]})
    scored = list(ql._score_batches(SimpleNamespace(value=(np.zeros(ql.WEIGHTS), chances, share)))(iter([batch])))
    assert scored[0].column("score").to_pylist() == [0.5, 0.5]
    assert looked_up == [30, 40]


def test_traits_and_shapes_of_characters_outside_ascii():
    """Roman numerals are capitals but no letters, and a raised two is no decimal digit."""
    assert ql.token_traits(["Çağ,", "Ⅷ", "x²", "٣", "_a_!"])[:, :6].tolist() == [
        [4, 1, 3, 1, 0, 1], [1, 0, 0, 1, 1, 0], [2, 0, 1, 0, 0, 0], [1, 0, 0, 0, 1, 0], [4, 3, 1, 0, 0, 0]]
    shapes = ql._feature_ids(["Çağ", "Abc", "٣٣", "7", "x²", "yz"])[:, 1]
    assert shapes[0] == shapes[1] and shapes[2] == shapes[3] and shapes[4] == shapes[5]
    assert len(set(shapes.tolist())) == 3


def test_equal_texts_are_sampled_like_others(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "if(id % 2 = 0, 'the same text', concat('own ', id)) text")
    texts = ql.sample_texts(docs, "doc_id", 0.1)
    assert len(texts) == pytest.approx(600, abs=150)
    assert texts.count("the same text") == pytest.approx(300, abs=100)
