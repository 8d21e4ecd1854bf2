import random
from itertools import product

import numpy as np
import pytest

from pipekit.llm import toxicity as tx
from pipekit.session import read_table
from tests.llm.support import ODD_TEXTS, documents, prose, words
from tests.support import data_dir

INSULTS = ["snorgle", "blimfark", "grundwap"]  # made up for the test


def brute_force_odds(scores, start, steps):
    """Marginal log odds from the weights of all state sequences."""
    clean, enter, leave, remain = steps
    weight = {(0, 0): clean, (0, 1): enter, (1, 0): leave, (1, 1): remain}
    totals = np.zeros((len(scores), 2))
    for states in product((0, 1), repeat=len(scores)):
        total = start * states[0] + sum(s * x for s, x in zip(scores, states)) + sum(
            weight[pair] for pair in zip(states, states[1:]))
        for k, state in enumerate(states):
            totals[k, state] += np.exp(total)
    return np.log(totals[:, 1] / totals[:, 0])


def test_marginals_equal_those_of_all_state_sequences():
    draw = np.random.default_rng(1)
    model = tx.ToxicityModel(np.zeros(2), np.array([-0.1, -2.0, -0.7, -0.4]), -1.5, np.zeros(4))
    sizes = np.array([0, 1, 7, 2, 0, 10, 3])
    scores = draw.normal(size=sizes.sum()) * 3
    found = np.split(tx.word_odds(model, scores, sizes), np.cumsum(sizes)[:-1])
    for own, odds in zip(np.split(scores, np.cumsum(sizes)[:-1]), found):
        if len(own):
            assert odds == pytest.approx(brute_force_odds(own, model.start, model.steps), abs=1e-6)


def made_up_labelled():
    texts, toxic = [], []
    for k in range(200):
        own = words(k, 30)
        if k % 4 == 0:
            own[random.Random(k).randrange(30)] = INSULTS[k // 4 % 3]
        texts.append(" ".join(own))
        toxic.append(int(k % 4 == 0))
    return texts, toxic


def test_spans_point_at_the_toxic_words():
    model = tx.fit_toxicity(*made_up_labelled())
    text = f"İ {prose(901, 10)} {INSULTS[0].upper()}! {prose(902, 10)}"
    scores = model.word_scores(tx.words_of(text))
    spans = tx.toxic_spans(text, tx.word_odds(model, scores, np.array([len(scores)])))
    assert [text[s["start"]:s["end"]].lower() for s in spans] == [INSULTS[0]]


def test_scores_of_odd_texts_and_clashing_columns(spark):
    model = tx.fit_toxicity(*made_up_labelled())
    docs = documents(spark, [*ODD_TEXTS, f"you {INSULTS[1]} {prose(3, 12)}"], score="s", spans=1)
    rows = tx.score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [r.score >= 0.5 for r in rows] == [False] * len(ODD_TEXTS) + [True]
    assert all(0 <= r.score <= 1 for r in rows)
    kept = tx.filter_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == len(ODD_TEXTS)
    assert tx.score_toxicity(docs.where("false"), model).count() == 0


def test_one_label_or_none():
    assert tx.fit_toxicity([], []).score(np.array([[0, 0, 0, 1.0]]))[0] < 0.5
    assert tx.fit_toxicity(["a", "b"], [0, 0]).score(np.array([[0, 0, 0, 1.0]]))[0] < 0.5
    assert np.isfinite(tx.fit_toxicity(["", None], [0, 1]).document).all()
    assert tx.fit_toxicity(["a", "b"], [1, 1]).score(np.array([[0, 0, 0, 1.0]]))[0] > 0.5


def test_held_out_documents_are_told_apart(spark):
    tables = data_dir("sf0.1")
    found = tx.toxicity_job(spark, tables).join(read_table(spark, tables, "labels"), "doc_id").where("held_out")
    rows = found.select("toxic", "predicted", "score").dropna().collect()
    right = [r.toxic == r.predicted for r in rows]
    assert sum(right) / len(right) > 0.97
    caught = [r.predicted for r in rows if r.toxic == 1]
    assert sum(caught) / max(1, len(caught)) > 0.9


def test_fitting_in_slices_changes_nothing(monkeypatch):
    whole = tx.fit_toxicity(*made_up_labelled())
    monkeypatch.setattr(tx, "SLICE_WORDS", 40)
    sliced = tx.fit_toxicity(*made_up_labelled())
    assert np.allclose(whole.weights, sliced.weights, atol=1e-6) and np.allclose(whole.document, sliced.document, atol=1e-4)


def test_equal_and_null_texts_do_not_swell_the_sample(spark):
    texts = "case when id % 3 = 0 then null when id % 3 = 1 then concat('text ', id % {0}) else concat('own ', id) end text"
    for groups in (1, 2, 3, 5):
        rows = tx.sample_labelled(spark.range(9000).selectExpr("id doc_id", texts.format(groups), "id % 2 toxic"), 600)
        assert len(rows) == pytest.approx(600, abs=150)
        assert all(r.text is not None for r in rows)
        assert sum(r.text.startswith("text") for r in rows) == pytest.approx(300, abs=100)
