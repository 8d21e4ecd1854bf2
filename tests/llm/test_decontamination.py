import pytest

from pipekit.llm import decontamination as dc
from pipekit.llm.words import words_of
from tests.llm.support import ODD_TEXTS, documents, edited, prose


def runs(text):
    words = words_of(text)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def expected_matches(texts, items):
    out = {}
    for doc, text in enumerate(texts):
        held = runs(text)
        for item, passage in items:
            own = runs(passage)
            if own and len(own & held) / len(own) >= 0.8:
                out[doc, item] = len(own & held) / len(own)
    return out


def corpus():
    items = [(k, prose(1000 + k, n)) for k, n in enumerate([3, 5, 6, 9, 12, 13, 20, 40, 80, 81, 160, 400, 900])]
    texts = list(ODD_TEXTS)
    for k, (_, passage) in enumerate(items):
        n = len(passage.split(" "))
        texts += [passage, f"{prose(k, 700)} {passage} {prose(50 + k, 900)}", f"{prose(k, 3)} {edited(passage, [n // 2])} end",
                  " ".join(passage.split(" ")[: n // 2]), f"{prose(k, 300)} {edited(passage, [0, n - 1])}"]
    return texts + [" ".join(p for _, p in items), prose(9999, 3000)], items


@pytest.mark.parametrize("per_pass", [4, 20_000])
def test_matches_equal_those_of_all_pairs(spark, monkeypatch, per_pass):
    monkeypatch.setattr(dc, "ITEMS_PER_PASS", per_pass)
    texts, items = corpus()
    benchmark = spark.createDataFrame([*items, (77, None), (78, ""), (None, "no number")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment
             for r in dc.benchmark_matches(documents(spark, texts), benchmark).collect()}
    assert found == pytest.approx(expected_matches(texts, items))


def test_dropping_keeps_clean_rows_and_all_columns(spark):
    texts, items = corpus()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts, item_id="i", id=3, containment=None)
    kept = dc.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    dirty = {doc for doc, _ in expected_matches(texts, items)}
    assert sorted(r.doc_id for r in kept.collect()) == [k for k in range(len(texts)) if k not in dirty]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["some text", None])
    assert dc.benchmark_matches(docs, none).count() == 0
    assert dc.drop_contaminated(docs, none).count() == 2
    assert dc.benchmark_matches(docs.where("false"), spark.createDataFrame([(1, "a b c d e f")], none.schema)).count() == 0
