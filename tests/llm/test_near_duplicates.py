from itertools import combinations

import numpy as np
import pytest

from pipekit.llm import near_duplicates as nd
from pipekit.llm.words import hash_words
from tests.llm.support import ODD_TEXTS, documents, edited, prose


def hashed_words(text):
    return hash_words(nd.words_of(text))


def exact_similarity(a, b):
    """Longest common subsequence over all words, by the full table."""
    a, b = nd.words_of(a), nd.words_of(b)
    if not a or not b:
        return 0.0
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for k, y in enumerate(b):
            row[k + 1] = before[k] + 1 if x == y else max(before[k + 1], row[k])
    return row[-1] / (len(a) + len(b) - row[-1])


def expected_classes(texts):
    """Smallest member of every text's class by comparing all pairs."""
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if texts[a] is None or texts[b] is None:
            continue
        if texts[a] == texts[b] or exact_similarity(texts[a], texts[b]) >= 0.8:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return label


def found_classes(docs):
    return [r.class_id for r in nd.near_duplicate_classes(docs).orderBy("doc_id").collect()]


def made_up_corpus():
    texts = []
    for seed in range(12):
        own = prose(seed, 60)
        texts += [own, own, edited(own, [30]), edited(own, [5, 50]), edited(own, [10, 25, 40]), own + " " + prose(100 + seed, 4)]
    chain = prose(50, 80)
    texts += [edited(chain, list(range(k))) for k in range(0, 25, 4)]
    words = prose(51, 60).split(" ")
    return texts + [" ".join(words), " ".join(words[30:] + words[:30]), *(x for x in ODD_TEXTS if x is None or len(x) < 100)]


@pytest.mark.parametrize("block_rows", [2, 4096])
def test_classes_equal_those_of_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(nd, "BLOCK_ROWS", block_rows)
    texts = made_up_corpus()
    assert found_classes(documents(spark, texts)) == expected_classes(texts)


def test_banded_alignment_equals_the_full_table():
    for seed in range(30):
        text = prose(seed, 40 + seed)
        other = edited(text, [seed % 30, (7 * seed) % 40]) if seed % 3 else text + " " + prose(seed, 8)
        exact = exact_similarity(text, other)
        found = nd.aligned_similarity(hashed_words(text), hashed_words(other))
        assert found == pytest.approx(exact) if exact >= 0.8 else found < 0.8


def with_line(seed, paragraphs, size, but=()):
    """Made-up paragraphs, each followed by the same line except those in ``but``."""
    line = prose(1000, 12)
    return " ".join(prose(seed + k, size) + ("" if k in but else " " + line) for k in range(paragraphs))


@pytest.mark.parametrize("tile", [7, 64, 8192])
def test_repeated_lines_align_after_one_of_them_changed(monkeypatch, tile):
    monkeypatch.setattr(nd, "TILE_COLUMNS", tile)
    whole = with_line(2000, 20, 30)
    others = [with_line(2000, 20, 30, but=[0]), with_line(2000, 20, 30, but=[3, 11]), edited(whole, [32]), edited(whole, [35, 400])]
    for other in others:
        exact = exact_similarity(whole, other)
        assert exact > 0.9
        assert nd.aligned_similarity(hashed_words(whole), hashed_words(other)) == pytest.approx(exact)
        assert nd.aligned_similarity(hashed_words(other), hashed_words(whole)) == pytest.approx(exact)


def test_copies_with_a_repeated_line_share_a_class(spark):
    texts = [text for seed in (3000, 3100)
             for text in (with_line(seed, 20, 50), with_line(seed, 20, 50, but=[0]), edited(with_line(seed, 20, 30), [32]), with_line(seed, 20, 30))]
    assert found_classes(documents(spark, texts)) == expected_classes(texts)


def test_lightly_edited_copies_join_their_original(spark):
    """One word in twenty changed, and other words put in or left out; unrelated texts of the same words stay apart."""
    texts = []
    for seed in range(20):
        own = prose(4000 + seed, 100)
        words = own.split(" ")
        texts += [own, edited(own, [10 + seed % 3, 25, 49, 66, 90]), " ".join(words[:30] + ["new"] * 3 + words[30:70] + words[74:]),
                  " ".join(sorted(words))]
    expected = [k // 4 * 4 + (3 if k % 4 == 3 else 0) for k in range(len(texts))]
    assert found_classes(documents(spark, texts)) == expected == expected_classes(texts)


def test_large_group_of_copies_is_compared_through_one_sketch_and_then_by_classes(spark):
    """However many buckets a group shares, each member meets one leader; later a class sends one member to a bucket."""
    contents = [bytes([k]) for k in range(50)]
    members = spark.createDataFrame([(1000 * sketch + 1, sketch, c) for sketch in range(nd.SKETCHES) for c in contents],
                                    "key long, sketch int, content binary")
    apart = spark.createDataFrame([(c, c) for c in contents], "content binary, class binary")
    assert nd._leader_pairs(members, apart, 0).count() == 49
    two = spark.createDataFrame([(c, contents[k % 2]) for k, c in enumerate(contents)], "content binary, class binary")
    assert nd._leader_pairs(members, two, 1).count() == 1


def test_texts_that_share_many_buckets_are_compared_in_one_of_them(spark):
    """Each of the 20 buckets misses one of five texts, so every two texts share several buckets with different members."""
    contents = [bytes([k]) for k in range(5)]
    keys = [[key if key % 5 != k else 1000 * (k + 1) + key for key in range(20)] for k in range(5)]
    profile = nd._profile(np.arange(60, dtype=np.uint64))
    members = spark.createDataFrame([(key, c) for c, own in zip(contents, keys) for key in own if key < 1000], "key long, content binary")
    apart = spark.createDataFrame([(c, c) for c in contents], "content binary, class binary")
    profiles = spark.createDataFrame([(c, own, profile) for c, own in zip(contents, keys)], "content binary, keys array<long>, profile binary")
    found = nd._unsettled_pairs(members, apart, profiles, 4).collect()
    assert sorted((bytes(r.a), bytes(r.b)) for r in found) == list(combinations(contents, 2))
    assert not any(r.more for r in found)
    open_keys = spark.createDataFrame([(0,)], "key long")
    assert {r.key for r in nd._unsettled_pairs(members, apart, profiles, 1, open_keys).collect()} == {0}
    assert all(r.more for r in nd._unsettled_pairs(members, apart, profiles, 1).collect())


def test_order_of_passages_matters():
    words = prose(3, 200).split(" ")
    a, b = (hash_words(x) for x in (words, words[100:] + words[:100]))
    assert (np.sort(a) == np.sort(b)).all()
    assert nd.aligned_similarity(a, b) < 0.8


def test_odd_texts_stand_alone_and_one_row_of_each_class_stays(spark):
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    rows = nd.near_duplicate_classes(documents(spark, texts)).orderBy("doc_id").collect()
    n = len(ODD_TEXTS)
    assert [r.class_id for r in rows[1:n]] == list(range(1, n))
    assert [r.class_id for r in rows[n + 1:]] == list(range(1, n))
    assert rows[0].class_id != rows[n].class_id, "null texts are no copies"
    assert [r.doc_id for r in rows if r.keep] == [*range(n), n]


def test_dropping_keeps_rows_columns_and_clashing_names(spark):
    own = prose(1, 50)
    docs = documents(spark, [own, edited(own, [20]), None, None, prose(2, 50)], content="c", key=7, _content="d", _kept_id=8, row=9, kept_id=1, **{"class": "k"})
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, *tuple(r)[3:]) for r in kept.collect()) == [(k, "c", 7, "d", 8, 9, 1, "k") for k in (0, 2, 3, 4)]


def test_dropping_leaves_texts_without_copies_where_they_are(spark):
    docs = documents(spark, [prose(5000 + k, 40) for k in range(40)] + [prose(5000, 40)])
    assert [r.doc_id for r in nd.drop_near_duplicates(docs).collect()] == [*range(1, 40), 0]


def test_empty_table(spark):
    docs = documents(spark, []).where("false")
    assert nd.near_duplicate_classes(docs).count() == 0
    assert nd.drop_near_duplicates(docs).count() == 0


def test_repeated_ids_and_null_ids(spark):
    own = prose(4, 40)
    docs = spark.createDataFrame([(1, own), (1, own), (1, prose(5, 40)), (None, own), (None, None)], "doc_id long, text string")
    assert nd.near_duplicate_classes(docs).count() == 5
    assert nd.drop_near_duplicates(docs).count() == 3
