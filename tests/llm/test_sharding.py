import zlib
from collections import Counter, defaultdict

import numpy as np

from pipekit.llm import sharding as sh
from pipekit.session import read_table
from tests.llm.support import ODD_TEXTS, documents, prose


def check_laws(rows, texts, spread):
    assert len(rows) == len(texts)
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert 0 <= r.shard < 16
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    each = [sizes[k] for k in range(16)]
    assert max(each) - min(each) <= spread * sum(each) / 16 + max(len((t or "").encode()) for t in texts.values())


def test_shards_of_the_documents_are_balanced(spark, tables):
    texts = {r.doc_id: r.text for r in read_table(spark, tables, "documents").collect()}
    rows = sh.sharding_job(spark, tables).collect()
    check_laws(rows, texts, 0.02)
    assert {r.law for r in rows} == {"bytes"} and {r.grown_shard for r in rows} == {None}
    assert {tuple(r) for r in rows} == {tuple(r) for r in sh.sharding_job(spark, tables).collect()}


def test_a_large_group_is_split_and_small_ones_stay_together(spark):
    texts = dict(enumerate([prose(1, 30)] * 800 + [prose(k, 30) for k in range(2, 602) for _ in (0, 1)] + ODD_TEXTS[:10]))
    docs = documents(spark, texts.values(), bundle=1, pieces=2)
    rows = sh.assign_shards(docs).collect()
    check_laws(rows, texts, 0.05)
    shards = defaultdict(set)
    for r in rows:
        shards[texts[r.doc_id]].add(r.shard)
    assert len(shards[prose(1, 30)]) > 1
    assert all(len(shards[prose(k, 30)]) == 1 for k in range(2, 602))


def test_packing_fills_all_measures():
    vectors = np.random.default_rng(3).gamma(0.5, size=(4000, 3))
    vectors /= vectors.sum(axis=0) / 16
    filled = np.zeros((16, 3))
    np.add.at(filled, sh.pack(vectors, 16), vectors)
    assert abs(filled - 1).max() < 0.05


def test_empty_and_tiny_tables(spark):
    assert sh.assign_shards(documents(spark, ["a"]).where("false")).count() == 0
    assert [r.slot for r in sh.assign_shards(documents(spark, [None])).collect()] == [0]
