import re
from collections import defaultdict

import pytest

from pipekit.llm import mixing as mx
from pipekit.session import read_table
from tests.llm.support import ODD_TEXTS, documents, prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes, most=3.0):
    """Targets by resharing step by step; ``sizes`` maps sources to words."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    fixed, free = {}, set(order)
    while free:
        left = sum(sizes.values()) - sum(fixed.values())
        shares = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if shares[s] > most * sizes[s]}
        if not above:
            return fixed | shares
        fixed |= {s: most * sizes[s] for s in above}
        free -= above
    return fixed


@pytest.mark.parametrize("sizes", [{"a": 1000, "b": 10, None: 50, "é": 2000, "B": 5}, {"x": 7}, {"x": 0, "y": 9}, {None: 1, "z": 10_000}])
def test_targets(spark, sizes):
    found = mx.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r.source: r.target for r in found.collect()} == pytest.approx(expected_targets(sizes))


def test_every_source_meets_its_target(spark, tables):
    docs = read_table(spark, tables, "documents")
    texts = {r.doc_id: (r.source, len(WORDS.findall(r.text or ""))) for r in docs.collect()}
    sizes = defaultdict(int)
    for source, size in texts.values():
        sizes[source] += size
    targets, taken = expected_targets(sizes), defaultdict(int)
    rows = mx.mix_documents(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        source, size = texts[r.doc_id]
        assert (r["size"], r.source_size) == (size, sizes[source])
        assert r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 3 * size
        taken[source] += r.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02, abs=2 * mx.BLOCK_WORDS)
    again = {(r.doc_id, r.taken) for r in mx.mix_documents(docs).collect()}
    assert again == {(r.doc_id, r.taken) for r in rows}


def test_small_sources_meet_their_targets(spark):
    rows = [(k, prose(k, 20), f"site {k // 5}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, targets = defaultdict(int), {}
    source = {k: name for k, _, name in rows}
    for r in mx.mix_documents(docs).collect():
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    assert len(targets) == 60 and min(targets.values()) < 64
    for name, target in targets.items():
        assert abs(taken[name] - target) <= 2 * 7, "blocks of such a source have 7 words"


def test_the_mix_fills_every_slot_with_a_block(spark, monkeypatch):
    monkeypatch.setattr(mx, "SHARD_BLOCKS", 16)
    docs = documents(spark, [prose(k, 90 + k) for k in range(80)])
    slots, taken = defaultdict(list), defaultdict(int)
    for r in mx.write_mix(docs)[1].collect():
        assert 0 <= r.first_word < r.first_word + r.words <= 90 + r.doc_id
        slots[r.shard, r.source_number, r.slot, r.block].append(r.words)
        taken[r.doc_id] += r.words
    assert len({shard for shard, *_ in slots}) > 1
    assert len({(source, slot) for _, source, slot, _ in slots}) == len(slots)
    last = {source: max(b for _, s, _, b in slots if s == source) for source in (0, 1)}
    assert all(sum(words) == mx.BLOCK_WORDS for (_, source, _, block), words in slots.items() if block < last[source])
    assert {r.doc_id: r.taken for r in mx.mix_documents(docs).collect() if r.taken} == taken


def test_part_of_a_slot_is_a_chance(spark):
    targets = spark.range(2000).selectExpr("cast(id as int) source_number", "12800L source_size", "32D target")
    assert mx.mix_slots(targets).count() == pytest.approx(500, abs=100)


def test_each_pass_takes_every_block_once(spark):
    targets = spark.createDataFrame([(0, 1280 * 7, 2.0 * 1280 * 7)], "source_number int, source_size long, target double")
    slots = mx.mix_slots(targets).orderBy("slot").collect()
    blocks = [r.block for r in slots]
    assert sorted(blocks[:70]) == sorted(blocks[70:]) == list(range(70))
    assert blocks[:70] != blocks[70:]


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, [*ODD_TEXTS, prose(1, 500), prose(1, 500)], size=1, copies=2, copy=3, part=4, block=5, _copy=6, _copies=7,
                     mixed_id=8, mixed_hash=9, row=10, text_hash=11)
    rows = mx.mix_documents(docs.unionByName(docs.limit(3))).collect()
    assert len(rows) == len(ODD_TEXTS) + 5
    copies = mx.mixed_copies(docs)
    assert copies.columns == docs.columns
    rows = copies.collect()
    assert {tuple(r)[3:] for r in rows} == {tuple(range(1, 12))}
    assert {0, 1, 2, 3} <= {r.doc_id for r in rows}, "texts without words stay"
    assert mx.mix_documents(docs.where("false")).count() == mx.mixed_copies(docs.where("false")).count() == 0
