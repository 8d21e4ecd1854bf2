import os
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pipekit.llm import token_files as tf
from pipekit.session import read_table, work_dir
from tests.llm.support import ODD_TEXTS, documents, prose

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("ids", [[], [7], [5] * 10_000, list(range(3000)), "skewed"])
def test_segments_decode_to_the_same_ids(ids):
    ids = np.random.default_rng(1).zipf(1.3, 1_200_000) % 50_000 if ids == "skewed" else np.array(ids, dtype=np.int64)
    payload = tf.encode_segment(ids)
    assert np.array_equal(tf.decode_segment(payload), ids)
    if len(ids) > 100_000:
        symbols = np.bincount(ids) / len(ids)
        entropy = -(symbols[symbols > 0] * np.log2(symbols[symbols > 0])).sum() * len(ids) / 8
        assert len(payload) < 1.05 * entropy + 8 * np.count_nonzero(symbols) + 50_000
        damaged = bytearray(payload)
        damaged[-40] ^= 1
        with pytest.raises(ValueError):
            tf.decode_segment(bytes(damaged))


def test_encoding_a_segment_takes_little_memory_beside_its_ids():
    ids = (np.random.default_rng(1).zipf(1.3, tf.SEGMENT_IDS) % 50_000).astype(np.uint32)
    tracemalloc.start()
    try:
        tf.encode_segment(ids)
        assert tracemalloc.get_traced_memory()[1] < 2 * ids.nbytes
    finally:
        tracemalloc.stop()


def expected(tokenizer, texts):
    start = 0
    for text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        yield start, len(ids), zlib.crc32(ids.tobytes())
        start += len(ids)


def test_words_encode_as_whole_texts(spark, tables):
    tokenizer, encoder = Tokenizer.from_file(FILE), tf.TextEncoder(FILE)
    texts = [t for t in ODD_TEXTS if t] + ["a  b", "a \n b", " a", "a ", "  ", "it's we'll  x", "1 23  4", "a\n\n b\t c  \n", "x\u00a0 y \u3000z"]
    texts += [r.text for r in read_table(spark, tables, "documents").collect() if r.text]
    texts += ["<|endoftext|> a", "", "a"]
    for text, ids in zip(texts, encoder(texts), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("segment_ids", [50, tf.SEGMENT_IDS])
def test_files_describe_documents_in_id_order(spark, monkeypatch, segment_ids):
    monkeypatch.setattr(tf, "SEGMENT_IDS", segment_ids)
    texts = [*ODD_TEXTS, *(prose(k, 30) for k in range(60))]
    path = work_dir(spark, "test-token-files")
    tf.write_token_files(documents(spark, texts, id=1).repartition(5), FILE, path)
    rows = tf.read_token_documents(spark, path).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(k, *x) for k, x in enumerate(expected(Tokenizer.from_file(FILE), texts))]


def test_empty_table_null_and_repeated_ids(spark):
    assert tf.encode_documents(documents(spark, ["a"]).where("false")).count() == 0
    docs = spark.createDataFrame([(3, "b"), (3, "b"), (None, "c"), (1, None)], "doc_id long, text string")
    rows = tf.encode_documents(docs).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in rows] == [(None, 0), (1, 2), (3, 3), (3, 5)]
