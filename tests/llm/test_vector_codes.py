import numpy as np
import pytest

from pipekit.llm.vector_codes import (Listed, codebooks_digest, compare_all, compress_vectors, follow_moves, shorten,
                                      vector_codes_job)
from pipekit.session import read_table


def exact_codes(vectors, parts=16, entries=64, rounds=2):
    """The definition with all distances, for vectors in ascending order of id."""
    x = np.floor(256 * np.asarray(vectors, np.float64)).astype(np.int64).reshape(len(vectors), parts, -1)
    codes, errors, books = [], 0, []
    for p in range(parts):
        own, book = x[:, p], x[:entries, p].copy()
        for turn in range(rounds + 1):
            squared = ((own[:, None, :] - book[None]) ** 2).sum(axis=2)
            code = squared.argmin(axis=1)
            if turn < rounds:
                for k in np.unique(code):
                    members = own[code == k]
                    book[k] = members.sum(axis=0) // len(members)
        codes.append(code)
        books.append(book)
        errors = errors + squared.min(axis=1)
    return np.stack(codes, axis=1), errors, np.stack(books)


def usable(v):
    return v is not None and None not in v and np.isfinite(v).all()


def test_all_vectors(spark, tables):
    rows = sorted((r for r in read_table(spark, tables, "embeddings").collect() if usable(r.embedding)), key=lambda r: r.vec_id)
    codes, errors, books = exact_codes([r.embedding for r in rows])
    by_label = {}
    for r, error in zip(rows, errors.tolist()):
        by_label[r.label] = by_label.get(r.label, 0) + error
    expected = {r.vec_id: ("".join(f"{k:02x}" for k in code), error, by_label[r.label], codebooks_digest(books))
                for r, code, error in zip(rows, codes.tolist(), errors.tolist())}
    found = vector_codes_job(spark, tables).collect()
    assert len(found) == len(expected) and {r.vec_id: tuple(r)[1:] for r in found} == expected


@pytest.mark.parametrize("seed", range(4))
def test_bounds_never_change_the_nearest_entry(seed):
    draw = np.random.default_rng(seed)
    parts, book = draw.integers(-40, 40, (3000, 2)), draw.integers(-40, 40, (20, 2))  # small numbers give many ties
    state = compare_all(parts, book, 6)
    compared = 0
    for size in (6, 4, 4, 2, 1):
        step = draw.integers(-3, 4, book.shape)
        book = book + step
        state, anew = follow_moves(parts, book, np.ceil(8 * np.sqrt((step ** 2).sum(axis=1))).astype(np.int64) + 1, state)
        squared = ((parts[:, None] - book[None]) ** 2).sum(axis=2)
        assert (state.own == squared.argmin(axis=1)).all() and (state.squared == squared.min(axis=1)).all()
        compared += anew
        state = shorten(state, size)
        assert isinstance(state, Listed) and state.near.shape[1] == size
    assert compared < 0.8 * 5 * len(parts)  # the bounds spare work


def test_more_rounds_and_shorter_codebooks(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(700, 8)).round(1)
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    for entries, rounds in ((30, 5), (3, 2), (1, 1)):
        coded, books = compress_vectors(table.repartition(5), ["vec_id"], parts=4, entries=entries, rounds=rounds)
        codes, errors, exact_books = exact_codes(vectors, 4, entries, rounds)
        found = sorted(coded.collect())
        assert [r.code for r in found] == codes.tolist() and [r.error for r in found] == errors.tolist()
        assert (books == exact_books).all()


def test_odd_vectors_clashing_names_and_no_rows(spark):
    nan, inf, one = float("nan"), float("inf"), [1.0, -1.0]
    rows = [(5, one), (5, one), (None, one), (1, [2.0, 0.5]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (6, [inf, 1.0]),
            (7, []), (8, [1.0] * 4), (9, [0.0, 0.0])]
    table = spark.createDataFrame([(*r, "x", 3) for r in rows], "vec_id int, embedding array<float>, near string, own int")
    coded, books = compress_vectors(table, ["vec_id", "near", "own"], parts=2, entries=2, rounds=0)
    assert books.tolist() == [[[512], [256]], [[128], [-256]]]
    found = {(r.vec_id, tuple(r.code), r.error, r.near, r.own) for r in coded.collect()}
    assert found == {(5, (1, 1), 0, "x", 3), (None, (1, 1), 0, "x", 3), (1, (0, 0), 0, "x", 3), (9, (1, 0), 256 ** 2 + 128 ** 2, "x", 3)}
    coded, books = compress_vectors(table.where("false"), ["vec_id"])
    assert coded.collect() == [] and books.size == 0
    with pytest.raises(Exception, match="must stay below"):
        compress_vectors(spark.createDataFrame([(1, [1e9] * 16)], "vec_id int, embedding array<float>"), ["vec_id"])
