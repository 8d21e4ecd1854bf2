import numpy as np

from pipekit.llm.neighbours import nearest_neighbours, neighbours_job
from pipekit.session import read_table


def exact(vectors, queries, k=20):
    ids = np.array(sorted(vectors))
    every = np.array([vectors[i] for i in ids], dtype=np.float64)
    out = {}
    for query in queries:
        scores = every @ np.asarray(vectors[query], dtype=np.float64)
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != query][:k]
        out[query] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def usable(v):
    return v is not None and None not in v and np.isfinite(v).all() and np.any(v)


def test_recall_over_the_whole_table(spark, tables):
    rows = neighbours_job(spark, tables).orderBy("query_id", "rank").collect()
    vectors = {r.vec_id: r.embedding for r in read_table(spark, tables, "embeddings").collect() if usable(r.embedding)}
    best = exact(vectors, [i for i in vectors if i % 20 == 0])
    found = {}
    for r in rows:
        found.setdefault(r.query_id, []).append(r)
        score = np.dot(np.float64(vectors[r.query_id]), np.float64(vectors[r.vec_id]))
        assert abs(r.score - score) < 1e-9
    assert set(found) == set(best)
    assert all([r["rank"] for r in own] == list(range(1, 21)) for own in found.values())
    hits = sum(len({r.vec_id for r in found[q]} & {i for i, _ in own}) for q, own in best.items())
    assert hits / sum(map(len, best.values())) >= 0.9


def test_small_tables_are_searched_whole_and_odd_vectors_left_out(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [None, 1.0]),
            (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [-1.0, 0.0]), (None, [1.0, 1.0]), (10, [1.0, 2.0, 3.0]), (11, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors.where("vec_id in (0, 4, 5, 10)")).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 3, 2.0), (0, 2, 1, 1.0), (0, 3, 2, 1.0), (0, 4, 9, -1.0)]
    assert nearest_neighbours(vectors.where("false"), vectors.where("false")).count() == 0


def test_many_equal_vectors(spark):
    vectors = spark.range(3000).selectExpr("id as vec_id", "array(1f, 2f) as embedding")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 5"), 4).orderBy("rank").collect()
    assert len(found) == 4 and all(r.score == 5.0 for r in found)
