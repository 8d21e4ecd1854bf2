"""Embeddings against the best ones that an exact decomposition of the whole table gives."""

import numpy as np
import pandas as pd
import pytest

from pipekit.operators.low_rank import embed_rows
from pipekit.plans.customers import customer_embeddings_job
from pipekit.session import read_table


def assert_near_optimum(shares: np.ndarray, vectors: np.ndarray):
    wanted = shares @ shares.T
    best = np.sum(np.linalg.eigvalsh(wanted)[:-8] ** 2)
    assert np.isfinite(vectors).all() and vectors.shape[1] == 8
    assert np.sum((wanted - vectors @ vectors.T) ** 2) <= 1.02 * best + 1e-9 * wanted.size


def shares_and_vectors(cells: pd.DataFrame, embedded: pd.DataFrame):
    table = cells.pivot_table(index="row", columns="column", values="n", aggfunc="sum", fill_value=0)
    vectors = embedded.set_index(embedded.columns[0])["embedding"]
    assert sorted(vectors.index) == sorted(table.index)
    return table.div(table.sum(axis=1), axis=0).to_numpy(), np.array(vectors.loc[table.index].tolist())


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_user_embeddings(spark, request, folder):
    root = request.getfixturevalue(folder)
    events = read_table(spark, root, "user_events").selectExpr("user_id row", "properties['page'] column", "1 n").dropna().toPandas()
    assert_near_optimum(*shares_and_vectors(events, customer_embeddings_job(spark, root).toPandas()))


@pytest.mark.parametrize("rows, columns, groups, directions", [(300, 200, 12, 24), (40, 5, 2, 64), (30, 30, 30, 64)])
def test_more_columns_than_directions_and_fewer_than_numbers(spark, rows, columns, groups, directions):
    draw = np.random.default_rng(3)
    liked = draw.random((groups, columns)) ** 6
    counts = draw.poisson(20 * liked[np.arange(rows) % groups] * (1 + np.arange(rows)[:, None] % groups))
    counts[0] = 1
    row, column = counts.nonzero()
    cells = pd.DataFrame({"row": [f"r{i}" for i in row], "column": [f"c{i}" for i in column], "n": counts[row, column]})
    found = embed_rows(spark.createDataFrame(cells), directions=directions).toPandas()
    assert_near_optimum(*shares_and_vectors(cells, found))


def test_no_cells(spark):
    assert embed_rows(spark.createDataFrame([], "row string, column string, n long")).count() == 0
