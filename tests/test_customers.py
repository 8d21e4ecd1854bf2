"""Customer and business data sets against reference SQL or a plain recomputation."""

from collections import defaultdict

import pytest

from pipekit.plans import analytics, customers
from pipekit.session import read_table
from tests.support import assert_same_rows, duckdb_rows, spark_rows, sql_text

CASES = {"profile_history": customers.profile_history_job, "anonymised_user_export": customers.anonymised_user_export_job,
         "sales_aggregates": analytics.sales_aggregates_job, "traffic_anomalies": analytics.traffic_anomalies_job,
         "retention_cohorts": analytics.retention_cohorts_job}


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(CASES[name](spark, root)), duckdb_rows(root, sql_text(f"plans/{name}.sql")))


def persons(pairs):
    """Groups of accounts by merging sets, one address at a time."""
    person, held = {u: {u} for u, _ in pairs if u}, defaultdict(set)
    for user, email in pairs:
        if user and email and email.strip():
            held[email.strip().lower()].add(user)
    for users in held.values():
        merged = set().union(*(person[u] for u in users))
        for user in merged:
            person[user] = merged
    count = defaultdict(int)
    for users in held.values():
        count[min(person[next(iter(users))])] += 1
    return {(u, min(group), len(group), count[min(group)]) for u, group in person.items()}


def test_accounts_are_linked_through_others(spark):
    rows = [("d", " A@x "), ("c", "a@x"), ("c", "b@x"), ("b", "b@x"), ("a", None), ("a", ""), ("", "b@x"), (None, "b@x"), ("e", "e@x")]
    rows += [(f"m{k}", "many@x") for k in range(500)]
    found = {tuple(r) for r in customers.identity_groups(spark.createDataFrame(rows, "user_id string, email string")).collect()}
    assert found == persons(rows) and ("d", "b", 3, 2) in found and ("a", "a", 1, 0) in found
