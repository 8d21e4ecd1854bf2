"""Deduplication strategies on small frames built here, NULL keys and ties included."""

import datetime as dt
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pipekit.operators import dedup
from pipekit.plans.deduplication import latest_events, remaining_event_ties

SCHEMA = "id string, timestamp long, value string"


def test_keep_latest_keeps_newest_version(spark):
    df = spark.createDataFrame([("id1", 1000, "old"), ("id1", 2000, "new"), ("id2", 1000, "value2")], SCHEMA)
    out = {r["id"]: r["value"] for r in dedup.keep_latest(df, ["id"], "timestamp").collect()}
    assert out == {"id1": "new", "id2": "value2"}


def test_keep_latest_null_key_is_one_group_and_null_time_ranks_last(spark):
    df = spark.createDataFrame([(None, 5, "a"), (None, 7, "b"), ("k", None, "untimed"), ("k", 1, "timed")], SCHEMA)
    latest = {r["id"]: r["value"] for r in dedup.keep_latest(df, ["id"], "timestamp").collect()}
    oldest = {r["id"]: r["value"] for r in dedup.keep_latest(df, ["id"], "timestamp", timestamp_desc=False).collect()}
    assert latest == {None: "b", "k": "timed"}
    assert oldest == {None: "a", "k": "timed"}


def test_keep_latest_tie_breakers_are_applied(spark):
    ts = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)
    rows = [("e", "u", "click", None, ts, "web", None), ("e", "u", "click", 5, ts, "web", None),
            ("e", "u", "click", 5, ts, "ios", None), ("e", "u", "click", 5, ts, None, None)]
    df = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, event_value int, "
                                     "timestamp timestamp, platform string, properties map<string,string>")
    [row] = latest_events(df).collect()
    assert (row["event_value"], row["platform"]) == (5, "ios")


def test_last_tie_breaker_is_flat_and_orders_like_sorted_entries(spark):
    pairs = [(k, v) for k in ("a", "ab", "b", "") for v in (None, "", "a", "b")]
    maps = [None, {}, *(dict([p]) for p in pairs), *(dict(two) for two in itertools.permutations(pairs, 2) if two[0][0] != two[1][0])]
    df = spark.createDataFrame([("u", "click", m) for m in maps], "user_id string, event_type string, properties map<string,string>")
    entries = F.array_sort(F.map_entries("properties"))
    ranked = df.select(entries.alias("entries"), F.dense_rank().over(Window.orderBy(*remaining_event_ties())).alias("found"),
                       F.dense_rank().over(Window.orderBy(entries.asc_nulls_last())).alias("expected"))
    assert ranked.where("found <> expected").count() == 0 and ranked.agg(F.max("found")).first()[0] > 100
    plan = df.orderBy(remaining_event_ties()[-1])._jdf.queryExecution().analyzed()
    # this key is shuffled with every row, and structs would make it larger
    assert plan.order().head().child().dataType().simpleString() == "array<string>"


def test_keep_first_one_whole_row_per_key(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), (None, 3, "z"), (None, 4, "w")], SCHEMA)
    out = dedup.keep_first(df, ["id"]).collect()
    assert sorted(r["id"] or "" for r in out) == ["", "a"]
    assert all(tuple(r) in {("a", 1, "x"), ("a", 2, "y"), (None, 3, "z"), (None, 4, "w")} for r in out)


def test_aggregate_duplicates_keeps_column_names(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, None), ("b", None, "y")], SCHEMA)
    out = dedup.aggregate_duplicates(df, ["id"], {"timestamp": F.max, "value": "count"})
    assert out.columns == ["id", "timestamp", "value"]
    assert {tuple(r) for r in out.collect()} == {("a", 3, 1), ("b", None, 1)}


def test_mark_duplicates_flags_every_member_and_groups_nulls(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z"), (None, 1, "p"), (None, 2, "q")], SCHEMA)
    out = {r["value"]: r["is_duplicate"] for r in dedup.mark_duplicates(df, ["id"]).collect()}
    assert out == {"x": True, "y": True, "z": False, "p": True, "q": True}


def test_dedupe_exact_treats_maps_as_sets_and_keeps_null_apart_from_empty(spark):
    rows = [("a", {"k": "1", "j": "2"}), ("a", {"j": "2", "k": "1"}), ("a", {}), ("a", None), ("a", None)]
    df = spark.createDataFrame(rows, "id string, m map<string,string>")
    out = dedup.dedupe_exact(df).collect()
    assert len(out) == 3
    assert sorted(len(r["m"]) if r["m"] is not None else -1 for r in out) == [-1, 0, 2]


def test_duplicate_groups_and_summary(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 3, "z"), ("b", 1, "w"), ("b", 2, "v"),
                                ("c", 1, "u"), (None, 1, "t"), (None, 2, "s")], SCHEMA)
    groups = [tuple(r) for r in dedup.find_duplicate_groups(df, ["id"]).collect()]
    assert groups == [("a", 3), ("b", 2), (None, 2)]
    [summary] = dedup.duplicate_summary(df, ["id"]).collect()
    assert tuple(summary) == (3, 7, 4)


def test_duplicate_summary_without_groups_is_null(spark):
    df = spark.createDataFrame([("a", 1, "x")], SCHEMA)
    assert tuple(dedup.duplicate_summary(df, ["id"]).first()) == (0, None, None)


def test_by_priority_lowest_first(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), ("a", None, "z")], "id string, p int, v string")
    assert dedup.dedupe_by_priority(df, ["id"], "p", "asc").first()["v"] == "y"
    assert dedup.dedupe_by_priority(df, ["id"], "p", "desc").first()["v"] == "x"


def test_top_one_plan_limits_rows_before_the_shuffle(spark):
    df = spark.createDataFrame([("a", 1, "x")], SCHEMA)
    plan = dedup.keep_latest(df, ["id"], "timestamp")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 5)),
                          st.text(alphabet="xyz", max_size=2)), max_size=25))
def test_keep_latest_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = dedup.keep_latest(df, ["id"], "timestamp", tie_breakers=[F.col("value").asc()]).collect()
    best = {}
    for r in rows:
        key = (r[1] is not None, r[1] if r[1] is not None else 0, tuple(-ord(c) for c in r[2]) + (1,))
        if r[0] not in best or key > best[r[0]][0]:
            best[r[0]] = (key, r)
    assert sorted(map(tuple, got), key=repr) == sorted((v[1] for v in best.values()), key=repr)
