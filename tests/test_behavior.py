"""The daily behaviour table changes only where live events change it."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pipekit.operators.versioned import VersionedTable, VersionedTableError
from pipekit.plans.behavior import daily_behavior, fold_live_events, user_behavior_daily_job
from pipekit.plans.clickstream import unified_clickstream
from pipekit.sources.messages import MESSAGE_SCHEMA
from tests.support import assert_same_rows, duckdb_rows, spark_rows, sql_text


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_equals_metrics_computed_afresh(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(spark_rows(user_behavior_daily_job(spark, root)), duckdb_rows(root, sql_text("plans/user_behavior_daily.sql")))


def day(n, hour=12):
    return dt.datetime(2026, 11, n, hour, tzinfo=dt.timezone.utc)


def messages(spark, *events):
    """Live messages made up for the test from (event_id, user_id, time)."""
    rows = [(b"k", json.dumps({"event_id": e, "user_id": u, "event_type": "purchase", "event_value": 5,
                               "timestamp": int(t.timestamp() * 1000)}).encode(), "live", 0, k, t, 0, None)
            for k, (e, u, t) in enumerate(events)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_only_changed_dates_are_rewritten_and_published(spark, tables, tmp_path):
    rows = [("e1", "a", "view", 1, day(2)), ("e2", "b", "view", 2, day(2)), ("e3", "a", "view", 3, day(3)), ("e4", None, "view", 4, day(4))]
    events = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, event_value int, timestamp timestamp") \
        .withColumns({"platform": F.lit("web"), "properties": F.create_map().cast("map<string,string>")})
    table = VersionedTable(spark, str(tmp_path / "daily"))
    table.write(daily_behavior(unified_clickstream(events, messages(spark))), partition_by="date")
    first = {s.rsplit("=")[1]: s for s in table.latest().segments}
    # e1 moves from the 2nd to the 5th, e3 comes again unchanged in time but with another type
    live = messages(spark, ("e1", "a", day(5)), ("e3", "a", day(3)))
    topics = str(tmp_path / "topics")
    assert fold_live_events(table, events, live, topics) == [dt.date(2026, 11, d) for d in (2, 3, 5)]
    second = {s.rsplit("=")[1]: s for s in table.latest().segments}
    assert {d for d in second if first.get(d) == second[d]} == {"2026-11-04"}
    assert table.latest().num_rows == table.read().count() == 4
    assert_same_rows(spark_rows(table.read()), spark_rows(daily_behavior(unified_clickstream(events, live))))
    published = {(r.key, v["date"], v["total_events"]) for r in spark.read.parquet(topics).collect() for v in [json.loads(r.value)]}
    assert published == {("a", "2026-11-02", 0), ("a", "2026-11-03", 1), ("a", "2026-11-05", 1)}
    assert fold_live_events(table, events, live, topics) == [] and table.latest().version == 1
    with pytest.raises(VersionedTableError):
        other = VersionedTable(spark, str(tmp_path / "plain"))
        other.write(table.read())
        other.read_parts([dt.date(2026, 11, 2)])


def test_merges_and_deletes_rewrite_only_the_buckets_they_touch(spark, tmp_path):
    table, plain = VersionedTable(spark, str(tmp_path / "bucketed")), VersionedTable(spark, str(tmp_path / "plain"))
    rows = spark.range(1000).select("id", (F.col("id") * 2).alias("v")).unionByName(spark.sql("select cast(null as bigint) id, 7l v"))
    table.write(rows, bucket_by=["id"], buckets=16)
    plain.write(rows)
    source = spark.createDataFrame([(5, -5), (2000, 1), (None, 3)], "id int, v long")
    for change in (lambda t: t.upsert(source, ["id"]), lambda t: t.delete_where("id = 17"), lambda t: t.delete_where("id = -1"),
                   lambda t: t.upsert(source.where("id = 5"), ["id"], insert_all=False), lambda t: t.write(rows.where("id < 3"), mode="append"),
                   lambda t: t.restore(version=1)):
        before = set(table.latest().segments)
        change(table)
        change(plain)
        assert len(before & set(table.latest().segments)) >= 13
        assert_same_rows(spark_rows(table.read()), spark_rows(plain.read()))
        assert table.latest().num_rows == plain.latest().num_rows == table.read().count()
