"""Streaming jobs that remember: the result is the same for one trigger, for many, and across restarts."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from pipekit.session import read_table
from pipekit.sources.messages import MESSAGE_SCHEMA, parse_json_value
from pipekit.streaming import abandoned_carts
from pipekit.streaming.abandoned_carts import find_abandoned_carts, judge_carts, stream_abandoned_carts_job
from pipekit.streaming.redeliveries import first_deliveries, user_events
from pipekit.streaming.sources import stream_parquet
from pipekit.streaming.user_totals import latest_totals, live_user_totals_job, publish_user_totals
from tests.support import assert_same_rows, duckdb_rows, spark_rows, sql_text

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
@pytest.mark.parametrize("job, sql", [(live_user_totals_job, "live_user_totals"), (stream_abandoned_carts_job, "abandoned_carts")])
def test_equals_sql_over_the_whole_log(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    found = spark_rows(job(spark, root))
    assert found
    assert_same_rows(found, duckdb_rows(root, sql_text(f"streaming/{sql}.sql")))


def test_totals_do_not_depend_on_triggers_and_restarts(spark, tables, tmp_path):
    log, folder, base = read_table(spark, tables, "topic_messages"), str(tmp_path / "log"), str(tmp_path / "job")
    cuts = [None, *(START + dt.timedelta(days=d) for d in (3, 4, 9)), None]
    for since, until in zip(cuts, cuts[1:]):
        part = log.where(F.lit(True) if since is None else F.col("timestamp") >= F.lit(since))
        part.where(F.lit(True) if until is None else F.col("timestamp") < F.lit(until)).coalesce(1).write.mode("append").parquet(folder)
        publish_user_totals(spark, stream_parquet(spark, folder), base)
    published = spark.read.parquet(f"{base}/topic")
    assert published.select("batch_id").distinct().count() == 4
    publish_user_totals(spark, stream_parquet(spark, folder), base)  # nothing new
    assert spark.read.parquet(f"{base}/topic").count() == published.count()
    assert_same_rows(spark_rows(latest_totals(spark, base)), duckdb_rows(tables, sql_text("streaming/live_user_totals.sql")))


def messages(spark, events):
    """Live messages made up for the test from (event_id, user_id, type, minutes after the start)."""
    rows = [(b"k", json.dumps({"event_id": e, "user_id": u, "event_type": kind, "properties": {"page": f"/{e}"},
                               "timestamp": int((START + dt.timedelta(minutes=m)).timestamp() * 1000)}).encode(),
             "live", 0, k, START + dt.timedelta(minutes=m), 0, None) for k, (e, u, kind, m) in enumerate(events)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def abandoned(events):
    """Judge every cart against every purchase."""
    watermark = max(m for *_, m in events) - 2
    return {e for e, u, kind, m in events if kind == "add_to_cart" and m + 1440 <= watermark
            and not any(v == u and k == "purchase" and m < n <= m + 1440 for _, v, k, n in events)}


def test_carts_are_reported_once_over_many_triggers(spark, tmp_path):
    draw = random.Random(5)
    times = sorted(draw.randrange(0, 6 * 1440, 30) for _ in range(600))
    # one user has a third of all events; whole half hours bring ties and purchases exactly at a deadline
    events = [(f"e{k}", str(draw.randrange(40)) if k % 3 else "hot",
               draw.choice([" Add_To_Cart", "add_to_cart", "purchase", "view"]), m) for k, m in enumerate(times)]
    events = [(e, u, "purchase" if kind == "purchase" and (u != "hot" or m > 5000) else kind.replace("purchase", "view"), m)
              for e, u, kind, m in events]
    expected = abandoned([(e, u, kind.strip().lower(), m) for e, u, kind, m in events])
    assert len(expected) > 50 and any(u == "hot" for e, u, *_ in events if e in expected)
    folder, base = str(tmp_path / "log"), str(tmp_path / "job")
    reported = []
    for k in range(0, 600, 150):
        messages(spark, events[k:k + 150]).coalesce(1).write.mode("append").parquet(folder)
        found = find_abandoned_carts(spark, stream_parquet(spark, folder), base)
        reported.append(found.count())
    assert reported == sorted(reported) and 0 < reported[1] < reported[-1]
    assert sorted(r.event_id for r in found.collect()) == sorted(expected)
    judge_carts(spark, base)(messages(spark, events[450:]), 3)  # the last micro-batch runs again after a crash
    assert sorted(r.event_id for r in spark.read.parquet(f"{base}/abandoned").collect()) == sorted(expected)


def test_a_micro_batch_is_parsed_and_deduplicated_once(spark, tmp_path, monkeypatch):
    rows = spark.sparkContext.accumulator(0)

    def count(_):
        rows.add(1)
        return True

    counted = F.udf(count, "boolean").asNondeterministic()
    monkeypatch.setattr(abandoned_carts, "first_deliveries", lambda *args: first_deliveries(*args).where(counted("event_id")))
    whole = messages(spark, [("e1", "u", "add_to_cart", 0), ("e2", "u", "purchase", 5), ("e1", "u", "add_to_cart", 7),
                             ("e3", "v", "add_to_cart", 9), (None, "v", "purchase", 10), ("e4", None, "add_to_cart", 11),
                             ("e5", "w", None, 2000)])
    # made up for the test: messages without a value, with broken JSON, and without an event time
    odd = [(b"k", value, "live", 1, k, START, 0, None) for k, value in
           enumerate([None, b'{"event_id": "e6"', b'{"event_id": "e7", "user_id": "w", "event_type": "add_to_cart"}'])]
    log = whole.union(spark.createDataFrame(odd, MESSAGE_SCHEMA))
    judge_carts(spark, str(tmp_path))(log, 0)
    assert [r.event_id for r in spark.read.parquet(f"{tmp_path}/abandoned").collect()] == ["e3"]
    assert rows.value == 4  # e1, e2, e3 and e5

    parsed = parse_json_value(log).persist()
    try:
        assert "from_json" not in user_events(parsed)._jdf.queryExecution().optimizedPlan().expressions().toString()
    finally:
        parsed.unpersist()


def test_no_messages_and_no_carts(spark, tmp_path):
    for name, events in (("none", []), ("view", [("e1", "u", "view", 0)])):
        folder = str(tmp_path / name)
        messages(spark, events).coalesce(1).write.parquet(folder)
        assert find_abandoned_carts(spark, stream_parquet(spark, folder), f"{folder}-carts").count() == 0
        publish_user_totals(spark, stream_parquet(spark, folder), f"{folder}-totals")
        assert latest_totals(spark, f"{folder}-totals").count() == len(events)
