"""Streaming jobs: closed windows, late rows, restarts on a checkpoint, replays and redeliveries."""

import datetime as dt
import json

from pyspark.sql import functions as F

from pipekit.operators.versioned import VersionedTable
from pipekit.sources.messages import MESSAGE_SCHEMA
from pipekit.streaming.message_log import consume_message_log, event_messages, first_deliveries, write_log_segments
from pipekit.streaming.profiles import merge_micro_batches
from pipekit.streaming.sources import stream_parquet
from pipekit.streaming.windows import read_latest_per_window, run_event_windows, windowed_counts

EVENTS = "event_id string, event_type string, event_value int, timestamp timestamp"
T0 = dt.datetime(2026, 11, 5, 10, 0, tzinfo=dt.timezone.utc)


def at(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.mode("append").parquet(folder)


def closed(spark, path):
    return {(r["window_start"], r["event_type"]): r["event_count"] for r in spark.read.parquet(path).collect()}


def test_closed_windows_late_rows_and_restart(spark, tmp_path):
    src, out = str(tmp_path / "in"), tmp_path / "out"
    schema = spark.createDataFrame([], EVENTS).schema
    add_file(spark, src, [("a", "click", 1, at(0)), ("b", "click", 3, at(0, 30)), ("c", "view", 2, at(10))])
    run = run_event_windows(stream_parquet(spark, src, schema), str(out / "closed"), str(out / "updates"),
                            str(out / "cp"))
    first = closed(spark, run.closed_path)
    assert first == {(at(0).replace(tzinfo=None), "click"): 2}
    add_file(spark, src, [("d", "view", 4, at(20))])
    run_event_windows(stream_parquet(spark, src, schema), str(out / "closed"), str(out / "updates"), str(out / "cp"))
    # Two batches behind the watermark now (it stands at 20:00 - 2 min): this row is late.
    add_file(spark, src, [("e", "click", 5, at(1))])
    late = run_event_windows(stream_parquet(spark, src, schema), str(out / "closed"), str(out / "updates"),
                             str(out / "cp"))
    final = closed(spark, late.closed_path)
    assert final == {(at(0).replace(tzinfo=None), "click"): 2, (at(10).replace(tzinfo=None), "view"): 1}
    assert late.rows_dropped_as_late == 1
    rows = spark.read.parquet(late.closed_path)
    assert rows.count() == rows.select("window_start", "event_type").distinct().count()


def test_update_sink_holds_every_window(spark, tmp_path):
    src = str(tmp_path / "in")
    add_file(spark, src, [("a", "click", 1, at(0)), ("b", "click", None, at(0, 5)), ("c", None, 2, at(3)),
                          ("d", "x", 1, None)])
    schema = spark.createDataFrame([], EVENTS).schema
    run = run_event_windows(stream_parquet(spark, src, schema), str(tmp_path / "c"), str(tmp_path / "u"),
                            str(tmp_path / "cp"))
    got = {(r["window_start"], r["event_type"]): (r["event_count"], r["avg_value"])
           for r in read_latest_per_window(spark, run.updates_path).collect()}
    batch = {(r["window_start"], r["event_type"]): (r["event_count"], r["avg_value"])
             for r in windowed_counts(spark.read.parquet(src)).collect()}
    assert got == batch and len(got) == 2


def test_late_rows_are_counted_over_more_triggers_than_a_query_remembers(spark, tmp_path, caplog):
    src, before = str(tmp_path / "in"), spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    schema = spark.createDataFrame([], EVENTS).schema
    # every other file holds a row far behind the ones before
    for k in range(12):
        add_file(spark, src, [(f"e{k}", "click", 1, at(60 * k if k % 2 == 0 else 0))])
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "8")
    try:
        run = run_event_windows(stream_parquet(spark, src, schema, max_files_per_trigger=1), str(tmp_path / "c"),
                                str(tmp_path / "u"), str(tmp_path / "cp"))
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", before)
    counted = read_latest_per_window(spark, run.updates_path).groupBy().sum("event_count").first()[0]
    late = run.rows_dropped_as_late
    assert late > 2 and counted + late == 12 and f"{late} rows dropped as late" in caplog.text


def message_log(spark, n):
    ts = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)
    rows = [(f"u{i % 3}".encode(), json.dumps({"event_id": f"e{i}"}).encode(), "clickstream.events", i % 2, i // 2,
             ts, 0, None) for i in range(n)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_message_log_limit_and_restart_exactly_once(spark, tmp_path):
    log = message_log(spark, 120)
    write_log_segments(log, str(tmp_path / "log"), 10)
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    first = consume_message_log(spark, str(tmp_path / "log"), sink, cp, ["clickstream.events"], 2,
                                stop_after_batches=2)
    assert first >= 2
    consume_message_log(spark, str(tmp_path / "log"), sink, cp, ["clickstream.events"], 2)
    got = spark.read.schema(MESSAGE_SCHEMA).parquet(sink)
    assert got.count() == 120
    assert got.select("topic", "partition", "offset").distinct().count() == 120


def test_stream_merge_replay_is_a_no_op(spark, tmp_path):
    profiles = spark.createDataFrame([("u1", "A", None, "DE", "free", None, None, True, 1.0)],
                                     "user_id string, full_name string, email string, country_code string, "
                                     "tier string, signup_ts timestamp, updated_at timestamp, is_active boolean, "
                                     "lifetime_value double")
    table = VersionedTable(spark, str(tmp_path / "profiles"))
    table.write(profiles)
    changes = spark.createDataFrame(
        [(1, 1, "u1", "B", None, "FR", "pro", "crm", at(0)), (2, 1, "u2", "C", None, None, "free", "app", at(1)),
         (3, 1, None, "D", None, None, "free", "app", at(2))],
        "change_id long, batch_id int, user_id string, full_name string, email string, country_code string, "
        "tier string, source string, changed_at timestamp")
    process = merge_micro_batches(spark, table, str(tmp_path / "q"))
    process(changes, 0)
    after_first = sorted(tuple(r) for r in table.read().collect())
    commits = len(table.commits())
    process(changes, 0)
    assert len(table.commits()) == commits
    assert sorted(tuple(r) for r in table.read().collect()) == after_first
    assert [r[1] for r in after_first] == ["B", "C"]


def test_publish_stream_messages(spark, tmp_path):
    src = str(tmp_path / "in")
    spark.createDataFrame([("e1", "u1", "click", 1, at(0, 0.5)), (None, "u2", "x", 2, at(1)),
                           ("e3", None, None, None, None)],
                          "event_id string, user_id string, event_type string, event_value int, timestamp timestamp") \
        .write.parquet(src)
    stream = stream_parquet(spark, src)
    q = (event_messages(stream, "clickstream.clean").writeStream.format("parquet")
         .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start(str(tmp_path / "out")))
    q.awaitTermination()
    got = {r["value"] and json.loads(r["value"])["event_id"]: (r["key"], json.loads(r["value"]))
           for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert set(got) == {"e1", "e3"}
    assert got["e1"][1]["timestamp"] == "2026-11-05T10:00:00.500000Z"
    assert got["e3"] == (None, {"event_id": "e3"})


def test_first_delivery_wins(spark, tmp_path):
    ts = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)
    payload = json.dumps({"event_id": "e1"}).encode()
    rows = [(b"u", payload, "clickstream.retry", 0, 5, ts + dt.timedelta(seconds=1), 0, None),
            (b"u", payload, "clickstream.events", 3, 9, ts + dt.timedelta(seconds=1), 0, None),
            (b"u", payload, "clickstream.events", 1, 2, ts + dt.timedelta(seconds=3), 0, None),
            (b"u", b"{}", "clickstream.events", 1, 3, ts, 0, None)]
    batch = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    out = str(tmp_path / "first")
    process = first_deliveries(spark, out)
    process(batch, 0)
    process(batch.withColumn("offset", F.col("offset") + 100), 1)
    got = [tuple(r) for r in spark.read.parquet(out).select("event_id", "topic", "partition", "offset").collect()]
    assert got == [("e1", "clickstream.events", 3, 9)]



def test_first_delivery_state_expires_with_the_watermark(spark, tmp_path):
    ts = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)

    def message(event_id, offset, at):
        return (b"u", json.dumps({"event_id": event_id}).encode(), "clickstream.events", 0, offset, at, 0, None)

    out = str(tmp_path / "first")
    process = first_deliveries(spark, out, watermark_delay_seconds=3600)
    process(spark.createDataFrame([message("e1", 1, ts)], MESSAGE_SCHEMA), 0)
    process(spark.createDataFrame([message("e2", 2, ts + dt.timedelta(hours=2))], MESSAGE_SCHEMA), 1)
    third = spark.createDataFrame([
        message("e1", 3, ts + dt.timedelta(hours=2, seconds=1)),   # first delivery is past the watermark: new again
        message("e2", 4, ts + dt.timedelta(hours=2, seconds=2)),   # still within it: a redelivery
        message("e3", 5, ts + dt.timedelta(minutes=30)),           # older than the watermark: dropped
    ], MESSAGE_SCHEMA)
    process(third, 2)
    expected = [("e1", 1, 0), ("e1", 3, 2), ("e2", 2, 1)]
    read = spark.read.parquet(out).select("event_id", "offset", "batch_id")
    assert sorted(tuple(r) for r in read.collect()) == expected
    process(third, 2)   # a replay of the last micro-batch changes nothing
    assert sorted(tuple(r) for r in spark.read.parquet(out).select("event_id", "offset", "batch_id").collect()) == expected
