"""Jobs without reference SQL, checked against brute-force Python over the same tables, exact round
trips or their laws."""

import csv
import datetime as dt
import json
import math
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from pipekit.plans import clickstream, integration, landing, messaging, quality_checks, transform, user_analytics
from pipekit.session import read_table, table_path, work_dir
from pipekit.streaming import jobs as streaming
from tests.support import duckdb_rows, spark_rows, sql_text

INT_TEXT = re.compile(r"^-?[0-9]+$")


def py_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def py_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str) and INT_TEXT.match(v):
        n = int(v)
        return n if -2**31 <= n < 2**31 else None
    return None


def py_payload(value):
    """(corrupt, parsed object or None) for one message value."""
    if value is None or len(value) == 0:
        return True, None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return True, None
    return (False, obj) if isinstance(obj, dict) else (True, None)


@pytest.fixture(scope="module")
def messages(spark, tables):
    return read_table(spark, tables, "topic_messages").collect()


def test_parse_json_value_matches_python_json(spark, tables, messages):
    got = {(r["msg_topic"], r["msg_partition"], r["msg_offset"]): r
           for r in messaging.parse_json_value_job(spark, tables).collect()}
    assert len(got) == len(messages)
    for m in messages:
        r = got[(m["topic"], m["partition"], m["offset"])]
        corrupt, obj = py_payload(m["value"])
        assert r["corrupt"] == corrupt
        if corrupt:
            assert r["event_id"] is None and r["properties"] is None
            continue
        assert r["event_id"] == py_text(obj.get("event_id"))
        assert r["user_id"] == py_text(obj.get("user_id"))
        assert r["event_type"] == py_text(obj.get("event_type"))
        assert r["event_value"] == py_int(obj.get("event_value"))
        ms = py_int(obj.get("timestamp")) if not isinstance(obj.get("timestamp"), int) else obj.get("timestamp")
        expected_time = None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
        assert r["event_time"] == expected_time
        props = obj.get("properties")
        if isinstance(props, dict):
            assert r["properties"] == {k: py_text(v) for k, v in props.items()}


def test_json_conformance_matches_python(spark, tables, messages):
    catalog = {r["event_type"] for r in read_table(spark, tables, "event_types").collect()}
    allowed = {"event_id", "user_id", "event_type", "timestamp", "event_value", "properties"}
    expected = Counter()
    for m in messages:
        key = (m["topic"], m["partition"], m["offset"])
        v = m["value"]
        if v is None:
            expected[key + ("null_value",)] += 1
            continue
        if len(v) == 0:
            expected[key + ("empty_value",)] += 1
            continue
        try:
            text = bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            expected[key + ("invalid_utf8",)] += 1
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            expected[key + ("not_json",)] += 1
            continue
        if not isinstance(obj, dict):
            expected[key + ("not_object",)] += 1
            continue
        def is_int(x):
            return isinstance(x, int) and not isinstance(x, bool)

        checks = [
            ("missing_event_id", obj.get("event_id") is None),
            ("missing_user_id", obj.get("user_id") is None),
            ("missing_timestamp", obj.get("timestamp") is None),
            ("bad_timestamp", obj.get("timestamp") is not None and not is_int(obj["timestamp"])),
            ("bad_event_value", obj.get("event_value") is not None and not is_int(obj["event_value"])),
            ("unknown_event_type", obj.get("event_type") not in catalog),
            ("extra_field", bool(set(obj) - allowed)),
        ]
        for reason, bad in checks:
            if bad:
                expected[key + (reason,)] += 1
    got = Counter(tuple(r) for r in messaging.json_conformance_job(spark, tables).collect())
    assert got == expected


def test_clickstream_union_matches_brute_force(spark, tables, messages):
    best = {}

    def offer(row, rank):
        if row["event_id"] is None:
            return
        if row["event_id"] not in best or rank > best[row["event_id"]][0]:
            best[row["event_id"]] = (rank, row)

    for e in read_table(spark, tables, "user_events").collect():
        t = e["timestamp"]
        offer({"event_id": e["event_id"], "event_time": t, "source": "history", "user_id": e["user_id"]},
              (t is not None, t or dt.datetime.min, 0, 0, 0, 0))
    for m in messages:
        corrupt, obj = py_payload(m["value"])
        if corrupt:
            continue
        ms = obj.get("timestamp") if isinstance(obj.get("timestamp"), int) else py_int(obj.get("timestamp"))
        t = None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
        offer({"event_id": py_text(obj.get("event_id")), "event_time": t, "source": "live",
               "user_id": py_text(obj.get("user_id"))},
              (t is not None, t or dt.datetime.min, 1, tuple(-ord(c) for c in m["topic"]), -m["partition"],
               -m["offset"]))
    got = {r["event_id"]: r for r in clickstream.clickstream_union_job(spark, tables).collect()}
    assert set(got) == set(best)
    for event_id, (_, row) in best.items():
        g = got[event_id]
        assert (g["source"], g["event_time"], g["user_id"]) == (row["source"], row["event_time"], row["user_id"])


def test_curated_publish_values(spark, tables):
    curated = {(r["entity_type"], r["date"].isoformat()): r for r in transform.curated_metrics_job(spark, tables).collect()}
    messages = integration.curated_publish_job(spark, tables).collect()
    assert len(messages) == len(curated)
    for m in messages:
        value = json.loads(m["value"])
        row = curated[(value["type"], value["date"])]
        assert m["key"] == value["type"] and m["topic"] == "curated.metrics"
        assert value["count"] == row["record_count"]
        if row["avg_value"] is None:
            assert "average" not in value
        else:
            assert math.isclose(value["average"], row["avg_value"], rel_tol=1e-9)


def test_publish_payload_values(spark, tables):
    profiles = {r["user_id"]: r for r in read_table(spark, tables, "user_profiles").collect()}
    messages = messaging.publish_payload_job(spark, tables).collect()
    assert len(messages) == len(profiles)
    for m in messages:
        p = profiles[m["key"]]
        expected = {c: p[c] for c in ("user_id", "tier", "country_code", "is_active", "lifetime_value")
                    if p[c] is not None}
        assert json.loads(m["value"]) == expected
        assert m["topic"] == "profiles.snapshot"


def test_publish_stream_one_message_per_event(spark, tables):
    events = read_table(spark, tables, "user_events")
    got = streaming.publish_stream_job(spark, tables)
    assert got.count() == events.filter(F.col("event_id").isNotNull()).count()
    sample = {json.loads(r["value"])["event_id"]: r for r in got.limit(200).collect()}
    rows = {r["event_id"]: r for r in events.filter(F.col("event_id").isin(list(sample))).collect()}
    for event_id, m in sample.items():
        e = rows[event_id]
        assert m["key"] == e["user_id"]
        if e["timestamp"] is not None:
            stamp = json.loads(m["value"])["timestamp"]
            assert dt.datetime.fromisoformat(stamp.replace("Z", "+00:00")).replace(tzinfo=None) == e["timestamp"]


def test_run_metrics_laws(spark, tables):
    [m] = landing.run_metrics_job(spark, tables).collect()
    assert m["records_read"] == m["records_landed"] + m["records_quarantined"]
    con = duckdb.connect()
    path = table_path(tables, "landing_records")
    nulls, dups = con.execute(
        f"SELECT sum((id IS NULL)::INT + (timestamp IS NULL)::INT + (source_system IS NULL)::INT), "
        f"count(*) FILTER (WHERE id IS NOT NULL AND timestamp IS NOT NULL AND source_system IS NOT NULL) - "
        f"count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND timestamp IS NOT NULL AND source_system IS NOT NULL) "
        f"FROM '{path}'").fetchone()
    assert (m["null_violations"], m["duplicate_ids"]) == (nulls, dups)
    assert m["bytes_written"] > 0 and m["duration_ms"] >= 0


def test_user_analytics_batch_rows_and_rerun(spark, tables):
    events = read_table(spark, tables, "user_events")
    out = work_dir(spark, "analytics_test")
    first = dict(user_analytics.run_user_analytics(spark, events, out).collect())
    second = dict(user_analytics.run_user_analytics(spark, events, out).collect())
    assert first == second
    assert first["raw_events"] == events.count()
    assert first["user_metrics"] == user_analytics.user_metrics(events).count()
    assert first["event_metrics"] == user_analytics.event_metrics(events).count()
    assert spark.read.parquet(f"{out}/raw_events").count() == events.count()
    assert spark.read.parquet(f"{out}/user_metrics").count() == first["user_metrics"]


def test_landing_rerun_replaces_only_its_date(spark, tables):
    records = read_table(spark, tables, "landing_records")
    base = work_dir(spark, "landing_test")
    day1 = dt.datetime(2026, 11, 15, 6, tzinfo=dt.timezone.utc)
    day2 = dt.datetime(2026, 11, 16, 6, tzinfo=dt.timezone.utc)
    for as_of in (day1, day2, day1):
        landing.run_landing(spark, records, f"{base}/landed", f"{base}/quarantine", as_of)
    counts = dict(spark.read.parquet(f"{base}/landed").groupBy("ingestion_date").count().collect())
    landed = records.filter(F.col("id").isNotNull() & F.col("timestamp").isNotNull()).count()
    assert counts == {dt.date(2026, 11, 15): landed, dt.date(2026, 11, 16): landed}


def test_quality_gate_writes_nothing_on_failure(spark, tables):
    records = read_table(spark, tables, "landing_records")
    base = work_dir(spark, "gate_test")
    from pipekit.operators.quality import QualityGateError

    with pytest.raises(QualityGateError):
        landing.gated_landing(spark, records, f"{base}/landed", f"{base}/quarantine",
                              dt.datetime(2026, 11, 16, tzinfo=dt.timezone.utc))
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{base}/landed")
    assert not p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def test_table_history_and_vacuum(spark, tables):
    from pipekit.plans import tables as table_jobs

    hist = table_jobs.table_history_job(spark, tables).collect()
    assert [(r["version"], r["operation"]) for r in hist] == [(3, "RESTORE"), (2, "DELETE"), (1, "MERGE"), (0, "WRITE")]
    assert [r["committed_at"] for r in hist] == sorted((r["committed_at"] for r in hist), reverse=True)
    profiles = read_table(spark, tables, "user_profiles").count()
    assert hist[0]["num_rows"] == profiles == hist[3]["num_rows"]
    vacuumed = sorted(tuple(r) for r in table_jobs.table_vacuum_job(spark, tables).collect())
    assert vacuumed == [(0, False), (1, False), (2, True)]


def test_schema_conformance_of_landing_records(spark, tables):
    got = {tuple(r) for r in quality_checks.schema_conformance_job(spark, tables).collect()}
    con = duckdb.connect()
    path = table_path(tables, "landing_records")
    n = con.execute(f"SELECT count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE timestamp IS NULL), "
                    f"count(*) FILTER (WHERE metadata IS NOT NULL AND metadata.version IS NULL) FROM '{path}'").fetchone()
    expected = set()
    for field, count in zip(("id", "timestamp", "metadata.version"), n):
        if count:
            expected.add((field, "nullable", "required", "nullable"))
    assert got == expected


def test_curated_output_validation_findings(spark, tables):
    got = {(r["kind"], r["field"], r["count"]) for r in transform.curated_output_validation_job(spark, tables).collect()}
    missing = {("missing", f, None) for f in ("id", "metrics", "attributes", "processing_metadata")}
    extra = {("extra", f, None) for f in ("record_count", "total_value", "avg_value", "min_timestamp",
                                          "max_timestamp", "processing_timestamp")}
    assert got == missing | extra | {("type", "date", None)}


def test_live_windows_match_batch(spark, tables):
    from pipekit.sources.messages import parse_json_value
    from pipekit.streaming.windows import windowed_counts

    parsed = parse_json_value(read_table(spark, tables, "topic_messages")).filter(
        ~F.col("corrupt") & F.col("event_time").isNotNull())
    horizon = parsed.agg(F.max("event_time")).first()[0] - dt.timedelta(minutes=2)
    expected = spark_rows(windowed_counts(parsed, time_column="event_time").filter(F.col("window_end") <= horizon))
    assert spark_rows(streaming.stream_message_windows_job(spark, tables)) == expected


def test_redeliveries_keep_earliest_message(spark, tables, messages):
    first = {}
    for m in messages:
        corrupt, obj = py_payload(m["value"])
        event_id = None if corrupt else py_text(obj.get("event_id"))
        if event_id is None:
            continue
        key = (m["timestamp"], m["topic"], m["partition"], m["offset"])
        if event_id not in first or key < first[event_id]:
            first[event_id] = key
    got = {r["event_id"]: (r["timestamp"], r["topic"], r["partition"], r["offset"])
           for r in streaming.stream_dedup_redeliveries_job(spark, tables).collect()}
    assert got == first


def test_dedup_keep_first_and_exact_laws(spark, tables):
    from pipekit.plans import deduplication

    records = spark_rows(read_table(spark, tables, "landing_records"))
    kept = spark_rows(deduplication.dedup_keep_first_job(spark, tables))
    assert not kept - records
    assert len({r[0] for r in kept}) == sum(kept.values()) == len({r[0] for r in records})
    events = spark_rows(read_table(spark, tables, "user_events"))
    exact = spark_rows(deduplication.dedup_exact_job(spark, tables))
    assert exact == Counter(set(events))


def test_reference_sql_files_are_valid(tables):
    assert duckdb_rows(tables, sql_text("plans/user_metrics.sql"))
