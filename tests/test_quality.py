"""Data-quality checks on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pipekit.operators import quality

LANDING = "id string, timestamp long, source_system string, data map<string,string>"


def landing_frame(spark):
    rows = [("id1", 1234567890000, "system_a", {"field1": "value1"}),
            ("id2", 1234567891000, "system_b", {"field1": "value2"}),
            ("id3", 1234567892000, "system_a", {"field1": "value3"})]
    return spark.createDataFrame(rows, LANDING)


def test_clean_landing_frame_has_no_nulls_or_duplicates(spark):
    df = landing_frame(spark)
    assert {r["column"]: r["null_count"] for r in quality.check_nulls(df, ["id", "timestamp"]).collect()} == \
        {"id": 0, "timestamp": 0}
    assert quality.check_duplicates(df, ["id"]).first()["duplicates"] == 0


def test_duplicates_count_null_as_one_value(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), ("a",), ("b",)], "k string")
    row = quality.check_duplicates(df, ["k"]).first()
    assert (row["rows"], row["duplicates"]) == (5, 2)


def test_value_range_bounds(spark):
    df = spark.createDataFrame([(0,), (1,), (50,), (100,), (101,), (None,)], "v int")
    both = quality.check_value_range(df, "v", 1, 100).first()
    assert (both["out_of_range"], both["nulls"]) == (2, 1)
    assert quality.check_value_range(df, "v", min_value=1).first()["out_of_range"] == 1
    assert quality.check_value_range(df, "v", max_value=100).first()["out_of_range"] == 1
    with pytest.raises(ValueError):
        quality.check_value_range(df, "v")


def test_value_range_on_text_counts_unreadable_values(spark):
    df = spark.createDataFrame([("5",), ("abc",), ("500",), (None,)], "v string")
    assert quality.check_value_range(df, "v", 1, 100).first()["out_of_range"] == 2


def test_completeness_of_empty_table_is_zero(spark):
    df = spark.createDataFrame([], "a string, m map<string,string>")
    rows = {r["column"]: (r["completeness"], r["passed"]) for r in quality.check_completeness(df).collect()}
    assert rows == {"a": (0.0, False), "m": (0.0, False)}


def test_completeness_counts_empty_map_as_present(spark):
    df = spark.createDataFrame([({},), (None,), ({"k": "v"},), ({},)], "m map<string,string>")
    assert quality.check_completeness(df, 0.75).first()["completeness"] == 0.75


def test_pattern_ignores_nulls_and_is_not_anchored(spark):
    df = spark.createDataFrame([("a@b.io",), ("A@b.io",), (None,), ("xx a@b.io",)], "email string")
    assert quality.check_pattern(df, "email", r"[a-z]+@[a-z]+\.[a-z]{2,}").first()["mismatches"] == 1
    assert quality.check_pattern(df, "email", r"^[a-z]+@[a-z]+\.[a-z]{2,}$").first()["mismatches"] == 2


def test_referential_integrity_counts_null_keys_as_orphans(spark):
    facts = spark.createDataFrame([("u1",), ("u2",), ("u2",), (None,), ("u9",)], "user_id string")
    ref = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    row = quality.check_referential_integrity(facts, ref, "user_id").first()
    assert tuple(row) == (2, 1, 1)
    assert sorted(r["user_id"] or "" for r in quality.orphan_rows(facts, ref, "user_id").collect()) == ["", "u9"]


def test_freshness_ignores_future_rows(spark):
    as_of = dt.datetime(2026, 11, 16, tzinfo=dt.timezone.utc)
    ms = int(as_of.timestamp() * 1000)
    df = spark.createDataFrame([(ms - 3_600_000,), (ms + 1000,), (None,)], "ts long")
    row = quality.check_freshness(df, "ts", as_of, dt.timedelta(hours=24), epoch_ms=True).first()
    assert (row["age_seconds"], row["future_rows"], row["passed"]) == (3600, 1, True)
    stale = spark.createDataFrame([(ms + 1000,)], "ts long")
    assert quality.check_freshness(stale, "ts", as_of, dt.timedelta(hours=24), epoch_ms=True).first()["passed"] is False


def test_quarantine_split_loses_no_row(spark):
    df = spark.createDataFrame([(1,), (None,), (500,)], "v int")
    flagged = quality.split_quarantine(df, F.col("v").between(1, 100))
    assert sorted((r["v"] or 0, r["is_good"]) for r in flagged.collect()) == [(0, False), (1, True), (500, False)]


def test_report_has_one_row_per_check_and_a_summary(spark):
    df = spark.createDataFrame([("user_0000000001", "e1", 5), ("bad", "e1", 500), (None, "e2", 10)],
                               "user_id string, event_id string, event_value int")
    ref = spark.createDataFrame([("user_0000000001",)], "user_id string")
    config = {"null_checks": ["user_id"], "duplicate_keys": {"columns": ["event_id"], "tolerance": 0.5},
              "value_ranges": {"event_value": {"min": 1, "max": 100}},
              "pattern_checks": {"user_id": r"^user_[0-9]{10}$"},
              "check_completeness": True, "completeness_threshold": 0.9,
              "referential": [{"column": "user_id", "reference": "p", "reference_column": "user_id"}]}
    rows = {(r["check"], r["column"]): (r["metric"], r["passed"])
            for r in quality.quality_report(df, config, {"p": ref}).collect()}
    assert rows[("nulls", "user_id")] == (1.0, False)
    assert rows[("duplicates", "event_id")] == (pytest.approx(1 / 3), True)
    assert rows[("range", "event_value")] == (1.0, False)
    assert rows[("pattern", "user_id")] == (1.0, False)
    assert rows[("referential", "user_id")] == (2.0, False)
    assert rows[("completeness", "event_value")] == (1.0, True)
    passed = sum(1 for k, v in rows.items() if k[0] != "summary" and v[1])
    assert rows[("summary", None)] == (pytest.approx(passed / (len(rows) - 1)), False)


def test_report_fuses_checks_into_one_scan(spark, tables):
    from pipekit.plans.quality_checks import EVENTS_REPORT_CONFIG
    from pipekit.session import read_table

    events = read_table(spark, tables, "user_events")
    metrics = quality.report_metrics(events, {k: v for k, v in EVENTS_REPORT_CONFIG.items() if k != "referential"})
    plan = quality._rows_of(metrics, events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_gate_raises_naming_failed_rules(spark):
    df = spark.createDataFrame([("a", 1), ("a", None)], "id string, timestamp long")
    rules = quality.gate_rules(df, not_null=["id", "timestamp"], unique=["id"])
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce_gate(rules)
    assert err.value.failed_rules == ["not_null_timestamp", "unique_id"]
