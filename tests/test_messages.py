"""Message decoding, payload parsing, payload validation and publishing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from pipekit.plans.messaging import conformance_report, payload_violations, profile_messages
from pipekit.sources import messages as msg

TS = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)


def log_frame(spark, values):
    """Messages with the given value bytes, offsets 0.. in one partition."""
    rows = [(b"user_1", v, "clickstream.events", 0, i, TS, 0, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, msg.MESSAGE_SCHEMA)


# Payloads made up for the test: a clean event, every corrupt kind, and field edge cases.
CLEAN = b'{"event_id":"e1","user_id":"u1","event_type":"click","timestamp":1793579027285,"event_value":47,' \
        b'"properties":{"page":"/a","n":3}}'
PAYLOADS = [
    CLEAN,
    None,
    b"",
    b"\xff\xfe\xfa",
    b"not json at all",
    b'{"event_id":"e2","user_id":"u1"',
    b"[1,2,3]",
    b'{"event_id":"e3","user_id":null,"event_type":"Click ","timestamp":"soon","event_value":"12","key":"x"}',
    b'{"event_id":"e4","user_id":"u4","event_type":"click","timestamp":1,"event_value":4.5}',
]


def test_extract_metadata_decodes_text_and_keeps_row_count(spark):
    out = msg.extract_metadata(log_frame(spark, PAYLOADS)).collect()
    assert len(out) == len(PAYLOADS)
    assert out[1]["message_value"] is None and out[2]["message_value"] == ""
    assert out[3]["message_value"] is not None
    assert out[0]["message_key"] == "user_1" and out[0]["kafka_timestamp"] is not None


def test_parse_json_value_flags_corrupt_payloads(spark):
    rows = msg.parse_json_value(log_frame(spark, PAYLOADS)).orderBy("msg_offset").collect()
    assert [r["corrupt"] for r in rows] == [False, True, True, True, True, True, True, False, False]
    clean = rows[0]
    assert (clean["event_id"], clean["event_value"], clean["properties"]) == ("e1", 47, {"page": "/a", "n": "3"})
    assert clean["event_time"] == dt.datetime(2026, 11, 2, 0, 23, 47, 285000)
    assert all(r["event_id"] is None for r in rows[1:7])
    odd = rows[7]
    assert (odd["user_id"], odd["event_type"], odd["event_value"], odd["event_time"]) == (None, "Click ", 12, None)
    assert rows[8]["event_value"] is None
    assert rows[0]["msg_key"] == "user_1" and rows[0]["msg_timestamp"] is not None


def test_payload_violations_reasons(spark):
    catalog = spark.createDataFrame([("click",)], "event_type string")
    found = {}
    for r in conformance_report(payload_violations(log_frame(spark, PAYLOADS), catalog)).collect():
        found.setdefault(r["offset"], set()).add(r["reason"])
    assert 0 not in found
    assert found[1] == {"null_value"} and found[2] == {"empty_value"} and found[3] == {"invalid_utf8"}
    assert found[4] == {"not_json"} and found[5] == {"not_json"} and found[6] == {"not_object"}
    assert found[7] == {"missing_user_id", "bad_timestamp", "bad_event_value", "unknown_event_type", "extra_field"}
    assert found[8] == {"bad_event_value"}


def test_a_payload_is_one_json_value_and_nothing_else(spark):
    """Payloads made up for the test: text behind the object is a fault, a repeated key is none."""
    good = b'{"event_id":"e","user_id":"u","event_type":"click","timestamp":1,"user_id":"v"}'
    values = [good, good + b" \n", good + b" x", good + b"}", good + good, good + b"," + good, good + b"],[1", b"{'a':1}"]
    parsed = msg.parse_json_value(log_frame(spark, values)).orderBy("msg_offset").collect()
    assert [r.corrupt for r in parsed] == [False] * 2 + [True] * 6
    catalog = spark.createDataFrame([("click",)], "event_type string")
    found = conformance_report(payload_violations(log_frame(spark, values), catalog)).collect()
    assert {(r.offset, r.reason) for r in found} == {(k, "not_json") for k in range(2, 8)}


def test_encode_messages_key_column_also_in_value(spark):
    profiles = spark.createDataFrame([("u1", "pro", None, True, 1.5)],
                                     "user_id string, tier string, country_code string, is_active boolean, "
                                     "lifetime_value double")
    [m] = profile_messages(profiles).collect()
    assert m["key"] == "u1"
    assert json.loads(m["value"]) == {"user_id": "u1", "tier": "pro", "is_active": True, "lifetime_value": 1.5}
    assert [(h["key"], bytes(h["value"])) for h in m["headers"]] == [("source", b"profile_export")]


def test_slice_message_log_bounds(spark):
    log = log_frame(spark, [CLEAN] * 10)
    sliced = msg.slice_message_log(log, ["clickstream.events"], {("clickstream.events", 0): 3},
                                   {("clickstream.events", 0): 7})
    assert sorted(r["offset"] for r in sliced.collect()) == [3, 4, 5, 6]
    mids = msg.partition_midpoints(log, ["clickstream.events"]).first()
    assert mids["offset"] == 4
    assert msg.slice_message_log(log, ["other"]).count() == 0


def test_message_log_folder_round_trip(spark, tmp_path):
    messages = msg.encode_messages(spark.createDataFrame([("a", 1)], "k string, v int"), "t1", key_column="k")
    msg.append_to_message_log(messages, str(tmp_path / "log"))
    msg.append_to_message_log(messages, str(tmp_path / "log"))
    back = msg.read_message_log_folder(spark, str(tmp_path / "log"))
    assert back.count() == 2 and back.filter(F.col("topic") == "t1").count() == 2
