"""Delivery delay of the live topic: made-up messages with every payload shape, and a brute-force
recomputation over the sf0.01 and odd message logs."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from pipekit.plans.messaging import delivery_latency, delivery_latency_job
from pipekit.sources.messages import MESSAGE_SCHEMA

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
B0 = dt.datetime(2026, 11, 5, 12, 0, tzinfo=dt.timezone.utc)


def event_ms(raw):
    """Event time (epoch ms) of a payload, the way the job reads it; None when unreadable."""
    if not raw:
        return None
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return None
    if not re.match(r"[ \t\n\r\f\v]*\{", text):
        return None
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    ts = obj.get("timestamp")
    if isinstance(ts, bool) or not isinstance(ts, (int, str)):
        return None
    text = str(ts)
    if not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


def brute_force(rows, sla=1800):
    groups = {}
    for topic, partition, broker, value in rows:
        key = (topic, partition, broker.date() if broker else None)
        g = groups.setdefault(key, {"messages": 0, "delays": []})
        g["messages"] += 1
        ms = event_ms(value)
        if ms is not None and broker is not None:
            broker_us = (broker - EPOCH) // dt.timedelta(microseconds=1)
            g["delays"].append((broker_us - ms * 1000) / 1e6)
    out = {}
    for key, g in groups.items():
        d = g["delays"]
        over = sum(1 for x in d if x > sla)
        out[key] = (g["messages"], len(d), sum(d) / len(d) if d else None, max(d) if d else None,
                    sum(1 for x in d if x < 0), over, over / len(d) if d else None)
    return out


def spark_result(df):
    return {(r["topic"], r["partition"], r["delivery_date"]):
            (r["messages"], r["timed_messages"], r["mean_delay_seconds"], r["max_delay_seconds"],
             r["ahead_messages"], r["over_sla_messages"], r["over_sla_share"]) for r in df.collect()}


def assert_close(actual, expected):
    assert set(actual) == set(expected)
    for key, want in expected.items():
        got = actual[key]
        for a, e in zip(got, want):
            if e is None or a is None:
                assert a == e, (key, got, want)
            else:
                assert math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-6), (key, got, want)


def payload(ts, **extra):
    return json.dumps({"event_id": "e", "timestamp": ts, **extra}).encode()


def ms(t):
    return (t - EPOCH) // dt.timedelta(milliseconds=1)


# Made-up messages: a normal delay, a redelivery, a delay exactly at the objective, one just over it,
# an event time after the broker time, a string and a float timestamp, a JSON array, a tombstone,
# an empty value, invalid UTF-8, truncated JSON, and a message on another partition and day.
MESSAGES = [
    ("clickstream.events", 0, B0, payload(ms(B0) - 5_000)),
    ("clickstream.events", 0, B0 + dt.timedelta(minutes=1), payload(ms(B0) - 5_000)),
    ("clickstream.events", 0, B0, payload(ms(B0) - 1_800_000)),
    ("clickstream.events", 0, B0, payload(ms(B0) - 1_800_001)),
    ("clickstream.events", 0, B0, payload(ms(B0) + 2_500)),
    ("clickstream.events", 0, B0, payload(str(ms(B0) - 60_000))),
    ("clickstream.events", 0, B0, payload(ms(B0) - 0.5)),
    ("clickstream.events", 0, B0, b"[1, 2]"),
    ("clickstream.events", 0, B0, None),
    ("clickstream.events", 0, B0, b""),
    ("clickstream.events", 0, B0, b"\xff\xfe{\"timestamp\": 1}"),
    ("clickstream.events", 0, B0, b"{\"timestamp\": 17"),
    ("clickstream.retry", 3, B0 + dt.timedelta(days=1), payload(ms(B0) - 90_000_000)),
]


def test_made_up_messages(spark):
    rows = [(None, v, t, p, 0, b, 0, None) for t, p, b, v in MESSAGES]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    result = spark_result(delivery_latency(df))
    assert_close(result, brute_force(MESSAGES))
    first = result[("clickstream.events", 0, B0.date())]
    assert first[:2] == (12, 6) and first[4:6] == (1, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_brute_force_on_tables(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    table = pq.read_table(os.path.join(root, "topic_messages.parquet"),
                          columns=["topic", "partition", "timestamp", "value"]).to_pylist()
    rows = [(r["topic"], r["partition"], r["timestamp"], r["value"]) for r in table]
    rows = [(t, p, b.replace(tzinfo=dt.timezone.utc) if b and b.tzinfo is None else b, v) for t, p, b, v in rows]
    assert_close(spark_result(delivery_latency_job(spark, root)), brute_force(rows))
