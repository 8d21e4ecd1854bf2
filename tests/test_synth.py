"""Synthetic generators: sizes, value rules and reproducibility across partitionings."""

import datetime as dt
import re

from pyspark.sql import functions as F

from pipekit.operators.dedup import keep_latest
from pipekit.plans import synth

AS_OF = dt.datetime(2026, 11, 16, tzinfo=dt.timezone.utc)
MS = int(AS_OF.timestamp() * 1000)
UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def rows(df):
    return sorted((tuple(r) for r in df.select(F.col("id"), F.to_json(F.struct(*df.columns))).collect()), key=repr)


def test_synth_landing_rules_and_reproducibility(spark):
    a = synth.synth_landing(spark, 5000, seed=7, as_of=AS_OF, num_partitions=3)
    b = synth.synth_landing(spark, 5000, seed=7, as_of=AS_OF, num_partitions=11)
    other = synth.synth_landing(spark, 5000, seed=8, as_of=AS_OF)
    assert rows(a) == rows(b)
    got = a.collect()
    assert len(got) == 5000 and len({r["id"] for r in got}) == 5000
    assert not {r["id"] for r in got} & {r["id"] for r in other.collect()}
    for r in got[:500]:
        assert UUID.match(r["id"]) and r["timestamp"] == MS
        assert r["source_system"] in ("system_a", "system_b", "system_c")
        assert set(r["data"]) == {"field1", "field2", "field3"}
        assert 1 <= int(r["data"]["field2"]) <= 100 and "@" in r["data"]["field3"]
        assert (r["metadata"]["version"], r["metadata"]["ingestion_time"]) == ("v1.0", MS)
    assert a.schema.simpleString() == spark.createDataFrame([], synth.LANDING_SCHEMA).schema.simpleString()


def test_synth_edge_cases(spark):
    got = {r["case"]: r for r in synth.synth_edge_cases(spark, AS_OF).collect()}
    assert set(got) == {"null_metadata", "empty_data", "old_timestamp", "future_timestamp"}
    assert got["null_metadata"]["metadata"] is None and got["null_metadata"]["data"] == {}
    assert got["empty_data"]["data"] == {} and got["empty_data"]["metadata"]["version"] == "v1.0"
    assert got["old_timestamp"]["timestamp"] == MS - 365 * 86_400_000
    assert got["future_timestamp"]["timestamp"] == MS + 86_400_000
    assert got["future_timestamp"]["data"] == {"field1": "future_data"}
    assert len({r["id"] for r in got.values()}) == 4


def test_synth_duplicates(spark):
    df = synth.synth_duplicates(spark, 1000, 0.1, seed=3, as_of=AS_OF)
    got = df.collect()
    assert len(got) == 1000
    assert len({r["id"] for r in got}) == 900
    assert keep_latest(df, ["id"], "timestamp").count() == 900
    originals = {r["id"]: r for r in got if r["timestamp"] == MS}
    assert len(originals) == 900
    for r in got:
        o = originals[r["id"]]
        assert (r["source_system"], r["data"], r["metadata"]) == (o["source_system"], o["data"], o["metadata"])
        assert r["timestamp"] >= o["timestamp"]
    assert [r["timestamp"] for r in got] != sorted(r["timestamp"] for r in got)


def test_synth_events(spark):
    df = synth.synth_events(spark, 10000, 100, seed=1, as_of=AS_OF, num_partitions=4)
    stats = df.agg(F.countDistinct("user_id"), F.min("event_value"), F.max("event_value"), F.min("timestamp"),
                   F.max("timestamp"), F.count_if(F.col("user_id").isNull())).first()
    assert stats[0] <= 100 and stats[1] >= 1 and stats[2] <= 100 and stats[5] == 0
    assert stats[3] >= (AS_OF - dt.timedelta(minutes=1440)).replace(tzinfo=None) and stats[4] < AS_OF.replace(tzinfo=None)
    assert {r[0] for r in df.select("event_type").distinct().collect()} <= set(synth.EVENT_TYPES)
    assert df.filter(~F.col("user_id").rlike(r"^user_(0\d{3}|0100)$")).count() == 0
    again = synth.synth_events(spark, 10000, 100, seed=1, as_of=AS_OF, num_partitions=9)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, again.collect()))
