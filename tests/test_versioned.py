"""Versioned tables: commits, merge, delete, time travel, restore, vacuum and layout."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from pipekit.operators import versioned
from pipekit.operators.versioned import VersionedTable, VersionedTableError

SCHEMA = "k string, a string, b int"


def table(spark, tmp_path, rows):
    t = VersionedTable(spark, str(tmp_path / "t"))
    t.write(spark.createDataFrame(rows, SCHEMA))
    return t


def content(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_updates_inserts_and_keeps(spark, tmp_path):
    t = table(spark, tmp_path, [("k1", "x", 1), ("k2", "y", 2), (None, "n", 0)])
    src = spark.createDataFrame([("k1", "X", 10), ("k3", "Z", 30), (None, "N", 99)], SCHEMA)
    t.upsert(src, ["k"], update_columns=["a"])
    assert content(t.read()) == content(spark.createDataFrame(
        [("k1", "X", 1), ("k2", "y", 2), (None, "n", 0), ("k3", "Z", 30), (None, "N", 99)], SCHEMA))
    before = content(t.read())
    t.upsert(spark.createDataFrame([("k1", "X", 10), ("k3", "Z", 30)], SCHEMA), ["k"], update_columns=["a"])
    assert content(t.read()) == before


def test_update_only_never_inserts(spark, tmp_path):
    t = table(spark, tmp_path, [("k1", "x", 1)])
    t.upsert(spark.createDataFrame([("k1", "X", 10), ("k9", "Z", 9)], SCHEMA), ["k"], insert_all=False)
    assert content(t.read()) == [("k1", "X", 10)]


def test_upsert_rejects_repeated_source_keys(spark, tmp_path):
    t = table(spark, tmp_path, [("k1", "x", 1)])
    with pytest.raises(VersionedTableError):
        t.upsert(spark.createDataFrame([("k1", "a", 1), ("k1", "b", 2)], SCHEMA), ["k"])
    assert len(t.commits()) == 1


def test_delete_where_keeps_unknown_and_records_count(spark, tmp_path):
    t = table(spark, tmp_path, [("k1", "x", 0), ("k2", "y", 5), ("k3", "z", None)])
    before = t.read()
    commit = t.delete_where("b < 1")
    kept = t.read()
    assert content(kept) == [("k2", "y", 5), ("k3", "z", None)]
    assert commit.parameters["num_deleted"] == 1 and commit.num_rows == 2
    assert kept.count() + commit.parameters["num_deleted"] == before.count()


def test_time_travel_restore_and_history(spark, tmp_path):
    t = table(spark, tmp_path, [("k1", "x", 1)])
    time.sleep(0.01)
    t.write(spark.createDataFrame([("k2", "y", 2)], SCHEMA), mode="append")
    time.sleep(0.01)
    t.delete_where("k = 'k1'")
    c = t.commits()
    assert content(t.read(version=1)) == [("k1", "x", 1), ("k2", "y", 2)]
    assert content(t.read(version=1, timestamp=c[0].committed_at)) == content(t.read(version=1))
    assert content(t.read(timestamp=c[0].committed_at + (c[1].committed_at - c[0].committed_at) / 2)) == \
        [("k1", "x", 1)]
    with pytest.raises(VersionedTableError):
        t.read(version=9)
    with pytest.raises(VersionedTableError):
        t.read(timestamp=c[0].committed_at - dt.timedelta(seconds=1))
    with pytest.raises(VersionedTableError):
        t.restore()
    assert len(t.commits()) == 3
    t.restore(version=0)
    assert content(t.read()) == [("k1", "x", 1)]
    hist = t.history().collect()
    assert [r["operation"] for r in hist] == ["RESTORE", "DELETE", "WRITE", "WRITE"]
    assert [r["version"] for r in hist] == [3, 2, 1, 0]


def test_append_needs_merge_schema_for_new_columns(spark, tmp_path):
    t = table(spark, tmp_path, [("k1", "x", 1)])
    extra = spark.createDataFrame([("k2", "y", 2, "n")], SCHEMA + ", note string")
    with pytest.raises(VersionedTableError):
        t.write(extra, mode="append")
    t.write(extra, mode="append", merge_schema=True)
    assert t.read().columns == ["k", "a", "b", "note"]
    assert content(t.read()) == [("k1", "x", 1, None), ("k2", "y", 2, "n")]


def test_vacuum_keeps_current_and_respects_retention(spark, tmp_path):
    t = table(spark, tmp_path, [("k1", "x", 1)])
    t.delete_where("b = 1")
    t.restore(version=0)
    t.delete_where("b = 2")
    assert t.vacuum().count() == 0
    with pytest.raises(VersionedTableError):
        t.vacuum(retention_hours=0)
    t.vacuum(retention_hours=0, allow_short_retention=True)
    assert [t.readable(v) for v in range(4)] == [False, False, False, True]
    assert content(t.read()) == [("k1", "x", 1)]


def test_restore_shares_data_so_vacuum_keeps_it(spark, tmp_path):
    t = table(spark, tmp_path, [("k1", "x", 1)])
    t.delete_where("b = 1")
    t.restore(version=0)
    t.vacuum(retention_hours=0, allow_short_retention=True)
    assert t.readable(0) and t.readable(2) and not t.readable(1)


def test_compaction_and_zorder_keep_content(spark, tmp_path):
    rows = [(f"user_{i % 97:010d}", dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=i))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "user_id string, ts timestamp")
    t = VersionedTable(spark, str(tmp_path / "z"))
    t.write(df.repartition(50))
    t.optimize(target_files=4)
    assert content(t.read()) == content(df)
    assert len({r[0] for r in t.read().select(F.input_file_name()).distinct().collect()}) <= 4
    t.optimize(target_files=8, z_order_by=["user_id", "ts"])
    assert content(t.read()) == content(df)
    per_file = (t.read().withColumn("f", F.input_file_name()).groupBy("f")
                .agg(F.countDistinct("user_id").alias("users"), (F.max("ts").cast("long") - F.min("ts").cast("long"))
                     .alias("span")).collect())
    assert len(per_file) == 8
    # Unclustered files each hold all 97 users and the whole 50-hour span.
    assert sum(r["users"] for r in per_file) / len(per_file) < 60
    assert sum(r["span"] for r in per_file) / len(per_file) < 0.75 * 3000 * 60


def test_zorder_by_columns_with_kept_bounds_reads_no_bounds(spark, tmp_path, monkeypatch):
    df = spark.range(2000).selectExpr(
        "if(id % 50 = 0, null, concat('user_', lpad(id * 7919 % 1000, 4, '0'))) AS user_id",
        "if(id % 70 = 0, null, timestamp_seconds(1.7e9 + id * 104729 % 100000)) AS ts",
        "cast(id % 13 AS decimal(9, 2)) AS price", "date_add(date'2026-01-01', cast(id % 30 AS int)) AS day", "id").cache()
    columns = ["user_id", "ts", "price", "day"]
    kept = VersionedTable(spark, str(tmp_path / "kept"), bounds_of=columns)
    kept.write(df)
    assert VersionedTable._bounds(df, columns, kept.latest().bounds) == VersionedTable._bounds(df, columns)

    def read(*_):
        raise AssertionError("the table was read for its bounds")

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "_bound_values", read)
        kept.optimize(target_files=4, z_order_by=columns)
        kept.optimize(target_files=4, z_order_by=columns)
        kept.restore(version=0)
        kept.optimize(target_files=4, z_order_by=columns)

    assert content(kept.read()) == content(df)
    kept.write(spark.createDataFrame([("zoe", None, None, None, -1)], df.schema), mode="append")
    kept.optimize(target_files=4, z_order_by=columns)  # the bounds no longer hold, so they are read again
    assert not kept.latest().bounds and kept.read().count() == 2001
    empty = VersionedTable(spark, str(tmp_path / "empty"), bounds_of=columns)
    empty.write(df.limit(0))
    empty.optimize(z_order_by=columns)
    assert empty.read().count() == 0


def test_compaction_makes_more_files_of_a_larger_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "ROWS_PER_FILE", 500)
    t = VersionedTable(spark, str(tmp_path / "t"))
    for rows, files in ((400, 1), (3000, 6)):
        t.write(spark.range(rows).repartition(20), mode="overwrite")
        for order in (None, ["id"]):
            t.optimize(z_order_by=order)
            assert t.read().select(F.input_file_name()).distinct().count() == files


def test_an_append_during_an_upsert_is_not_lost(spark, tmp_path, monkeypatch):
    t = table(spark, tmp_path, [("k1", "x", 1)])
    write, appended = VersionedTable._write_segment, []

    def append_meanwhile(self, df, *args, **kwargs):
        if not appended:
            appended.append(True)
            VersionedTable(spark, t.path).write(spark.createDataFrame([("k2", "y", 2)], SCHEMA), mode="append")
        return write(self, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "_write_segment", append_meanwhile)
    with pytest.raises(VersionedTableError):
        t.upsert(spark.createDataFrame([("k1", "z", 3)], SCHEMA), [SCHEMA.split()[0]])
    assert content(t.read()) == [("k1", "x", 1), ("k2", "y", 2)]
    assert [c.version for c in t.commits()] == [0, 1]
