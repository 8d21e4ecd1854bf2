"""Jobs that run again, late or over part of their input lose and repeat nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pipekit.operators.versioned import VersionedTable, VersionedTableError
from pipekit.plans.landing import run_landing
from pipekit.plans.retention import archive_old_partitions, zone_partitions
from pipekit.plans.tables import merge_profile_batches
from pipekit.plans.transform import curated_metrics, read_curated, run_transform
from pipekit.session import read_table, remember_written
from pipekit.sources.csv_lines import record_pattern

DAY = dt.date(2026, 11, 5)
AS_OF = dt.datetime(2026, 11, 16, tzinfo=dt.timezone.utc)


def test_late_rows_join_the_archive(spark, tmp_path):
    active, archive = remember_written(str(tmp_path / "active")), str(tmp_path / "archive")
    for row in (1, 2):
        spark.createDataFrame([(row, DAY), (row, AS_OF.date())], "n int, event_date date").write.mode("append").partitionBy(
            "event_date").parquet(active)
        archive_old_partitions(spark, active, archive, AS_OF.date(), 7)
        archive_old_partitions(spark, active, archive, AS_OF.date(), 7)
    assert sorted(map(tuple, zone_partitions(spark, active, archive).collect())) == [(DAY, "archive", 2), (AS_OF.date(), "active", 2)]


@pytest.mark.parametrize("day, zone", [(DAY, "archive"), (AS_OF.date(), "active")])
def test_one_zone_may_stay_empty(spark, tmp_path, day, zone):
    active, archive = remember_written(str(tmp_path / "active")), str(tmp_path / "archive")
    spark.createDataFrame([(1, day)], "n int, event_date date").write.partitionBy("event_date").parquet(active)
    for _ in range(2):
        archive_old_partitions(spark, active, archive, AS_OF.date(), 7)
        assert list(map(tuple, zone_partitions(spark, active, archive).collect())) == [(day, zone, 1)]
    assert zone_partitions(spark, archive + "/none", archive + "/none").count() == 0


def test_landing_again_without_faulty_rows_empties_the_quarantine(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, "pos"), (None, 2, "pos"), ("c", 3, "pos")], "id string, timestamp long, source_system string")
    landed, quarantine = str(tmp_path / "landed"), str(tmp_path / "quarantine")
    for given, as_of in ((rows, AS_OF - dt.timedelta(days=1)), (rows, AS_OF), (rows.where("id is not null"), AS_OF)):
        run_landing(spark, given, landed, quarantine, as_of)
    assert {(r.id, r.ingestion_date) for r in spark.read.parquet(quarantine).collect()} == {(None, AS_OF.date() - dt.timedelta(days=1))}
    assert spark.read.parquet(landed).groupBy("ingestion_date").count().orderBy("ingestion_date").toPandas()["count"].tolist() == [2, 2]


def test_half_a_batch_after_the_other_is_an_error_and_a_replay_changes_nothing(spark, tables, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "profiles"))
    table.write(read_table(spark, tables, "user_profiles"))
    feed = read_table(spark, tables, "profile_updates").where("batch_id = 1")
    assert merge_profile_batches(spark, table, feed.where("change_id % 2 = 0")) == [1]
    assert merge_profile_batches(spark, table, feed.where("change_id % 2 = 0")) == []
    with pytest.raises(VersionedTableError):
        merge_profile_batches(spark, table, feed.where("change_id % 2 = 1"))


def test_a_date_without_records_is_emptied_and_one_date_equals_its_part_of_all(spark, tables, tmp_path):
    records, path = read_table(spark, tables, "landing_records"), str(tmp_path / "curated")
    every = {tuple(r) for r in run_transform(spark, records, path, AS_OF).collect()}
    own = {tuple(r) for r in curated_metrics(records, AS_OF, DAY).collect()}
    assert own == {r for r in every if r[1] == DAY}
    midnight = int(dt.datetime.combine(DAY, dt.time(), dt.timezone.utc).timestamp() * 1000)
    others = records.where(~F.col("timestamp").between(midnight, midnight + 86_399_999))
    assert run_transform(spark, others, path, AS_OF, DAY).count() == 0
    assert {tuple(r) for r in read_curated(spark, path).collect()} == every - own


def test_long_quoted_csv_fields(spark):
    line = '"' + 'a ""b"", ' * 20_000 + '",2'
    assert spark.createDataFrame([(line,)], "line string").where(F.col("line").rlike(record_pattern(2))).count() == 1
