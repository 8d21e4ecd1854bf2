"""Late-arrival report: a brute-force replay over small files, block-size independence, and the
reference SQL on the sf0.01 and odd tables."""

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from pipekit.streaming.late_arrivals import (REPORT_COLUMNS, late_arrival_report, late_arrival_report_job,
                                             read_in_arrival_order)
from tests.support import _norm, assert_same_rows, spark_rows, sql_text

T0 = dt.datetime(2026, 11, 5, 23, 50, tzinfo=dt.timezone.utc)


def at(minutes, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


# Made-up event times in arrival order, split over three files: ties, rows without time, a row
# exactly at the watermark, rows behind it in a still-open window, rows whose window has closed,
# a year-old row, and a row a day ahead that moves the watermark for everything after it.
FILES = [
    [at(0), at(0), None, at(5), at(3), at(2, 59), at(3, 0)],
    [at(1, 10), None, at(9), at(6, 59, ), at(7, 30), at(6, 30)],
    [at(-525600), at(12), at(1440), at(20), None, at(1441), at(1437, 30)],
]


def write_files(folder):
    os.makedirs(folder, exist_ok=True)
    for i, times in enumerate(FILES):
        table = pa.table({"timestamp": pa.array(times, type=pa.timestamp("us", tz="UTC")),
                          "event_id": pa.array([f"e{i}-{j}" for j in range(len(times))])})
        pq.write_table(table, os.path.join(folder, f"part-{i:05d}.parquet"), row_group_size=2)
    return folder


def brute_force(delay=120, window=60):
    newest, acc = None, {}
    for times in FILES:
        for ts in times:
            day = ts.date() if ts else None
            n, late, closed, worst = acc.get(day, (0, 0, 0, None))
            n += 1
            if ts is not None and newest is not None:
                wm = newest - dt.timedelta(seconds=delay)
                epoch = int(ts.timestamp())
                end = dt.datetime.fromtimestamp(epoch - epoch % window + window, dt.timezone.utc)
                if ts < wm:
                    late += 1
                    gap = (newest - ts).total_seconds()
                    worst = gap if worst is None else max(worst, gap)
                if end <= wm:
                    closed += 1
            acc[day] = (n, late, closed, worst)
            if ts is not None and (newest is None or ts > newest):
                newest = ts
    return Counter(tuple(_norm(v) for v in (day, n, late, closed, late / n, worst))
                   for day, (n, late, closed, worst) in acc.items())


def test_matches_brute_force_replay_over_files(spark, tmp_path):
    folder = write_files(str(tmp_path / "events"))
    expected = brute_force()
    for block_rows in (1, 2, 3, 1 << 20):
        report = late_arrival_report(read_in_arrival_order(spark, folder), block_rows=block_rows)
        assert report.columns == REPORT_COLUMNS
        assert_same_rows(spark_rows(report), expected)


def test_coarser_blocks_and_shuffle_join(spark, tmp_path):
    """20 one-row blocks against bounds that merge blocks (8) or exceed even one block per file (2, 5)."""
    folder = write_files(str(tmp_path / "events"))
    expected = brute_force()
    for bound in (2, 5, 8, 20):
        report = late_arrival_report(read_in_arrival_order(spark, folder), block_rows=1, max_broadcast_rows=bound)
        assert_same_rows(spark_rows(report), expected)


def test_other_delay_and_window(spark, tmp_path):
    folder = write_files(str(tmp_path / "events"))
    report = late_arrival_report(read_in_arrival_order(spark, folder), delay_seconds=30, window_seconds=300,
                                 block_rows=2)
    assert_same_rows(spark_rows(report), brute_force(delay=30, window=300))


def arrivals_rows(root, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(root, "user_events.parquet")
    con.execute(f"CREATE VIEW user_events_arrivals AS SELECT * FROM read_parquet('{path}', "
                "filename = true, file_row_number = true)")
    return Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())


def test_matches_sql(spark, tables):
    expected = arrivals_rows(tables, sql_text("streaming/late_arrival_report.sql"))
    assert_same_rows(spark_rows(late_arrival_report_job(spark, tables)), expected)
    assert sum(r[2] for r in expected) > 0


def test_blocks_do_not_change_the_report(spark, tables):
    path = os.path.join(tables, "user_events.parquet")
    whole = spark_rows(late_arrival_report(read_in_arrival_order(spark, path)))
    assert_same_rows(spark_rows(late_arrival_report(read_in_arrival_order(spark, path), block_rows=97)), whole)


def test_matches_sql_on_odd_tables(spark, odd_tables):
    expected = arrivals_rows(odd_tables, sql_text("streaming/late_arrival_report.sql"))
    assert_same_rows(spark_rows(late_arrival_report_job(spark, odd_tables)), expected)
