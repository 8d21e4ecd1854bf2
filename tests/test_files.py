"""File formats give back what was written."""

import pytest

from pipekit.operators.quality import gate_rules, quality_report
from pipekit.session import read_table
from pipekit.sources.files import read_csv, read_json, write_csv, write_json_array_files
from tests.support import assert_same_rows, spark_rows


def test_csv_keeps_line_breaks_quotes_and_white_space(spark, tmp_path):
    texts = ["a\nb", "a\r\nb", "\r", "\n", 'a"\n"b', "ends\\", '\\"', " pad ", ",", "#c", "\\n", None]
    rows = spark.createDataFrame([(i, t, "last") for i, t in enumerate(texts)], "i int, text string, last string")
    write_csv(rows, str(tmp_path / "csv"))
    assert_same_rows(spark_rows(read_csv(spark, str(tmp_path / "csv"), schema=rows.schema, multiline=True)), spark_rows(rows))


@pytest.mark.parametrize("rows_per_file", [500, 10**6])
def test_json_arrays(spark, odd_tables, tmp_path, rows_per_file):
    records = read_table(spark, odd_tables, "landing_records")
    path = str(tmp_path / "arrays")
    write_json_array_files(records, path, rows_per_file, "id")
    files = spark.read.text(path, wholetext=True)
    assert files.count() == max(1, -(-records.count() // rows_per_file))
    assert all(r.value.startswith("[") and r.value.rstrip().endswith("]") for r in files.collect())
    back = read_json(spark, path, schema=records.schema, multiline=True).select(*records.columns)
    assert_same_rows(spark_rows(back), spark_rows(records))


def test_distinct_keys_are_counted_without_the_other_columns(spark, tables, capsys):
    records = read_table(spark, tables, "landing_records")
    rules = gate_rules(records, not_null=["source_system"], unique=["id"])
    rules.explain("formatted")
    schemas = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert sorted(schemas) == ["ReadSchema: struct<id:string>", "ReadSchema: struct<source_system:string>"]
    report = quality_report(records, {"null_checks": ["id"], "duplicate_keys": {"columns": ["id"]}}).collect()
    repeated = 1 - records.select("id").distinct().count() / records.count()
    assert {r.check: r.metric for r in report}["duplicates"] == pytest.approx(repeated)
