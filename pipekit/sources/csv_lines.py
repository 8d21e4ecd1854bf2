"""CSV records held one per line in a table (file name, line number, line text).

Parsing line by line keeps each record's file and line number, so malformed records can be
quarantined with their position, and the work splits across any number of tasks however large a
single export file is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pipekit.functions.columns import DECIMAL_TEXT

# One CSV field: a double-quoted field (a doubled quote is a literal quote) or unquoted text
# without commas or quotes.
_FIELD = r'("(?:[^"]++|"")*+"|[^,"]*+)'
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def record_pattern(field_count: int) -> str:
    """A regular expression matching a line of exactly ``field_count`` well-formed CSV fields."""
    return "^" + _FIELD + ("," + _FIELD) * (field_count - 1) + "$"


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"^\x{FEFF}", ""), r"\r$", "")


def _typed(field: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, field is unreadable) for one text field."""
    if isinstance(dtype, T.DateType):
        value = F.when(field.rlike(_DATE_TEXT), F.try_to_timestamp(field, F.lit("yyyy-MM-dd")).cast("date"))
    elif isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType, T.IntegerType, T.LongType)):
        value = F.when(field.rlike(DECIMAL_TEXT), field.try_cast(dtype))
    else:
        return field.cast(dtype), F.lit(False)
    return value, field.isNotNull() & value.isNull()


def parse_csv_lines(lines: DataFrame, schema: T.StructType, line_column: str = "line",
                    file_column: str = "file_name", line_no_column: str = "line_no",
                    header: bool = True) -> DataFrame:
    """Parse CSV lines into ``schema`` columns plus ``malformed_reason`` (NULL for good records).

    Blank lines and, with ``header``, each file's first line are skipped. A record is malformed
    when it does not split into exactly as many fields as the schema (this includes an unclosed
    quote), or a field cannot be read as its declared type (e.g. a date that is not a valid
    YYYY-MM-DD, a non-numeric number). Text fields keep their text as written; empty fields are
    NULL. File and line number columns are kept.
    """
    text = clean_line(F.col(line_column))
    df = lines.withColumn("__text", text).filter(F.length("__text") > 0)
    if header:
        df = df.filter(F.col(line_no_column) != 1)
    n = len(schema.fields)
    shaped = F.col("__text").rlike(record_pattern(n))
    raw_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    parsed = F.from_csv(F.col("__text"), raw_schema.simpleString(), {"escape": '"', "quote": '"'})
    df = df.withColumns({"__shaped": shaped, "__raw": F.when(shaped, parsed)})
    values, bad = [], []
    for f in schema.fields:
        field = F.col(f"__raw.{f.name}")
        field = F.when(field != F.lit(""), field)
        value, unreadable = _typed(field, f.dataType)
        values.append(value.alias(f.name))
        bad.append(F.when(unreadable, F.lit(f"bad_{f.name}")))
    reason = F.when(~F.col("__shaped"), F.lit("field_count_or_quote")).otherwise(F.coalesce(*bad))
    return df.select(F.col(file_column), F.col(line_no_column), F.col(line_column), *values,
                     reason.alias("malformed_reason"))
