"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from pipekit.functions.columns import (
    canonical_event_type,
    epoch_ms_to_timestamp,
    integer_text_to_int,
    parse_decimal_text,
    strip_invisible,
    timestamp_to_epoch_ms,
    utc_date,
    utc_date_from_epoch_ms,
)

__all__ = [
    "canonical_event_type",
    "epoch_ms_to_timestamp",
    "integer_text_to_int",
    "parse_decimal_text",
    "strip_invisible",
    "timestamp_to_epoch_ms",
    "utc_date",
    "utc_date_from_epoch_ms",
]
