"""Scalar column expressions.

Everything here composes built-in functions, so it stays inside whole-stage code generation and
never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when canonicalising text: regex white space plus the
# invisible zero-width characters (zero-width space, non-joiner, joiner, word joiner, BOM).
_SPACE = r"[\s\x{200B}\x{200C}\x{200D}\x{2060}\x{FEFF}]"

# A decimal number: optional sign, digits with optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text holding only an integer.
INTEGER_TEXT = r"^-?[0-9]+$"

_MICROS_PER_DAY = 86_400_000_000
_MILLIS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_invisible(c) -> Column:
    """Remove leading and trailing white space and zero-width characters."""
    return F.regexp_replace(_col(c), rf"^{_SPACE}+|{_SPACE}+$", "")


def canonical_event_type(c) -> Column:
    """Canonical spelling of an event type: invisible padding removed, lower case."""
    return F.lower(strip_invisible(c))


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds (long) to a timestamp."""
    return F.timestamp_millis(_col(c))


def timestamp_to_epoch_ms(c) -> Column:
    """Timestamp to epoch milliseconds."""
    return F.unix_millis(_col(c))


def utc_date(c) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_date_from_epoch_ms(c) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    days = F.floor(_col(c) / F.lit(_MILLIS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def parse_decimal_text(c, precision: int = 38, scale: int = 9) -> Column:
    """Read text as a decimal number; anything that is not a plain number gives null.

    '1e3' is 1000, '-2.5' is -2.5; '', 'n/a', '1,250.00' and null give null.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f"decimal({precision},{scale})"))


def integer_text_to_int(c) -> Column:
    """Text that holds only an integer, as int; anything else (or out of int range) gives null."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
