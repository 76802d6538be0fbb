"""Parsing of raw export text.

Raw exports carry every value as text, with dirty values mixed in.  These
expressions turn text into typed values and give NULL for anything that does
not match the expected shape, so they never raise, whatever the session's ANSI
setting.  They are plain Spark expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers: optional sign, digits, an optional fraction that is truncated.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
# Plain decimal numbers: no thousands separators, exponents, NaN or infinity.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# ISO-8601 date, optionally followed by a time, a fraction and a zone offset.
TIMESTAMP_TEXT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
                  r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?"
                  r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Text to int: surrounding spaces ignored, a fraction truncated toward
    zero ('1.5' is 1, '-2.7' is -2); anything else, or an overflow, is NULL."""
    text = F.trim(_col(c))
    whole = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(INTEGER_TEXT), whole.try_cast("int"))


def parse_number(c: Column | str) -> Column:
    """Text to double for plain decimal numbers, surrounding spaces ignored.

    '12.50' and '-15.00' parse; 'abc', 'NaN', '1,234.50' and '1.234,50' are
    NULL.  Values keep their decimal digits exactly when cast to ``MONEY``.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def parse_timestamp(c: Column | str) -> Column:
    """ISO-8601 text to a timestamp, reading text without a zone as UTC.

    Accepts 'yyyy-MM-dd', optionally followed by a space or 'T', 'HH:mm:ss',
    a fraction and a zone ('Z', '+03:00', '+0300', '-03').  Other shapes and
    impossible dates ('2022-02-30') give NULL.  The zone is written out
    explicitly before the cast, so the result does not depend on the session
    time zone.
    """
    text = _col(c)
    day = F.regexp_extract(text, TIMESTAMP_TEXT, 1)
    time = F.regexp_extract(text, TIMESTAMP_TEXT, 2)
    fraction = F.regexp_extract(text, TIMESTAMP_TEXT, 3)
    zone = F.regexp_extract(text, TIMESTAMP_TEXT, 4)
    normalized = F.concat(
        day, F.lit("T"),
        F.when(time == "", F.lit("00:00:00")).otherwise(time),
        fraction,
        F.when(zone == "", F.lit("Z")).otherwise(zone))
    return F.when(text.rlike(TIMESTAMP_TEXT), normalized.try_cast("timestamp"))


def is_blank_id(c: Column | str) -> Column:
    """True for a NULL or empty identifier.  White space alone is an id."""
    col = _col(c)
    return col.isNull() | (col == "")
