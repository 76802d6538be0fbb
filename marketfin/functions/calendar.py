"""Calendar attributes computed in UTC without reading the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, by integer arithmetic."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def date_key(ts: Column | str) -> Column:
    """'yyyy-MM-dd' text of the UTC date of a timestamp, NULL for NULL."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def calendar_columns(date_id: Column | str) -> dict[str, Column]:
    """Calendar attributes of a 'yyyy-MM-dd' key, as named columns.

    Sunday is day 1 of the week; month and day names are full English words.
    """
    d = F.to_date(_col(date_id), "yyyy-MM-dd")
    return {
        "full_date": d,
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "day": F.dayofmonth(d),
        "day_of_week": F.dayofweek(d),
        "day_name": F.date_format(d, "EEEE"),
    }


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """(later − earlier) in days as a double, from microsecond timestamps."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(_MICROS_PER_DAY))
