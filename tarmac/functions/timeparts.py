"""Instants, durations and calendar parts.

Dates are taken in the session time zone, which :func:`tarmac.configure` pins
to UTC, so a departure at 2020-01-02 05:00+09:00 falls on 2020-01-01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions._cols import col_of

_MICROS_PER_MINUTE = 60_000_000.0
_MICROS_PER_DAY = 86_400_000_000.0


def to_instant(c: Column | str) -> Column:
    """Type a value as an instant; unparseable text fails under ANSI mode."""
    return col_of(c).cast("timestamp")


def _micros(c: Column | str) -> Column:
    return F.unix_micros(to_instant(c))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in signed, fractional, unrounded minutes; NULL if either is NULL."""
    return (_micros(end) - _micros(start)) / F.lit(_MICROS_PER_MINUTE)


def days_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in signed, fractional days; NULL if either is NULL."""
    return (_micros(end) - _micros(start)) / F.lit(_MICROS_PER_DAY)


def date_key(c: Column | str) -> Column:
    """The date of a date or instant as the integer yyyymmdd."""
    d = F.to_date(col_of(c))
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def month_key(c: Column | str) -> Column:
    """The month of a date or instant as the integer yyyymm."""
    d = F.to_date(col_of(c))
    return F.year(d) * 100 + F.month(d)


def date_parts(d: Column | str) -> dict[str, Column]:
    """Year, month, day of month and ISO weekday (Monday 1 .. Sunday 7)."""
    d = col_of(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": F.weekday(d) + 1,
    }


def date_names(d: Column | str) -> dict[str, Column]:
    """English day and month names, blank-padded to nine characters ('Friday   ')."""
    d = col_of(d)
    return {
        "day_name": F.rpad(F.date_format(d, "EEEE"), 9, " "),
        "month_name": F.rpad(F.date_format(d, "MMMM"), 9, " "),
    }


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday; false otherwise, NULL input included."""
    return F.coalesce((F.weekday(col_of(d)) + 1).isin(6, 7), F.lit(False))
