"""Hire-date and reporting-period parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from folhaflow.functions.text import normalize_text

_DMY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_SIX_DIGITS = r"^[0-9]{6}$"


def _src(c, cleaned):
    col = F.col(c) if isinstance(c, str) else c
    return col if cleaned else normalize_text(col)


def parse_hire_date(raw: Column | str, *, cleaned: bool = False) -> Column:
    """Day/month/year text to a date; impossible or malformed dates are NULL.

    One- or two-digit day and month and a four-digit year at least 0001 are
    required; leap years follow the proleptic Gregorian calendar.
    """
    t = _src(raw, cleaned)
    year_ok = F.substring_index(t, "/", -1) != "0000"
    return F.when(t.rlike(_DMY) & year_ok, F.try_to_date(t, "d/M/yyyy"))


def period_text(raw: Column | str, *, cleaned: bool = False) -> Column:
    """The period text when it is exactly six ASCII digits, else NULL."""
    t = _src(raw, cleaned)
    return F.when(t.rlike(_SIX_DIGITS), t)


def period_date(raw: Column | str, *, cleaned: bool = False) -> Column:
    """First day of a YYYYMM period; NULL for an impossible month or year 0000."""
    t = period_text(raw, cleaned=cleaned)
    year = F.substring(t, 1, 4).cast("int")
    month = F.substring(t, 5, 2).cast("int")
    valid = t.isNotNull() & month.between(1, 12) & (year >= 1)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def month_end(first_day: Column | str) -> Column:
    """Last day of the month of a date."""
    c = F.col(first_day) if isinstance(first_day, str) else first_day
    return F.last_day(c)


def period_of(date_col: Column | str) -> Column:
    """YYYYMM text of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyyMM")
