"""Date expressions for day and week calendars.

Two week numberings are used and they differ near year ends:

* ``year_week``: the ISO week-year times 100 plus the ISO week.  2023-01-01 is
  202252 and 2024-12-30 is 202501.
* ``week_of_year``: a week number 0..53 within the date's calendar year.
  Weeks start on Monday; week 1 is the first week with at least four days in
  the year, and days before it are week 0.  2023-01-01 is 0, 2024-12-30 is 53.
  This is not Spark's ``weekofyear`` (ISO), which wraps to the next year.

All functions are built-in column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(d) -> Column:
    return F.col(d) if isinstance(d, str) else d


def year_week(d) -> Column:
    """ISO week-year * 100 + ISO week number."""
    d = _col(d)
    return (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int")


def week_of_year(d) -> Column:
    """Monday-first week 0..53 of the calendar year; week 1 has at least four days in the year."""
    d = _col(d)
    return F.floor((F.dayofyear(d) - F.weekday(d) + 9) / 7).cast("int")


def day_name(d) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(_col(d), "EEEE")


def day_of_week(d) -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_col(d))


def week_monday(d) -> Column:
    """The Monday on or before the date."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def week_start(d) -> Column:
    """First day of the date's Monday-first week, cut at 1 January of its year."""
    d = _col(d)
    return F.greatest(week_monday(d), F.make_date(F.year(d), F.lit(1), F.lit(1)))


def week_end(d) -> Column:
    """Last day of the date's Monday-first week, cut at 31 December of its year."""
    d = _col(d)
    return F.least(F.date_add(week_monday(d), 6), F.make_date(F.year(d), F.lit(12), F.lit(31)))


def iso_week_bounds(d) -> tuple[Column, Column]:
    """Monday and Sunday of the date's ISO week (not cut at year ends)."""
    monday = week_monday(d)
    return monday, F.date_add(monday, 6)


def whole(number: Column, divisor: int) -> Column:
    """Whole-number division, exact for values that a double cannot hold."""
    return F.call_function("div", number, F.lit(divisor).cast("long"))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(whole(micros - F.pmod(micros, F.lit(micros_per_day)), micros_per_day).cast("int"))
