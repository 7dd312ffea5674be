"""Calendar jobs: day and week calendars with the ledger extract's row counts laid over them.

Counts include every delivered row (repeats and all versions): they measure the
extract's volume per day or week, which is what a loader sizes batches by.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftsync.operators import calendar as cal
from driftsync.sources.tables import read_plain, read_table

SPINE_START = dt.date(2023, 1, 1)
SPINE_DAYS = 4096
CALENDAR_YEAR = 2023
LOOKUP_DAY = dt.date(2023, 6, 15)
PINNED_CLOCK = dt.datetime(2024, 12, 30, 12, 0, 0, tzinfo=dt.timezone.utc)
SPAN_YEARS = (2019, 2025)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_src")


def _year_counts(spark: SparkSession, root: str, year: int) -> DataFrame:
    return cal.daily_counts(_ledger(spark, root), "posted_on", dt.date(year, 1, 1), dt.date(year, 12, 31))


def date_spine(spark: SparkSession, root: str, start: dt.date = SPINE_START, days: int = SPINE_DAYS) -> DataFrame:
    """Ledger rows per day for ``days`` consecutive days from ``start``, empty days included."""
    last = start + dt.timedelta(days=days - 1)
    counts = cal.daily_counts(_ledger(spark, root), "posted_on", start, last)
    return cal.with_daily_counts(cal.date_spine(spark, start, days), counts).select("date_column", "lines")


def date_dimension(spark: SparkSession, root: str, year: int = CALENDAR_YEAR) -> DataFrame:
    """Every day of the year with weekday, week number, date parts and ledger rows."""
    return cal.with_daily_counts(cal.date_dimension(spark, year), _year_counts(spark, root, year))


def week_calendar(spark: SparkSession, root: str, year: int = CALENDAR_YEAR) -> DataFrame:
    """Weeks of the year cut at its ends, with their ledger rows."""
    return cal.week_calendar(spark, year, _year_counts(spark, root, year))


def week_containing(spark: SparkSession, root: str, year: int = CALENDAR_YEAR, as_of: dt.date = LOOKUP_DAY) -> DataFrame:
    """The week of ``year`` holding ``as_of``, with that day, its weekday and the week's ledger rows."""
    return cal.week_containing(spark, year, as_of, _year_counts(spark, root, year))


def current_week(spark: SparkSession, root: str, as_of: dt.datetime = PINNED_CLOCK) -> DataFrame:
    """ISO year-week label, date text and ledger rows of the week holding the (pinned) clock."""
    return cal.current_week(spark, as_of, _ledger(spark, root), "posted_on")


def ledger_date_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of every distinct posting date."""
    return cal.date_attributes(_ledger(spark, root), "posted_on")


def ledger_lines_per_week(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows per calendar-year week with the first and last posting day."""
    return cal.rows_per_week(_ledger(spark, root), "posted_on")


def calendar_span_weeks(spark: SparkSession, root: str, years: tuple[int, int] = SPAN_YEARS) -> DataFrame:
    """Week calendar over several years, keyed by (year, week_of_year), with ledger rows."""
    first, last = years
    counts = cal.daily_counts(_ledger(spark, root), "posted_on", dt.date(first, 1, 1), dt.date(last, 12, 31))
    return cal.span_week_calendar(spark, first, last, counts)


def _order_dates(spark: SparkSession, root: str) -> DataFrame:
    orders = read_plain(spark, root, "orders")
    return orders.select("o_orderkey", F.to_date("o_orderdate").alias("order_date"))


def orders_week_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Orders per calendar-year week of the order date."""
    return cal.rows_per_week(_order_dates(spark, root), "order_date", count_name="orders")


def orders_date_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Week and weekday attributes of each order's date."""
    from driftsync.functions.calendar import day_name, day_of_week, week_of_year, year_week

    d = F.col("order_date")
    return _order_dates(spark, root).select(
        "o_orderkey",
        week_of_year(d).alias("week_of_year"),
        year_week(d).alias("year_week"),
        day_name(d).alias("day_name"),
        day_of_week(d).alias("day_of_week"),
    )
