"""Day and week calendars, and row counts of a dated table laid over them.

Calendars are generated with ``spark.range`` (no rows are read); a dated
table is reduced to one count per day with a partial aggregate before it meets
the calendar, so the join is between two relations no larger than the number
of days, whatever the table's size.

Weeks are Monday-first and cut at the year's ends: 1 January starts a week and
31 December ends one.  Each week is labelled with the ISO year-week of its
days, which is not unique across years (202501 covers 2024-12-30..31 and
2025-01-01..05), so the key of a multi-year calendar is (year, week_of_year).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftsync.functions.calendar import (
    day_name,
    day_of_week,
    iso_week_bounds,
    week_end,
    week_of_year,
    week_start,
    year_week,
)


def _date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_spine(spark: SparkSession, start, days: int) -> DataFrame:
    """``days`` consecutive dates from ``start`` in column ``date_column``."""
    first = _date(start)
    return spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_column"))


def year_days(spark: SparkSession, year: int) -> DataFrame:
    """Every date of one calendar year."""
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    return date_spine(spark, first, (last - first).days + 1)


def span_days(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Every date from 1 January of ``first_year`` to 31 December of ``last_year``."""
    first, last = dt.date(first_year, 1, 1), dt.date(last_year, 12, 31)
    return date_spine(spark, first, (last - first).days + 1)


def day_attributes(days: DataFrame, d: str = "date_column") -> DataFrame:
    """Weekday, Monday-first week number and date parts of each date."""
    c = F.col(d)
    return days.select(
        c.alias("date_column"),
        day_name(c).alias("day_name"),
        day_of_week(c).alias("day_of_week"),
        week_of_year(c).alias("week"),
        F.dayofmonth(c).alias("day"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
    )


def date_dimension(spark: SparkSession, year: int) -> DataFrame:
    """One row per date of the year with its calendar attributes."""
    return day_attributes(year_days(spark, year))


def in_date_range(c: Column, first: dt.date, last: dt.date) -> Column:
    """``first <= c <= last`` as a range, which reaches the Parquet scan as a pushed filter."""
    return (c >= F.lit(first)) & (c <= F.lit(last))


def daily_counts(rows: DataFrame, date_col: str, first, last, name: str = "lines") -> DataFrame:
    """Rows per date between ``first`` and ``last`` (both included); dates without rows absent."""
    first, last = _date(first), _date(last)
    c = F.col(date_col)
    return rows.where(in_date_range(c, first, last)).groupBy(c.alias("date_column")).agg(F.count(F.lit(1)).alias(name))


def with_daily_counts(days: DataFrame, counts: DataFrame, name: str = "lines") -> DataFrame:
    """Attach per-day counts to a calendar, 0 where a day has none."""
    return days.join(counts, on="date_column", how="left").withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))


def weeks_of_days(days: DataFrame, count_col: str | None = None) -> DataFrame:
    """Group dates by (year, week_of_year): first and last day, day count and optional sum of counts."""
    c = F.col("date_column")
    aggs = [F.min(c).alias("start_date"), F.max(c).alias("end_date"), F.count(F.lit(1)).cast("int").alias("days")]
    if count_col:
        aggs.append(F.sum(count_col).cast("bigint").alias(count_col))
    grouped = days.groupBy(F.year(c).alias("year"), week_of_year(c).alias("week_of_year")).agg(*aggs)
    return grouped.withColumn("year_week", year_week(F.col("start_date")))


def week_calendar(spark: SparkSession, year: int, counts: DataFrame | None = None) -> DataFrame:
    """One row per Monday-first week of the year, cut at the year's ends.

    Columns: week (ISO label), start_date, start_day_name, end_date,
    end_day_name, and ``lines`` when per-day ``counts`` are given.
    """
    days = year_days(spark, year)
    if counts is not None:
        days = with_daily_counts(days, counts)
    weeks = weeks_of_days(days, "lines" if counts is not None else None)
    out = [
        F.col("year_week").alias("week"),
        "start_date",
        day_name(F.col("start_date")).alias("start_day_name"),
        "end_date",
        day_name(F.col("end_date")).alias("end_day_name"),
    ]
    if counts is not None:
        out.append("lines")
    return weeks.select(*out)


def week_containing(spark: SparkSession, year: int, as_of, counts: DataFrame | None = None) -> DataFrame:
    """The week_calendar row of ``year`` holding ``as_of``, with that day and its weekday.

    No row when ``as_of`` lies outside the year.
    """
    day = _date(as_of)
    weeks = week_calendar(spark, year, counts)
    hit = weeks.where(F.lit(day).between(F.col("start_date"), F.col("end_date")))
    cols = ["week", "start_date", "start_day_name", "end_date", "end_day_name"]
    extra = [F.lit(day).alias("curr_date"), day_name(F.lit(day)).alias("curr_day_name")]
    return hit.select(*cols, *extra, *(["lines"] if counts is not None else []))


def iso_week_of(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the ISO week holding ``as_of`` (plan-time constants)."""
    monday = as_of - dt.timedelta(days=as_of.weekday())
    return monday, monday + dt.timedelta(days=6)


def current_week(spark: SparkSession, as_of: dt.datetime | None = None, rows: DataFrame | None = None, date_col: str = "posted_on") -> DataFrame:
    """One row: ISO year-week label and 'YYYY-MM-DD' text of ``as_of`` (default: now).

    With ``rows``, ``lines`` counts the rows whose ``date_col`` falls in the
    same ISO week.
    """
    if as_of is None:
        clock = F.current_timestamp()
    else:
        clock = F.lit(as_of).cast("timestamp")
    base = spark.range(1).select(
        year_week(F.to_date(clock)).alias("current_week"), F.date_format(clock, "yyyy-MM-dd").alias("date_column")
    )
    if rows is None:
        return base
    if as_of is None:
        monday, sunday = iso_week_bounds(F.current_date())
        in_week = F.col(date_col).between(monday, sunday)
    else:
        first, last = iso_week_of(_date(as_of))
        in_week = in_date_range(F.col(date_col), first, last)
    lines = rows.where(in_week).agg(F.count(F.lit(1)).alias("lines"))
    return base.unionByName(lines, allowMissingColumns=True).agg(
        F.max("current_week").alias("current_week"), F.max("date_column").alias("date_column"), F.max("lines").cast("bigint").alias("lines")
    )


def date_attributes(rows: DataFrame, date_col: str) -> DataFrame:
    """Calendar attributes of each distinct date in ``date_col``."""
    c = F.col(date_col)
    return (
        rows.select(c.alias(date_col))
        .distinct()
        .select(
            c,
            day_name(c).alias("day_name"),
            day_of_week(c).alias("day_of_week"),
            week_of_year(c).alias("week_of_year"),
            year_week(c).alias("year_week"),
            week_start(c).alias("week_start"),
            week_end(c).alias("week_end"),
        )
    )


def rows_per_week(rows: DataFrame, date_col: str, count_name: str = "lines") -> DataFrame:
    """Rows per (calendar year, week_of_year): count, first and last day, and ISO label."""
    c = F.col(date_col)
    grouped = rows.groupBy(F.year(c).alias("year"), week_of_year(c).alias("week_of_year")).agg(
        F.count(F.lit(1)).alias(count_name), F.min(c).alias("first_day"), F.max(c).alias("last_day")
    )
    return grouped.select("year", "week_of_year", year_week(F.col("first_day")).alias("year_week"), count_name, "first_day", "last_day")


def span_week_calendar(spark: SparkSession, first_year: int, last_year: int, counts: DataFrame) -> DataFrame:
    """Week calendar over several years keyed by (year, week_of_year), with per-week row counts."""
    days = with_daily_counts(span_days(spark, first_year, last_year), counts)
    return weeks_of_days(days, "lines").select("year", "week_of_year", "year_week", "start_date", "end_date", "days", "lines")
