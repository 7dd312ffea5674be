"""Week numbering and calendar frames against a brute-force Python calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from driftsync.functions.calendar import day_name, day_of_week, week_end, week_of_year, week_start, year_week
from driftsync.operators import calendar as cal

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def python_week_of_year(d: dt.date) -> int:
    """Monday-first week of the calendar year; week 1 is the first week with four days in the year."""
    jan1 = dt.date(d.year, 1, 1)
    first_monday_week_start = jan1 - dt.timedelta(days=jan1.weekday())
    week = (d - first_monday_week_start).days // 7
    return week + 1 if jan1.weekday() <= 3 else week


def python_expected(d: dt.date):
    iso_year, iso_week, _ = d.isocalendar()
    monday = d - dt.timedelta(days=d.weekday())
    start = max(monday, dt.date(d.year, 1, 1))
    end = min(monday + dt.timedelta(days=6), dt.date(d.year, 12, 31))
    return (
        d,
        iso_year * 100 + iso_week,
        python_week_of_year(d),
        DAY_NAMES[d.weekday()],
        (d.isoweekday() % 7) + 1,
        start,
        end,
    )


def test_week_functions_over_a_full_400_year_cycle(spark):
    first = dt.date(1900, 1, 1)
    days = 146_097
    frame = cal.date_spine(spark, first, days)
    d = F.col("date_column")
    got = frame.select(d, year_week(d), week_of_year(d), day_name(d), day_of_week(d), week_start(d), week_end(d)).collect()
    want = [python_expected(first + dt.timedelta(days=i)) for i in range(days)]
    assert sorted(tuple(r) for r in got) == want


def test_documented_examples(spark):
    cases = {
        "2020-12-31": (202053, 53, "Thursday", 5),
        "2021-01-01": (202053, 0, "Friday", 6),
        "2023-01-01": (202252, 0, "Sunday", 1),
        "2023-01-02": (202301, 1, "Monday", 2),
        "2023-06-15": (202324, 24, "Thursday", 5),
        "2023-12-31": (202352, 52, "Sunday", 1),
        "2024-02-29": (202409, 9, "Thursday", 5),
        "2024-12-30": (202501, 53, "Monday", 2),
        "2025-01-01": (202501, 1, "Wednesday", 4),
    }
    rows = spark.createDataFrame([(dt.date.fromisoformat(k),) for k in cases], "d date")
    d = F.col("d")
    got = {r[0].isoformat(): tuple(r[1:]) for r in rows.select(d, year_week(d), week_of_year(d), day_name(d), day_of_week(d)).collect()}
    assert got == cases


def test_week_calendar_2023(spark):
    weeks = cal.week_calendar(spark, 2023).orderBy("start_date").collect()
    assert len(weeks) == 53
    assert (weeks[0].week, weeks[0].start_date, weeks[0].end_date) == (202252, dt.date(2023, 1, 1), dt.date(2023, 1, 1))
    days = sum((w.end_date - w.start_date).days + 1 for w in weeks)
    assert days == 365
    assert all(w.start_date.year == w.end_date.year == 2023 for w in weeks)


def test_week_containing(spark):
    def lookup(day):
        return [tuple(r)[:4] for r in cal.week_containing(spark, 2023, day).collect()]

    assert lookup(dt.date(2023, 1, 1)) == [(202252, dt.date(2023, 1, 1), "Sunday", dt.date(2023, 1, 1))]
    assert lookup(dt.date(2023, 6, 15)) == [(202324, dt.date(2023, 6, 12), "Monday", dt.date(2023, 6, 18))]
    assert lookup(dt.date(2023, 12, 31)) == [(202352, dt.date(2023, 12, 25), "Monday", dt.date(2023, 12, 31))]
    assert lookup(dt.date(2024, 1, 1)) == []


def test_current_week_without_a_pinned_clock_is_today(spark):
    row = cal.current_week(spark).first()
    today = dt.datetime.now(dt.timezone.utc).date()
    iso = today.isocalendar()
    assert row.date_column in {today.isoformat(), (today - dt.timedelta(days=1)).isoformat(), (today + dt.timedelta(days=1)).isoformat()}
    assert row.current_week // 100 in {iso[0] - 1, iso[0], iso[0] + 1}


def test_span_calendar_counts_every_row_in_span(spark):
    rows = spark.createDataFrame(
        [(dt.date(2019, 1, 1),), (dt.date(2024, 12, 30),), (dt.date(2024, 12, 30),), (dt.date(2026, 1, 1),), (None,)], "posted_on date"
    )
    counts = cal.daily_counts(rows, "posted_on", dt.date(2019, 1, 1), dt.date(2025, 12, 31))
    weeks = cal.span_week_calendar(spark, 2019, 2025, counts)
    assert weeks.agg(F.sum("lines")).first()[0] == 3
    assert weeks.agg(F.sum("days")).first()[0] == (dt.date(2025, 12, 31) - dt.date(2019, 1, 1)).days + 1
    assert weeks.select("year", "week_of_year").distinct().count() == weeks.count()
