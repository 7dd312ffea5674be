"""Change feeds, keyless appends, rate periods and value checks."""

from __future__ import annotations

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from driftsync.jobs import checks, desk, ledger
from driftsync.operators import changes, diff, limits, merge, periods
from driftsync.sources import buckets, snapshots
from driftsync.sources.schemas import DESK_VISIT, LEDGER, LEDGER_KEY, LEDGER_ORDER
from driftsync.sources.tables import read_table
from driftsync.streaming import ledger as streams
from tests.conftest import data_dir
from tests.test_streaming import same_rows


def test_a_feed_replays_and_undoes_the_upsert(spark, scratch):
    src, dst = (read_table(spark, data_dir("odd"), f"ledger_{side}") for side in ("src", "dst"))
    ledger.write_with_changes(src, dst, f"{scratch}/ledger")
    feed = changes.change_feed(snapshots.read_current(spark, f"{scratch}/ledger"), LEDGER.fieldNames())
    written = snapshots.read_current(spark, f"{scratch}/ledger", LEDGER)
    assert same_rows(written, merge.upsert(dst, src, LEDGER_KEY, order_by=LEDGER_ORDER))
    assert same_rows(changes.replay(dst, feed), written) and same_rows(changes.undo(written, feed), dst)


def test_visits_are_never_copied_twice(spark, scratch):
    src, dst = (read_table(spark, data_dir("odd"), f"desk_visit_{side}") for side in ("src", "dst"))
    buckets.create(dst, f"{scratch}/visit", [], 4)
    with ThreadPoolExecutor(2) as pool:
        added = [f.result() for f in [pool.submit(desk.sync_visits, spark, src, f"{scratch}/visit") for _ in range(2)]]
    assert sorted(added)[0] == 0 < sorted(added)[1] and desk.sync_visits(spark, src, f"{scratch}/visit") == 0
    assert same_rows(snapshots.read_current(spark, f"{scratch}/visit", DESK_VISIT), desk.append_new_visits(spark, data_dir("odd")))


def test_days_find_their_period_in_an_irregular_calendar(spark):
    rng, first = random.Random(9), dt.date(2020, 1, 1)
    starts = [(k % 3, first + dt.timedelta(days=d)) for k in range(3) for d in rng.sample(range(1500), 12)]
    days = [(rng.randrange(4), first + dt.timedelta(days=rng.randrange(-50, 1700))) for _ in range(400)]
    spans = periods.consecutive_periods(spark.createDataFrame(starts, "desk int, since date"), ["desk"], "since", "until")
    found = periods.with_period(spark.createDataFrame(days, "desk int, day date"), spans, ["desk"], "day", "since", "until", bin_days=20)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    expected = [(d, day, max((s for k, s in starts if k == d and s <= day), default=None)) for d, day in days]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_value_differences_of_two_tables(spark):
    shape = "id int, part int, name string, amount decimal(9,2)"
    src = spark.createDataFrame([(1, 1, "it's", None), (1, 2, "same", None), (2, 1, "new", None), (3, None, "loose", None)], shape)
    dst = spark.createDataFrame([(1, 1, "", None), (1, 2, "same", None), (4, 1, "old", None), (3, None, "loose", None)], shape)
    found = sorted((tuple(r) for r in diff.value_diff(src, dst, ["id", "part"]).collect()), key=repr)
    assert found == [
        ("(1, 1)", "value", "name", "'it''s'", "''"), ("(2, 1)", "source_only", None, None, None), ("(3, null)", "dest_only", None, None, None),
        ("(3, null)", "source_only", None, None, None), ("(4, 1)", "dest_only", None, None, None),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_value_differences_agree_with_the_upsert_counts(spark, folder):
    found = checks.snapshot_value_diff(spark, data_dir(folder)).where("table_name = 'ledger'")
    counts = {r.action: r.rows for r in ledger.upsert_counts_ledger(spark, data_dir(folder)).collect()}
    assert found.where("difference = 'source_only'").count() == counts["inserted"]
    assert found.where("difference = 'dest_only'").count() == counts["retained"]
    assert found.where("difference = 'value'").select("row_key").distinct().count() == counts["updated"]


def test_values_that_do_not_fit(spark):
    rows = spark.createDataFrame([("abc  ", None, 1), ("abcd", "é" * 40_000, 2), ("  ab", "x", None), ("abcd", None, 3), ("日本語", "", 4)], "code string, note string, n int")
    found = limits.unfit_values(rows, [("code", "varchar(3)", "YES"), ("note", "text", "YES"), ("n", "int", "NO"), ("gone", "int", "NO")])
    assert {tuple(r) for r in found.collect()} == {("code", "abcd", 2), ("code", "  ab", 1), ("note", "é" * 40_000, 1), ("n", None, 1)}


def test_streamed_rows_of_the_hour_that_summer_time_repeats_both_stay(spark, scratch):
    rows = spark.sql("SELECT timestamp_seconds(s) AS at FROM VALUES (1729989000), (1729992600), (1729992600) AS t(s)")
    rows.write.parquet(f"{scratch}/rows")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        stream = streams.read_stream(spark, f"{scratch}/rows", rows.schema)
        streams.run_to_end(streams.start_dedupe(stream, f"{scratch}/out", f"{scratch}/ckpt"))
        assert spark.read.parquet(f"{scratch}/out").count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
