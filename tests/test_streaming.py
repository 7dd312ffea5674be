"""Streaming jobs equal their batch counterparts whatever the batch split, across restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from driftsync.jobs import streams as jobs
from driftsync.operators import merge
from driftsync.operators.calendar import rows_per_week
from driftsync.sources import snapshots
from driftsync.sources.schemas import LEDGER, LEDGER_KEY, LEDGER_ORDER
from driftsync.sources.tables import read_table
from driftsync.streaming import ledger as streams
from tests.conftest import data_dir


def split_extract(spark, scratch, parts):
    """The odd extract written as several files, older versions spread across them."""
    src = read_table(spark, data_dir("odd"), "ledger_src")
    folder = f"{scratch}/extract"
    src.repartition(parts).write.parquet(folder)
    return src, folder


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_upsert_matches_batch_upsert_across_a_restart(spark, scratch):
    src, folder = split_extract(spark, scratch, 5)
    dst = read_table(spark, data_dir("odd"), "ledger_dst")
    target, checkpoint = f"{scratch}/dest", f"{scratch}/ckpt"
    stream = streams.read_stream(spark, folder, LEDGER, files_per_trigger=2)
    streams.run_to_end(streams.start_upsert(stream, dst, target, LEDGER_KEY, LEDGER_ORDER, checkpoint))
    # A restart on the same checkpoint finds nothing new and changes nothing.
    before = snapshots.current_version(spark, target)
    streams.run_to_end(streams.start_upsert(streams.read_stream(spark, folder, LEDGER), dst, target, LEDGER_KEY, LEDGER_ORDER, checkpoint))
    assert snapshots.current_version(spark, target) == before
    expected = merge.upsert(dst, src, LEDGER_KEY, order_by=LEDGER_ORDER)
    assert same_rows(snapshots.read_current(spark, target, LEDGER), expected)


def test_stream_dedupe_and_week_counts(spark, scratch):
    src, folder = split_extract(spark, scratch, 4)
    out, ckpt = f"{scratch}/dedupe", f"{scratch}/ckpt1"
    streams.run_to_end(streams.start_dedupe(streams.read_stream(spark, folder, LEDGER, 1), out, ckpt))
    assert same_rows(spark.read.schema(LEDGER).parquet(out), src.distinct())
    weeks, ckpt2 = f"{scratch}/weeks", f"{scratch}/ckpt2"
    streams.run_to_end(streams.start_week_counts(streams.read_stream(spark, folder, LEDGER, 1), "posted_on", weeks, ckpt2))
    assert same_rows(snapshots.read_current(spark, weeks), rows_per_week(src, "posted_on"))


def test_stream_quarantine_splits_every_row_once(spark, scratch):
    src, folder = split_extract(spark, scratch, 3)
    clean, held = f"{scratch}/clean", f"{scratch}/held"
    streams.run_to_end(*streams.start_quarantine(streams.read_stream(spark, folder, LEDGER, 1), LEDGER_KEY, clean, held, f"{scratch}/ckpt"))
    loose = src.where("entry_id is null or line_no is null")
    assert same_rows(spark.read.schema(LEDGER).parquet(held), loose)
    assert same_rows(spark.read.schema(LEDGER).parquet(clean), src.exceptAll(loose))


def test_stream_upsert_counts_per_batch(spark, scratch):
    src, folder = split_extract(spark, scratch, 5)
    dst = read_table(spark, data_dir("odd"), "ledger_dst")
    batch_counts = {r.action: r.rows for r in merge.action_counts(merge.merge_with_actions(dst, src, LEDGER_KEY, order_by=LEDGER_ORDER)).collect()}

    # Everything in one micro-batch: the counts equal the batch upsert's.
    one = f"{scratch}/one"
    streams.run_to_end(streams.start_upsert(streams.read_stream(spark, folder, LEDGER), dst, one, LEDGER_KEY, LEDGER_ORDER, f"{scratch}/ck1"))
    counts = streams.batch_action_counts(spark, one)
    assert {b for b, _, _ in counts} == {0}
    assert {a: n for _, a, n in counts} == batch_counts

    # Two files per batch: each batch's counts add up to the rows it committed.
    many = f"{scratch}/many"
    streams.run_to_end(streams.start_upsert(streams.read_stream(spark, folder, LEDGER, 2), dst, many, LEDGER_KEY, LEDGER_ORDER, f"{scratch}/ck2"))
    counts = streams.batch_action_counts(spark, many)
    batches = sorted({b for b, _, _ in counts})
    assert batches == [0, 1, 2]
    versions = snapshots.versions_committed(spark, many)[1:]
    for batch, version in zip(batches, versions):
        assert sum(n for b, _, n in counts if b == batch) == snapshots.committed_rows(spark, many, version)
    # A new key is inserted in the first batch that carries it, and updated or unchanged after.
    assert sum(n for _, a, n in counts if a == "inserted") == batch_counts["inserted"]


def test_stream_upsert_late_older_version_and_initial_rows(spark, scratch):
    shape = "id int, v int, s string"
    folder = f"{scratch}/arrivals"
    # Batch 0 brings version 5 of key 1; batch 1 a late version 3 of key 1 and key 2.
    spark.createDataFrame([(1, 5, "a5")], shape).coalesce(1).write.parquet(folder)
    spark.createDataFrame([(1, 3, "a3"), (2, 1, "b1"), (None, 0, "loose")], shape).coalesce(1).write.mode("append").parquet(folder)
    # Destination rows never came from the source, so any source version replaces them.
    initial = spark.createDataFrame([(1, 9, "d9"), (2, 7, "d7"), (3, 1, "c")], shape)
    target = f"{scratch}/dest"
    stream = streams.read_stream(spark, folder, initial.schema, files_per_trigger=1)
    streams.run_to_end(streams.start_upsert(stream, initial, target, ["id"], ["v"], f"{scratch}/ck"))
    final = sorted((tuple(r) for r in snapshots.read_current(spark, target, initial.schema).collect()), key=repr)
    assert final == sorted([(1, 5, "a5"), (2, 1, "b1"), (3, 1, "c"), (None, 0, "loose")], key=repr)
    counts = {(b, a): n for b, a, n in streams.batch_action_counts(spark, target)}
    assert {a: counts[(0, a)] for a in merge.ACTIONS} == {"inserted": 0, "updated": 1, "unchanged": 0, "retained": 2}
    assert {a: counts[(1, a)] for a in merge.ACTIONS} == {"inserted": 1, "updated": 1, "unchanged": 1, "retained": 1}


def test_a_batch_and_the_table_are_scanned_once_and_rows_without_a_full_key_meet_none(spark, scratch):
    shape = "k int, line int, v int"
    stored = [(1, 1, 9, False), (2, 1, 5, True), (3, 1, 5, True), (None, 1, 4, False), (None, 1, 4, True)]
    arriving = [(1, 1, 2), (2, 1, 3), (2, 1, 6), (3, 1, 4), (4, None, None), (None, 1, 4), (None, 1, 4), (5, 1, None)]
    spark.createDataFrame(stored, f"{shape}, {streams.SOURCED} boolean").write.parquet(f"{scratch}/stored")
    spark.createDataFrame(arriving, shape).write.parquet(f"{scratch}/arriving")
    current, rows = spark.read.parquet(f"{scratch}/stored"), spark.read.parquet(f"{scratch}/arriving")
    merged = streams.merge_newer(current, rows, ["k", "line"], ["v"])
    assert merged._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
    loose = [(4, None, None, True, "inserted"), (None, 1, 4, False, "retained"), (None, 1, 4, True, "retained"), *2 * [(None, 1, 4, True, "inserted")]]
    keyed = [(1, 1, 2, True, "updated"), (2, 1, 6, True, "updated"), (3, 1, 5, True, "unchanged"), (5, 1, None, True, "inserted")]
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(loose + keyed, key=repr)
    # Without a key, every row stays a row of its own.
    assert streams.merge_newer(current, rows, [], ["k", "line", "v"]).count() == len(stored) + len(arriving)


def test_two_extracts_with_their_own_checkpoints_both_reach_the_destination(spark, scratch):
    shape = "id int, v int, s string"
    initial = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], shape)
    for number, arrivals in enumerate([[(1, 2, "A")], [(2, 2, "B"), (3, 1, "new")]]):
        spark.createDataFrame(arrivals, shape).write.parquet(f"{scratch}/extract{number}")
        stream = streams.read_stream(spark, f"{scratch}/extract{number}", initial.schema)
        streams.run_to_end(streams.start_upsert(stream, initial, f"{scratch}/dest", ["id"], ["v"], f"{scratch}/ck{number}"))
    final = sorted(tuple(r) for r in snapshots.read_current(spark, f"{scratch}/dest", initial.schema).collect())
    assert final == [(1, 2, "A"), (2, 2, "B"), (3, 1, "new")]


def extract_of_many_files(spark, root, files=10):
    """A ledger extract of one file per delivery, made up for the tests: each repeats lines of the one before, some of them older."""
    day = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)

    def line(entry, age, batch):
        at = day + dt.timedelta(days=age)
        return (entry, None if entry % 7 == 0 else 1, 5, dt.date(2024, 1, 1) + dt.timedelta(days=entry), at, Decimal(age), "EUR", f"v{age}", "open", at, batch)

    for k in range(files):
        rows = [line(k, 3, 1), line(k + 1, 3, 1), line(k + 1, k % 5, 2)]
        spark.createDataFrame(rows, LEDGER).coalesce(1).write.mode("append").parquet(f"{root}/ledger_src.parquet")
    spark.createDataFrame([line(2, 9, 0), line(90, 1, 0)], LEDGER).coalesce(1).write.parquet(f"{root}/ledger_dst.parquet")
    return read_table(spark, root, "ledger_src"), read_table(spark, root, "ledger_dst")


def batches_run(result, sink):
    """How many micro-batches the query behind a job's result has committed."""
    run = result.inputFiles()[0].removeprefix("file://").split(f"/{sink}/")[0]
    return len([name for name in os.listdir(f"{run}/_checkpoint/commits") if name.isdigit()])


def test_stream_upsert_rewrites_the_table_as_often_for_many_files_as_for_few(spark, scratch):
    src, dst = extract_of_many_files(spark, scratch)
    result = jobs.stream_upsert_ledger(spark, scratch)
    assert same_rows(result, merge.upsert(dst, src, LEDGER_KEY, order_by=LEDGER_ORDER))
    assert 1 < batches_run(result, "core") <= jobs.BATCHES


def test_stream_week_counts_visit_their_state_as_often_for_many_files_as_for_few(spark, scratch):
    src, _ = extract_of_many_files(spark, scratch)
    result = jobs.stream_ledger_week_counts(spark, scratch)
    assert same_rows(result, rows_per_week(src, "posted_on"))
    assert 1 < batches_run(result, "weeks") <= jobs.BATCHES


def test_stream_dedupe_visits_its_state_as_often_for_many_files_as_for_few(spark, scratch):
    src, _ = extract_of_many_files(spark, scratch)
    result = jobs.stream_dedupe_ledger(spark, scratch)
    assert same_rows(result, src.distinct())
    assert 1 < batches_run(result, "rows") <= jobs.BATCHES
