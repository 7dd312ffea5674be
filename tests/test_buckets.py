"""Bucketed tables: upserts touch only the buckets they change, and comparisons read only those that differ."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from driftsync.operators import diff, merge
from driftsync.plans.sync import TableTask, sync_tables
from driftsync.sources import buckets, snapshots
from driftsync.sources.schemas import LEDGER, LEDGER_KEY, LEDGER_ORDER
from driftsync.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_streaming import same_rows


@pytest.fixture()
def ledger(spark):
    return read_table(spark, data_dir("odd"), "ledger_src"), read_table(spark, data_dir("odd"), "ledger_dst")


def test_upsert_equals_the_merge_and_counts_all_rows(spark, scratch, ledger):
    src, dst = ledger
    root = f"{scratch}/ledger"
    assert buckets.create(dst, root, LEDGER_KEY) == 1
    version, actions = buckets.upsert(src, root, LEDGER, LEDGER_ORDER)
    merged = merge.merge_with_actions(dst, src, LEDGER_KEY, order_by=LEDGER_ORDER)
    assert version == 2 and actions == {r.action: r.rows for r in merge.action_counts(merged).collect()}
    assert same_rows(snapshots.read_current(spark, root, LEDGER), merged.drop(merge.ACTION_COL))
    assert same_rows(snapshots.read_version(spark, root, 1, LEDGER), dst)


def test_a_small_upsert_writes_only_its_buckets(spark, scratch, ledger):
    _, dst = ledger
    root = f"{scratch}/ledger"
    buckets.create(dst, root, LEDGER_KEY)
    one = dst.orderBy(*LEDGER_KEY).limit(1).withColumn("status", F.lit("changed"))
    before = set(Path(root).rglob("part-*.parquet"))
    _, actions = buckets.upsert(one, root, LEDGER)
    assert len(set(Path(root).rglob("part-*.parquet")) - before) == 1
    assert actions == {"inserted": 0, "updated": 1, "unchanged": 0, "retained": dst.count() - 1}
    assert len(buckets.differing_buckets(buckets.manifest(spark, root, 1), buckets.manifest(spark, root, 2))) == 1
    assert same_rows(buckets.row_diff(spark, root, root, LEDGER, 2, 1), one)


def test_differences_by_hash_tree_equal_a_full_comparison(spark, scratch, ledger):
    src, dst = ledger
    for name, rows in (("src", src), ("dst", dst), ("again", dst.orderBy(F.desc("entry_id")))):
        buckets.create(rows, f"{scratch}/{name}", LEDGER_KEY, 40)
    assert same_rows(buckets.row_diff(spark, f"{scratch}/src", f"{scratch}/dst", LEDGER), diff.row_diff(src, dst))
    assert buckets.row_diff(spark, f"{scratch}/dst", f"{scratch}/again", LEDGER).count() == 0
    found = [buckets.manifest(spark, f"{scratch}/{name}") for name in ("dst", "again")]
    assert buckets.differing_buckets(*found) == [] and len(buckets.digest_tree(found[0])) == 3


def test_of_two_writers_each_builds_on_the_other(spark, scratch):
    shape = "id int, v string"
    root = f"{scratch}/table"
    start = spark.createDataFrame([(k, "old") for k in range(50)], shape)
    buckets.create(start, root, ["id"], 4)
    batches = [spark.createDataFrame([(k, name) for k in range(n, 80, 4)], shape) for n, name in enumerate("abcd")]
    with ThreadPoolExecutor(4) as pool:
        versions = [f.result()[0] for f in [pool.submit(buckets.upsert, b, root, start.schema) for b in batches]]
    assert sorted(versions) == [2, 3, 4, 5]
    assert sorted(tuple(r) for r in snapshots.read_current(spark, root, start.schema).collect()) == [(k, "abcd"[k % 4]) for k in range(80)]


def test_empty_tables_and_existing_roots(spark, scratch):
    empty = spark.createDataFrame([], "id int, v string")
    root = f"{scratch}/table"
    buckets.create(empty, root, ["id"], 3)
    assert snapshots.read_current(spark, root, empty.schema).count() == 0
    assert buckets.upsert(empty, root, empty.schema)[1] == dict.fromkeys(merge.ACTIONS, 0)
    buckets.upsert(spark.createDataFrame([(None, "a"), (None, "a"), (1, None)], empty.schema), root, empty.schema)
    assert snapshots.read_current(spark, root, empty.schema).count() == 3
    with pytest.raises(buckets.Conflict):
        buckets.create(empty, root, ["id"])


def test_a_second_sync_reads_only_rows_since_the_mark(spark, scratch, ledger):
    src, dst = ledger
    root, overlap = f"{scratch}/ledger", dt.timedelta(days=3)
    half = src.agg(F.percentile_approx(F.unix_micros("updated_at"), 0.5)).first()[0]
    early = src.where(F.unix_micros("updated_at") <= half)
    buckets.create(dst, root, LEDGER_KEY)
    buckets.upsert_since(early, root, LEDGER, "updated_at", ["batch_no"], overlap)
    assert buckets.manifest(spark, root)["mark"] == half
    buckets.upsert_since(src, root, LEDGER, "updated_at", ["batch_no"], overlap)
    expected = merge.upsert(dst, src, LEDGER_KEY, order_by=LEDGER_ORDER)
    assert same_rows(snapshots.read_current(spark, root, LEDGER), expected)
    _, actions = buckets.upsert_since(src, root, LEDGER, "updated_at", ["batch_no"], overlap)
    assert actions["inserted"] == actions["updated"] == 0 and same_rows(snapshots.read_current(spark, root, LEDGER), expected)
    plan = buckets.rows_since(src, "updated_at", half, overlap)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(updated_at" in plan


@pytest.mark.parametrize("count", [None, 4])
def test_a_stopped_run_goes_on_without_writing_tables_again(spark, scratch, count):
    shape = "id int, v string"
    tables = {name: spark.createDataFrame([(1, name), (2, name)], shape) for name in ("a", "b")}
    tasks = [TableTask("s", name, ["id"]) for name in tables]
    broken = {"b"}

    def read_source(_, name):
        if name in broken:
            raise OSError("source is gone")
        return tables[name].where("id = 1")

    def sync(run):
        return sync_tables(spark, tasks, read_source, lambda _, name: f"{scratch}/{name}", lambda _, name: tables[name], run=run, buckets=count)

    with pytest.raises(OSError):
        sync("monday")
    before = snapshots.versions_committed(spark, f"{scratch}/a")
    broken.clear()
    results = sync("monday")
    assert snapshots.versions_committed(spark, f"{scratch}/a") == before
    assert [(r.table_name, r.counts["unchanged"], r.counts["retained"]) for r in results] == [("a", 1, 1), ("b", 1, 1)]
    sync("tuesday")
    assert len(snapshots.versions_committed(spark, f"{scratch}/a")) == len(before) + 1
