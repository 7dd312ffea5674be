"""Versioned writes, the drift gate and the table sync: failures leave destinations unchanged."""

from __future__ import annotations

import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from driftsync.jobs import ledger
from driftsync.jobs import sync as core_sync
from driftsync.jobs.catalog import Catalogs
from driftsync.jobs.sync import run_core_sync
from driftsync.plans.gate import DriftError, compare_catalogs, require_pass
from driftsync.operators import merge
from driftsync.plans.sync import TableTask, sync_table, sync_tables
from driftsync.sources import snapshots
from driftsync.sources.schemas import LEDGER, LEDGER_KEY, LEDGER_ORDER
from driftsync.sources.tables import SchemaMismatch, read_declared, read_table
from tests.conftest import data_dir


def test_versions_become_current_only_when_committed(spark, scratch):
    root = f"{scratch}/t"
    assert snapshots.current_version(spark, root) is None
    first = spark.range(5).toDF("id")
    assert snapshots.commit_version(first, root) == 1
    failing = spark.range(3).toDF("id").withColumn("boom", F.raise_error(F.lit("made-up failure")))
    with pytest.raises(Exception):
        snapshots.commit_version(failing, root)
    assert snapshots.current_version(spark, root) == 1
    assert snapshots.read_current(spark, root).count() == 5
    with pytest.raises(RuntimeError):
        snapshots.commit_version(spark.range(2).toDF("id"), root, expected_rows=3)
    assert snapshots.read_current(spark, root).count() == 5
    assert snapshots.commit_version(spark.range(7).toDF("id"), root, tag={"batch_id": 4}) == 4
    assert snapshots.commit_info(spark, root, 4) == {"rows": 7, "batch_id": 4}


def test_ledger_sync_and_rerun(spark, scratch):
    root = data_dir("odd")
    src, dst = read_table(spark, root, "ledger_src"), read_table(spark, root, "ledger_dst")
    target = f"{scratch}/ledger"
    _, first = sync_table(src, dst, target, LEDGER_KEY, order_by=LEDGER_ORDER)
    written = snapshots.read_current(spark, target, LEDGER)
    assert written.count() == sum(v for k, v in first.items())
    _, second = sync_table(src, written, target, LEDGER_KEY, order_by=LEDGER_ORDER)
    loose = src.where(F.col("entry_id").isNull() | F.col("line_no").isNull()).count()
    assert second["inserted"] == loose and second["updated"] == 0
    assert snapshots.current_version(spark, target) == 2


def test_self_upsert_is_identity(spark, scratch):
    dst = read_table(spark, data_dir("odd"), "ledger_dst")
    target = f"{scratch}/self"
    _, counts = sync_table(dst, dst, target, LEDGER_KEY, order_by=LEDGER_ORDER)
    assert counts == {"inserted": 0, "updated": 0, "unchanged": dst.count(), "retained": 0}
    written = snapshots.read_current(spark, target, LEDGER)
    assert written.exceptAll(dst).count() == 0 and dst.exceptAll(written).count() == 0


def test_gate_failure_raises_with_report_and_writes_nothing(spark, scratch):
    c = Catalogs(spark, data_dir("sf0.01"))
    cmp = compare_catalogs(c.src_tables, c.dst_tables, c.src_columns, c.dst_columns, c.plan)
    with pytest.raises(DriftError) as err:
        require_pass(cmp, f"{scratch}/report")
    assert err.value.drifted_columns > 0
    report = spark.read.parquet(f"{scratch}/report")
    assert report.where("kind = 'column_drift'").count() == err.value.drifted_columns
    assert report.where("kind = 'missing_table'").count() == err.value.missing_tables


def test_core_sync_fails_before_any_write_when_core_drifts(spark, scratch):
    root = data_dir("sf0.001")
    # Made-up drift: the source copy of the core catalog renames one account column.
    altered = Path(scratch) / "altered"
    altered.mkdir()
    for table in Path(root).iterdir():
        if table.name != "source_column_catalog.parquet":
            (altered / table.name).symlink_to(table)
    cols = read_table(spark, root, "source_column_catalog").withColumn(
        "column_name", F.when(F.col("column_name") == "holder_name", F.lit("holder")).otherwise(F.col("column_name"))
    )
    target = altered / "source_column_catalog.parquet"
    cols.coalesce(1).write.parquet(str(target))
    out = f"{scratch}/dest"
    for _ in range(2):  # a second failed run into the same folder reports the drift too
        with pytest.raises(DriftError) as err:
            run_core_sync(spark, str(altered), out)
        assert spark.read.parquet(err.value.report_path).count() > 0
    assert snapshots.current_version(spark, f"{out}/core/account") is None
    assert snapshots.current_version(spark, f"{out}/core/ledger") is None


def test_core_sync_writes_each_table_once_and_rerun_changes_nothing_keyed(spark, scratch):
    root = data_dir("sf0.001")
    out = f"{scratch}/dest"
    first = {(r.table_name, r.action): r.rows for r in run_core_sync(spark, root, out).collect()}
    assert len(first) == 8
    assert snapshots.current_version(spark, f"{out}/core/account") == 1
    second = {(r.table_name, r.action): r.rows for r in run_core_sync(spark, root, out).collect()}
    loose = read_table(spark, root, "ledger_src").where("line_no is null or entry_id is null").count()
    assert second[("account", "inserted")] == 0 and second[("account", "updated")] == 0
    assert second[("ledger", "inserted")] == loose and second[("ledger", "updated")] == 0


def test_declared_read_rejects_other_schemas(spark, scratch):
    path = f"{scratch}/bad.parquet"
    read_table(spark, data_dir("sf0.001"), "ledger_src").drop("memo").withColumn("batch_no", F.col("batch_no").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatch) as err:
        read_declared(spark, path, LEDGER)
    assert "memo" in str(err.value) and "batch_no" in str(err.value)


def test_tables_commit_in_name_order_even_if_the_first_is_slow(spark, scratch):
    committed = []
    frame = spark.createDataFrame([(1, "a")], "id int, v string")
    tasks = [TableTask("core", name, ["id"]) for name in ("c", "a", "b")]

    def source(schema, table):
        if table == "a":
            time.sleep(3)
        return frame

    results = sync_tables(spark, tasks, source, lambda s, t: f"{scratch}/{t}", lambda s, t: frame)
    for name in ("a", "b", "c"):
        marker = Path(snapshots.version_path(f"{scratch}/{name}", 1)) / snapshots.MARKER
        committed.append(marker.stat().st_mtime_ns)
    assert committed == sorted(committed) and [r.table_name for r in results] == ["a", "b", "c"]


def test_core_table_without_snapshot_files_stops_the_sync(spark, scratch, monkeypatch):
    monkeypatch.delitem(core_sync.CORE_SNAPSHOTS, "ledger")
    with pytest.raises(LookupError):
        run_core_sync(spark, data_dir("sf0.001"), scratch)
    assert snapshots.current_version(spark, f"{scratch}/core/account") is None


def test_estimate_of_changed_lines_is_within_two_percent(spark, scratch):
    # Made up: a destination that already took the extract, but for a few lines.
    root = data_dir("sf0.01")
    taken = merge.upsert(read_table(spark, root, "ledger_dst"), read_table(spark, root, "ledger_src").where("line_no IS NOT NULL"), LEDGER_KEY, LEDGER_ORDER)
    taken.where("pmod(xxhash64(entry_id, line_no), 500) > 0").write.parquet(f"{scratch}/ledger_dst.parquet")
    (Path(scratch) / "ledger_src.parquet").symlink_to(Path(root) / "ledger_src.parquet")
    for folder in (root, scratch):
        exact = sum(r.rows for r in ledger.upsert_counts_ledger(spark, folder).collect() if r.action in ("inserted", "updated"))
        assert ledger.approx_changed_lines(spark, folder).first().changed_estimate == pytest.approx(exact, rel=0.02)
