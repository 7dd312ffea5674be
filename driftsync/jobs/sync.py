"""The whole sync of the core schema: gate on catalog drift, then upsert each core table.

Steps: read the catalogs and snapshots with declared schemas; compare the
catalogs restricted to schema ``core`` and stop with :class:`DriftError`
before any write if a table is missing or a column drifted; otherwise write
each core table of the work list, in name order, as one committed version of
its destination, and report the per-action counts of those writes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from driftsync.jobs.catalog import Catalogs
from driftsync.plans.sync import counts_frame, plan_work, sync_tables
from driftsync.session import new_run_dir
from driftsync.sources.schemas import DECLARED, LEDGER_ORDER, SYNC_PLAN
from driftsync.sources.tables import read_table

CORE = "core"
# Snapshot files of each core table: (source file, destination file).
CORE_SNAPSHOTS = {"account": ("account_src", "account_dst"), "ledger": ("ledger_src", "ledger_dst")}
# Versions of one ledger line stamped with the same time are ordered by delivery batch.
TIE_BREAKERS = {"ledger": [c for c in LEDGER_ORDER if c != "updated_at"]}


def run_core_sync(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Gate and sync the core tables into versioned destinations under ``target``."""
    c = Catalogs(spark, root)
    tasks = plan_work(
        c.src_tables, c.dst_tables, c.src_columns, c.dst_columns, c.plan, schemas=[CORE], report_dir=f"{target}/_drift_report/{uuid.uuid4().hex[:12]}"
    )
    unknown = [t.table_name for t in tasks if t.table_name not in CORE_SNAPSHOTS]
    if unknown:
        raise LookupError(f"no snapshot files are known for core tables {unknown}; nothing was written")
    for task in tasks:
        task.tie_breakers = TIE_BREAKERS.get(task.table_name, [])
    results = sync_tables(
        spark,
        tasks,
        read_source=lambda schema, table: read_table(spark, root, CORE_SNAPSHOTS[table][0]),
        destination_root=lambda schema, table: f"{target}/{schema}/{table}",
        initial_destination=lambda schema, table: read_table(spark, root, CORE_SNAPSHOTS[table][1]),
    )
    return counts_frame(spark, results)


def sync_core_tables(spark: SparkSession, root: str) -> DataFrame:
    """The whole core sync into a fresh destination folder; eight rows of (table, action, rows)."""
    return run_core_sync(spark, root, new_run_dir(spark, "sync_core_tables"))


def run_schema_sync(spark: SparkSession, root: str, target: str, schema: str) -> DataFrame:
    """Gate and sync every base table of ``schema``, found by name: ``<schema>_<table>_src`` goes into ``<schema>_<table>_dst``.

    A table's key is its primary key in the source catalog; a table without one
    is appended to.  A table without both snapshots stops the sync before any write.
    """
    tables, columns = (read_table(spark, root, f"{kind}_catalog_later") for kind in ("table", "column"))
    sides = [frame.where(f"server = '{server}'").drop("server") for frame in (tables, columns) for server in ("source", "dest")]
    report = f"{target}/_drift_report/{uuid.uuid4().hex[:12]}"
    tasks = plan_work(*sides, spark.createDataFrame([], SYNC_PLAN), schemas=[schema], report_dir=report)
    unknown = [t.table_name for t in tasks if not {f"{schema}_{t.table_name}_src", f"{schema}_{t.table_name}_dst"} <= DECLARED.keys()]
    if unknown:
        raise LookupError(f"no snapshot files are known for tables {unknown} of schema {schema}; nothing was written")
    snapshots = {(t.table_name, side): read_table(spark, root, f"{schema}_{t.table_name}_{side}") for t in tasks for side in ("src", "dst")}
    results = sync_tables(
        spark,
        tasks,
        read_source=lambda _, table: snapshots[table, "src"],
        destination_root=lambda _, table: f"{target}/{schema}/{table}",
        initial_destination=lambda _, table: snapshots[table, "dst"],
    )
    return counts_frame(spark, results)


def sync_schema_tables(spark: SparkSession, root: str, schema: str = "desk") -> DataFrame:
    """The sync of one whole schema into a fresh destination folder; four rows of (table, action, rows) per table."""
    return run_schema_sync(spark, root, new_run_dir(spark, "sync_schema_tables"), schema)
