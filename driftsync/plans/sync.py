"""Table synchronisation: gate, work list, then one versioned write per table.

Tables are written concurrently, each as its own job, and commit in name order.  A table sync reads
the destination's current version (or its initial snapshot), merges the
resolved source into it on the table's key, and writes the merged rows as a
new version that becomes current only after the write finished.  Per-action counts are observed
during that same write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from driftsync.operators import catalog as cat
from driftsync.operators import merge
from driftsync.operators.diff import PAIR
from driftsync.plans.gate import compare_catalogs, require_pass
from driftsync.sources import snapshots
from driftsync.sources.buckets import Conflict, create, upsert


@dataclass
class TableTask:
    table_schema: str
    table_name: str
    key_columns: list[str]
    conflict: str = merge.OVERWRITE
    order_column: str | None = None
    # Extra columns that break ties after order_column, e.g. a delivery batch number.
    tie_breakers: list[str] = field(default_factory=list)

    def order_by(self) -> list[str] | None:
        order = ([self.order_column] if self.order_column else []) + [c for c in self.tie_breakers if c != self.order_column]
        return order or None


@dataclass
class TableResult:
    table_schema: str
    table_name: str
    version: int
    counts: dict[str, int] = field(default_factory=dict)


def current_or_initial(spark: SparkSession, root: str, initial: DataFrame | None, schema=None) -> DataFrame:
    """The destination's current version, or ``initial`` when it was never written."""
    if snapshots.current_version(spark, root) is not None:
        return snapshots.read_current(spark, root, schema)
    if initial is None:
        raise FileNotFoundError(f"destination {root} has no version and no initial snapshot")
    return initial


def sync_table(
    src: DataFrame,
    dst: DataFrame,
    dst_root: str,
    keys: list[str],
    *,
    conflict: str = merge.OVERWRITE,
    order_by: list[str] | None = None,
    ready: Callable[[], object] | None = None,
    run: str | None = None,
) -> tuple[int, dict[str, int]]:
    """Merge ``src`` into ``dst`` and commit the result as the next version of ``dst_root``.

    Returns the committed version and the per-action counts of this write.
    Repeated source keys are resolved before the write.  ``ready`` is called
    between the write and the commit.  The name of the ``run`` is kept with it.
    """
    merged = merge.merge_with_actions(dst, src, keys, policy=conflict, order_by=order_by)
    observed, observation = merge.observe_actions(merged, f"sync_{uuid.uuid4().hex[:12]}")

    def counts() -> dict[str, int]:
        return {a: int(observation.get[a]) for a in merge.ACTIONS}

    def tag() -> dict:
        return {"run": run, "actions": counts()} if run else {}

    return snapshots.commit_version(observed, dst_root, rows=lambda: int(observation.get["rows"]), tag=tag, ready=ready), counts()


def committed_by(spark: SparkSession, root: str, run: str) -> tuple[int, dict[str, int]] | None:
    """The version that the named run committed to ``root`` and its counts, or None."""
    for version in reversed(snapshots.versions_committed(spark, root)):
        info = snapshots.commit_info(spark, root, version)
        if info.get("run") == run or info.get("runs", {}).get(run) == version:
            return version, info["actions"]
    return None


def counts_frame(spark: SparkSession, results: list[TableResult]) -> DataFrame:
    """Rows (table_name, action, rows) from finished table syncs."""
    rows = [(r.table_name, a, r.counts[a]) for r in results for a in merge.ACTIONS]
    return spark.createDataFrame(rows, "table_name string, action string, rows bigint")


def plan_work(
    src_tables: DataFrame,
    dst_tables: DataFrame,
    src_columns: DataFrame,
    dst_columns: DataFrame,
    plan: DataFrame,
    *,
    schemas: list[str] | None = None,
    on_missing: str = "error",
    report_dir: str | None = None,
) -> list[TableTask]:
    """Gate the sync, then list the base tables to write with their key and policy.

    ``on_missing='error'`` stops on any missing table as well as on drift;
    ``'skip'`` stops on drift only and leaves missing tables out of the list.
    Only table names and settings reach the Spark driver.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError("on_missing must be 'error' or 'skip'")
    comparison = compare_catalogs(src_tables, dst_tables, src_columns, dst_columns, plan, schemas=schemas)
    require_pass(comparison, report_dir, skip_missing=(on_missing == "skip"))
    writable = cat.base_tables(comparison.scoped_tables).select(*PAIR).distinct().join(comparison.missing, on=PAIR, how="left_anti")
    scoped_columns = src_columns if schemas is None else cat.in_schemas(src_columns, schemas)
    work = cat.work_list(writable, plan, scoped_columns).orderBy(*PAIR)
    return [
        TableTask(r["table_schema"], r["table_name"], list(r["key_columns"]), r["conflict"], r["order_column"])
        for r in work.collect()
    ]


def sync_tables(
    spark: SparkSession,
    tasks: list[TableTask],
    read_source: Callable[[str, str], DataFrame],
    destination_root: Callable[[str, str], str],
    initial_destination: Callable[[str, str], DataFrame | None],
    max_concurrent: int = 4,
    run: str | None = None,
    buckets: int | None = None,
) -> list[TableResult]:
    """Write each task's table as one committed version; results in (schema, table) order.

    Up to ``max_concurrent`` tables are written at the same time, each as its
    own Spark job, so many small tables share the cluster instead of queueing.
    They commit in (schema, table) order, each on its own.  After a failed write
    that destination and all later ones keep their previous versions, tables
    already committed stay committed, and the failure is raised once the writes
    in flight have finished.
    Rerunning the same input changes nothing but incomplete-key rows, which
    never conflict.

    With a name for the ``run``, every commit keeps it.  A run that was stopped
    goes on under the same name: tables it has committed are not written again.

    With ``buckets``, new destinations are stored in so many buckets (see
    :mod:`driftsync.sources.buckets`).  Such a destination is rewritten only
    where it changes, and syncs that write to it at the same time build on each
    other's result.
    """
    ordered = sorted(tasks, key=lambda t: (t.table_schema, t.table_name))

    def write(task: TableTask, before: Future | None = None) -> TableResult:
        root = destination_root(task.table_schema, task.table_name)
        if run and (done := committed_by(spark, root, run)):
            return TableResult(task.table_schema, task.table_name, *done)
        src = read_source(task.table_schema, task.table_name)
        version = snapshots.current_version(spark, root)
        ready = before.result if before else None
        if buckets and version is None:
            try:
                create(initial_destination(task.table_schema, task.table_name), root, task.key_columns, buckets)
            except Conflict:
                pass  # another sync has just made it from the same snapshot
        if buckets or version and "buckets" in snapshots.commit_info(spark, root, version):
            tag = lambda base: {"runs": {**base.get("runs", {}), **({run: base["version"] + 1} if run else {})}}
            found = upsert(src, root, src.schema, task.order_by(), task.conflict, tag=tag, ready=ready)
            return TableResult(task.table_schema, task.table_name, *found)
        dst = current_or_initial(spark, root, initial_destination(task.table_schema, task.table_name), src.schema)
        version, counts = sync_table(src, dst, root, task.key_columns, conflict=task.conflict, order_by=task.order_by(), ready=ready, run=run)
        return TableResult(task.table_schema, task.table_name, version, counts)

    if max_concurrent <= 1 or len(ordered) <= 1:
        return [write(task) for task in ordered]
    with ThreadPoolExecutor(max_workers=min(max_concurrent, len(ordered))) as pool:
        futures: list[Future] = []
        for task in ordered:
            futures.append(pool.submit(write, task, futures[-1] if futures else None))
        wait(futures)
    return [f.result() for f in futures]
