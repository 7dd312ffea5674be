"""The drift gate: decide before any write whether a sync may proceed.

The catalog comparison is assembled as one lazy plan; its verdict is a single
one-row action.  On failure the full drift report is written to the run's work
folder and :class:`DriftError` carries its path, the counts and a short
preview.  The report itself never passes through the Spark driver whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftsync.operators import catalog as cat
from driftsync.operators import diff
from driftsync.session import new_run_dir

PREVIEW_ROWS = 20


class DriftError(RuntimeError):
    """A sync was stopped because the catalogs disagree; nothing was written."""

    def __init__(self, missing_tables: int, drifted_columns: int, report_path: str, preview: list):
        self.missing_tables = missing_tables
        self.drifted_columns = drifted_columns
        self.report_path = report_path
        self.preview = preview
        lines = "\n".join("  " + ", ".join("" if v is None else str(v) for v in row) for row in preview)
        super().__init__(
            f"sync stopped before any write: {missing_tables} missing table(s), {drifted_columns} drifted column(s); "
            f"full report at {report_path}\n{lines}"
        )


@dataclass
class Comparison:
    """The lazy frames of one catalog comparison."""

    missing: DataFrame
    drift: DataFrame
    compared: DataFrame
    scoped_tables: DataFrame

    def report(self) -> DataFrame:
        return diff.drift_report(self.missing, self.drift)

    def verdict(self, skip_missing: bool = False) -> DataFrame:
        base_missing = None
        if skip_missing:
            base_missing = self.missing.join(cat.base_tables(self.scoped_tables).select(*diff.PAIR), on=diff.PAIR, how="left_semi")
        return diff.gate_verdict(self.missing, self.drift, skip_missing=skip_missing, missing_base=base_missing)


def compare_catalogs(
    src_tables: DataFrame,
    dst_tables: DataFrame,
    src_columns: DataFrame,
    dst_columns: DataFrame,
    plan: DataFrame,
    *,
    schemas: list[str] | None = None,
    fold_names: bool = False,
) -> Comparison:
    """Missing tables and exact column drift within the sync scope.

    Scope: the source tables (views included) less the plan's excluded pairs,
    optionally restricted to an allow-list of schemas.  Column drift is looked
    for only in tables that are not missing, so a missing table is reported
    once, not once per column.
    """
    if schemas is not None:
        src_tables, dst_tables = cat.in_schemas(src_tables, schemas), cat.in_schemas(dst_tables, schemas)
        src_columns, dst_columns = cat.in_schemas(src_columns, schemas), cat.in_schemas(dst_columns, schemas)
    scoped = cat.scoped_tables(src_tables, plan, fold_names)
    missing = diff.missing_tables(scoped, dst_tables, fold_names)
    compared = diff.without_pairs(cat.less_excluded(src_columns, plan, fold_names), missing, fold_names)
    drift = diff.column_drift(compared, dst_columns, diff.EXACT, fold_names)
    return Comparison(missing=missing, drift=drift, compared=cat.compared_columns(compared), scoped_tables=scoped)


def require_pass(comparison: Comparison, report_dir: str | None, skip_missing: bool = False) -> dict:
    """Run the verdict; raise :class:`DriftError` when it fails, after saving the whole report.

    ``report_dir`` is a new folder; by default one under the session's work folder.
    """
    verdict = comparison.verdict(skip_missing).first().asDict()
    if verdict["passed"]:
        return verdict
    report = comparison.report()
    if skip_missing:
        report = report.where(F.col("kind") == "column_drift")
    report_dir = report_dir or new_run_dir(report.sparkSession, "drift_report")
    report.write.mode("errorifexists").parquet(report_dir)
    preview = [tuple(r) for r in report.sparkSession.read.parquet(report_dir).orderBy("kind", *diff.NAME_COLUMNS).take(PREVIEW_ROWS)]
    raise DriftError(verdict["missing_tables"], verdict["drifted_columns"], report_dir, preview)
