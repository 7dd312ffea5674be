"""Plan shape: no Python UDFs, no Cartesian or nested-loop joins, filters reach the Parquet scan."""

from __future__ import annotations

import inspect

import pytest

from driftsync.jobs import accounts, calendar, catalog, ledger, runlog
from tests.conftest import data_dir

# Jobs that return lazily planned frames (writing jobs are covered by their own tests).
LAZY = {}
for module in (accounts, calendar, catalog, ledger, runlog):
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
            LAZY[name] = fn
WRITING = {
    "upsert_accounts",
    "sync_accounts_keep_policy",
    "sql_dump_accounts",
    "upsert_ledger",
    "self_upsert_ledger",
    "sync_rerun_counts",
    "sql_upsert_script_ledger",
    "ledger_null_key_quarantine",
    "approx_changed_lines",
}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(LAZY) - WRITING))
def test_no_python_udfs_or_nested_loop_joins(spark, name):
    text = plan_text(LAZY[name](spark, data_dir("sf0.001")))
    assert not [f for f in FORBIDDEN if f in text], text


def test_year_filter_reaches_the_scan(spark):
    # Plan text abbreviates scan metadata at 100 characters by default.
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        text = plan_text(ledger.ledger_year_rows(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(posted_on), GreaterThanOrEqual(posted_on,2024-01-01), LessThanOrEqual(posted_on,2024-12-31)]" in text


def test_counts_scan_only_needed_columns(spark):
    text = plan_text(calendar.ledger_lines_per_week(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<posted_on:date>" in text
