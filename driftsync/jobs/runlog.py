"""Sync log jobs: what each run did, where each table stands, and what a restart must write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftsync.jobs.catalog import Catalogs
from driftsync.operators import runlog
from driftsync.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sync_log")


def sync_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per logged run: tables per outcome, rows written and its time span."""
    return runlog.run_summary(_log(spark, root))


def sync_log_retried_rows(spark: SparkSession, root: str) -> DataFrame:
    """Log rows written more than once by a retrying logger."""
    return runlog.retried_entries(_log(spark, root))


def sync_status_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest logged outcome per table and its last committed run."""
    return runlog.latest_status(_log(spark, root))


def sync_restart(spark: SparkSession, root: str) -> DataFrame:
    """Tables a restart of the latest run must still write: not committed by that run."""
    return runlog.restart_list(Catalogs(spark, root).writable(), _log(spark, root))
