"""Reading the sync log: run summaries, latest status per table, retried entries, restarts.

The log has one row per (run, table) attempt; a retrying logger may have
written some rows twice, identically, so every summary works on distinct rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftsync.operators.diff import PAIR

COMMITTED, FAILED, RUNNING = "committed", "failed", "running"


def retried_entries(log: DataFrame) -> DataFrame:
    """Distinct log rows that occur two or more times, with their number of copies."""
    counted = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select("run_id", *PAIR, "status", "started_at", "copies")


def run_summary(log: DataFrame) -> DataFrame:
    """Per run: tables per outcome, rows written by committed tables, time span, and whether it stopped."""
    rows = log.distinct()
    table = F.struct(*PAIR)

    def tables_with(status: str):
        return F.count_distinct(F.when(F.col("status") == status, table)).alias(status)

    committed = F.col("status") == COMMITTED
    return rows.groupBy("run_id").agg(
        tables_with(COMMITTED),
        tables_with(FAILED),
        tables_with(RUNNING),
        F.coalesce(F.sum(F.when(committed, F.col("rows_inserted"))), F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.coalesce(F.sum(F.when(committed, F.col("rows_updated"))), F.lit(0)).cast("bigint").alias("rows_updated"),
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.max(F.col("status") == RUNNING).alias("stopped"),
    )


def latest_status(log: DataFrame) -> DataFrame:
    """Per table: its row from the greatest run, and the last run that committed it."""
    latest = F.max(F.struct("run_id", "status", "finished_at", "rows_inserted", "rows_updated")).alias("_last")
    last_committed = F.max(F.when(F.col("status") == COMMITTED, F.col("run_id"))).alias("last_committed_run")
    grouped = log.groupBy(*PAIR).agg(latest, last_committed)
    return grouped.select(
        *PAIR,
        F.col("_last")["run_id"].alias("run_id"),
        F.col("_last")["status"].alias("status"),
        F.col("_last")["finished_at"].alias("finished_at"),
        F.col("_last")["rows_inserted"].alias("rows_inserted"),
        F.col("_last")["rows_updated"].alias("rows_updated"),
        "last_committed_run",
    )


def committed_in_latest_run(log: DataFrame) -> DataFrame:
    """(table_schema, table_name) pairs committed by the greatest run_id in the log."""
    latest = log.agg(F.max("run_id").alias("run_id"))
    return log.where(F.col("status") == COMMITTED).join(latest, on="run_id", how="inner").select(*PAIR).distinct()


def restart_list(to_write: DataFrame, log: DataFrame) -> DataFrame:
    """Tables a restarted run must still write: those the latest run did not commit."""
    return to_write.select(*PAIR).distinct().join(committed_in_latest_run(log), on=PAIR, how="left_anti").orderBy(*PAIR)
