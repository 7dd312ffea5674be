"""Streaming jobs over the ledger extract read as a stream of files.

Each job runs its query to the end of the available files (available-now
trigger) and returns the result read back from the sink.  Checkpoints and
sinks live in a fresh folder under the session's work folder.

The files are taken in at most ``BATCHES`` micro-batches, however many there
are.  Every micro-batch visits all of the query's state, or all of the table it
updates, so one per file would make the work grow with the square of the extract.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftsync.session import new_run_dir
from driftsync.sources import snapshots
from driftsync.sources.schemas import LEDGER, LEDGER_KEY, LEDGER_ORDER
from driftsync.sources.tables import read_table, table_path
from driftsync.streaming import ledger as streams

BATCHES = 4


def _extract_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None, batches: int = BATCHES) -> DataFrame:
    """The extract as a stream, in at most ``batches`` micro-batches unless ``files_per_trigger`` is given."""
    extract = read_table(spark, root, "ledger_src")  # checks the files against the declared schema
    per_trigger = files_per_trigger or math.ceil(len(extract.inputFiles()) / batches)
    return streams.read_stream(spark, table_path(root, "ledger_src"), LEDGER, per_trigger)


def stream_upsert_ledger(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """The extract applied batch by batch to ledger_dst; latest version wins across batches."""
    run = new_run_dir(spark, "stream_upsert_ledger")
    target = f"{run}/core/ledger"
    query = streams.start_upsert(
        _extract_stream(spark, root, files_per_trigger),
        read_table(spark, root, "ledger_dst"),
        target,
        LEDGER_KEY,
        LEDGER_ORDER,
        f"{run}/_checkpoint",
    )
    streams.run_to_end(query)
    return snapshots.read_current(spark, target, LEDGER)


def stream_upsert_counts_ledger(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Per micro-batch action counts of the streaming ledger upsert: (batch_id, action, rows).

    Each batch's counts are observed while its version is written.  Run as one
    batch (the default), they equal the batch upsert's counts.
    """
    run = new_run_dir(spark, "stream_upsert_counts_ledger")
    target = f"{run}/core/ledger"
    query = streams.start_upsert(
        _extract_stream(spark, root, files_per_trigger, batches=1),
        read_table(spark, root, "ledger_dst"),
        target,
        LEDGER_KEY,
        LEDGER_ORDER,
        f"{run}/_checkpoint",
    )
    streams.run_to_end(query)
    return spark.createDataFrame(streams.batch_action_counts(spark, target), "batch_id bigint, action string, rows bigint")


def stream_dedupe_ledger(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct extract row once; re-deliveries in later batches dropped."""
    run = new_run_dir(spark, "stream_dedupe_ledger")
    streams.run_to_end(streams.start_dedupe(_extract_stream(spark, root, files_per_trigger), f"{run}/rows", f"{run}/_checkpoint"))
    return spark.read.schema(LEDGER).parquet(f"{run}/rows")


def stream_ledger_week_counts(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Running extract rows per posting week, as it stands after the whole stream."""
    run = new_run_dir(spark, "stream_ledger_week_counts")
    query = streams.start_week_counts(_extract_stream(spark, root, files_per_trigger), "posted_on", f"{run}/weeks", f"{run}/_checkpoint")
    streams.run_to_end(query)
    return snapshots.read_current(spark, f"{run}/weeks")


def stream_null_key_quarantine(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Every extract row once, flagged ``quarantined`` when its key is incomplete; both parts written apart."""
    run = new_run_dir(spark, "stream_null_key_quarantine")
    queries = streams.start_quarantine(
        _extract_stream(spark, root, files_per_trigger), LEDGER_KEY, f"{run}/clean", f"{run}/quarantine", f"{run}/_checkpoint"
    )
    streams.run_to_end(*queries)
    clean = spark.read.schema(LEDGER).parquet(f"{run}/clean").withColumn("quarantined", F.lit(False))
    held = spark.read.schema(LEDGER).parquet(f"{run}/quarantine").withColumn("quarantined", F.lit(True))
    return clean.unionByName(held)
