"""Desk jobs: visits, a table without a key, and the rates in force when they took place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftsync.functions.calendar import utc_date
from driftsync.operators import merge, periods
from driftsync.operators.diff import missing_copies
from driftsync.session import new_run_dir
from driftsync.sources import snapshots
from driftsync.sources.buckets import append, create
from driftsync.sources.schemas import DESK_VISIT
from driftsync.sources.tables import read_table

RATE_KEY = ["desk_id", "valid_from"]


def sync_visits(spark: SparkSession, src: DataFrame, target: str) -> int:
    """Append the visits of ``src`` that the table at ``target`` lacks; returns how many.

    Running it again adds nothing, and runs at the same time build on each
    other's result.
    """
    _, added = append(spark, target, DESK_VISIT, lambda stored: missing_copies(src, stored))
    return added


def append_new_visits(spark: SparkSession, root: str) -> DataFrame:
    """The visit table after a sync: every distinct visit as often as the side has it that has it more often."""
    target = f"{new_run_dir(spark, 'append_new_visits')}/desk/visit"
    create(read_table(spark, root, "desk_visit_dst"), target, [])
    sync_visits(spark, read_table(spark, root, "desk_visit_src"), target)
    return snapshots.read_current(spark, target, DESK_VISIT)


def visits_per_rate_period(spark: SparkSession, root: str) -> DataFrame:
    """Visits and minutes per desk and rate period, with those before a desk's first rate in a row of their own."""
    src, dst = (read_table(spark, root, f"desk_visit_{side}") for side in ("src", "dst"))
    visits = dst.unionByName(missing_copies(src, dst))
    # A busy desk comes down to one row per day before anything is joined.
    daily = visits.groupBy("desk_id", utc_date("visited_at").alias("day")).agg(
        F.count("*").alias("visits"), F.sum(F.coalesce("minutes", F.lit(0))).alias("minutes")
    )
    rates = merge.upsert(read_table(spark, root, "desk_rate_dst"), read_table(spark, root, "desk_rate_src"), RATE_KEY)
    spans = periods.consecutive_periods(rates.select(*RATE_KEY, "rate"), ["desk_id"], "valid_from")
    found = periods.with_period(daily, spans, ["desk_id"], "day", "valid_from", "valid_to")
    sums = found.groupBy(*RATE_KEY).agg(F.sum("visits").alias("visits"), F.sum("minutes").alias("minutes"))
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("visits", "minutes")]
    rated = spans.join(sums, RATE_KEY, "left").select("desk_id", "valid_from", "valid_to", "rate", *filled)
    return rated.unionByName(sums.where("valid_from IS NULL"), allowMissingColumns=True)
