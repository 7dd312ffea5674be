"""Checks on a raw extract before a sync uses it: duplicates, incomplete keys, versions.

An extract may deliver a row more than once (re-deliveries), several versions
of one key, versions that arrive in a later batch than a newer version (late
rows), and rows whose key is incomplete.  Every check here is a chain of
partial aggregates: rows collapse to one per distinct row, then per (key,
batch), before any per-key step, so one key or one row delivered a huge number
of times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftsync.functions.rows import keys_incomplete, keys_present


def dedupe(rows: DataFrame) -> DataFrame:
    """One row per distinct row; all columns compared, NULL equal to NULL."""
    return rows.distinct()


def quarantine_incomplete_keys(rows: DataFrame, keys: list[str], reason: str = "null_key") -> DataFrame:
    """Rows with a NULL key column, once per occurrence, tagged with a reason."""
    return rows.where(keys_incomplete(keys)).withColumn("reason", F.lit(reason))


def flag_incomplete_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Every row with ``quarantined`` true when some key column is NULL."""
    return rows.withColumn("quarantined", keys_incomplete(keys))


def distinct_with_counts(rows: DataFrame, name: str = "_n") -> DataFrame:
    """Distinct rows with their number of occurrences."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(name))


def key_conflicts(rows: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keys delivered with two or more distinct rows.

    versions: distinct rows; deliveries: rows including exact repeats;
    tied_latest: two or more distinct rows share the key's greatest ``order_col``.
    """
    distinct_rows = distinct_with_counts(rows.where(keys_present(keys)))
    per_time = distinct_rows.groupBy(*keys, order_col).agg(F.count(F.lit(1)).alias("_v"), F.sum("_n").alias("_d"))
    per_key = per_time.groupBy(*keys).agg(
        F.sum("_v").alias("versions"),
        F.sum("_d").alias("deliveries"),
        F.max(F.struct(F.col(order_col), F.col("_v"))).alias("_top"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        *keys,
        F.col("versions").cast("bigint").alias("versions"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
        (F.col("_top")["_v"] > 1).alias("tied_latest"),
    )


def newest_in_earlier_batches(rows: DataFrame, keys: list[str], order_col: str, batch_col: str) -> DataFrame:
    """Per (key, batch): the greatest ``order_col`` among strictly earlier batches of the key.

    The window runs over one row per (key, batch), so its partitions are
    bounded by the number of batches, not by how often a key was delivered.
    """
    per_batch = rows.where(keys_present(keys)).groupBy(*keys, batch_col).agg(F.max(order_col).alias("_batch_max"))
    earlier = Window.partitionBy(*keys).orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(*keys, batch_col, F.max("_batch_max").over(earlier).alias("_earlier_max"))


def late_versions(rows: DataFrame, keys: list[str], order_col: str, batch_col: str) -> DataFrame:
    """Distinct rows for which some row of the same key is newer and came in an earlier batch.

    Rows tied on ``order_col`` are never late against each other.
    """
    earlier = newest_in_earlier_batches(rows, keys, order_col, batch_col)
    candidates = rows.where(keys_present(keys)).distinct()
    return candidates.join(earlier, on=[*keys, batch_col], how="inner").where(F.col("_earlier_max") > F.col(order_col)).select(
        *rows.columns
    )


def batch_validation(rows: DataFrame, keys: list[str], order_col: str, batch_col: str) -> DataFrame:
    """Per batch: rows, incomplete keys, exact repeats within the batch, and late rows."""
    basic = rows.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(keys_incomplete(keys)).alias("null_key_rows")
    )
    repeats = (
        distinct_with_counts(rows)
        .groupBy(batch_col)
        .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"))
    )
    per_time = rows.where(keys_present(keys)).groupBy(*keys, batch_col, order_col).agg(F.count(F.lit(1)).alias("_n"))
    earlier = newest_in_earlier_batches(rows, keys, order_col, batch_col)
    late = (
        per_time.join(earlier, on=[*keys, batch_col], how="inner")
        .where(F.col("_earlier_max") > F.col(order_col))
        .groupBy(batch_col)
        .agg(F.sum("_n").cast("bigint").alias("late_rows"))
    )
    return (
        basic.join(repeats, on=batch_col, how="left")
        .join(late, on=batch_col, how="left")
        .select(
            batch_col,
            "rows",
            "null_key_rows",
            F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
            F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"),
        )
    )
