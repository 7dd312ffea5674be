"""Rows matched with the period their day lies in, by an equi-join on bins of days.

A period is listed once for every bin it touches, and a row has one bin; the
bounds are then compared within a bin only.  So no nested-loop join is planned,
however irregular the periods are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_periods(starts: DataFrame, keys: list[str], first: str, last: str = "valid_to") -> DataFrame:
    """``starts`` with the column ``last``: the day before the next period of the same key, NULL for the latest."""
    return starts.withColumn(last, F.date_sub(F.lead(first).over(Window.partitionBy(*keys).orderBy(first)), 1))


def with_period(rows: DataFrame, periods: DataFrame, keys: list[str], day: str, first: str, last: str, bin_days: int = 64) -> DataFrame:
    """``rows`` with the column ``first``: where the period of the same key that holds ``day`` starts, or NULL.

    Both bounds are included.  Periods of one key do not overlap; a NULL
    ``last`` has no end.  Such a period would touch endless bins, so it is
    joined by key alone, of which it is the only one.
    """

    def bin_of(date: Column) -> Column:
        return F.floor(F.unix_date(date) / bin_days)

    closed = periods.where(F.col(last).isNotNull()).select(
        *keys, F.col(first).alias("_from"), F.col(last).alias("_to"), F.explode(F.sequence(bin_of(F.col(first)), bin_of(F.col(last)))).alias("_bin")
    )
    latest = periods.where(F.col(last).isNull()).select(*keys, F.col(first).alias("_since"))
    binned = rows.withColumn("_bin", bin_of(F.col(day))).alias("r").join(
        closed.alias("p"),
        [F.col(f"r.{k}") == F.col(f"p.{k}") for k in keys] + [F.col("r._bin") == F.col("p._bin"), F.col(day).between(F.col("_from"), F.col("_to"))],
        "left",
    ).select("r.*", "_from")
    since = F.when(F.col(day) >= F.col("_since"), F.col("_since"))
    return binned.join(latest, keys, "left").select(*rows.columns, F.coalesce("_from", since).alias(first))
