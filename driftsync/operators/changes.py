"""Change feeds: what an upsert did to a table, row by row, and how to undo it.

The rows of a new table version are stored with what became of them and, where
they were updated, with the row they replaced.  Table and feed are thus one
write and become current together.  Readers that name the table's columns never
see the extra ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftsync.operators.merge import ACTION_COL, BEFORE_COL


def change_feed(version: DataFrame, columns: list[str]) -> DataFrame:
    """(change, columns) from a stored version: ``insert`` rows, and ``before`` and ``after`` rows for each update."""
    inserted = F.col(ACTION_COL) == "inserted"
    new = version.where(inserted | (F.col(ACTION_COL) == "updated")).select(F.when(inserted, "insert").otherwise("after").alias("change"), *columns)
    old = version.where(F.col(BEFORE_COL).isNotNull()).select(F.lit("before").alias("change"), f"{BEFORE_COL}.*")
    return new.unionByName(old)


def replay(table: DataFrame, feed: DataFrame) -> DataFrame:
    """The table after the changes of ``feed``, from the table before them."""
    return _changed(table, feed, ["before"], ["insert", "after"])


def undo(table: DataFrame, feed: DataFrame) -> DataFrame:
    """The table before the changes of ``feed``, from the table after them."""
    return _changed(table, feed, ["insert", "after"], ["before"])


def _changed(table: DataFrame, feed: DataFrame, leaving: list[str], coming: list[str]) -> DataFrame:
    gone, come = (feed.where(F.col("change").isin(kinds)).select(*table.columns) for kinds in (leaving, coming))
    return table.exceptAll(gone).unionByName(come)
