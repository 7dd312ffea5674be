"""Checks of the data itself before or after a sync: values that differ, and values that would not fit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftsync.jobs.ledger import resolved_extract
from driftsync.operators import diff, limits
from driftsync.sources.schemas import ACCOUNT_KEY, LEDGER_KEY
from driftsync.sources.tables import read_table

KEYS = {"account": ACCOUNT_KEY, "ledger": LEDGER_KEY, "desk_rate": ["desk_id", "valid_from"]}
SOURCES = {("core", "account"): "account_src", ("core", "ledger"): "ledger_src", ("desk", "rate"): "desk_rate_src", ("desk", "visit"): "desk_visit_src"}


def snapshot_value_diff(spark: SparkSession, root: str) -> DataFrame:
    """Missing rows and differing values of every table with a key, both ways."""
    found = []
    for name, keys in KEYS.items():
        src, dst = (read_table(spark, root, f"{name}_{side}") for side in ("src", "dst"))
        rows = diff.value_diff(resolved_extract(src) if name == "ledger" else src, dst, keys)
        found.append(rows.select(F.lit(name.removeprefix("desk_")).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)


def source_values_unfit(spark: SparkSession, root: str) -> DataFrame:
    """Distinct source values that the destination's columns would reject or cut off, with the number of rows that hold them.

    Only the definitions of the checked tables' columns reach the Spark driver.
    """
    catalog = read_table(spark, root, "column_catalog_later").where("server = 'dest'")
    names = F.struct("table_schema", "table_name")
    listed = catalog.where(reduce(lambda a, b: a | b, [names == F.struct(F.lit(s), F.lit(t)) for s, t in SOURCES]))
    columns = listed.select("table_schema", "table_name", "column_name", "column_type", "is_nullable").distinct().collect()
    found = []
    for (schema, table), file in SOURCES.items():
        limits_of = [(c.column_name, c.column_type, c.is_nullable) for c in columns if (c.table_schema, c.table_name) == (schema, table)]
        rows = limits.unfit_values(read_table(spark, root, file), limits_of)
        found.append(rows.select(F.lit(schema).alias("table_schema"), F.lit(table).alias("table_name"), "column_name", "value", "rows"))
    return reduce(DataFrame.unionByName, found)
