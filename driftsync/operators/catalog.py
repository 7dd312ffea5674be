"""Catalog scoping: schema allow-lists, exclusions, the sync work list and plan checks.

Catalog frames have one row per table or per column, as a server's
``information_schema`` lists them.  Names compare exactly (case, white space
and Unicode matter) unless a caller folds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftsync.operators.diff import PAIR, without_pairs
from driftsync.sources.schemas import COMPARED_ATTRIBUTES

BASE_TABLE = "BASE TABLE"
VIEW = "VIEW"


def in_schemas(df: DataFrame, schemas: list[str]) -> DataFrame:
    """Rows whose table_schema is in the allow-list (exact match); an empty list keeps nothing."""
    if not schemas:
        return df.where(F.lit(False))
    return df.where(F.col("table_schema").isin(list(schemas)))


def excluded_pairs(plan: DataFrame) -> DataFrame:
    """(table_schema, table_name) pairs the sync plan marks excluded."""
    return plan.where(F.col("excluded")).select(*PAIR).distinct()


def less_excluded(df: DataFrame, plan: DataFrame, fold_names: bool = False) -> DataFrame:
    """Drop rows of tables the sync plan excludes; both schema and table must match."""
    return without_pairs(df, excluded_pairs(plan), fold_names)


def scoped_tables(tables: DataFrame, plan: DataFrame, fold_names: bool = False) -> DataFrame:
    """Source table catalog rows (views included) less the excluded pairs."""
    return less_excluded(tables, plan, fold_names)


def sorted_pairs(df: DataFrame) -> DataFrame:
    """(table_schema, table_name), distinct, in binary string order."""
    return df.select(*PAIR).distinct().orderBy(*PAIR)


def compared_columns(columns: DataFrame) -> DataFrame:
    """The seven compared attributes of a column catalog, values as stored."""
    return columns.select(*COMPARED_ATTRIBUTES)


def tables_with_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Column rows joined to their table's catalog row; unmatched rows on either side drop out."""
    t = tables.select(*PAIR, "table_type").dropDuplicates(PAIR)
    return t.join(columns, on=PAIR, how="inner").select(*PAIR, "table_type", *COMPARED_ATTRIBUTES[2:])


def table_pairs_from_columns(columns: DataFrame) -> DataFrame:
    """One row per table named in a column catalog, with its number of column rows."""
    return columns.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("columns")).orderBy(*PAIR)


def base_tables(scoped: DataFrame) -> DataFrame:
    """Only base tables: views are compared but never written."""
    return scoped.where(F.col("table_type") == BASE_TABLE)


def views(scoped: DataFrame) -> DataFrame:
    return scoped.where(F.col("table_type") == VIEW).select(*PAIR)


def tables_by_schema(scoped: DataFrame) -> DataFrame:
    """Each schema's sorted, duplicate-free list of base tables to write."""
    return base_tables(scoped).groupBy("table_schema").agg(F.array_sort(F.collect_set("table_name")).alias("tables"))


def primary_keys(columns: DataFrame) -> DataFrame:
    """Each table's PRI columns, ordered by position; tables without one have no row."""
    pri = columns.where(F.col("column_key") == "PRI")
    ordered = F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name")))
    return pri.groupBy(*PAIR).agg(F.transform(ordered, lambda x: x["column_name"]).alias("key_columns"))


def work_list(writable: DataFrame, plan: DataFrame, columns: DataFrame) -> DataFrame:
    """Per table to write: effective key, conflict policy and ordering column.

    The key is the plan's ``key_columns`` when set (an empty list means append),
    else the catalog's PRI columns in position order, else empty.  The policy
    defaults to overwrite.
    """
    p = plan.select(
        *PAIR,
        F.col("key_columns").alias("_plan_key"),
        F.col("conflict").alias("_plan_conflict"),
        F.col("order_column").alias("_plan_order"),
    ).dropDuplicates(PAIR)
    pk = primary_keys(columns).withColumnRenamed("key_columns", "_pk")
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return (
        writable.select(*PAIR)
        .join(p, on=PAIR, how="left")
        .join(pk, on=PAIR, how="left")
        .select(
            *PAIR,
            F.coalesce(F.col("_plan_key"), F.col("_pk"), empty).alias("key_columns"),
            F.coalesce(F.col("_plan_conflict"), F.lit("overwrite")).alias("conflict"),
            F.col("_plan_order").alias("order_column"),
        )
    )


def plan_problems(plan: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Sync plan rows that cannot be applied to the source catalog, one row per problem.

    ``unknown_table`` when the pair is not in the table catalog (and nothing
    else is checked for that row); otherwise ``unknown_key_column`` per key
    name the table lacks, ``unknown_order_column`` and ``bad_conflict``.
    """
    known = tables.select(*PAIR).distinct().withColumn("_known", F.lit(True))
    checked = plan.join(known, on=PAIR, how="left")
    unknown_table = checked.where(F.col("_known").isNull()).select(
        *PAIR, F.lit("unknown_table").alias("problem"), F.lit(None).cast("string").alias("detail")
    )
    present = checked.where(F.col("_known"))
    names = columns.select(*PAIR, F.col("column_name").alias("detail")).distinct()

    keys = present.select(*PAIR, F.explode("key_columns").alias("detail"))
    bad_keys = keys.join(names, on=[*PAIR, "detail"], how="left_anti").select(*PAIR, F.lit("unknown_key_column").alias("problem"), "detail")

    orders = present.where(F.col("order_column").isNotNull()).select(*PAIR, F.col("order_column").alias("detail"))
    bad_orders = orders.join(names, on=[*PAIR, "detail"], how="left_anti").select(
        *PAIR, F.lit("unknown_order_column").alias("problem"), "detail"
    )
    bad_conflicts = present.where(~F.col("conflict").isin("overwrite", "keep") | F.col("conflict").isNull()).select(
        *PAIR, F.lit("bad_conflict").alias("problem"), F.col("conflict").alias("detail")
    )
    return unknown_table.unionByName(bad_keys).unionByName(bad_orders).unionByName(bad_conflicts).distinct()


def catalog_from_schemas(spark: SparkSession, schemas: dict[tuple[str, str], T.StructType]) -> DataFrame:
    """Column-catalog rows made from Spark schemas: one row per field.

    Only schemas (metadata) are used; no table rows are read.  The type is
    Spark's short type text.
    """
    rows = [
        (schema_name, table_name, field.name, position, field.dataType.simpleString())
        for (schema_name, table_name), struct in schemas.items()
        for position, field in enumerate(struct.fields, start=1)
    ]
    shape = "table_schema string, table_name string, column_name string, ordinal_position int, column_type string"
    return spark.createDataFrame(rows, shape)
