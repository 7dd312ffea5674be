"""SQL statements written from catalog rows: one upsert per table to sync, one repair per table that drifted.

A table's columns are gathered into one row; their number is bounded by what a
database server allows in a table, so no group grows with the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftsync.functions.literals import quote_text
from driftsync.operators.diff import PAIR


def backquoted(name: Column) -> Column:
    """Backquoted SQL identifier, with backquotes inside the name doubled."""
    return F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))


def _table() -> Column:
    return F.concat(backquoted(F.col("table_schema")), F.lit("."), backquoted(F.col("table_name")))


def upsert_statements(work: DataFrame, columns: DataFrame) -> DataFrame:
    """(table_schema, table_name, statement): a parameterised upsert over all columns of each table of ``work``.

    Under the conflict policy ``keep`` an existing row keeps its values; under
    any other it takes the new ones.  Tables without column rows drop out.
    """
    column = F.struct("ordinal_position", "column_name", backquoted(F.col("column_name")).alias("quoted"))
    listed = columns.groupBy(*PAIR).agg(F.sort_array(F.collect_set(column)).alias("columns"))

    def each(text: str) -> Column:
        return F.expr(f"array_join(transform(columns, c -> {text}), ', ')")

    updates = F.when(F.col("conflict") == "keep", each("c.quoted || '=' || c.quoted")).otherwise(each("c.quoted || '=VALUES(' || c.quoted || ')'"))
    statement = F.concat(
        F.lit("INSERT INTO "), _table(), F.lit(" ("), each("c.quoted"), F.lit(") VALUES ("), each("':' || c.column_name"), F.lit(") ON DUPLICATE KEY UPDATE "), updates
    )
    return work.join(listed, PAIR).select(*PAIR, statement.alias("statement"))


def column_definition() -> Column:
    """A catalog row's column as it stands in a ``CREATE TABLE`` statement."""
    default = F.when(F.col("column_default") == "CURRENT_TIMESTAMP", F.col("column_default")).otherwise(quote_text(F.col("column_default")))
    return F.concat_ws(
        " ",
        backquoted(F.col("column_name")),
        "column_type",
        F.when(F.col("is_nullable") == "NO", F.lit("NOT NULL")),
        F.concat(F.lit("DEFAULT "), default),
    )


def repair_statements(missing: DataFrame, drifted: DataFrame, src_columns: DataFrame, dst_columns: DataFrame) -> DataFrame:
    """(table_schema, table_name, action, statement) that brings a destination's columns in line with the source.

    Tables of ``missing`` are created with their primary key.  In tables of
    ``drifted`` every source column is put in its place: a destination column of
    that name, or else of that name in another case, is changed, and one that
    does not exist is added.  Other keys and columns that only the destination
    has are left alone.  Tables without source column rows drop out.
    """
    actions = missing.select(*PAIR, F.lit("create").alias("action")).union(drifted.select(*PAIR, F.lit("alter"))).distinct()
    names = dst_columns.groupBy(*PAIR, F.lower("column_name").alias("folded")).agg(F.collect_set("column_name").alias("names"))
    found = src_columns.withColumn("folded", F.lower("column_name")).join(names, [*PAIR, "folded"], "left")
    old = F.when(F.array_contains("names", F.col("column_name")), F.col("column_name")).otherwise(F.array_min("names"))
    change = F.coalesce(F.concat(F.lit("CHANGE COLUMN "), backquoted(old), F.lit(" ")), F.lit("ADD COLUMN "))
    column = F.struct(
        "ordinal_position",
        "column_name",
        backquoted(F.col("column_name")).alias("quoted"),
        column_definition().alias("definition"),
        change.alias("change"),
        (F.col("column_key") == "PRI").alias("in_key"),
    )
    listed = found.groupBy(*PAIR).agg(F.sort_array(F.collect_set(column)).alias("columns"))
    key = F.expr("array_join(transform(filter(columns, c -> c.in_key), c -> c.quoted), ', ')")
    parts = F.concat_ws(
        ", ", F.expr("transform(columns, c -> c.definition)"), F.when(key != "", F.concat(F.lit("PRIMARY KEY ("), key, F.lit(")")))
    )
    create = F.concat(F.lit("CREATE TABLE "), _table(), F.lit(" ("), parts, F.lit(")"))
    moves = F.expr("transform(columns, (c, i) -> c.change || c.definition || if(i = 0, ' FIRST', ' AFTER ' || columns[greatest(i - 1, 0)].quoted))")
    alter = F.concat(F.lit("ALTER TABLE "), _table(), F.lit(" "), F.array_join(moves, ", "))
    return actions.join(listed, PAIR).select(*PAIR, "action", F.when(F.col("action") == "create", create).otherwise(alter).alias("statement"))
