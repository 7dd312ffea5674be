"""Differences between two row sets and between two catalogs.

``row_diff`` is set difference with NULL equal to NULL.  It is planned as one
aggregation over the tagged union of both sides: grouping treats NULLs as
equal, partial aggregation collapses repeated rows before the shuffle, and no
side has to be broadcast or sorted twice.

Column drift has three NULL modes, matching three ways of writing the same
comparison:

==============  ================  ===========  ===========  =============
source default  dest default      ``exact``    ``blank``    ``unknown``
==============  ================  ===========  ===========  =============
NULL            NULL              same         same         same
NULL            ''                drift        same         same
'0'             NULL              drift        drift        same
'A'             'B'               drift        drift        drift
==============  ================  ===========  ===========  =============

``exact`` is the default; ``blank`` compares defaults after replacing NULL by
''; ``unknown`` is NOT IN logic, where a NULL default never proves a
difference.  Drift is one-way: destination-only columns and tables are never
reported, and a shifted position flags every later column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftsync.functions.literals import row_literal, sql_literal
from driftsync.functions.rows import keys_present
from driftsync.sources.schemas import COMPARED_ATTRIBUTES

PAIR = ["table_schema", "table_name"]
NAME_COLUMNS = ["table_schema", "table_name", "column_name"]
EXACT, BLANK, UNKNOWN = "exact", "blank", "unknown"


def row_diff(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Distinct ``src`` rows equal (by position, NULL equal to NULL) to no ``dst`` row.

    Column names in the result are those of ``dst``.
    """
    if len(src.columns) != len(dst.columns):
        raise ValueError("row_diff needs two inputs with the same number of columns")
    names = dst.columns
    tagged = src.toDF(*names).withColumn("_side", F.lit(1)).unionByName(dst.withColumn("_side", F.lit(2)))
    grouped = tagged.groupBy(*names).agg(F.max(F.when(F.col("_side") == 2, 1).otherwise(0)).alias("_in_dst"))
    return grouped.where(F.col("_in_dst") == 0).select(*names)


def rows_compare(src: DataFrame, dst: DataFrame) -> DataFrame:
    """One row: row counts, distinct row counts and whether the distinct sets are equal."""
    names = dst.columns
    tagged = src.toDF(*names).withColumn("_s", F.lit(1)).withColumn("_d", F.lit(0)).unionByName(
        dst.withColumn("_s", F.lit(0)).withColumn("_d", F.lit(1))
    )
    per_row = tagged.groupBy(*names).agg(F.sum("_s").alias("_ns"), F.sum("_d").alias("_nd"))
    return per_row.agg(
        F.coalesce(F.sum("_ns"), F.lit(0)).cast("bigint").alias("src_rows"),
        F.coalesce(F.sum("_nd"), F.lit(0)).cast("bigint").alias("dst_rows"),
        F.count_if(F.col("_ns") > 0).alias("src_distinct"),
        F.count_if(F.col("_nd") > 0).alias("dst_distinct"),
        (F.count_if((F.col("_ns") > 0) != (F.col("_nd") > 0)) == 0).alias("identical"),
    )


def value_diff(src: DataFrame, dst: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that only one side has, and each value that differs between rows of one key.

    Columns: row_key, difference (``source_only``, ``dest_only`` or ``value``),
    column_name, source_value, dest_value; keys and values as SQL literals.
    Keys are unique on each side.  Rows with an incomplete key match nothing;
    they get a number of their own, so they spread over all tasks.
    """
    types = {f.name: f.dataType for f in dst.schema}
    solo = F.when(keys_present(keys), F.lit(0).cast("long")).otherwise(F.monotonically_increasing_id() + 1).alias("_solo")

    def side(rows: DataFrame, name: str, sign: int) -> DataFrame:
        return rows.select(*keys, (solo * sign).alias("_solo"), F.struct(*dst.columns).alias(name))

    both = side(src, "_s", 1).join(side(dst, "_d", -1), [*keys, "_solo"], "full")
    s, d = F.col("_s"), F.col("_d")

    def entry(difference: str, name=None, source=None, dest=None) -> Column:
        texts = (difference, name, source, dest)
        labels = ("difference", "column_name", "source_value", "dest_value")
        return F.struct(*((t if isinstance(t, Column) else F.lit(t).cast("string")).alias(n) for t, n in zip(texts, labels)))

    values = [
        F.when(~s[c].eqNullSafe(d[c]), entry("value", c, sql_literal(s[c], types[c]), sql_literal(d[c], types[c]))) for c in dst.columns if c not in keys
    ]
    found = F.when(d.isNull(), F.array(entry("source_only"))).when(s.isNull(), F.array(entry("dest_only"))).otherwise(F.array_compact(F.array(*values)))
    return both.select(row_literal(both, keys).alias("row_key"), F.explode(found).alias("_found")).select("row_key", "_found.*")


def missing_copies(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Rows of ``src`` to add to ``dst`` so that each distinct row occurs there as often as on the side that has it more often.

    All columns are compared, NULL equal to NULL.  Both sides collapse to one
    row per distinct row and task before they are shuffled.
    """
    tagged = src.select(*dst.columns, F.lit(1).alias("_n")).unionByName(dst.withColumn("_n", F.lit(-1)))
    surplus = tagged.groupBy(*dst.columns).agg(F.sum("_n").alias("_n")).where("_n > 0")
    return surplus.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_n"))).select(*dst.columns)


def _fold(c: Column) -> Column:
    return F.lower(c)


def pairs_join_condition(left: DataFrame, right: DataFrame, fold_names: bool = False) -> Column:
    """Equality of (table_schema, table_name), exact or case-folded."""
    if fold_names:
        return reduce(lambda a, b: a & b, [_fold(left[c]) == _fold(right[c]) for c in PAIR])
    return reduce(lambda a, b: a & b, [left[c] == right[c] for c in PAIR])


def without_pairs(df: DataFrame, pairs: DataFrame, fold_names: bool = False) -> DataFrame:
    """Rows of ``df`` whose (table_schema, table_name) is not among ``pairs``."""
    if fold_names:
        keyed = df.withColumn("_fs", _fold(F.col("table_schema"))).withColumn("_ft", _fold(F.col("table_name")))
        folded = pairs.select(_fold(F.col("table_schema")).alias("_fs"), _fold(F.col("table_name")).alias("_ft"))
        return keyed.join(folded, on=["_fs", "_ft"], how="left_anti").drop("_fs", "_ft")
    return df.join(pairs.select(*PAIR), on=PAIR, how="left_anti")


def missing_tables(src_tables: DataFrame, dst_tables: DataFrame, fold_names: bool = False) -> DataFrame:
    """Distinct source (table_schema, table_name) pairs with no destination row of the same names."""
    return without_pairs(src_tables.select(*PAIR).distinct(), dst_tables.select(*PAIR), fold_names)


def linked_relation(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """A catalog's tables joined to their columns; tables without column rows drop out."""
    return tables.select(*PAIR).distinct().join(columns.select(*COMPARED_ATTRIBUTES), on=PAIR, how="inner")


def missing_tables_linked(src_tables, src_columns, dst_tables, dst_columns) -> DataFrame:
    """Source tables with columns whose names have no column-bearing table at the destination."""
    src_pairs = linked_relation(src_tables, src_columns).select(*PAIR).distinct()
    dst_pairs = linked_relation(dst_tables, dst_columns).select(*PAIR)
    return src_pairs.join(dst_pairs, on=PAIR, how="left_anti")


def column_drift(src_columns: DataFrame, dst_columns: DataFrame, mode: str = EXACT, fold_names: bool = False) -> DataFrame:
    """Distinct source column rows with no equal destination row, under a NULL mode.

    ``fold_names`` compares schema, table and column names case-insensitively;
    types, keys and defaults always compare exactly.
    """
    s = src_columns.select(*COMPARED_ATTRIBUTES).distinct()
    d = dst_columns.select(*[F.col(c).alias("_d_" + c) for c in COMPARED_ATTRIBUTES])

    def name_eq(c: str) -> Column:
        if fold_names:
            return _fold(s[c]) == _fold(d["_d_" + c])
        return s[c] == d["_d_" + c]

    same = [name_eq(c) for c in NAME_COLUMNS] + [s[c] == d["_d_" + c] for c in ("ordinal_position", "column_type", "column_key")]
    src_default, dst_default = s["column_default"], d["_d_column_default"]
    if mode == EXACT:
        same.append(src_default.eqNullSafe(dst_default))
    elif mode == BLANK:
        same.append(F.coalesce(src_default, F.lit("")) == F.coalesce(dst_default, F.lit("")))
    elif mode == UNKNOWN:
        same.append((src_default == dst_default) | src_default.isNull() | dst_default.isNull())
    else:
        raise ValueError(f"unknown NULL mode {mode!r}")
    return s.join(d, on=reduce(lambda a, b: a & b, same), how="left_anti")


def drift_report(missing: DataFrame, drift: DataFrame) -> DataFrame:
    """Missing tables (kind 'missing_table') followed by column drift (kind 'column_drift')."""
    tables = missing.select(F.lit("missing_table").alias("kind"), *PAIR)
    columns = drift.select(F.lit("column_drift").alias("kind"), *COMPARED_ATTRIBUTES)
    return tables.unionByName(columns, allowMissingColumns=True).select("kind", *COMPARED_ATTRIBUTES)


def drift_classification(drift: DataFrame, dst_columns: DataFrame) -> DataFrame:
    """Which attributes of each drifted column differ from the same-named destination column."""
    d = dst_columns.select(
        *NAME_COLUMNS,
        F.col("ordinal_position").alias("_d_pos"),
        F.col("column_type").alias("_d_type"),
        F.col("column_key").alias("_d_key"),
        F.col("column_default").alias("_d_default"),
        F.lit(True).alias("_found"),
    )
    joined = drift.join(d, on=NAME_COLUMNS, how="left")
    absent = F.col("_found").isNull()

    def flag(c: Column) -> Column:
        return F.when(absent, F.lit(None).cast("boolean")).otherwise(c)

    return joined.select(
        *NAME_COLUMNS,
        absent.alias("absent"),
        flag(F.col("ordinal_position") != F.col("_d_pos")).alias("position_changed"),
        flag(F.col("column_type") != F.col("_d_type")).alias("type_changed"),
        flag(F.col("column_key") != F.col("_d_key")).alias("key_changed"),
        flag(~F.col("column_default").eqNullSafe(F.col("_d_default"))).alias("default_changed"),
    )


def drift_by_table(compared_columns: DataFrame, drift: DataFrame) -> DataFrame:
    """Per compared table: its source column rows and how many of them drifted."""
    totals = compared_columns.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("source_columns"))
    drifted = drift.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("drifted_columns"))
    return totals.join(drifted, on=PAIR, how="left").select(
        *PAIR, "source_columns", F.coalesce(F.col("drifted_columns"), F.lit(0)).cast("bigint").alias("drifted_columns")
    )


def drift_by_schema(scoped_tables: DataFrame, missing: DataFrame, drift: DataFrame) -> DataFrame:
    """Per source schema: tables in scope, missing tables, tables and columns that drifted, and a verdict.

    One aggregate over the tagged union of the three inputs, so the report
    costs one shuffle on the schema name whatever the number of tables.
    """
    def tagged(df: DataFrame, kind: int) -> DataFrame:
        return df.select(*PAIR, F.lit(kind).alias("_kind"))

    parts = tagged(scoped_tables, 0).unionByName(tagged(missing, 1)).unionByName(tagged(drift, 2))

    def table_if(kind: int):
        return F.when(F.col("_kind") == kind, F.col("table_name"))

    counts = parts.groupBy("table_schema").agg(
        F.count_distinct(table_if(0)).alias("tables"),
        F.count_distinct(table_if(1)).alias("missing_tables"),
        F.count_distinct(table_if(2)).alias("drifted_tables"),
        F.count_if(F.col("_kind") == 2).alias("drifted_columns"),
    )
    return counts.select(
        "table_schema",
        *[F.col(c).cast("bigint").alias(c) for c in ("tables", "missing_tables", "drifted_tables", "drifted_columns")],
        ((F.col("missing_tables") == 0) & (F.col("drifted_columns") == 0)).alias("passed"),
    )


def gate_verdict(missing: DataFrame, drift: DataFrame, skip_missing: bool = False, missing_base: DataFrame | None = None) -> DataFrame:
    """One row with the counts a sync gate decides on.

    The gate passes when nothing drifted and, unless ``skip_missing``, no
    table is missing.  With ``skip_missing`` the number of missing base tables
    (left out of the work list) is reported as ``skipped_tables``.
    """
    def tagged(df: DataFrame, kind: int) -> DataFrame:
        return df.select(F.lit(kind).alias("_kind"))

    parts = tagged(missing, 0).unionByName(tagged(drift, 1))
    if skip_missing:
        parts = parts.unionByName(tagged(missing_base, 2))
    counts = parts.agg(*[F.count_if(F.col("_kind") == k).alias(n) for k, n in enumerate(["missing_tables", "drifted_columns", "skipped_tables"])])
    if not skip_missing:
        return counts.select(
            "missing_tables", "drifted_columns", ((F.col("missing_tables") == 0) & (F.col("drifted_columns") == 0)).alias("passed")
        )
    return counts.select("missing_tables", "drifted_columns", "skipped_tables", (F.col("drifted_columns") == 0).alias("passed"))
