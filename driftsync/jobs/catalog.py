"""Catalog jobs: scope, work list, missing tables and column drift between two servers.

Each function takes a Spark session and the folder holding the exported
catalogs (``source_/dest_ table_catalog``, ``source_/dest_ column_catalog``,
``sync_plan``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftsync.operators import catalog as cat
from driftsync.operators import columns as causes
from driftsync.operators import diff, history, statements
from driftsync.plans.gate import compare_catalogs
from driftsync.sources.tables import read_table

# Schemas the allow-list example keeps.
EXAMPLE_SCHEMAS = ["core", "billing_0000", "crm_0001", "hr_0002"]


class Catalogs:
    """The two servers' catalogs and the sync plan, read with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.src_tables = read_table(spark, root, "source_table_catalog")
        self.dst_tables = read_table(spark, root, "dest_table_catalog")
        self.src_columns = read_table(spark, root, "source_column_catalog")
        self.dst_columns = read_table(spark, root, "dest_column_catalog")
        self.plan = read_table(spark, root, "sync_plan")

    def compare(self, fold_names: bool = False, schemas: list[str] | None = None):
        return compare_catalogs(
            self.src_tables, self.dst_tables, self.src_columns, self.dst_columns, self.plan, fold_names=fold_names, schemas=schemas
        )

    def scoped(self) -> DataFrame:
        return cat.scoped_tables(self.src_tables, self.plan)

    def writable(self) -> DataFrame:
        """Base tables in scope that the destination has: the tables a sync writes."""
        missing = diff.missing_tables(self.scoped(), self.dst_tables)
        return cat.base_tables(self.scoped()).select(*diff.PAIR).distinct().join(missing, on=diff.PAIR, how="left_anti")


def catalog_tables(spark: SparkSession, root: str) -> DataFrame:
    """In-scope source tables (views included) less the plan's exclusions, sorted."""
    c = Catalogs(spark, root)
    return cat.sorted_pairs(c.scoped())


def catalog_columns(spark: SparkSession, root: str) -> DataFrame:
    """Seven attributes per in-scope source column of tables the destination has, by position."""
    c = Catalogs(spark, root)
    cmp = c.compare()
    return cmp.compared.orderBy("table_schema", "table_name", "ordinal_position")


def dest_catalog_columns(spark: SparkSession, root: str) -> DataFrame:
    """Seven attributes per destination column of tables not excluded, by position."""
    c = Catalogs(spark, root)
    return cat.compared_columns(cat.less_excluded(c.dst_columns, c.plan)).orderBy("table_schema", "table_name", "ordinal_position")


def tables_by_schema(spark: SparkSession, root: str) -> DataFrame:
    """The sync work list by schema: each schema's sorted base tables."""
    c = Catalogs(spark, root)
    return cat.tables_by_schema(c.scoped())


def views_not_written(spark: SparkSession, root: str) -> DataFrame:
    """Views in scope: compared for drift but never written."""
    c = Catalogs(spark, root)
    return cat.views(c.scoped())


def primary_key_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each source table's conflict key from its PRI columns, in position order."""
    c = Catalogs(spark, root)
    return cat.primary_keys(c.src_columns)


def sync_work_list(spark: SparkSession, root: str) -> DataFrame:
    """Per table to write: effective key, conflict policy and ordering column."""
    c = Catalogs(spark, root)
    return cat.work_list(c.writable(), c.plan, c.src_columns)


def plan_validation(spark: SparkSession, root: str) -> DataFrame:
    """Sync plan rows that cannot be applied to the source catalog."""
    c = Catalogs(spark, root)
    return cat.plan_problems(c.plan, c.src_tables, c.src_columns)


def missing_tables(spark: SparkSession, root: str) -> DataFrame:
    """In-scope source tables the destination catalog lacks, sorted."""
    c = Catalogs(spark, root)
    return c.compare().missing.orderBy(*diff.PAIR)


def missing_tables_linked(spark: SparkSession, root: str) -> DataFrame:
    """Column-bearing source tables with no column-bearing destination table of the same names."""
    c = Catalogs(spark, root)
    return diff.missing_tables_linked(c.src_tables, c.src_columns, c.dst_tables, c.dst_columns)


def column_drift_exact(spark: SparkSession, root: str) -> DataFrame:
    """Source columns missing or different at the destination; NULL equals NULL, text exact."""
    return Catalogs(spark, root).compare().drift


def column_drift_lcase(spark: SparkSession, root: str) -> DataFrame:
    """Exact drift with schema, table and column names compared case-insensitively."""
    return Catalogs(spark, root).compare(fold_names=True).drift


def _linked_sides(c: Catalogs) -> tuple[DataFrame, DataFrame, DataFrame]:
    src = diff.linked_relation(c.src_tables, c.src_columns)
    dst = diff.linked_relation(c.dst_tables, c.dst_columns)
    missing = diff.missing_tables_linked(c.src_tables, c.src_columns, c.dst_tables, c.dst_columns)
    return src, dst, missing


def column_drift_blank(spark: SparkSession, root: str) -> DataFrame:
    """Drift between the joined catalogs where a NULL default equals an empty one."""
    src, dst, missing = _linked_sides(Catalogs(spark, root))
    return diff.column_drift(diff.without_pairs(src, missing), dst, diff.BLANK)


def column_drift_unknown(spark: SparkSession, root: str) -> DataFrame:
    """Drift with NOT IN semantics: a NULL default on either side never proves a difference."""
    src, dst, _ = _linked_sides(Catalogs(spark, root))
    return diff.column_drift(src, dst, diff.UNKNOWN)


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing tables, then column drift in the remaining tables, in one report."""
    return Catalogs(spark, root).compare().report()


def drift_gate(spark: SparkSession, root: str) -> DataFrame:
    """The gate's verdict: counts of missing tables and drifted columns, and whether it passes."""
    return Catalogs(spark, root).compare().verdict()


def sync_gate_skip_missing(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of a gate that skips missing tables: only column drift stops the sync."""
    return Catalogs(spark, root).compare().verdict(skip_missing=True)


def drift_classification(spark: SparkSession, root: str) -> DataFrame:
    """Which attributes of each drifted column differ from the same-named destination column."""
    c = Catalogs(spark, root)
    return diff.drift_classification(c.compare().drift, c.dst_columns)


def drift_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Per compared table: source columns and how many drifted."""
    cmp = Catalogs(spark, root).compare()
    return diff.drift_by_table(cmp.compared, cmp.drift)


def drift_by_schema(spark: SparkSession, root: str) -> DataFrame:
    """Per source schema: tables in scope, missing, drifted, drifted columns and whether it would pass the gate."""
    cmp = Catalogs(spark, root).compare()
    return diff.drift_by_schema(cmp.scoped_tables, cmp.missing, cmp.drift)


def columns_in_schemas(spark: SparkSession, root: str, schemas: list[str] | None = None) -> DataFrame:
    """Source column rows of the allow-listed schemas."""
    c = Catalogs(spark, root)
    return cat.compared_columns(cat.in_schemas(c.src_columns, EXAMPLE_SCHEMAS if schemas is None else schemas))


def columns_less_excluded(spark: SparkSession, root: str) -> DataFrame:
    """Source column rows less the tables the plan excludes."""
    c = Catalogs(spark, root)
    return cat.compared_columns(cat.less_excluded(c.src_columns, c.plan))


def columns_of_present_tables(spark: SparkSession, root: str) -> DataFrame:
    """Source column rows less the tables found missing at the destination."""
    c = Catalogs(spark, root)
    return cat.compared_columns(diff.without_pairs(c.src_columns, c.compare().missing))


def tables_with_columns(spark: SparkSession, root: str) -> DataFrame:
    """Source table catalog joined to its column catalog."""
    c = Catalogs(spark, root)
    return cat.tables_with_columns(c.src_tables, c.src_columns)


def table_pairs_from_columns(spark: SparkSession, root: str) -> DataFrame:
    """One row per table named in the source column catalog, with its column count."""
    return cat.table_pairs_from_columns(Catalogs(spark, root).src_columns)


def table_upsert_statements(spark: SparkSession, root: str) -> DataFrame:
    """Per table to sync, the parameterised upsert statement for its conflict policy."""
    c = Catalogs(spark, root)
    return statements.upsert_statements(cat.work_list(c.writable(), c.plan, c.src_columns), c.src_columns)


def drift_repair_statements(spark: SparkSession, root: str) -> DataFrame:
    """Per missing or drifted base table, the statement that brings the destination's columns in line."""
    c = Catalogs(spark, root)
    cmp = c.compare()
    base = cat.base_tables(cmp.scoped_tables).select(*diff.PAIR).distinct()
    missing, drifted = (found.join(base, diff.PAIR, "left_semi") for found in (cmp.missing, cmp.drift))
    return statements.repair_statements(missing, drifted, c.src_columns, c.dst_columns)


def catalog_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Tables and columns that changed on the source server since the first catalog export."""
    c = Catalogs(spark, root)
    tables, columns = (read_table(spark, root, f"{kind}_catalog_later").where("server = 'source'") for kind in ("table", "column"))
    return history.catalog_changes(c.src_tables, tables, c.src_columns, columns)


def column_drift_aligned(spark: SparkSession, root: str) -> DataFrame:
    """Column drift by its causes: missing, extra, changed and moved columns of every table that both servers have."""
    c = Catalogs(spark, root)
    return causes.aligned_drift(c.compare().compared, c.dst_columns)


def column_renames(spark: SparkSession, root: str) -> DataFrame:
    """Columns that only the source has, paired with those of the destination that they likely are under another name."""
    columns = read_table(spark, root, "column_catalog_later")
    return causes.renamed_columns(columns.where("server = 'source'"), columns.where("server = 'dest'"))


SNAPSHOT_FILES = ["account_src", "account_dst", "ledger_src", "ledger_dst"]


def schema_catalog_rows(spark: SparkSession, root: str) -> DataFrame:
    """Column-catalog rows of the four snapshot files, from their schemas only (no rows read)."""
    from driftsync.sources.tables import read_plain

    schemas = {("", name): read_plain(spark, root, name).schema for name in SNAPSHOT_FILES}
    return cat.catalog_from_schemas(spark, schemas).drop("table_schema")
