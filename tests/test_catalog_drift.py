"""Catalog scoping and the three NULL modes of column drift on a small made-up pair of catalogs."""

from __future__ import annotations

import pytest

from driftsync.operators import catalog as cat
from driftsync.operators import diff
from driftsync.plans.gate import compare_catalogs

COLS = "table_schema string, table_name string, column_name string, ordinal_position int, column_type string, column_key string, column_default string"
PLAN = "table_schema string, table_name string, excluded boolean, conflict string, key_columns array<string>, order_column string"
SOURCE = [
    ("DB1", "TAB1", "id", 1, "int", "PRI", None),
    ("DB1", "TAB1", "name", 2, "varchar(50)", "", None),
    ("DB1", "TAB1", "note", 3, "varchar(20)", "", None),
    ("DB1", "TAB1", "qty", 4, "int", "", "0"),
    ("DB1", "TAB1", "state", 5, "char(1)", "", "A"),
    ("DB1", "TAB1", "added", 6, "date", "", None),
    ("DB1", "TAB2", "id", 1, "int", "PRI", None),
    ("DB1", "TAB3", "id", 1, "bigint", "PRI", None),
    ("DB2", "TAB1", "id", 1, "int", "PRI", None),
    ("DB2", "TAB1", "a", 2, "int", "", None),
    ("DB2", "TAB1", "b", 3, "int", "", None),
    ("DB3", "TAB3", "id", 1, "int", "PRI", None),
]
DEST = [
    ("DB1", "TAB1", "id", 1, "int", "PRI", None),
    ("DB1", "TAB1", "name", 2, "varchar(20)", "", None),
    ("DB1", "TAB1", "note", 3, "varchar(20)", "", ""),
    ("DB1", "TAB1", "qty", 4, "int", "", None),
    ("DB1", "TAB1", "state", 5, "char(1)", "", "B"),
    ("DB1", "TAB3", "id", 1, "int", "PRI", None),
    ("DB2", "TAB1", "id", 1, "int", "", None),
    ("DB2", "TAB1", "a", 3, "int", "", None),
    ("DB2", "TAB1", "b", 2, "int", "", None),
    ("DB3", "TAB3", "id", 1, "int", "PRI", None),
    ("DB3", "TAB3", "extra", 2, "int", "", None),
    ("DB3", "TAB9", "id", 1, "int", "PRI", None),
]


@pytest.fixture()
def catalogs(spark):
    src_cols, dst_cols = spark.createDataFrame(SOURCE, COLS), spark.createDataFrame(DEST, COLS)
    src_tabs = src_cols.select("table_schema", "table_name").distinct().selectExpr("*", "'BASE TABLE' as table_type")
    dst_tabs = dst_cols.select("table_schema", "table_name").distinct().selectExpr("*", "'BASE TABLE' as table_type")
    plan = spark.createDataFrame([("DB1", "TAB3", True, "overwrite", None, None)], PLAN)
    return src_tabs, dst_tabs, src_cols, dst_cols, plan


def names(df):
    return sorted((r.table_schema, r.table_name, r.column_name) for r in df.collect())


def test_missing_and_exact_drift(catalogs):
    cmp = compare_catalogs(*catalogs)
    assert sorted(tuple(r) for r in cmp.missing.collect()) == [("DB1", "TAB2")]
    assert names(cmp.drift) == sorted(
        [("DB1", "TAB1", c) for c in ["name", "note", "qty", "state", "added"]] + [("DB2", "TAB1", c) for c in ["id", "a", "b"]]
    )
    verdict = cmp.verdict().first()
    assert (verdict.missing_tables, verdict.drifted_columns, verdict.passed) == (1, 8, False)


def test_blank_and_unknown_modes(catalogs):
    src_tabs, dst_tabs, src_cols, dst_cols, _ = catalogs
    src, dst = diff.linked_relation(src_tabs, src_cols), diff.linked_relation(dst_tabs, dst_cols)
    missing = diff.missing_tables_linked(src_tabs, src_cols, dst_tabs, dst_cols)
    blank = diff.column_drift(diff.without_pairs(src, missing), dst, diff.BLANK)
    assert names(blank) == sorted(
        [("DB1", "TAB1", c) for c in ["name", "qty", "state", "added"]] + [("DB1", "TAB3", "id")] + [("DB2", "TAB1", c) for c in ["id", "a", "b"]]
    )
    unknown = diff.column_drift(src, dst, diff.UNKNOWN)
    assert names(unknown) == sorted(
        [("DB1", "TAB1", c) for c in ["name", "state", "added"]]
        + [("DB1", "TAB2", "id"), ("DB1", "TAB3", "id")]
        + [("DB2", "TAB1", c) for c in ["id", "a", "b"]]
    )


def test_case_folded_names(spark, catalogs):
    src_tabs, dst_tabs, src_cols, dst_cols, plan = catalogs
    renamed = dst_cols.selectExpr("table_schema", "table_name", "upper(column_name) as column_name", *COLS_REST)
    assert names(compare_catalogs(src_tabs, dst_tabs, src_cols, renamed, plan, fold_names=True).drift) == names(
        compare_catalogs(src_tabs, dst_tabs, src_cols, dst_cols, plan).drift
    )


COLS_REST = ["ordinal_position", "column_type", "column_key", "column_default"]


def test_scope_helpers(spark, catalogs):
    src_tabs, _, src_cols, _, plan = catalogs
    assert cat.in_schemas(src_cols, []).count() == 0
    assert cat.in_schemas(src_cols, ["db1"]).count() == 0
    assert cat.less_excluded(src_cols, plan).where("table_name = 'TAB3' and table_schema = 'DB1'").count() == 0
    assert cat.less_excluded(src_cols, plan).where("table_name = 'TAB3'").count() == 1
    keys = {(r.table_schema, r.table_name): r.key_columns for r in cat.primary_keys(src_cols).collect()}
    assert keys[("DB1", "TAB1")] == ["id"]
    by_schema = {r.table_schema: r.tables for r in cat.tables_by_schema(cat.scoped_tables(src_tabs, plan)).collect()}
    assert by_schema == {"DB1": ["TAB1", "TAB2"], "DB2": ["TAB1"], "DB3": ["TAB3"]}
