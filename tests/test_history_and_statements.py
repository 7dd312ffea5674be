"""Statements written from catalogs, version spans, and the sync of a whole schema."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from driftsync.jobs import sync
from driftsync.operators import history, statements
from driftsync.plans.gate import DriftError
from driftsync.sources.schemas import COLUMN_CATALOG
from driftsync.sources.tables import read_table
from tests.conftest import data_dir


def _columns(spark, *rows):
    """Catalog rows from (table, column, position, type, key, default, nullable)."""
    return spark.createDataFrame([("s", *r, "") for r in rows], COLUMN_CATALOG)


def test_upsert_statement_quotes_names_and_follows_the_policy(spark):
    columns = _columns(spark, ("t", "b`x", 2, "int", "PRI", None, "NO"), ("t", "a", 1, "int", "PRI", None, "NO"), ("u", "a", 1, "int", "", None, "YES"))
    work = spark.createDataFrame([("s", "t", "overwrite"), ("s", "u", "keep"), ("s", "no columns", "keep")], "table_schema string, table_name string, conflict string")
    got = {r["table_name"]: r["statement"] for r in statements.upsert_statements(work, columns).collect()}
    assert got == {
        "t": "INSERT INTO `s`.`t` (`a`, `b``x`) VALUES (:a, :b`x) ON DUPLICATE KEY UPDATE `a`=VALUES(`a`), `b``x`=VALUES(`b``x`)",
        "u": "INSERT INTO `s`.`u` (`a`) VALUES (:a) ON DUPLICATE KEY UPDATE `a`=`a`",
    }


def test_repair_statements_create_change_and_add(spark):
    source = _columns(
        spark,
        ("new", "id", 1, "int", "PRI", None, "NO"),
        ("new", "at", 2, "timestamp", "", "CURRENT_TIMESTAMP", "YES"),
        ("old", "Name", 1, "varchar(5)", "", "it's", "YES"),
        ("old", "extra", 2, "int", "", "", "NO"),
    )
    destination = _columns(spark, ("old", "name", 1, "int", "", None, "YES"), ("old", "NAME", 2, "int", "", None, "YES"))
    missing, drifted = (source.where(f"table_name = '{t}'") for t in ("new", "old"))
    got = {r["action"]: r["statement"] for r in statements.repair_statements(missing, drifted, source, destination).collect()}
    assert got == {
        "create": "CREATE TABLE `s`.`new` (`id` int NOT NULL, `at` timestamp DEFAULT CURRENT_TIMESTAMP, PRIMARY KEY (`id`))",
        "alter": "ALTER TABLE `s`.`old` CHANGE COLUMN `NAME` `Name` varchar(5) DEFAULT 'it''s' FIRST, ADD COLUMN `extra` int NOT NULL DEFAULT '' AFTER `Name`",
    }


def test_version_spans_leave_no_gap(spark):
    rows = spark.createDataFrame([(1, 10, 1, "a"), (1, 10, 2, "b"), (1, 30, 1, "c"), (1, 10, 2, "b"), (2, 5, None, None)], "k int, t int, batch int, v string")
    got = sorted(tuple(r) for r in history.version_spans(rows, ["k"], "t", ["batch"]).collect())
    assert got == [(1, 10, 2, "b", 30), (1, 30, 1, "c", None), (2, 5, None, None, None)]


def test_balances_carry_over_weeks_and_years(spark):
    rows = spark.sql("""SELECT a, date(d) AS d, cast(m AS decimal(14,2)) AS m
        FROM VALUES (1, '2024-12-31', 5), (1, '2025-01-01', 2), (1, '2025-01-20', NULL), (2, '2025-01-01', -1), (1, NULL, 9) AS t(a, d, m)""")
    got = sorted((r["a"], str(r["start_date"]), str(r["end_date"]), r["lines"], int(r["opening"]), int(r["closing"])) for r in history.weekly_balances(rows, ["a"], "d", "m").collect())
    assert got == [
        (1, "2024-12-30", "2024-12-31", 1, 0, 5),
        (1, "2025-01-01", "2025-01-05", 1, 5, 7),
        (1, "2025-01-20", "2025-01-26", 1, 7, 7),
        (2, "2025-01-01", "2025-01-05", 1, 0, -1),
    ]


def test_exchanged_exports_exchange_the_changes(spark):
    one = _columns(spark, ("t", "a", 1, "int", "", None, "YES"), ("t", "b", 2, "int", "", "", "YES"), ("gone", "a", 1, "int", "", None, "YES"))
    two = _columns(spark, ("t", "A", 1, "int", "", None, "YES"), ("t", "b", 2, "int", "", None, "YES"))
    there = {tuple(r) for r in history.catalog_changes(one, two, one, two).collect()}
    back = {tuple(r) for r in history.catalog_changes(two, one, two, one).collect()}
    assert there == {
        ("table_dropped", "s", "gone", None, None, None, None),
        ("column_dropped", "s", "t", "a", None, None, None),
        ("column_added", "s", "t", "A", None, None, None),
        ("column_changed", "s", "t", "b", "column_default", "", None),
    }
    swap = {"table_dropped": "table_added", "column_dropped": "column_added", "column_added": "column_dropped", "column_changed": "column_changed"}
    assert back == {(swap[c], *names, new, old) for c, *names, old, new in there}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schema_sync_counts_add_up(spark, folder):
    root = data_dir(folder)
    got = {(r["table_name"], r["action"]): r["rows"] for r in sync.sync_schema_tables(spark, root).collect()}
    sizes = {name: read_table(spark, root, f"desk_{name}").count() for name in ("visit_src", "visit_dst")}
    assert (got["visit", "inserted"], got["visit", "retained"]) == (sizes["visit_src"], sizes["visit_dst"])
    source, destination = (read_table(spark, root, f"desk_rate_{side}").where("desk_id IS NOT NULL AND valid_from IS NOT NULL") for side in ("src", "dst"))
    new = source.join(destination, ["desk_id", "valid_from"], "left_anti")
    loose = read_table(spark, root, "desk_rate_src").where(F.col("desk_id").isNull() | F.col("valid_from").isNull()).count()
    assert got["rate", "inserted"] == new.select("desk_id", "valid_from").distinct().count() + loose
    assert len(got) == 8


def test_schema_sync_stops_on_drift(spark, scratch):
    with pytest.raises(DriftError):
        sync.run_schema_sync(spark, data_dir("sf0.01"), f"{scratch}/out", "billing_0000")
