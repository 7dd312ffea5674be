"""Catalog rows read from a live endpoint: information_schema over JDBC, and Spark's own catalog."""

from __future__ import annotations

import uuid

from driftsync.operators import diff
from driftsync.sources import catalogs
from driftsync.sources.schemas import COLUMN_CATALOG, TABLE_CATALOG

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}

# Made-up catalog rows standing in for a server's information_schema.
TABLES = [
    ("core", "account", "BASE TABLE", "InnoDB", 10, "2025-01-01 00:00:00", ""),
    ("core", "v_account", "VIEW", None, None, "2025-01-01 00:00:00", "VIEW"),
    ("shop", "order", "BASE TABLE", "InnoDB", 5, "2025-01-02 00:00:00", "it's reserved"),
    ("mysql", "user", "BASE TABLE", "InnoDB", 3, "2025-01-03 00:00:00", ""),
]
COLUMNS = [
    ("core", "account", "acct_id", 1, "bigint", "PRI", None, "NO", ""),
    ("core", "account", "state", 2, "char(2)", "", "''", "YES", ""),
    ("shop", "order", "key", 1, "int(11)", "PRI", "0", "NO", "a reserved word"),
    ("mysql", "user", "Host", 1, "char(255)", "PRI", "", "NO", ""),
]


def test_spark_catalog_rows(spark, scratch):
    db = f"cat_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/{db}'")
    try:
        spark.sql(f"CREATE TABLE {db}.account (acct_id BIGINT NOT NULL COMMENT 'the key', state STRING DEFAULT 'NY') USING parquet")
        spark.sql(f"CREATE TABLE {db}.`order` (`key` INT, `desc` DECIMAL(12,2)) USING parquet")
        tables = catalogs.spark_catalog_tables(spark, [db])
        columns = catalogs.spark_catalog_columns(spark, [db])
        assert tables.schema == TABLE_CATALOG and columns.schema == COLUMN_CATALOG
        assert sorted((r.table_name, r.table_type) for r in tables.collect()) == [("account", "BASE TABLE"), ("order", "BASE TABLE")]
        got = sorted(tuple(r) for r in columns.collect())
        # Parquet tables do not keep NOT NULL in Spark's catalog, so every column is nullable.
        assert got == [
            (db, "account", "acct_id", 1, "bigint", "", None, "YES", "the key"),
            (db, "account", "state", 2, "string", "", "'NY'", "YES", ""),
            (db, "order", "desc", 2, "decimal(12,2)", "", None, "YES", ""),
            (db, "order", "key", 1, "int", "", None, "YES", ""),
        ]
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
