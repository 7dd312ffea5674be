"""Catalog rows from a live endpoint: a database's ``information_schema`` or Spark's own catalog.

Both readers return frames shaped like the exported catalogs
(:data:`~driftsync.sources.schemas.TABLE_CATALOG` and
:data:`~driftsync.sources.schemas.COLUMN_CATALOG`), so every comparison, gate
and work list runs on them unchanged.

``information_schema`` reads follow the MySQL layout (``COLUMN_TYPE``,
``COLUMN_KEY`` and ``ENGINE`` are MySQL's).  The schema allow-list becomes the
partitioning: one JDBC query per schema, each with its ``TABLE_SCHEMA``
predicate evaluated by the database, so only in-scope rows cross the
connection and large catalogs are read in parallel.

Spark's catalog has no ``information_schema``; its rows come from catalog
metadata calls (no table data is read).  Spark tables have no primary keys,
so ``column_key`` is ``''``; a column default is the one declared with
``DEFAULT`` in the table's DDL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftsync.sources.schemas import COLUMN_CATALOG, TABLE_CATALOG

INFORMATION_SCHEMA = "information_schema"
# Spark stores a column's declared default in the field metadata under this key.
DEFAULT_METADATA_KEY = "CURRENT_DEFAULT"


def sql_text(value: str) -> str:
    """A single-quoted SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def schema_predicates(schemas: list[str] | None) -> list[str] | None:
    """One ``TABLE_SCHEMA = '<name>'`` predicate per schema (one JDBC partition each)."""
    if schemas is None:
        return None
    return [f"TABLE_SCHEMA = {sql_text(s)}" for s in sorted(set(schemas))]


def _read(spark: SparkSession, url: str, table: str, schemas: list[str] | None, properties: dict | None) -> DataFrame:
    props = dict(properties or {})
    predicates = schema_predicates(schemas)
    if predicates is not None and not predicates:
        return spark.read.jdbc(url, table, predicates=["1 = 0"], properties=props)
    if predicates is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)


def _shaped(df: DataFrame, shape) -> DataFrame:
    """Columns picked by name (any case) and cast to the exported catalog's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in shape.fields])


def jdbc_catalog_tables(
    spark: SparkSession, url: str, schemas: list[str] | None = None, properties: dict | None = None, source: str = INFORMATION_SCHEMA
) -> DataFrame:
    """Table-catalog rows of the database at ``url``, for the given schemas (all when None)."""
    return _shaped(_read(spark, url, f"{source}.TABLES", schemas, properties), TABLE_CATALOG)


def jdbc_catalog_columns(
    spark: SparkSession, url: str, schemas: list[str] | None = None, properties: dict | None = None, source: str = INFORMATION_SCHEMA
) -> DataFrame:
    """Column-catalog rows of the database at ``url``, for the given schemas (all when None)."""
    return _shaped(_read(spark, url, f"{source}.COLUMNS", schemas, properties), COLUMN_CATALOG)


def _tables(spark: SparkSession, databases: list[str]):
    for database in databases:
        for table in spark.catalog.listTables(database):
            if table.isTemporary:
                continue
            yield database, table


def spark_catalog_tables(spark: SparkSession, databases: list[str]) -> DataFrame:
    """Table-catalog rows of the databases of Spark's current catalog; views typed ``VIEW``."""
    rows = [
        (database, t.name, "VIEW" if t.tableType == "VIEW" else "BASE TABLE", None, None, None, t.description or "")
        for database, t in _tables(spark, databases)
    ]
    return spark.createDataFrame(rows, TABLE_CATALOG)


def spark_catalog_columns(spark: SparkSession, databases: list[str]) -> DataFrame:
    """Column-catalog rows of the databases of Spark's current catalog, by position."""
    rows = []
    for database, t in _tables(spark, databases):
        name = f"`{database}`.`{t.name}`"
        fields = spark.table(name).schema.fields
        # The relation's schema carries declared defaults; the catalog listing carries comments.
        listed = {c.name: c for c in spark.catalog.listColumns(name)}
        for position, field in enumerate(fields, start=1):
            column = listed.get(field.name)
            nullable = column.nullable if column is not None else field.nullable
            rows.append(
                (
                    database,
                    t.name,
                    field.name,
                    position,
                    field.dataType.simpleString(),
                    "",
                    field.metadata.get(DEFAULT_METADATA_KEY),
                    "YES" if nullable else "NO",
                    (column.description if column is not None else None) or "",
                )
            )
    return spark.createDataFrame(rows, COLUMN_CATALOG)
