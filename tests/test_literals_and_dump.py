"""SQL literal rendering and INSERT script export."""

from __future__ import annotations
from pyspark.sql import types as T

import datetime as dt
import decimal
import re

import pytest
from pyspark.sql import functions as F
from driftsync.operators import dump
from driftsync.sources.tables import read_table
from tests.conftest import data_dir

F4 = [
    (1, "O'Brien", decimal.Decimal("1.50"), dt.date(2023, 1, 2), "(1, 'O''Brien', 1.50, '2023-01-02')"),
    (2, "None given", None, None, "(2, 'None given', null, null)"),
    (3, None, decimal.Decimal("-2.00"), dt.date(2024, 2, 29), "(3, null, -2.00, '2024-02-29')"),
    (4, "a\\b", decimal.Decimal("0.00"), None, "(4, 'a\\\\b', 0.00, null)"),
    (5, "", None, None, "(5, '', null, null)"),
]


def python_literal(value, dtype: str) -> str:
    """Brute-force renderer of the literal rules, for comparison."""
    if value is None:
        return "null"
    if dtype.startswith("decimal"):
        scale = int(dtype.split(",")[1].rstrip(")"))
        return f"{value:.{scale}f}"
    if dtype in ("bigint", "int"):
        return str(value)
    if dtype == "date":
        return f"'{value.isoformat()}'"
    if dtype == "timestamp":
        utc = value.astimezone(dt.timezone.utc) if value.tzinfo else value
        return f"'{utc.strftime('%Y-%m-%d %H:%M:%S.%f')}'"
    text = value.replace("\\", "\\\\").replace("'", "''")
    return f"'{text}'"


STATEMENT = re.compile(r"^INSERT INTO `core`\.`t` \(`id`, `order`, `s`\) VALUES (.*) ON DUPLICATE KEY UPDATE (.*);$", re.S)


def test_overwrite_statement_text(spark):
    df = spark.createDataFrame([(1, "a")], "id int, s string")
    st = dump.insert_statements(df, ("core", "t"), on_conflict=dump.OVERWRITE).first().statement
    assert st == "INSERT INTO `core`.`t` (`id`, `s`) VALUES (1, 'a') ON DUPLICATE KEY UPDATE `id`=VALUES(`id`), `s`=VALUES(`s`);"


def test_empty_table_gives_no_statement(spark):
    df = spark.createDataFrame([], "id int, s string")
    assert dump.insert_statements(df, ("core", "t")).count() == 0


def test_sql_dump_job_covers_every_account(spark):
    from driftsync.jobs.accounts import sql_dump_accounts

    root = data_dir("sf0.001")
    out = sql_dump_accounts(spark, root)
    assert out.agg(F.sum("tuples")).first()[0] == read_table(spark, root, "account_src").count()
