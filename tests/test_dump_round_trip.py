"""Exact round trip of exported SQL scripts: parse every tuple back and compare with the source rows.

The parser below reads only the literal grammar the exporter writes (MySQL style):
``null``, ``TRUE``/``FALSE``, numbers, ``X'..'`` hex, and single-quoted text with
quotes and backslashes doubled.  Expected rows come from the Parquet files
through pyarrow, independent of Spark.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir

HEAD = re.compile(r"INSERT INTO (`(?:[^`]|``)+`\.`(?:[^`]|``)+`) \(((?:`(?:[^`]|``)+`(?:, )?)+)\) VALUES ")
LITERAL = re.compile(r"null|TRUE|FALSE|X'[0-9A-F]*'|'(?:[^'\\]|''|\\\\)*'|-?[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?")
UNESCAPE = re.compile(r"''|\\\\")


def parse_tuple(text: str) -> list[str]:
    """Literal texts of one ``(v1, v2, ...)`` tuple."""
    _, _, tuples = parse_statement(f"INSERT INTO `s`.`t` (`c`) VALUES {text} ON DUPLICATE KEY UPDATE `c`=`c`;", any_width=True)
    assert len(tuples) == 1
    return list(tuples[0])


def parse_statement(text: str, any_width: bool = False) -> tuple[str, list[str], list[tuple[str, ...]]]:
    """(table, columns, tuples of literal texts) of one ``INSERT ... VALUES ... ON DUPLICATE KEY UPDATE`` statement."""
    head = HEAD.match(text)
    assert head, text[:200]
    columns = [c[1:-1].replace("``", "`") for c in re.findall(r"`(?:[^`]|``)+`", head.group(2))]
    pos, tuples = head.end(), []
    while True:
        assert text[pos] == "(", text[pos : pos + 50]
        pos += 1
        values = []
        while True:
            m = LITERAL.match(text, pos)
            assert m, text[pos : pos + 50]
            values.append(m.group(0))
            pos = m.end()
            if text[pos] == ")":
                pos += 1
                break
            assert text.startswith(", ", pos)
            pos += 2
        assert any_width or len(values) == len(columns)
        tuples.append(tuple(values))
        if text.startswith(", ", pos):
            pos += 2
            continue
        assert text.startswith(" ON DUPLICATE KEY UPDATE ", pos) and text.endswith(";")
        return head.group(1), columns, tuples


def decode(literal: str, dtype: pa.DataType):
    """The Python value of one literal, read as a column of ``dtype``."""
    if literal == "null":
        return None
    if literal.startswith("'"):
        text = UNESCAPE.sub(lambda m: m.group(0)[0], literal[1:-1])
        if pa.types.is_date(dtype):
            return dt.date.fromisoformat(text)
        if pa.types.is_timestamp(dtype):
            value = dt.datetime.fromisoformat(text)
            return value.replace(tzinfo=dt.timezone.utc) if dtype.tz else value
        return text
    if literal.startswith("X'"):
        return bytes.fromhex(literal[2:-1])
    if literal in ("TRUE", "FALSE"):
        return literal == "TRUE"
    if pa.types.is_decimal(dtype):
        return Decimal(literal)
    if pa.types.is_floating(dtype):
        return float(literal)
    return int(literal)


def source_rows(root: str, table: str) -> tuple[pa.Schema, Counter]:
    data = pq.read_table(f"{root}/{table}.parquet")
    rows = Counter(tuple(r[c] for c in data.column_names) for r in data.to_pylist())
    return data.schema, rows


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_account_dump_parses_back_to_account_src(spark, folder):
    from driftsync.jobs.accounts import sql_dump_accounts

    root = data_dir(folder)
    schema, expected = source_rows(root, "account_src")
    got = Counter()
    for st in sql_dump_accounts(spark, root).collect():
        _, columns, tuples = parse_statement(st.statement)
        assert columns == schema.names and len(tuples) == st.tuples <= 1000
        types = [schema.field(c).type for c in columns]
        got.update(tuple(decode(v, t) for v, t in zip(values, types)) for values in tuples)
    assert got == expected


def test_ledger_script_holds_each_resolved_key_once(spark):
    from driftsync.jobs.ledger import resolved_extract, sql_upsert_script_ledger
    from driftsync.sources.tables import read_table

    root = data_dir("odd")
    statements = sql_upsert_script_ledger(spark, root).collect()
    parsed = [parse_statement(st.statement) for st in statements]
    schema = pq.read_schema(f"{root}/ledger_src.parquet")
    types = [schema.field(c).type for c in schema.names]
    got = Counter(tuple(decode(v, t) for v, t in zip(values, types)) for _, _, tuples in parsed for values in tuples)
    expected = Counter(
        tuple(r[c] for c in schema.names)
        for r in pa.Table.from_pandas(resolved_extract(read_table(spark, root, "ledger_src")).toPandas(), schema=schema).to_pylist()
    )
    assert got == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_row_literals_parse_back_to_their_rows(spark, folder):
    from driftsync.jobs.accounts import row_literals_accounts
    from driftsync.jobs.ledger import row_literals_ledger

    root = data_dir(folder)
    schema, expected = source_rows(root, "account_src")
    types = [f.type for f in schema]
    got = Counter()
    for r in row_literals_accounts(spark, root).collect():
        values = tuple(decode(v, t) for v, t in zip(parse_tuple(r.literal), types))
        assert values[0] == r.acct_id
        got[values] += 1
    assert got == expected

    schema, expected = source_rows(root, "ledger_src")
    types = [f.type for f in schema]
    got = Counter(tuple(decode(v, t) for v, t in zip(parse_tuple(r.literal), types)) for r in row_literals_ledger(spark, root).collect())
    assert got == expected


def test_script_restores_every_type_and_odd_text(spark, scratch):
    from pyspark.sql import functions as F

    from driftsync.operators import dump

    # Made-up rows: texts that look like SQL, like the end of a statement, or like other literals.
    texts = ["", " ", "null", "None", "a'b", "''", "\\", "\\'", "\n-- '\n", "\n-- ", "x');\nINSERT INTO `s`.`t` VALUES (1, 'y", "é😀, (1)", "-- '\r\n", "z'" * 50000, None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select(
        "k", "t",
        F.expr("CAST(k - 5 AS decimal(12,2)) / 4").cast("decimal(12,2)").alias("d"),
        F.expr("timestamp_micros(k * 86399999999 - 3)").alias("at"),
        F.expr("date_add(DATE'1969-12-30', k)").alias("day"),
        F.expr("if(k = 3, NULL, k % 2 = 0)").alias("even"),
        F.expr("encode(t, 'UTF-8')").alias("raw"),
        F.expr("k / 3e9").alias("x"),
    )
    table = ("s", "t")
    for batch_rows in (1, 4):
        script = f"{scratch}/script-{batch_rows}"
        dump.write_script(dump.insert_statements(rows.coalesce(2), table, batch_rows=batch_rows), script)
        restored = dump.read_script(spark, script, table, rows.schema)
        assert sorted(restored.collect()) == sorted(rows.collect())
    with pytest.raises(Exception, match="does not fill"):
        dump.read_script(spark, script, ("s", "other"), rows.schema).collect()


def test_empty_script_restores_no_rows(spark, scratch):
    from driftsync.operators import dump

    rows = spark.createDataFrame([], "k int, t string")
    dump.write_script(dump.insert_statements(rows, ("s", "t")), f"{scratch}/script")
    assert dump.read_script(spark, f"{scratch}/script", ("s", "t"), rows.schema).collect() == []


def test_parser_reads_every_literal_form():
    # Made-up statement covering each literal form the exporter writes.
    text = "INSERT INTO `core`.`t` (`a`, `b``c`, `d`) VALUES (null, 'it''s \\\\ ok', X'00FF'), (-1.50, TRUE, '2024-01-31') ON DUPLICATE KEY UPDATE `a`=`a`;"
    table, columns, tuples = parse_statement(text)
    assert table == "`core`.`t`" and columns == ["a", "b`c", "d"]
    assert tuples == [("null", "'it''s \\\\ ok'", "X'00FF'"), ("-1.50", "TRUE", "'2024-01-31'")]
    assert decode(tuples[0][1], pa.string()) == "it's \\ ok"
    assert decode(tuples[0][2], pa.binary()) == b"\x00\xff"
    assert decode(tuples[1][0], pa.decimal128(4, 2)) == Decimal("-1.50")
