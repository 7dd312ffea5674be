"""Statements and counts over whole catalogs and snapshots, against plain Python and each other."""

from __future__ import annotations

from collections import defaultdict

import pytest

from driftsync.jobs import accounts, catalog, ledger, sync
from driftsync.sources.schemas import DECLARED
from driftsync.sources.tables import read_table
from tests.conftest import data_dir

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def columns_of(spark, folder, name) -> dict[tuple, list]:
    found = defaultdict(set)
    for r in read_table(spark, data_dir(folder), name).collect():
        found[r.table_schema, r.table_name].add((r.ordinal_position, r.column_name, r.column_type, r.column_key, r.column_default, r.is_nullable))
    return {table: sorted(rows, key=lambda r: (r[0], r[1].encode())) for table, rows in found.items()}


@FOLDERS
def test_upsert_statements(spark, folder):
    columns, expected = columns_of(spark, folder, "source_column_catalog"), set()
    for r in catalog.sync_work_list(spark, data_dir(folder)).collect():
        table = (r.table_schema, r.table_name)
        if table in columns:
            names = [c[1] for c in columns[table]]
            new = "{0}={0}" if r.conflict == "keep" else "{0}=VALUES({0})"
            parts = (", ".join(map(quoted, names)), ", ".join(f":{n}" for n in names), ", ".join(new.format(quoted(n)) for n in names))
            expected.add((*table, "INSERT INTO {}.{} ({}) VALUES ({}) ON DUPLICATE KEY UPDATE {}".format(*map(quoted, table), *parts)))
    assert {tuple(r) for r in catalog.table_upsert_statements(spark, data_dir(folder)).collect()} == expected and expected


@FOLDERS
def test_repair_statements(spark, folder):
    root = data_dir(folder)
    src, dst = (columns_of(spark, folder, f"{side}_column_catalog") for side in ("source", "dest"))
    base = {(r.table_schema, r.table_name) for r in read_table(spark, root, "source_table_catalog").where("table_type = 'BASE TABLE'").collect()}

    def definition(column) -> str:
        _, name, kind, _, default, nullable = column
        text = f"{quoted(name)} {kind}" + " NOT NULL" * (nullable == "NO")
        if default == "CURRENT_TIMESTAMP":
            return f"{text} DEFAULT {default}"
        return text if default is None else text + " DEFAULT '" + default.replace("\\", "\\\\").replace("'", "''") + "'"

    expected = set()
    for table in {tuple(r)[:2] for r in catalog.missing_tables(spark, root).collect()} & base & src.keys():
        keys = ", ".join(quoted(c[1]) for c in src[table] if c[3] == "PRI")
        parts = [*map(definition, src[table]), *([f"PRIMARY KEY ({keys})"] if keys else [])]
        expected.add((*table, "create", f"CREATE TABLE {quoted(table[0])}.{quoted(table[1])} ({', '.join(parts)})"))
    for table in {tuple(r)[:2] for r in catalog.column_drift_exact(spark, root).collect()} & base:
        moves, place = [], "FIRST"
        for column in src[table]:
            names = [c[1] for c in dst[table] if c[1].lower() == column[1].lower()] if table in dst else []
            old = column[1] if column[1] in names else min(names, default=None)
            moves.append(f"{f'CHANGE COLUMN {quoted(old)}' if old else 'ADD COLUMN'} {definition(column)} {place}")
            place = f"AFTER {quoted(column[1])}"
        expected.add((*table, "alter", f"ALTER TABLE {quoted(table[0])}.{quoted(table[1])} {', '.join(moves)}"))
    assert {tuple(r) for r in catalog.drift_repair_statements(spark, root).collect()} == expected and expected


def test_catalog_rows_from_schemas(spark):
    expected = {(name, f.name, k, f.dataType.simpleString()) for name in catalog.SNAPSHOT_FILES for k, f in enumerate(DECLARED[name], 1)}
    assert {tuple(r) for r in catalog.schema_catalog_rows(spark, data_dir("sf0.001")).collect()} == expected


@FOLDERS
def test_the_whole_sync_counts_what_its_upserts_count(spark, folder):
    root = data_dir(folder)
    expected = {(table, *r) for table, job in (("account", accounts.upsert_counts_accounts), ("ledger", ledger.upsert_counts_ledger)) for r in job(spark, root).collect()}
    assert {tuple(r) for r in sync.sync_core_tables(spark, root).collect()} == expected
