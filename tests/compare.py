"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import duckdb


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def canonical(rows) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=_key)


def duckdb_rows(folder: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def diff_summary(got: list, want: list, limit: int = 5) -> str:
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra, missing = list((g - w).elements()), list((w - g).elements())
    return f"{len(got)} rows vs {len(want)} expected; extra {extra[:limit]}; missing {missing[:limit]}"
