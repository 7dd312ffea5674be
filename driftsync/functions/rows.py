"""Whole-row helpers shared by the merge, diff and quality operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keys_present(keys: list[str]) -> Column:
    """True when every key column is non-NULL (a NULL key never conflicts)."""
    if not keys:
        return F.lit(False)
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def keys_incomplete(keys: list[str]) -> Column:
    """True when some key column is NULL."""
    return ~keys_present(keys)


def row_struct(df: DataFrame, name: str, columns: list[str] | None = None) -> Column:
    """All (or the given) columns packed into one struct column called ``name``."""
    return F.struct(*[F.col(c) for c in (columns or df.columns)]).alias(name)


def version_order(columns: list[str], keys: list[str], order_by: list[str] | None) -> list[str]:
    """Columns that rank versions of one key: the order columns, then the rest in table order."""
    order = list(order_by or [])
    return order + [c for c in columns if c not in keys and c not in order]
