"""Values of a source table that the destination's columns would reject or cut off."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes that a column of type text holds.
TEXT_BYTES = 65_535
_SIZED = re.compile(r"(?:var)?char\((\d+)\)", re.I)


def _too_long(value: Column, column_type: str) -> Column | None:
    """Whether a text exceeds its column; spaces at its end do not count."""
    kept = F.rtrim(value)
    if sized := _SIZED.fullmatch(column_type.strip()):
        return F.char_length(kept) > int(sized[1])
    return F.octet_length(kept) > TEXT_BYTES if column_type.strip().lower() == "text" else None


def unfit_values(rows: DataFrame, columns: list[tuple[str, str, str]]) -> DataFrame:
    """(column_name, value, rows): each distinct value that does not fit, and how many rows hold it.

    ``columns`` lists (name, type, is_nullable) of the destination's columns.
    The table is read once, and only unfit values leave the scan.
    """
    types, checks = {f.name: f.dataType for f in rows.schema}, []
    for name, column_type, nullable in columns:
        if name not in types:
            continue
        value = F.col(name)
        unfit = value.isNull() if nullable == "NO" else F.lit(False)
        if isinstance(types[name], T.StringType) and (long := _too_long(value, column_type)) is not None:
            unfit = unfit | F.coalesce(long, F.lit(False))
        checks.append(F.when(unfit, F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value"))))
    if not checks:
        return rows.sparkSession.createDataFrame([], "column_name string, value string, rows bigint")
    found = rows.select(F.explode(F.array_compact(F.array(*checks))).alias("_found"))
    return found.groupBy("_found.column_name", "_found.value").agg(F.count("*").alias("rows"))
