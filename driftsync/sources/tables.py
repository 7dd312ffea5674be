"""Reading table files with a declared schema.

A declared read never infers types from values.  Before the scan, the file's
own footer schema is compared with the declaration: a missing column or a
column of another type raises :class:`SchemaMismatch` instead of reading NULLs
or failing half way through a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from driftsync.sources.schemas import DECLARED


class SchemaMismatch(ValueError):
    """A table file does not carry the columns and types it was declared with."""


def table_path(root: str, name: str) -> str:
    """Path of the Parquet file or folder named ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(found, T.StructType) and isinstance(declared, T.StructType):
        return [(f.name, f.dataType.simpleString()) for f in found] == [
            (f.name, f.dataType.simpleString()) for f in declared
        ]
    return found.simpleString() == declared.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise when a declared column is missing or has another type."""
    by_name = {f.name: f.dataType for f in found}
    problems = []
    for field in declared:
        if field.name not in by_name:
            problems.append(f"missing column {field.name!r}")
        elif not _same_type(by_name[field.name], field.dataType):
            problems.append(
                f"column {field.name!r} is {by_name[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``, after checking the file's footer schema."""
    footer = spark.read.parquet(path).schema
    check_schema(footer, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the project's table files under ``root`` with its declared schema."""
    return read_declared(spark, table_path(root, name), DECLARED[name])


def read_plain(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table file whose schema is taken from its own footer (shared tables)."""
    return spark.read.parquet(table_path(root, name))
