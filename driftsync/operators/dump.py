"""Export a table as multi-row SQL ``INSERT`` statements in bounded batches.

Each statement carries 1 to ``batch_rows`` value tuples.  The tuples are
rendered by JVM expressions; statements are then cut inside each input
partition, in the order the partition's rows arrive, by a small Arrow-batched
helper that only joins consecutive tuple texts.  No shuffle moves the text and
no group outgrows ``batch_rows``.  A retried task recomputes its partition's
statements as a whole, so every row is written exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftsync.functions.literals import quote_identifier, row_literal

KEEP_EXISTING = "keep"
OVERWRITE = "overwrite"

#: Ends each statement of a script: a SQL comment with one quote.  Inside a literal quotes
#: come in pairs, so no value can hold this text, whatever line breaks it has.
STATEMENT_END = "\n-- '\n"
#: Possessive, so Java matches long texts in a loop instead of by recursion.
_LITERAL = r"null|TRUE|FALSE|X'[0-9A-F]*+'|'(?:[^'\\]++|''|\\\\)*+'|-?[0-9][0-9.E-]*+"


def statement_parts(table: tuple[str, str], columns: list[str], on_conflict: str) -> tuple[str, str]:
    """Text before and after the value tuples of one statement."""
    target = ".".join(quote_identifier(p) for p in table)
    names = ", ".join(quote_identifier(c) for c in columns)
    head = f"INSERT INTO {target} ({names}) VALUES "
    if on_conflict == KEEP_EXISTING:
        updates = ", ".join(f"{quote_identifier(c)}={quote_identifier(c)}" for c in columns)
    elif on_conflict == OVERWRITE:
        updates = ", ".join(f"{quote_identifier(c)}=VALUES({quote_identifier(c)})" for c in columns)
    else:
        raise ValueError(f"unknown conflict policy {on_conflict!r}")
    return head, f" ON DUPLICATE KEY UPDATE {updates};"


def row_literals(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each row rendered as a SQL value tuple in column ``literal``, next to the ``keep`` columns."""
    return df.select(*(keep or []), row_literal(df).alias("literal"))


def insert_statements(df: DataFrame, table: tuple[str, str], on_conflict: str = KEEP_EXISTING, batch_rows: int = 1000) -> DataFrame:
    """Statements (statement, tuples) that insert every row of ``df`` exactly once.

    ``on_conflict='keep'`` keeps existing rows (``c=c``); ``'overwrite'``
    replaces them (``c=VALUES(c)``).  An empty table gives no statement.
    """
    if batch_rows < 1:
        raise ValueError("batch_rows must be positive")
    head, tail = statement_parts(table, df.columns, on_conflict)

    def cut(frames):
        import pandas as pd

        pending: list[str] = []
        for frame in frames:
            pending.extend(frame["_tuple"].tolist())
            whole = len(pending) - len(pending) % batch_rows
            if whole:
                chunks = [pending[i : i + batch_rows] for i in range(0, whole, batch_rows)]
                pending = pending[whole:]
                yield pd.DataFrame({"statement": [head + ", ".join(c) + tail for c in chunks], "tuples": [len(c) for c in chunks]})
        if pending:
            yield pd.DataFrame({"statement": [head + ", ".join(pending) + tail], "tuples": [len(pending)]})

    return df.select(row_literal(df).alias("_tuple")).mapInPandas(cut, "statement string, tuples int")


def write_script(statements: DataFrame, path: str) -> None:
    """Write the statements as text files, each followed by ``STATEMENT_END``."""
    statements.select("statement").write.mode("errorifexists").option("lineSep", STATEMENT_END).text(path)


def _value(literal: Column, dtype: T.DataType) -> Column:
    """The value of one literal's text, as a column of ``dtype``."""
    inside = F.substring(literal, F.lit(2), F.char_length(literal) - 2)
    if isinstance(dtype, T.StringType):
        value = F.replace(F.replace(inside, F.lit("''"), F.lit("'")), F.lit("\\\\"), F.lit("\\"))
    elif isinstance(dtype, T.TimestampType):
        value = F.concat(inside, F.lit("+00:00")).cast(dtype)
    elif isinstance(dtype, (T.DateType, T.TimestampNTZType)):
        value = inside.cast(dtype)
    elif isinstance(dtype, T.BinaryType):
        value = F.unhex(F.substring(literal, F.lit(3), F.char_length(literal) - 3))
    else:
        value = literal.cast(dtype)
    return F.when(literal != "null", value)


def read_script(spark: SparkSession, path: str, table: tuple[str, str], schema: T.StructType, on_conflict: str = KEEP_EXISTING) -> DataFrame:
    """The rows that a script of :func:`write_script` inserts into ``table``, once per value tuple.

    Statements are read in parallel and taken apart by column expressions.  A
    statement for another table, other columns or another conflict policy, or
    with a tuple of another width, fails the read.  An empty script gives no rows.
    """
    head, tail = statement_parts(table, schema.names, on_conflict)
    statement, width = F.col("value"), len(schema)
    values = F.substring(statement, F.lit(len(head) + 1), F.char_length(statement) - len(head) - len(tail))
    literals = F.regexp_extract_all(values, F.lit(_LITERAL), F.lit(0))
    fits = statement.startswith(head) & statement.endswith(tail)
    parsed = spark.read.option("lineSep", STATEMENT_END).text(path).select(
        F.when(fits, literals).otherwise(F.raise_error(F.lit(f"{path} holds a statement that does not fill {'.'.join(table)}"))).alias("literals")
    )
    whole = F.when(F.size("literals") % width == 0, F.size("literals") / width).otherwise(F.raise_error(F.lit(f"{path} holds a tuple of another width")))
    rows = parsed.select("literals", F.explode(F.sequence(F.lit(0), whole.cast("int") - 1)).alias("row"))
    return rows.select(*(_value(F.get("literals", F.col("row") * width + k), f.dataType).alias(f.name) for k, f in enumerate(schema)))
