"""Declared schemas of the exported catalogs, sync configuration and table snapshots.

Reads use these instead of inferring types from values, so a file with a
missing column or another type fails instead of silently reading NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

COLUMN_CATALOG = T.StructType(
    [
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal_position", T.IntegerType()),
        T.StructField("column_type", T.StringType()),
        T.StructField("column_key", T.StringType()),
        T.StructField("column_default", T.StringType()),
        T.StructField("is_nullable", T.StringType()),
        T.StructField("column_comment", T.StringType()),
    ]
)

TABLE_CATALOG = T.StructType(
    [
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("table_type", T.StringType()),
        T.StructField("engine", T.StringType()),
        T.StructField("table_rows", T.LongType()),
        T.StructField("create_time", T.TimestampType()),
        T.StructField("table_comment", T.StringType()),
    ]
)

SYNC_PLAN = T.StructType(
    [
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("excluded", T.BooleanType()),
        T.StructField("conflict", T.StringType()),
        T.StructField("key_columns", T.ArrayType(T.StringType())),
        T.StructField("order_column", T.StringType()),
    ]
)

SYNC_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("table_schema", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("rows_inserted", T.LongType()),
        T.StructField("rows_updated", T.LongType()),
    ]
)

ACCOUNT = T.StructType(
    [
        T.StructField("acct_id", T.LongType()),
        T.StructField("acct_code", T.StringType()),
        T.StructField("holder_name", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("credit_limit", T.DecimalType(12, 2)),
        T.StructField("opened_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("acct_id", T.LongType()),
        T.StructField("posted_on", T.DateType()),
        T.StructField("booked_at", T.TimestampType()),
        T.StructField("amount", T.DecimalType(14, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("memo", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("batch_no", T.IntegerType()),
    ]
)

DESK_RATE = T.StructType(
    [
        T.StructField("desk_id", T.LongType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("rate", T.DecimalType(9, 4)),
        T.StructField("label", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

DESK_VISIT = T.StructType(
    [
        T.StructField("desk_id", T.LongType()),
        T.StructField("acct_id", T.LongType()),
        T.StructField("visited_at", T.TimestampType()),
        T.StructField("minutes", T.IntegerType()),
        T.StructField("remark", T.StringType()),
    ]
)

# Later exports hold both servers' catalogs in one table, told apart by this column.
SERVER = T.StructField("server", T.StringType())

ACCOUNT_KEY = ["acct_id"]
LEDGER_KEY = ["entry_id", "line_no"]
# Version order of ledger lines: later updated_at wins, then the later batch.
LEDGER_ORDER = ["updated_at", "batch_no"]

# The attributes a column comparison looks at, in catalog order.
COMPARED_ATTRIBUTES = [
    "table_schema",
    "table_name",
    "column_name",
    "ordinal_position",
    "column_type",
    "column_key",
    "column_default",
]

# Each table file of a project folder and its declared schema.
DECLARED = {
    "source_column_catalog": COLUMN_CATALOG,
    "dest_column_catalog": COLUMN_CATALOG,
    "source_table_catalog": TABLE_CATALOG,
    "dest_table_catalog": TABLE_CATALOG,
    "sync_plan": SYNC_PLAN,
    "sync_log": SYNC_LOG,
    "account_src": ACCOUNT,
    "account_dst": ACCOUNT,
    "ledger_src": LEDGER,
    "ledger_dst": LEDGER,
    "column_catalog_later": T.StructType([SERVER, *COLUMN_CATALOG]),
    "table_catalog_later": T.StructType([SERVER, *TABLE_CATALOG]),
    "desk_rate_src": DESK_RATE,
    "desk_rate_dst": DESK_RATE,
    "desk_visit_src": DESK_VISIT,
    "desk_visit_dst": DESK_VISIT,
}
