"""Account table jobs: keyed upserts of a source snapshot into a destination snapshot.

``account_src`` is the source server's current table and ``account_dst`` the
destination's older copy; ``acct_id`` is the key and is unique on each side.
Jobs that write put the merged table as a new version under the session's work
folder and return it read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftsync.functions.calendar import utc_date
from driftsync.operators import diff, dump, merge
from driftsync.plans.sync import sync_table
from driftsync.session import new_run_dir
from driftsync.sources import snapshots
from driftsync.sources.schemas import ACCOUNT, ACCOUNT_KEY
from driftsync.sources.tables import read_table

ACCOUNT_TABLE = ("core", "account")


def _sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "account_src"), read_table(spark, root, "account_dst")


def _write_merge(spark: SparkSession, root: str, name: str, conflict: str) -> tuple[str, dict]:
    src, dst = _sides(spark, root)
    target = f"{new_run_dir(spark, name)}/core/account"
    _, counts = sync_table(src, dst, target, ACCOUNT_KEY, conflict=conflict)
    return target, counts


def upsert_accounts(spark: SparkSession, root: str) -> DataFrame:
    """account_src upserted into account_dst on acct_id, source rows overwriting; written then read back."""
    target, _ = _write_merge(spark, root, "upsert_accounts", merge.OVERWRITE)
    return snapshots.read_current(spark, target, ACCOUNT)


def insert_if_absent_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts the destination lacks are added; existing destination rows stay as they are."""
    src, dst = _sides(spark, root)
    return merge.insert_if_absent(dst, src, ACCOUNT_KEY)


def upsert_counts_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Rows the account upsert inserts, updates, leaves unchanged and retains."""
    src, dst = _sides(spark, root)
    return merge.action_counts(merge.merge_with_actions(dst, src, ACCOUNT_KEY))


def upsert_rowcount_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The database-style affected-row figure of the account upsert."""
    return merge.affected_rows(upsert_counts_accounts(spark, root))


def latest_day_changes(accounts: DataFrame, ts_col: str = "updated_at") -> DataFrame:
    """Rows whose ``ts_col`` falls on the latest calendar date (UTC) found in the table."""
    last_day = accounts.agg(F.max(ts_col).alias("_last")).select(utc_date(F.col("_last")).alias("_day"))
    return accounts.join(last_day, utc_date(F.col(ts_col)) == F.col("_day"), "left_semi")


def upsert_rows_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The destination upserted with the source accounts changed on the latest day."""
    src, dst = _sides(spark, root)
    return merge.upsert(dst, latest_day_changes(src), ACCOUNT_KEY)


def destination_only_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Destination accounts the source no longer has; a sync retains them."""
    src, dst = _sides(spark, root)
    return dst.join(src.select(*ACCOUNT_KEY), on=ACCOUNT_KEY, how="left_anti")


def row_diff_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Source account rows not present identically in the destination."""
    src, dst = _sides(spark, root)
    return diff.row_diff(src, dst)


def sync_accounts_keep_policy(spark: SparkSession, root: str) -> DataFrame:
    """Sync under the keep policy (new accounts added, existing ones kept); counts of the write."""
    _, counts = _write_merge(spark, root, "sync_accounts_keep_policy", merge.KEEP)
    rows = [(a, counts[a]) for a in merge.ACTIONS]
    return spark.createDataFrame(rows, "action string, rows bigint")


def row_literals_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Each source account rendered as a SQL value tuple."""
    src, _ = _sides(spark, root)
    return dump.row_literals(src, keep=["acct_id"])


def sql_dump_accounts(spark: SparkSession, root: str) -> DataFrame:
    """account_src as insert-if-absent statements of at most 1,000 rows, written as a script."""
    src, _ = _sides(spark, root)
    statements = dump.insert_statements(src, ACCOUNT_TABLE, on_conflict=dump.KEEP_EXISTING)
    return _written_script(spark, statements, "sql_dump_accounts")


def sql_dump_round_trip_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The account table restored from its exported script alone: an empty table filled by the script's inserts."""
    src, _ = _sides(spark, root)
    script = f"{new_run_dir(spark, 'sql_dump_round_trip_accounts')}/script"
    dump.write_script(dump.insert_statements(src, ACCOUNT_TABLE, on_conflict=dump.KEEP_EXISTING), script)
    inserted = dump.read_script(spark, script, ACCOUNT_TABLE, ACCOUNT)
    return merge.insert_if_absent(spark.createDataFrame([], ACCOUNT), inserted, ACCOUNT_KEY)


def _written_script(spark: SparkSession, statements: DataFrame, name: str) -> DataFrame:
    """Persist statements, write them as text files, and return them read back."""
    run = new_run_dir(spark, name)
    statements.write.mode("errorifexists").parquet(f"{run}/statements")
    saved = spark.read.parquet(f"{run}/statements")
    dump.write_script(saved, f"{run}/script")
    return saved
