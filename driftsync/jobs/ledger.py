"""Ledger jobs: resolve a raw extract to current lines, check it, and merge it into the destination.

``ledger_src`` is a raw extract: it repeats rows, carries older versions of a
line (sometimes in a later batch than the newer one) and a few rows whose
``line_no`` is NULL.  The key is (``entry_id``, ``line_no``); versions rank by
``updated_at``, then ``batch_no``, then the remaining columns in table order.
Rows with an incomplete key never conflict: they are appended once per
occurrence.  ``ledger_dst`` is the destination table, unique on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftsync.functions.calendar import week_of_year, year_week
from driftsync.functions.rows import keys_present, version_order
from driftsync.operators import calendar as cal
from driftsync.operators import changes, diff, dump, history, merge, quality
from driftsync.plans.sync import sync_table
from driftsync.session import new_run_dir
from driftsync.sources import snapshots
from driftsync.sources.buckets import create, row_diff, upsert, upsert_since
from driftsync.sources.schemas import LEDGER, LEDGER_KEY, LEDGER_ORDER
from driftsync.sources.tables import read_table

LEDGER_TABLE = ("core", "ledger")


def _src(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_src")


def _dst(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_dst")


def scan_ledger_extract(spark: SparkSession, root: str) -> DataFrame:
    """The raw extract read with its declared schema, every row unchanged."""
    return _src(spark, root)


def ledger_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """One current row per complete line key."""
    return merge.resolve_versions(_src(spark, root), LEDGER_KEY, LEDGER_ORDER)


def ledger_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """The extract without exact repeated rows."""
    return quality.dedupe(_src(spark, root))


def ledger_null_key_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows with an incomplete key, set apart from the clean rows; returns the quarantine."""
    src = _src(spark, root)
    run = new_run_dir(spark, "ledger_null_key_quarantine")
    quality.quarantine_incomplete_keys(src, LEDGER_KEY).write.mode("errorifexists").parquet(f"{run}/quarantine")
    src.where(keys_present(LEDGER_KEY)).write.mode("errorifexists").parquet(f"{run}/clean")
    return spark.read.parquet(f"{run}/quarantine")


def ledger_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Line keys delivered with more than one distinct version."""
    return quality.key_conflicts(_src(spark, root), LEDGER_KEY, "updated_at")


def ledger_late_versions(spark: SparkSession, root: str) -> DataFrame:
    """Older versions that arrived in a later batch than a newer version of the same line."""
    return quality.late_versions(_src(spark, root), LEDGER_KEY, "updated_at", "batch_no")


def ledger_extract_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: rows, incomplete keys, exact repeats within the batch, late rows."""
    return quality.batch_validation(_src(spark, root), LEDGER_KEY, "updated_at", "batch_no")


def ledger_year_rows(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Extract rows posted within one calendar year, as a range filter pushed to the scan."""
    import datetime as dt

    return _src(spark, root).where(cal.in_date_range(F.col("posted_on"), dt.date(year, 1, 1), dt.date(year, 12, 31)))


def row_diff_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Distinct extract rows not present identically in the destination ledger."""
    return diff.row_diff(_src(spark, root), _dst(spark, root))


def upsert_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The extract upserted into ledger_dst, latest version winning; written then read back."""
    target = f"{new_run_dir(spark, 'upsert_ledger')}/core/ledger"
    sync_table(_src(spark, root), _dst(spark, root), target, LEDGER_KEY, order_by=LEDGER_ORDER)
    return snapshots.read_current(spark, target, LEDGER)


def insert_if_absent_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Lines the destination lacks are inserted (earliest version); existing lines stay."""
    return merge.insert_if_absent(_dst(spark, root), _src(spark, root), LEDGER_KEY, order_by=LEDGER_ORDER)


def upsert_counts_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Inserted, updated, unchanged and retained lines of the ledger upsert."""
    merged = merge.merge_with_actions(_dst(spark, root), _src(spark, root), LEDGER_KEY, order_by=LEDGER_ORDER)
    return merge.action_counts(merged)


def append_ledger_no_key(spark: SparkSession, root: str) -> DataFrame:
    """The ledger synced as a table without key: every source row appended."""
    return merge.upsert(_dst(spark, root), _src(spark, root), [])


def self_upsert_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The destination upserted onto itself, rewritten as a new version; it must come out unchanged."""
    dst = _dst(spark, root)
    target = f"{new_run_dir(spark, 'self_upsert_ledger')}/core/ledger"
    _, counts = sync_table(dst, dst, target, LEDGER_KEY, order_by=LEDGER_ORDER)
    return spark.createDataFrame([(a, counts[a]) for a in merge.ACTIONS], "action string, rows bigint")


def sync_rerun_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of a second ledger upsert run on the first run's written result."""
    src = _src(spark, root)
    target = f"{new_run_dir(spark, 'sync_rerun_counts')}/core/ledger"
    sync_table(src, _dst(spark, root), target, LEDGER_KEY, order_by=LEDGER_ORDER)
    first = snapshots.read_current(spark, target, LEDGER)
    _, counts = sync_table(src, first, target, LEDGER_KEY, order_by=LEDGER_ORDER)
    return spark.createDataFrame([(a, counts[a]) for a in merge.ACTIONS], "action string, rows bigint")


def table_fingerprint_compare(spark: SparkSession, root: str) -> DataFrame:
    """For the account and ledger snapshot pairs: row counts and whether the distinct rows agree."""
    pairs = [("account", "account_src", "account_dst"), ("ledger", "ledger_src", "ledger_dst")]
    frames = [
        diff.rows_compare(read_table(spark, root, s), read_table(spark, root, d)).select(F.lit(name).alias("table_name"), "*")
        for name, s, d in pairs
    ]
    return frames[0].unionByName(frames[1])


def row_literals_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each extract row rendered as a SQL value tuple, long and Unicode text whole."""
    return dump.row_literals(_src(spark, root))


def resolved_extract(src: DataFrame) -> DataFrame:
    """The rows an overwrite sync applies: the latest version per key plus incomplete-key rows."""
    return merge.resolve_versions(src, LEDGER_KEY, LEDGER_ORDER).unionByName(merge.incomplete_key_rows(src, LEDGER_KEY))


def sql_upsert_script_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The resolved extract as overwrite-on-conflict statements of at most 1,000 rows, written as a script."""
    statements = dump.insert_statements(resolved_extract(_src(spark, root)), LEDGER_TABLE, on_conflict=dump.OVERWRITE)
    run = new_run_dir(spark, "sql_upsert_script_ledger")
    statements.write.mode("errorifexists").parquet(f"{run}/statements")
    saved = spark.read.parquet(f"{run}/statements")
    dump.write_script(saved, f"{run}/script")
    return saved


def approx_changed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Estimate of lines an upsert would insert or update, from 64-bit row hashes instead of rows.

    Memos, which can be long, are shuffled only as part of a row hash, at any
    size.  The estimate is off where versions of a line tie up to their memo and
    differ in a later column, or where two rows share a hash.
    """
    src, dst = _src(spark, root), _dst(spark, root)
    row_hash = F.xxhash64(*src.columns).alias("_hash")
    solo = F.when(keys_present(LEDGER_KEY), 0).otherwise(F.monotonically_increasing_id() + 1).alias("_solo")
    ranking = [c for c in version_order(src.columns, LEDGER_KEY, LEDGER_ORDER) if c != "memo"]
    narrow = src.select(*LEDGER_KEY, solo, F.struct(*ranking, row_hash).alias("_version"))
    latest = narrow.groupBy(*LEDGER_KEY, "_solo").agg(F.max("_version").alias("_v"), F.count("*").alias("_rows"))
    stored = dst.select(*LEDGER_KEY, F.xxhash64(*src.columns).alias("_stored"))
    changed = F.count_if(F.col("_stored").isNull() | (F.col("_v._hash") != F.col("_stored")))
    return latest.join(stored, LEDGER_KEY, "left").agg(
        changed.cast("double").alias("changed_estimate"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("src_rows")
    )


def ledger_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each ledger line on either side, with the time span in which it held."""
    rows = _src(spark, root).unionByName(_dst(spark, root)).where("line_no IS NOT NULL")
    return history.version_spans(rows, LEDGER_KEY, "updated_at", ["batch_no"])


def account_week_balances(spark: SparkSession, root: str) -> DataFrame:
    """Weekly statement per account and currency from the ledger as it stands after an upsert."""
    merged = merge.upsert(_dst(spark, root), _src(spark, root), LEDGER_KEY, order_by=LEDGER_ORDER)
    return history.weekly_balances(merged, ["acct_id", "currency"], "posted_on", "amount")


def write_with_changes(src: DataFrame, dst: DataFrame, target: str) -> int:
    """Upsert ``src`` into ``dst`` and commit the result together with its change feed as one version of ``target``."""
    merged = merge.merge_with_actions(dst, src, LEDGER_KEY, order_by=LEDGER_ORDER, before=True)
    return snapshots.commit_version(merged, target)


def ledger_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """What the ledger upsert changed: inserted rows, and updated rows before and after; read from the version that holds them."""
    target = f"{new_run_dir(spark, 'ledger_change_feed')}/core/ledger"
    write_with_changes(_src(spark, root), _dst(spark, root), target)
    return changes.change_feed(snapshots.read_current(spark, target), LEDGER.fieldNames())


def ledger_week_drift(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines per posting week at source and destination, and whether the counts differ."""
    sides = [rows.select("posted_on", F.lit(side).alias("side")) for side, rows in enumerate((resolved_extract(_src(spark, root)), _dst(spark, root)))]
    day = F.col("posted_on")
    weeks = sides[0].unionByName(sides[1]).groupBy(F.year(day).alias("year"), week_of_year(day).alias("week_of_year")).agg(
        F.min(day).alias("first_day"), F.count_if(F.col("side") == 0).alias("source_lines"), F.count_if(F.col("side") == 1).alias("dest_lines")
    )
    differs = (F.col("source_lines") != F.col("dest_lines")).alias("differs")
    return weeks.select("year", "week_of_year", year_week("first_day").alias("year_week"), "source_lines", "dest_lines", differs)


def ledger_diff_by_buckets(spark: SparkSession, root: str, buckets: int = 16) -> DataFrame:
    """Rows of the ledger after an upsert that the version before it lacks, read from the buckets whose digests differ."""
    target = f"{new_run_dir(spark, 'ledger_diff_by_buckets')}/core/ledger"
    create(_dst(spark, root), target, LEDGER_KEY, buckets)
    upsert(_src(spark, root), target, LEDGER, LEDGER_ORDER)
    return row_diff(spark, target, target, LEDGER, 2, 1)


def ledger_incremental_sync(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Action counts of repeated incremental syncs; each reads only extract rows since the mark that the one before it left."""
    target = f"{new_run_dir(spark, 'ledger_incremental_sync')}/core/ledger"
    create(_dst(spark, root), target, LEDGER_KEY)
    found = []
    for run in range(1, runs + 1):
        _, actions = upsert_since(_src(spark, root), target, LEDGER, LEDGER_ORDER[0], LEDGER_ORDER[1:])
        found += [(run, action, actions[action]) for action in merge.ACTIONS]
    return spark.createDataFrame(found, "run int, action string, rows bigint")
