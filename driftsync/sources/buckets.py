"""Tables stored in buckets by a hash of their key, so that a write touches only the buckets it changes.

Layout of a table root::

    <root>/data-<id>/bucket=<n>/part-*.parquet   written once, never changed
    <root>/version-00000001/_COMMITTED            the version's manifest

The manifest names, for every bucket, the folders that hold its rows, their
number, and a digest that does not depend on their order.  A new version shares
the folders of all buckets it leaves alone.

Versions are committed by compare and swap: a writer publishes version n + 1 of
the version n it has read, and only one writer can.  The others notice, read the
new version and do their work again on it.  Publishing needs a file system that
never renames onto an existing file (HDFS), or a mounted one with hard links.

The digests are the leaves of a hash tree.  Two tables, or two versions of one,
are compared from the root down, and rows are read only from buckets that differ.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftsync.functions.rows import keys_incomplete, keys_present
from driftsync.operators import diff, merge
from driftsync.sources import snapshots

BUCKET = "bucket"
FAN_OUT = 16
#: What writers leave in the manifest for their next run; every new version takes it over.
CARRIED = ("applied", "mark", "runs")
EMPTY = {"folders": [], "rows": 0, "digest": [0, 0]}


class Conflict(RuntimeError):
    """Other writers were faster in every attempt; nothing was committed."""


def bucket_of(columns: list[str], keys: list[str], buckets: int) -> Column:
    """The bucket of a row: by its key, or by the whole row if the key is empty or incomplete."""
    return F.pmod(F.when(keys_present(keys), F.xxhash64(*keys or columns)).otherwise(F.xxhash64(*columns)), F.lit(buckets)).cast("int")


def manifest(spark: SparkSession, root: str, version: int | None = None) -> dict:
    """The manifest of a version, by default the current one, with its number as ``version``."""
    version = version or snapshots.current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return {**snapshots.commit_info(spark, root, version), "version": version}


def _publish(spark: SparkSession, root: str, version: int, payload: dict) -> bool:
    """Commit ``payload`` as ``version``; false if another writer has already done so."""
    path = f"{snapshots.version_path(root, version)}/{snapshots.MARKER}"
    fs, target, jvm = snapshots.file_system(spark, path)
    draft = f"{path}-{uuid.uuid4().hex}"
    snapshots.write_json(spark, draft, payload)
    if fs.getScheme() != "file":
        first = not fs.exists(target) and bool(fs.rename(jvm.org.apache.hadoop.fs.Path(draft), target))
        if not first:
            fs.delete(jvm.org.apache.hadoop.fs.Path(draft), False)
        return first
    draft_file = jvm.org.apache.hadoop.fs.Path(draft).toUri().getPath()
    try:
        os.link(draft_file, target.toUri().getPath())
    except FileExistsError:
        return False
    finally:
        os.unlink(draft_file)
    return True


def _stored(rows: DataFrame, root: str, keys: list[str], buckets: int) -> dict[int, dict]:
    """Write ``rows`` to a new data folder; per bucket, its entry for the manifest."""
    spark, folder = rows.sparkSession, f"data-{uuid.uuid4().hex}"
    path = f"{root.rstrip('/')}/{folder}"
    dealt = rows.withColumn(BUCKET, bucket_of(rows.columns, keys, buckets))
    dealt.repartition(BUCKET).write.partitionBy(BUCKET).mode("errorifexists").parquet(path)
    saved = spark.read.schema(dealt.schema).parquet(path)
    hashed = F.xxhash64(*rows.columns)
    sums = saved.groupBy(BUCKET).agg(
        F.count("*").alias("rows"), F.sum(F.shiftright(hashed, 32)).alias("high"), F.sum(hashed.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")
    )
    return {r[BUCKET]: {"folders": [f"{folder}/{BUCKET}={r[BUCKET]}"], "rows": r["rows"], "digest": [r["high"], r["low"]]} for r in sums.collect()}


def create(rows: DataFrame, root: str, keys: list[str], buckets: int = 16, tag: dict | None = None) -> int:
    """Store ``rows`` as the first version of a new table and return 1.

    ``buckets`` stays the same for the table's life; about one per 256 MB is
    right.  With an empty ``keys``, rows are told apart by all their columns.
    """
    parts = _stored(rows, root, keys, buckets)
    listed = [parts.get(b, EMPTY) for b in range(buckets)]
    if not _publish(rows.sparkSession, root, 1, {**(tag or {}), "rows": sum(p["rows"] for p in listed), "keys": keys, "buckets": listed}):
        raise Conflict(f"{root} already holds a table")
    return 1


def read_buckets(spark: SparkSession, root: str, found: dict, schema, chosen: list[int]) -> DataFrame:
    """The rows of the ``chosen`` buckets of the version with the manifest ``found``."""
    folders = [f"{root.rstrip('/')}/{folder}" for b in chosen for folder in found["buckets"][b]["folders"]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def rewrite(
    root: str,
    arriving: DataFrame,
    schema,
    change: Callable[[DataFrame], DataFrame],
    tag: Callable[[dict], dict | None] = lambda _: {},
    attempts: int = 10,
    ready: Callable[[], object] | None = None,
) -> tuple[int, dict[str, int]]:
    """Apply ``arriving`` rows to the buckets they fall into, and commit the result as the next version.

    ``change`` gets the rows of these buckets and returns what they become, with
    an ``_action`` per row; all other buckets stay as they are and are not read.
    If another writer commits first, the change is made again on that version.
    ``tag`` gets the manifest the version builds on and returns what to store
    with it, or None if there is nothing left to do.  ``ready`` is called
    between the write and the commit.

    Returns the version and its rows per action, those of other buckets
    counted as retained.
    """
    spark = arriving.sparkSession
    for _ in range(attempts):
        base = manifest(spark, root)
        if (extra := tag(base)) is None:
            return base["version"], {a: 0 for a in merge.ACTIONS}
        count, keys = len(base["buckets"]), base["keys"]
        touched = sorted(r[0] for r in arriving.select(bucket_of(arriving.columns, keys, count)).distinct().collect())
        changed, observation = merge.observe_actions(change(read_buckets(spark, root, base, schema, touched)), f"rewrite_{uuid.uuid4().hex[:12]}")
        parts = _stored(changed, root, keys, count)
        listed = [parts.get(b, EMPTY) if b in touched else old for b, old in enumerate(base["buckets"])]
        actions = {a: int(observation.get[a]) for a in merge.ACTIONS}
        actions["retained"] += sum(p["rows"] for b, p in enumerate(base["buckets"]) if b not in touched)
        if ready is not None:
            ready()
        payload = {**_carried(base), **extra, "rows": sum(p["rows"] for p in listed), "keys": keys, "actions": actions, "buckets": listed}
        if _publish(spark, root, base["version"] + 1, payload):
            return base["version"] + 1, actions
    raise Conflict(f"{root}: another writer was faster {attempts} times; nothing was committed")


def upsert(src: DataFrame, root: str, schema, order_by: list[str] | None = None, policy: str = merge.OVERWRITE, **options) -> tuple[int, dict[str, int]]:
    """Merge ``src`` into the table by its key (see :mod:`driftsync.operators.merge`), rewriting only the buckets it falls into.

    ``options`` are those of :func:`rewrite`.
    """
    keys = manifest(src.sparkSession, root)["keys"]
    src = src.select(*schema.fieldNames())
    return rewrite(root, src, schema, lambda rows: merge.merge_with_actions(rows, src, keys, policy=policy, order_by=order_by), **options)


def upsert_since(
    src: DataFrame, root: str, schema, changed_at: str, order_by: list[str] | None = None, overlap: dt.timedelta = dt.timedelta(days=1)
) -> tuple[int, dict[str, int]]:
    """Upsert the rows of ``src`` that are new since the last call, by the timestamp column ``changed_at``.

    The latest time seen is the table's mark.  The next call reads rows after
    the mark less ``overlap``, in which rows may still have come late; the filter
    reaches the scan.  Reading a row again changes nothing: of a key's versions
    the latest is always among those read, and rows with an incomplete key are
    added only if the table does not hold them as often.
    """
    spark = src.sparkSession
    found = manifest(spark, root)
    keys, mark = found["keys"], found.get("mark")
    fresh = src.select(*schema.fieldNames())
    if mark is not None:
        fresh = rows_since(fresh, changed_at, mark, overlap)
    newest = fresh.agg(F.max(F.unix_micros(changed_at))).first()[0]

    def change(rows: DataFrame) -> DataFrame:
        merged = merge.merge_with_actions(rows, fresh.where(keys_present(keys)), keys, order_by=[changed_at, *(order_by or [])])
        loose = diff.missing_copies(fresh.where(keys_incomplete(keys)), rows.where(keys_incomplete(keys)))
        return merged.unionByName(loose.withColumn(merge.ACTION_COL, F.lit("inserted")))

    def tag(base: dict) -> dict | None:
        return None if newest is None else {"mark": max(newest, base.get("mark") or newest)}

    return rewrite(root, fresh, schema, change, tag)


def rows_since(rows: DataFrame, changed_at: str, mark: int, overlap: dt.timedelta) -> DataFrame:
    """Rows whose time is after ``mark`` (microseconds since 1970) less ``overlap``."""
    since = mark - overlap // dt.timedelta(microseconds=1)
    return rows.where(F.col(changed_at) > F.timestamp_micros(F.lit(since).cast("long")))


def _carried(base: dict) -> dict:
    return {name: base[name] for name in CARRIED if name in base}


def append(spark: SparkSession, root: str, schema, rows_to_add: Callable[[DataFrame], DataFrame], attempts: int = 10) -> tuple[int, int]:
    """Add rows without rewriting any: ``rows_to_add`` gets the table as it stands and returns the new ones.

    If another writer commits first, it is asked again with that writer's
    result.  Returns the current version and the number of rows added; adding
    none makes no new version.
    """
    for _ in range(attempts):
        base = manifest(spark, root)
        everything = read_buckets(spark, root, base, schema, list(range(len(base["buckets"]))))
        parts = _stored(rows_to_add(everything), root, base["keys"], len(base["buckets"]))
        added = sum(p["rows"] for p in parts.values())
        if not added:
            return base["version"], 0
        listed = [_joined(old, parts.get(b, EMPTY)) for b, old in enumerate(base["buckets"])]
        if _publish(spark, root, base["version"] + 1, {**_carried(base), "rows": base["rows"] + added, "keys": base["keys"], "buckets": listed}):
            return base["version"] + 1, added
    raise Conflict(f"{root}: another writer was faster {attempts} times; nothing was committed")


def _joined(old: dict, new: dict) -> dict:
    return {"folders": old["folders"] + new["folders"], "rows": old["rows"] + new["rows"], "digest": [a + b for a, b in zip(old["digest"], new["digest"])]}


def digest_tree(found: dict) -> list[list[str]]:
    """Levels of a hash tree over a manifest's buckets, the root first; each node is a digest of up to ``FAN_OUT`` below it."""
    levels = [[json.dumps([p["rows"], *p["digest"]]) for p in found["buckets"]]]
    while len(levels[0]) > 1:
        below = levels[0]
        groups = (below[k : k + FAN_OUT] for k in range(0, len(below), FAN_OUT))
        levels.insert(0, [hashlib.blake2b("|".join(g).encode(), digest_size=16).hexdigest() for g in groups])
    return levels


def differing_buckets(one: dict, other: dict) -> list[int]:
    """Buckets whose rows differ between two manifests with the same key and number of buckets, found from the root down."""
    if one["keys"] != other["keys"] or len(one["buckets"]) != len(other["buckets"]):
        raise ValueError("tables with other keys or another number of buckets cannot be compared bucket by bucket")
    open_ = [0]
    for depth, (a, b) in enumerate(zip(digest_tree(one), digest_tree(other))):
        if depth:
            open_ = [k for node in open_ for k in range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(a)))]
        open_ = [k for k in open_ if a[k] != b[k]]
    return open_


def row_diff(spark: SparkSession, root: str, other_root: str, schema, version: int | None = None, other_version: int | None = None) -> DataFrame:
    """Distinct rows of one table or version that another lacks; only differing buckets are read."""
    one, other = manifest(spark, root, version), manifest(spark, other_root, other_version)
    chosen = differing_buckets(one, other)
    return diff.row_diff(read_buckets(spark, root, one, schema, chosen), read_buckets(spark, other_root, other, schema, chosen))
