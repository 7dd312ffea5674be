"""Structured Streaming jobs over an extract that arrives as files.

* :func:`start_upsert` applies each micro-batch to a versioned destination:
  the batch is resolved to one row per key and meets the buckets of the
  destination's current version that hold these keys, where a row taken from the source is replaced only by a
  greater version.  A late older version never beats the stored one, so the
  final table does not depend on how the stream is split or ordered.  The
  query keeps no state store: the destination is the state.  Each batch's
  per-action counts (inserted, updated, unchanged, retained) are kept with
  the version it commits.  Rows with an incomplete key are appended once per
  occurrence.
* :func:`start_dedupe` drops rows already emitted (``dropDuplicates`` over
  all columns) into an exactly-once file sink.
* :func:`start_week_counts` keeps running per-week counts; no watermark, so
  rows for weeks long past still count.
* :func:`start_quarantine` splits rows with an incomplete key from clean rows
  into two exactly-once file sinks.

Every query writes its progress to a checkpoint folder; a restarted query
resumes after the last committed micro-batch.  Writes made from
``foreachBatch`` are tagged with the query and batch id and skipped when
replayed; a query with another checkpoint applies all its batches.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from driftsync.functions.calendar import week_of_year, year_week
from driftsync.functions.rows import keys_incomplete, keys_present, version_order
from driftsync.operators import merge
from driftsync.sources import snapshots
from driftsync.sources.buckets import create, rewrite


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file through a glob matching only it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def _applied_batches(spark: SparkSession, root: str) -> dict[str, int]:
    """Last batch applied to a destination by each streaming query, from its newest commit marker."""
    version = snapshots.current_version(spark, root)
    return {} if version is None else snapshots.commit_info(spark, root, version).get("applied", {})


def _query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark gave the query of this checkpoint: it survives restarts, and a new checkpoint has a new one."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


SOURCED = "_from_source"
DIGEST = "_row_digest"


def start_upsert(
    stream: DataFrame,
    initial: DataFrame,
    dst_root: str,
    keys: list[str],
    order_by: list[str],
    checkpoint: str,
    available_now: bool = True,
    buckets: int = 16,
) -> StreamingQuery:
    """Apply a stream of source rows to a versioned destination, greatest version winning.

    The query keeps no state of its own.  Each micro-batch resolves its rows to
    one per key, then meets the destination's buckets that these keys fall into;
    no other bucket is read or written.  A destination row that came from the
    source (hidden column ``_from_source``) is replaced only by a greater
    version, one that did not is replaced by any version.  Rows with an
    incomplete key are appended once per occurrence.  ``buckets`` counts for a
    destination that does not exist yet.
    """
    spark = stream.sparkSession
    columns = initial.columns
    marked = initial.select(*columns, F.lit(False).alias(SOURCED))
    if snapshots.current_version(spark, dst_root) is None:
        create(marked, dst_root, keys, buckets, {"batch_id": -1})
    ranking = version_order(columns, keys, order_by)

    def apply(batch: DataFrame, batch_id: int) -> None:
        query = _query_id(spark, checkpoint)

        def tag(base: dict) -> dict | None:
            applied = base.get("applied", {})
            return None if applied.get(query, -1) >= batch_id else {"batch_id": batch_id, "applied": {**applied, query: batch_id}}

        rows = batch.select(*columns)
        arriving = rows.withColumn(SOURCED, F.lit(True))
        rewrite(dst_root, arriving, marked.schema, lambda current: merge_newer(current, rows, keys, ranking), tag)

    writer = stream.select(*columns).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def merge_newer(current: DataFrame, rows: DataFrame, keys: list[str], ranking: list[str]) -> DataFrame:
    """The destination after one batch, with ``_from_source`` kept and an action per row.

    ``current`` carries ``_from_source``; ``rows`` is one batch of source rows.
    Both meet in one full outer join: one scan and one shuffle each.  Rows with
    an incomplete key go through it too, each with a number that lets it meet no other.
    """
    columns, by = rows.columns, [*keys, merge.SOLO_COL]
    resolved = merge.resolve_versions(rows, keys, ranking, keep_incomplete=True)
    s = resolved.select(*by, F.struct(*[F.col(c) for c in columns]).alias("_s"))
    apart = -F.col(merge.SOLO_COL)  # so that the numbers of both sides differ even in a table without a key
    d = merge.numbered(current, keys).select(*keys, apart.alias(merge.SOLO_COL), F.struct(*[F.col(c) for c in columns]).alias("_d"), F.col(SOURCED))
    src_row, dst_row = F.col("_s"), F.col("_d")

    def version(row):
        return F.struct(*[row[c] for c in ranking])

    sourced = F.coalesce(F.col(SOURCED), F.lit(False))
    take = src_row.isNotNull() & (~sourced | (version(src_row) > version(dst_row)))
    row = F.when(take, src_row).otherwise(dst_row)
    action = (
        F.when(dst_row.isNull(), "inserted")
        .when(src_row.isNull(), "retained")
        .when(take & ~src_row.eqNullSafe(dst_row), "updated")
        .otherwise("unchanged")
    )
    return d.join(s, on=by, how="full").select(
        *[row[c].alias(c) for c in columns], (sourced | src_row.isNotNull()).alias(SOURCED), action.alias(merge.ACTION_COL)
    )


def batch_action_counts(spark: SparkSession, dst_root: str) -> list[tuple[int, str, int]]:
    """(batch_id, action, rows) of every micro-batch a streaming upsert applied to ``dst_root``.

    Read from the commit markers, one small record per applied batch.
    """
    out = []
    for version in snapshots.versions_committed(spark, dst_root):
        info = snapshots.commit_info(spark, dst_root, version)
        if "actions" in info:
            out.extend((int(info["batch_id"]), a, int(info["actions"][a])) for a in merge.ACTIONS)
    return out


def start_dedupe(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Each distinct row once, into an exactly-once Parquet sink; repeats in later batches dropped.

    The query's state holds a 256-bit digest per distinct row, not the row.
    """
    # Timestamps count as instants: local text repeats an hour when summer time ends.
    texts = [(F.unix_micros(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)).cast("string") for f in stream.schema]
    parts = [F.coalesce(F.concat(F.char_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    distinct = stream.withColumn(DIGEST, F.unhex(F.sha2(F.concat(*parts), 256))).dropDuplicates([DIGEST]).drop(DIGEST)
    writer = distinct.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start(out_path)


def start_week_counts(stream: DataFrame, date_col: str, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running rows per (calendar year, week_of_year), written as a new version after each batch."""
    spark = stream.sparkSession
    d = F.col(date_col)
    counts = stream.groupBy(F.year(d).alias("year"), week_of_year(d).alias("week_of_year")).agg(
        F.count(F.lit(1)).alias("lines"), F.min(d).alias("first_day"), F.max(d).alias("last_day")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        query, applied = _query_id(spark, checkpoint), _applied_batches(spark, out_root)
        if applied.get(query, -1) >= batch_id:
            return
        table = batch.select("year", "week_of_year", year_week(F.col("first_day")).alias("year_week"), "lines", "first_day", "last_day")
        snapshots.commit_version(table, out_root, tag={"batch_id": batch_id, "applied": {**applied, query: batch_id}})

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_quarantine(stream: DataFrame, keys: list[str], clean_path: str, quarantine_path: str, checkpoint: str) -> list[StreamingQuery]:
    """Two exactly-once sinks: rows fit to sync, and rows with an incomplete key."""
    queries = []
    for name, rows, path in (
        ("clean", stream.where(keys_present(keys)), clean_path),
        ("quarantine", stream.where(keys_incomplete(keys)), quarantine_path),
    ):
        writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/{name}")
        queries.append(writer.trigger(availableNow=True).start(path))
    return queries


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish; raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
