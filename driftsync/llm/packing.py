"""Packing of documents into fixed-size training windows without conflicts inside a window."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftsync.session import new_run_dir

MOST_TASKS = 20000
PLACED = "id long, piece int, start long, length long, window long, at long"


def _best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """Window number and offset of each piece, largest piece first.

    Windows are kept in order of free space.  The search starts at the first
    window the piece fits in and moves on to the next larger one until neither
    the source bit nor the cluster bit of the piece is set there.
    """
    source_bit = {s: 1 << k for k, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    cluster_bit = {c: 1 << k for k, c in enumerate(dict.fromkeys(c for c in clusters if c is not None))}
    free: list[tuple[int, int]] = []  # (free space, window)
    held_sources: list[int] = []
    held_clusters: list[int] = []
    windows, offsets = [0] * len(lengths), [0] * len(lengths)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        source, cluster = source_bit.get(sources[k], 0), cluster_bit.get(clusters[k], 0)
        at = bisect_left(free, (lengths[k], -1))
        while at < len(free) and (held_sources[free[at][1]] & source or held_clusters[free[at][1]] & cluster):
            at += 1
        if at < len(free):
            space, window = free.pop(at)
        else:
            space, window = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[window] |= source
        held_clusters[window] |= cluster
        windows[k], offsets[k] = window, capacity - space
        insort(free, (space - lengths[k], window))
    return windows, offsets


def _pack(capacity: int, block: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 36
        waiting = None

        def placed(rows: pd.DataFrame) -> pd.DataFrame:
            nonlocal first
            known = rows["source"].where(rows["source"].notna(), None)
            windows, offsets = _best_fit(rows["length"].tolist(), known.tolist(), rows["cluster"].tolist(), capacity)
            out = rows[["id", "piece", "start", "length"]].assign(window=[first + w for w in windows], at=offsets)
            first += max(windows) + 1
            return out.astype({"id": "Int64"})

        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            while len(waiting) >= 2 * block:
                yield placed(waiting[:block])
                waiting = waiting[block:].reset_index(drop=True)
        if waiting is not None and len(waiting):
            yield placed(waiting)

    return pack


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster: Column | None = None,
    capacity: int = 8192,
    block: int = 4096,
) -> DataFrame:
    """(id, piece, start, length, window, at): where each piece of each document lies in which window.

    A window holds at most ``capacity`` characters, at most one piece of any one
    source and at most one of any one duplicate cluster.  Longer documents are
    cut into pieces of ``capacity`` characters, the last one shorter; ``start``
    and ``length`` give the piece in the text, ``at`` its offset in the window.
    ``cluster`` names copies by a number; by default, texts that agree apart
    from case and white space are one cluster.

    Rows are first spread evenly, so each task sees every source in about its
    share, then packed ``block`` pieces or more at a time.  Only ids and lengths
    move, and the number of tasks follows from that of pieces alone.

    Null and empty texts take no room but still get a window.  A null source
    conflicts with nothing.  Repeated rows are placed once each, in different
    windows.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    if cluster is None:
        cluster = F.xxhash64(F.lower(F.trim(F.regexp_replace(F.col(text_col), r"\s+", " "))))
    size = F.coalesce(F.char_length(F.col(text_col)), F.lit(0)).cast("long")
    named = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), cluster.cast("long").alias("cluster"), size.alias("size")
    )
    folder = new_run_dir(spark, "packing")
    named.write.parquet(folder)
    named = spark.read.parquet(folder)
    total = named.agg(F.coalesce(F.sum(F.greatest(F.ceil(F.col("size") / capacity), F.lit(1))), F.lit(0))).first()[0]
    spread = min(max(1, total // block), MOST_TASKS)
    cuts = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("size") / capacity).cast("int") - 1, F.lit(0)))
    pieces = named.repartition(spread).withColumn("piece", F.explode(cuts))
    start = F.col("piece").cast("long") * capacity
    sized = pieces.select("id", "source", "cluster", "piece", start.alias("start"), F.least(F.col("size") - start, F.lit(capacity)).alias("length"))
    return sized.mapInPandas(_pack(capacity, block), PLACED)
