"""Exact Jaccard similarity join of word-shingle sets, and the groups it links.

Shingles are ordered rarest first.  Two sets that are similar enough must share
a shingle within a short prefix of that order, so only prefixes are joined.
Length, positional and suffix filters drop most pairs before the sets themselves
are compared, once per pair.

A shingle that many documents carry in their prefix does not have its pairs
listed.  Every carrier is first compared with one pivot, the carrier with the
fewest rarer shingles, which links most copies of one text in a single step.
Only pairs that still lie in different groups are then compared, so a group of n
copies costs about n comparisons, and no link between groups is lost.

What is known of each shingle or set (its carriers, its pivot, its group) is
written before it is joined.  Both sides of such a join are then plain
exchanges, so Spark can broadcast a small one, or split the rows of a shingle or
a text that a large part of the corpus has over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import floor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftsync.llm.components import connected_components
from driftsync.llm.shingles import shingle_set
from driftsync.session import new_run_dir

CELLS = 1 << 24
SLICE = 1 << 16
PARTS = 16
#: Ids of documents to compare are broadcast up to this many (32 MB), and shuffled beyond.
BROADCAST_IDS = 1 << 21


def _counts(size: int) -> Callable:
    """Per task: how many of its documents have a shingle in each hash cell, for the cells in use."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (shingle_set(text, size) & np.uint64(CELLS - 1)).astype(np.int64), 1)
        for k, part in enumerate(total.reshape(-1, SLICE)):
            used = np.flatnonzero(part)
            if len(used):
                yield pd.DataFrame({"slice": [k], "cells": [used.astype(np.uint16).tobytes()], "counts": [part[used].tobytes()]})

    return counts


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, cells, counts in zip(batch["slice"], batch["cells"], batch["counts"]):
            total.setdefault(k, np.zeros(SLICE, np.int64))[np.frombuffer(cells, np.uint16)] += np.frombuffer(counts, np.uint32)
    for k, counts in total.items():
        level = np.minimum(255, 6 * np.log2(counts + 1)).astype(np.uint8)
        yield pd.DataFrame({"slice": [k], "levels": [level.tobytes()]})


def shingle_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How frequent the shingles of each hash cell are over the whole corpus, as one byte per cell.

    The table has a fixed size (CELLS bytes), whatever the corpus, so it may be
    broadcast.  It only orders the shingles: shingles that share a cell change
    which ones come first, never which documents are linked.
    """
    partial = texts.mapInPandas(_counts(size), "slice long, cells binary, counts binary")
    levels = np.zeros(CELLS, np.uint8)
    for row in partial.repartition("slice").mapInPandas(_sums, "slice long, levels binary").toLocalIterator():
        levels[row["slice"] * SLICE : (row["slice"] + 1) * SLICE] = np.frombuffer(row["levels"], np.uint8)
    return levels


def _prefixes(size: int, percent: int, shared_levels) -> Callable:
    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels = shared_levels.value
        for batch in batches:
            rows = []
            for id_, text in zip(batch["id"], batch["text"]):
                found = shingle_set(text, size)
                n = len(found)
                order = (levels[found & np.uint64(CELLS - 1)].astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8))
                keep = min(n, n - (percent * n + 99) // 100 + 1)
                first = found[np.argpartition(order, keep - 1)[:keep]] if n > keep else found
                first = first[np.argsort(order[np.searchsorted(found, first)])] if n else first
                part = np.bincount((found >> np.uint64(60)).astype(np.int64), minlength=PARTS)
                # Two independent sums identify the set: 128 bits.
                key = f"{int(found.sum()):016x}{int((found * (found >> np.uint64(7) | np.uint64(1))).sum()):016x}" if n else None
                rows.append((id_, n, key, first.view(np.int64), part.astype(np.int32)))
            frame = pd.DataFrame(rows, columns=["id", "n", "key", "prefix", "parts"])
            frame["id"] = frame["id"].astype("Int64")
            yield frame

    return prefixes


def _similar(size: int, percent: int) -> Callable:
    """The pairs (a, b) whose texts s and t have sets that are similar enough."""

    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for first, second in zip(batch["s"], batch["t"]):
                first, second = shingle_set(first, size), shingle_set(second, size)
                common = len(np.intersect1d(first, second, assume_unique=True))
                keep.append(100 * common >= percent * (len(first) + len(second) - common))
            yield batch.loc[np.array(keep, bool), ["a", "b"]]

    return similar


def _may_share(percent: int, a: str, b: str):
    """Length and positional filters on two postings of one shingle; true for every pair that links.

    The first shared shingle of a linked pair stands early enough in both sets
    for the rest of either set to hold the overlap needed.
    """
    return F.expr(
        f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)"
        f" AND {100 + percent} * least({a}.n - {a}.at, {b}.n - {b}.at) >= {percent} * ({a}.n + {b}.n)"
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, similarity: float = 0.8
) -> DataFrame:
    """(id, n_shingles, component) per row of ``docs``; linked documents share a component, their least id.

    Documents link when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``similarity`` (in whole hundredths); groups are the
    connected components of these links.  A text of fewer words is one shingle.

    Null, empty and blank texts have no shingles and form groups of their own.
    Rows that repeat an id count as one document.  A row with a null id takes
    the group of its text's other copies, or null if it has none, and links
    nothing by itself.  An empty table gives an empty table.
    """
    spark = docs.sparkSession
    percent = floor(similarity * 100 + 0.5)
    root = new_run_dir(spark, "near-duplicates")
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    levels = spark.sparkContext.broadcast(shingle_levels(named.select("text"), size))
    schema = "id long, n int, key string, prefix array<long>, parts array<int>"
    sketches = written(named.mapInPandas(_prefixes(size, percent, levels), schema), "sketches")

    # Documents with the same set are one node, named by their least id.
    classes = sketches.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("node")).where("node IS NOT NULL")
    nodes = sketches.join(classes, (sketches["key"] == classes["key"]) & (sketches["id"] == classes["node"])).select("node", "n", "prefix", "parts")
    postings = nodes.select("node", "n", F.posexplode("prefix").alias("at", "shingle"))
    carriers = written(postings.groupBy("shingle").agg(F.count("*").alias("carriers")).where("carriers > 1"), "carriers")
    shared = written(postings.join(carriers, "shingle"), "shared")
    x = F.struct("node", "n", "at").alias("x")
    pivots = written(shared.groupBy("shingle").agg(F.min(F.struct("at", "node", "n")).alias("y")), "pivots")
    with_pivot = shared.select("shingle", x).join(pivots, "shingle").where("x.node <> y.node").where(_may_share(percent, "x", "y"))
    parts = nodes.select("node", "parts")
    stars = written(_pairs(with_pivot, parts, percent), "stars")

    # Pairs beside those with the pivot need three carriers, and one of nearly the same length.
    sizes = shared.where("carriers > 2").groupBy("shingle", "n").agg(F.count("*").alias("same"))
    by_size = Window.partitionBy("shingle").orderBy("n")
    near = f"same > 1 OR 100 * lag >= {percent} * n OR 100 * n >= {percent} * lead"
    sizes = sizes.select("shingle", "n", "same", F.lag("n").over(by_size).alias("lag"), F.lead("n").over(by_size).alias("lead")).where(near)
    sizes = written(sizes.select("shingle", "n"), "sizes")
    crowded = written(shared.join(sizes, ["shingle", "n"], "left_semi").join(pivots.selectExpr("shingle", "y.node AS pivot_node"), "shingle"), "crowded")

    needed = stars.select(F.col("a").alias("id")).union(stars.select("b")).union(crowded.select("node")).distinct()
    needed = written(needed, "needed")
    if needed.count() <= BROADCAST_IDS:
        needed = F.broadcast(needed)
    texts = written(named.join(needed, "id", "left_semi").withColumnRenamed("id", "node"), "texts")

    links = written(_verified(stars, texts, size, percent), "links-pivot")
    groups = connected_components(links)
    grouped = crowded.join(groups, "node", "left").select("shingle", "pivot_node", x, F.coalesce("component", "node").alias("component"))
    homes = crowded.select("shingle", F.col("pivot_node").alias("node")).distinct().join(groups, "node", "left")
    homes = written(homes.select("shingle", F.coalesce("component", "node").alias("home")), "homes")
    grouped = written(grouped.join(homes, "shingle").drop("pivot_node"), "grouped")
    outside = grouped.where("component <> home")
    split = written(outside.select("shingle").distinct(), "split")
    inside = written(grouped.join(split, "shingle").select("shingle", F.col("x").alias("y"), F.col("component").alias("other")), "inside")
    across = outside.join(inside, "shingle").where("component <> other AND (other = home OR x.node < y.node)").where(_may_share(percent, "x", "y"))
    rest = _verified(written(_pairs(across, parts, percent), "rest"), texts, size, percent)
    groups = connected_components(links.union(rest))

    labels = written(classes.join(groups, "node", "left").select("key", F.coalesce("component", "node").alias("component")), "labels")
    found = sketches.select("id", "n", "key").join(labels, "key", "left")
    own = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component"))
    return found.select("id", F.col("n").cast("long").alias("n_shingles"), own.alias("component"))


def _pairs(joined: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of ``joined``, once each, that pass the suffix filter.

    A set's parts count its shingles by hash range, which bounds the overlap of
    two sets from above.
    """
    pairs = joined.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    pairs = pairs.join(parts.select(F.col("node").alias("a"), F.col("parts").alias("p")), "a").join(
        parts.select(F.col("node").alias("b"), F.col("parts").alias("q")), "b"
    )
    total = "aggregate({}, 0, (s, x) -> s + x)"
    overlap = total.format("zip_with(p, q, (x, y) -> least(x, y))")
    return pairs.where(f"{100 + percent} * {overlap} >= {percent} * ({total.format('p')} + {total.format('q')})").select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough.

    Sets are made from the texts after these are joined, since a text takes
    less room than its set, and only texts of the pairs given are moved.
    """
    ends = texts.join(pairs.select(F.col("b").alias("node")), "node", "left_semi")
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("s")), "a").join(
        ends.select(F.col("node").alias("b"), F.col("text").alias("t")), "b"
    )
    return both.mapInPandas(_similar(size, percent), "a long, b long")
