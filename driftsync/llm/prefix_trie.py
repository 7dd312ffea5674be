"""The trie of conversation beginnings: which turns are shared, and what sharing them saves.

Every distinct beginning of a conversation is a node.  Totals over subtrees are
passed up by time-forward processing: nodes come sorted from the deepest level
to the root, and each sends its totals to its parent through a queue in the same
order, which spills to disk when it grows.

Nodes with more members than the square root of the number of turns are heavy;
there are fewer of them than that root.  Cutting the trie below them leaves
subtrees that are small however many conversations begin alike.  These are
dealt over tasks as shards, and their roots' totals are then passed up through
the heavy nodes in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import struct
import tempfile
from collections.abc import Callable, Iterator
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftsync.session import new_run_dir

CHUNK = 4096
_NODE = "high long, low long, depth long, parent_high long, parent_low long, conv_id long, n_convs long"
_TOTALS = "n_children long, n_leaves long, saved long"
FOLDED = f"{_NODE}, {_TOTALS}, parent_conv_id long"


class SpillingQueue:
    """A priority queue of tuples of ``width`` whole numbers that keeps at most ``most`` of them in memory.

    Beyond that, all are written as one sorted run to an unnamed scratch file of
    the task, which vanishes with it; the least tuple of each run stays at hand.
    """

    def __init__(self, width: int, most: int = 1 << 17) -> None:
        self.record, self.most = struct.Struct(f"<{width}q"), most
        self.heap: list[tuple[int, ...]] = []
        self.heads: list[tuple[tuple[int, ...], int]] = []
        self.runs: list[Iterator[tuple[int, ...]]] = []

    def _read(self, file) -> Iterator[tuple[int, ...]]:
        with file:
            file.seek(0)
            while block := file.read(self.record.size * 4096):
                yield from self.record.iter_unpack(block)

    def _advance(self, run: int) -> None:
        if (head := next(self.runs[run], None)) is not None:
            heapq.heappush(self.heads, (head, run))

    def push(self, item: tuple[int, ...]) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.most:
            file = tempfile.TemporaryFile()
            for one in sorted(self.heap):
                file.write(self.record.pack(*one))
            self.heap = []
            self.runs.append(self._read(file))
            self._advance(len(self.runs) - 1)

    def first(self) -> tuple[int, ...] | None:
        if self.heads and (not self.heap or self.heads[0][0] < self.heap[0]):
            return self.heads[0][0]
        return self.heap[0] if self.heap else None

    def pop(self) -> tuple[int, ...]:
        if self.heads and (not self.heap or self.heads[0][0] < self.heap[0]):
            item, run = heapq.heappop(self.heads)
            self._advance(run)
            return item
        return heapq.heappop(self.heap)


def _folder(most: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds totals to nodes that come by (depth descending, high, low); a node is returned once its parent has come.

    Nodes marked ``top`` have their parent elsewhere and are returned at once,
    with a null parent_conv_id.
    """
    names = [field.split()[0] for field in FOLDED.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({n: "Int64" for n in names})

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queue, out = SpillingQueue(10, most), []
        for batch in batches:
            for high, low, depth, up_high, up_low, conv, n, size, children, leaves, saved, top in zip(*(batch[c].tolist() for c in batch)):
                place = (-depth, high, low)
                while (message := queue.first()) is not None and message[:3] == place:
                    _, _, _, *child, its_children, its_leaves, its_saved = queue.pop()
                    children, leaves, saved = children + 1, leaves + its_leaves, saved + its_saved
                    out.append((child[0], child[1], depth + 1, high, low, child[2], child[3], its_children, its_leaves, its_saved, conv))
                leaves, saved = leaves or 1, saved + (n - 1) * size
                if top:
                    out.append((high, low, depth, up_high, up_low, conv, n, children, leaves, saved, None))
                else:
                    queue.push((1 - depth, up_high, up_low, high, low, conv, n, children, leaves, saved))
            if len(out) > 1 << 14:
                yield frame(out)
                out = []
        yield frame(out)

    return fold


def _ends_digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per node of its chunks of ids, which come in order; only one chunk is held at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(batch["high"].tolist(), batch["low"].tolist(), batch["ids"]):
            if (high, low) == node:
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (high, low), hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["high", "low", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["high", "low", "ends_sha256"])


def conversation_trie(turns: DataFrame, members: DataFrame | None = None, queue_rows: int = 1 << 17) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conversation, turn, role, text).

    Depth d holds the beginnings of d turns; the root (depth 0) is the beginning
    of all.  Columns: conv_id, the least conversation that begins so; depth;
    parent_conv_id, that of the beginning one turn shorter; n_convs, how many
    conversations begin so; n_children; n_leaves, the beginnings in the subtree
    that none goes on from; saved_tokens, the UTF-8 bytes of text in the subtree
    that need not be processed again; ends_sha256, a digest of the ids of
    conversations that end here, ascending and joined by commas.

    Turns are sorted by turn (null first), then role and text.  Null roles and
    texts are empty ones.  Repeated rows are turns of their own.  ``members``
    (conversation) may name conversations without turns, which end at the root.
    Rows with a null conversation are left out.  No conversations give no rows.

    ``queue_rows`` bounds the totals a task keeps in memory.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "conversation-trie")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    named = turns.where("conversation IS NOT NULL").select(
        F.col("conversation").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    # A beginning is known by two independent hashes, 128 bits, of its turns with their places.
    placed = named.select(
        "conv_id", F.row_number().over(order).cast("long").alias("depth"), F.octet_length("text").cast("long").alias("size"), "role", "text",
        F.lead(F.lit(False), 1, True).over(order).alias("last"),
    )
    placed = placed.withColumn("one", F.xxhash64("depth", "role", "text")).withColumn("other", F.xxhash64(F.lit("other"), "text", "depth", "role"))
    by_depth = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    steps = placed.select(
        "conv_id", "depth", "size", "last", "one", "other", F.bit_xor("one").over(by_depth).alias("high"), F.bit_xor("other").over(by_depth).alias("low")
    )
    steps = steps.select("conv_id", "depth", "size", "last", "high", "low", F.expr("high ^ one AS parent_high"), F.expr("low ^ other AS parent_low"))
    steps = written(steps, "steps")

    everyone = steps.where("depth = 1").select("conv_id")
    silent = named.select("conv_id").limit(0)
    if members is not None:
        silent = members.where("conversation IS NOT NULL").select(F.col("conversation").cast("long").alias("conv_id")).distinct().join(everyone, "conv_id", "left_anti")
        silent = written(silent, "silent")
        everyone = everyone.union(silent)
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")

    bound = isqrt(steps.count())
    node = ["high", "low"]
    heavy = written(steps.groupBy(*node).agg(F.count("*").alias("n")).where(F.col("n") > bound).select(*node, F.lit(True).alias("heavy")), "heavy")
    marked = steps.join(F.broadcast(heavy), node, "left")
    top = F.min(F.when(F.col("heavy").isNull(), F.struct("depth", *node))).over(Window.partitionBy("conv_id"))
    nodes = marked.withColumn("top", F.when(F.col("heavy").isNull(), top)).groupBy(*node).agg(
        *(F.min(c).alias(c) for c in ("depth", "parent_high", "parent_low", "conv_id")), F.count("*").alias("n_convs"), F.min("size").alias("size"),
        F.min("top").alias("shard"),
    )
    nodes = written(nodes.withColumns({c: F.lit(0).cast("long") for c in ("n_children", "n_leaves", "saved")}), "nodes")

    columns = [*(f.split()[0] for f in _NODE.split(", ")), "size", "n_children", "n_leaves", "saved"]
    fold = _folder(queue_rows)
    light = nodes.where("shard IS NOT NULL").repartition("shard").select(*columns, F.expr("shard.high = high AND shard.low = low").alias("top"))
    light = written(light.sortWithinPartitions(F.desc("depth"), *node).mapInPandas(fold, FOLDED), "light")

    sent = light.where("parent_conv_id IS NULL").groupBy("parent_high", "parent_low").agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")
    )
    sent = sent.select(F.col("parent_high").alias("high"), F.col("parent_low").alias("low"), "n_children", "n_leaves", "saved")
    no_parent = (F.lit(None).cast("long").alias(c) for c in ("parent_high", "parent_low"))
    zero = F.lit(0).cast("long")
    above = nodes.where("shard IS NULL").drop("n_children", "n_leaves", "saved", "shard").unionByName(
        root.select(zero.alias("high"), zero.alias("low"), zero.alias("depth"), *no_parent, "conv_id", "n_convs", zero.alias("size"))
    )
    filled = (F.coalesce(c, zero).alias(c) for c in ("n_children", "n_leaves", "saved"))
    above = above.join(sent, node, "left").select(*columns[:8], *filled, (F.col("depth") == 0).alias("top"))
    # Fewer rows than the square root of the number of turns, so one task may hold them.
    above = written(above.repartition(1).sortWithinPartitions(F.desc("depth"), *node).mapInPandas(fold, FOLDED), "above")

    parents = above.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("heavy_conv_id"))
    joined = light.join(F.broadcast(parents), ["parent_high", "parent_low"], "left")
    whole = joined.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "heavy_conv_id")).drop("heavy_conv_id").unionByName(above)

    # Ids are distinct, so a chunk of CHUNK neighbouring numbers never has more of them.
    ends = steps.where("last").select(*node, "conv_id").union(silent.select(zero, zero, "conv_id"))
    chunks = ends.groupBy(*node, F.floor(F.col("conv_id") / CHUNK).alias("chunk")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    digests = chunks.repartition(*node).sortWithinPartitions(*node, "chunk").mapInPandas(_ends_digest, "high long, low long, ends_sha256 string")
    return whole.join(digests, node, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
