"""Alignment of two tokenizers over the same texts: which tokens cover the same bytes.

Tokens that overlap are linked.  To label the groups that links hold together,
every token points to the farthest-right token that overlaps it.  Doubling all
pointers at once takes each to the last token of its group, in as many steps as
the logarithm of the longest group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftsync.llm.byte_pairs import BytePairs, Words, gather, slices, text_bytes, worker_encoder
from driftsync.session import new_run_dir

#: A pair of tokens is frequent if it makes up this share of all links, so there are never more than 2^20 frequent ones.
FREQUENT = 1 << 20
#: Bytes of text aligned at a time, and ids of remembered words after which a task forgets them all.
SLICE, REMEMBERED = 1 << 18, 1 << 20
_WORD = re.compile(" +[^ ]*")
ALIGNED = "id long, n_a long, n_b long, n_groups long, groups string, links array<long>"


class PieceModel(NamedTuple):
    file: bytes  # of the sentencepiece library
    data: np.ndarray  # all pieces' bytes, one after another
    starts: np.ndarray


def load_piece_model(path: str) -> PieceModel:
    """A SentencePiece model whose pieces never run past a word's end, so that words can be encoded one by one."""
    from sentencepiece import SentencePieceProcessor

    with open(path, "rb") as file:
        content = file.read()
    model, texts = SentencePieceProcessor(model_proto=content), []
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if re.search("[^▁]▁", piece):
            raise ValueError(f"{path} has pieces that cross word boundaries")
        special = model.is_control(k) or model.is_unknown(k)
        texts.append(b"" if special else bytes([int(piece[1:-1], 16)]) if model.is_byte(k) else piece.replace("▁", " ").encode())
    return PieceModel(content, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))


def terminals(stops_a: np.ndarray, stops_b: np.ndarray) -> np.ndarray:
    """For each token of A, then of B, the number of the A token that ends its group.

    ``stops_a`` and ``stops_b`` are the byte offsets where the tokens stop; both
    cover the same bytes.
    """
    last_a, last_b = np.searchsorted(stops_b, stops_a), np.searchsorted(stops_a, stops_b)
    ends = stops_b[last_a] == stops_a
    following = np.concatenate([np.where(ends, np.arange(len(stops_a)), len(stops_a) + last_a), last_b])
    moving = np.arange(len(following))
    while len(moving):
        ahead = following[following[moving]]
        going = ahead != following[moving]
        moving = moving[going]
        following[moving] = ahead[going]
    return following


def _split(model: tuple[np.ndarray, np.ndarray], ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, bytes, np.ndarray]:
    """Each token's number of bytes, all bytes, and where each text's bytes start."""
    data, starts = model
    sizes = np.diff(starts)[ids]
    return sizes, gather(data, starts[ids], sizes).tobytes(), np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]


class _Aligner:
    def __init__(self, first: BytePairs, second: PieceModel) -> None:
        from sentencepiece import SentencePieceProcessor

        self.first, self.second = first, second
        pieces = SentencePieceProcessor(model_proto=second.file)
        space = [pieces.piece_to_id("▁")]
        # A word is known with the spaces before it, one of which the library adds, but not to an empty text.
        encode = lambda words: (ids or space for ids in pieces.encode([w[1:] for w in words], num_threads=1))
        self.encoder, self.words = worker_encoder(first), Words(encode, REMEMBERED)
        most = max(len(first.starts), len(second.starts))
        # Every id as text, followed by each kind of separator: next text, token, side or group.
        self.names = np.array([f"{k}{mark}" for mark in ("", ",", "|", ";") for k in range(most)], object).reshape(4, most)

    def align(self, texts: list[str]) -> pa.RecordBatch:
        spaced = [f" {t}" if t else "" for t in texts]
        ids_a, counts_a = self.encoder.encode(spaced)
        words = [_WORD.findall(t) for t in spaced]
        ids_b, lengths = self.words.ids(list(chain.from_iterable(words)))
        counts_b = np.diff(np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, words)])])
        sizes_a, bytes_a, starts_a = _split(self.first[2:], ids_a, counts_a)
        sizes_b, bytes_b, starts_b = _split(self.second[1:], ids_b, counts_b)
        same = np.fromiter(
            (t != "" and t.encode() == bytes_a[a:b] == bytes_b[c:d] for t, a, b, c, d in zip(spaced, starts_a, starts_a[1:], starts_b, starts_b[1:])),
            bool, len(texts),
        )
        keep_a, keep_b = np.repeat(same, counts_a), np.repeat(same, counts_b)
        ids_a, ids_b, counts_a, counts_b = ids_a[keep_a].astype(np.int64), ids_b[keep_b].astype(np.int64), counts_a * same, counts_b * same
        stops_a, stops_b = np.cumsum(sizes_a[keep_a]), np.cumsum(sizes_b[keep_b])
        if not len(ids_a):
            zeros = pa.array(np.zeros(len(texts), np.int64))
            return [zeros, zeros, zeros, pa.array([""] * len(texts)), pa.array([[]] * len(texts), pa.list_(pa.int64()))]
        text_of_a = np.repeat(np.arange(len(texts)), counts_a)

        last = terminals(stops_a, stops_b)
        sides = np.concatenate([2 * last[: len(ids_a)], 2 * last[len(ids_a) :] + 1])
        order = np.argsort(sides, kind="stable")
        sides = sides[order]
        owner = text_of_a[sides >> 1]
        step = np.where(np.diff(owner, append=-1) != 0, 0, np.where(np.diff(sides, append=-1) == 0, 1, np.where(sides & 1 == 0, 2, 3)))
        names = self.names[step, np.concatenate([ids_a, ids_b])[order]].tolist()
        cuts = np.cumsum(np.concatenate([[0], counts_a + counts_b])).tolist()
        groups = ["".join(names[a:b]) for a, b in zip(cuts, cuts[1:])]
        n_groups = np.bincount(text_of_a[np.flatnonzero(last[: len(ids_a)] == np.arange(len(ids_a)))], minlength=len(texts))

        # Two tokens overlap in one stretch, and each stretch between neighbouring stops belongs to one such pair.
        stretches = np.sort(np.concatenate([stops_a, stops_b]), kind="stable")
        stretches = stretches[np.diff(stretches, prepend=-1) > 0]
        at_a = np.searchsorted(stops_a, stretches)
        links = ids_a[at_a] << 32 | ids_b[np.searchsorted(stops_b, stretches)]
        upto = np.concatenate([[0], np.cumsum(np.bincount(text_of_a[at_a], minlength=len(texts)))])
        return [pa.array(counts_a), pa.array(counts_b), pa.array(n_groups), pa.array(groups), pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(links))]


def align_tokens(docs: DataFrame, first: BytePairs, second: PieceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, groups, links) per row of ``docs``.

    A are the tokens of ``first`` for a space and the text, B those of ``second``
    for the text, before which that tokenizer puts a space itself.  ``groups`` lists the ids of tokens
    that cover the same bytes, as ``a1,a2|b1;a3|b2,b3``.  ``links`` holds an entry
    a * 2**32 + b for every overlap of an A and a B token, in text order.

    Null and empty texts have no tokens, nor have texts that either tokenizer
    does not give back byte by byte.  Repeated rows are aligned once each.  An
    empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or _Aligner(*shared.value)
            for a, b in slices(text_bytes(batch.column("text")), SLICE):
                part = batch.slice(a, b - a)
                columns = aligner.align([t or "" for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(align, ALIGNED)


def with_link_counts(docs: DataFrame, links: str = "links") -> DataFrame:
    """``docs`` with (n_links, n_best, count_sum) instead of the column ``links``, which holds links as :func:`align_tokens` gives them.

    A pair of ids counts as often as it is linked in all rows of ``docs``.
    ``count_sum`` adds up these counts over a row's links.  ``n_best`` is how many
    of them belong to a pair that no other pair with the same B id outnumbers.

    Links of frequent pairs, nearly all in natural text, meet their counts in a
    broadcast of at most 2^20 pairs.  The others are first added up per row,
    then joined by pair.  A null or empty list gives zeros, an empty table no
    rows.  Columns of ``docs`` that are named as the new ones are replaced.
    """
    spark, root = docs.sparkSession, new_run_dir(docs.sparkSession, "token-links")
    added = ("n_links", "n_best", "count_sum")
    others = F.struct(*(c for c in docs.columns if c not in (links, *added))).alias("others")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    rows = written(docs.select(others, F.col(links).alias("links"), F.monotonically_increasing_id().alias("_row")), "rows")
    pairs = rows.select("_row", F.explode("links").alias("pair"))
    counts = written(pairs.groupBy("pair").agg(F.count("*").alias("n")), "counts").withColumn("b", F.expr("pair & 4294967295"))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    ranked = written(counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")), "ranked")
    total = ranked.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = ranked.where(F.col("n") >= total / FREQUENT)

    found = pairs.join(F.broadcast(frequent), "pair", "left")
    sums = found.groupBy("_row", F.when(F.col("n").isNull(), F.col("pair")).alias("pair")).agg(
        F.count("*").alias("times"), F.sum("n").alias("n"), F.sum("best").alias("best")
    )
    sums = written(sums, "sums")
    rare = sums.where("pair IS NOT NULL").select("_row", "pair", "times").join(ranked, "pair").selectExpr("_row", "times", "n * times AS n", "best * times AS best")
    sums = sums.where("pair IS NULL").select("_row", "times", "n", "best").union(rare)
    sums = sums.groupBy("_row").agg(F.sum("times").alias("n_links"), F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    filled = (F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in added)
    return rows.join(sums, "_row", "left").select("others.*", *filled)
