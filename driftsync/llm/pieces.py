"""SentencePiece encoding and decoding of text columns, in numpy batches.

The words of a batch are encoded once each.  Words of equal length advance
together: every pair of neighbouring pieces is looked up in a sorted table of
merges, and each word applies its best merge until none is left.  That is the
rule of byte-pair models, so the ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")
_NEVER = np.iinfo(np.int64).max
_SLICE = 1 << 23
_LONG = 512


class Pieces(NamedTuple):
    chars: dict[str, int]  # single characters
    pairs: np.ndarray  # sorted keys: left id * 2**32 + right id
    ranks: np.ndarray  # per pair, lower merges first
    merged: np.ndarray  # per pair, the id of both together
    data: np.ndarray  # all pieces' bytes, one after another
    starts: np.ndarray
    first_byte: int  # id of the piece for byte 0


def load_pieces(model_file: str) -> Pieces:
    """Tables for a byte-pair SentencePiece model whose pieces never run past a word's end."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    first_byte = names.index("<0x00>")
    plain = {n: k for k, n in enumerate(names) if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k))}
    if any(re.search(f"[^{SPACE}]{SPACE}", n) for n in plain):
        raise ValueError(f"{model_file} has pieces that cross word boundaries")
    scores = {k: model.get_score(k) for k in plain.values()}
    places = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
    rank = {k: places[s] for k, s in scores.items()}
    table = [(plain[n[:c]] << 32 | plain[n[c:]], rank[k], k) for n, k in plain.items() for c in range(1, len(n)) if n[:c] in plain and n[c:] in plain]
    pairs, ranks, merged = np.array(sorted(table), np.int64).T
    texts = [bytes([k - first_byte]) if model.is_byte(k) else n.replace(SPACE, " ").encode() if n in plain else b"" for k, n in enumerate(names)]
    return Pieces(
        {n: k for n, k in plain.items() if len(n) == 1}, pairs, ranks, merged,
        np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]), first_byte,
    )


def _probe(p: Pieces, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and merged id of each pair; pairs that never merge get the highest rank."""
    key = (left << 32) | (right & 0xFFFFFFFF)
    at = np.minimum(np.searchsorted(p.pairs, key), len(p.pairs) - 1)
    known = p.pairs[at] == key
    return np.where(known, p.ranks[at], _NEVER), p.merged[at]


def _merge_together(p: Pieces, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, their final ids) for words of one length; a row loses one column with each merge."""
    number = np.arange(len(rows))
    rank, merged = _probe(p, rows[:, :-1], rows[:, 1:])
    while len(rows):
        best = rank.argmin(axis=1) if rows.shape[1] > 1 else np.zeros(len(rows), np.int64)
        done = rank[np.arange(len(rows)), best] == _NEVER if rows.shape[1] > 1 else np.ones(len(rows), bool)
        if done.any():
            yield number[done], rows[done]
            keep = ~done
            number, rows, rank, merged, best = number[keep], rows[keep], rank[keep], merged[keep], best[keep]
        if not len(rows):
            return
        each, width = np.arange(len(rows)), rows.shape[1]
        rows[each, best] = merged[each, best]
        column = np.arange(width - 1)
        rows = np.take_along_axis(rows, column + (column > best[:, None]), axis=1)
        column = np.arange(width - 2)
        shift = column + (column >= best[:, None])
        rank, merged = np.take_along_axis(rank, shift, axis=1), np.take_along_axis(merged, shift, axis=1)
        for side in (-1, 0):  # the pairs on either side of the new piece
            at = best + side
            some = np.flatnonzero((at >= 0) & (at < width - 2))
            rank[some, at[some]], merged[some, at[some]] = _probe(p, rows[some, at[some]], rows[some, at[some] + 1])


def _merge_long(p: Pieces, ids: np.ndarray) -> np.ndarray:
    """The same merges for one very long word, by a queue of pairs."""
    ids, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    rank, merged = _probe(p, np.array(ids[:-1]), np.array(ids[1:]))
    queue = [(r, k, ids[k], ids[k + 1], m) for k, (r, m) in enumerate(zip(rank.tolist(), merged.tolist())) if r != _NEVER]
    heapq.heapify(queue)
    while queue:
        _, k, left, right, piece = heapq.heappop(queue)
        j = after[k]
        if ids[k] != left or j >= len(ids) or ids[j] != right:
            continue
        ids[k], ids[j], after[k] = piece, None, after[j]
        if after[k] < len(ids):
            before[after[k]] = k
        for a, b in ((before[k], k), (k, after[k])):
            if a >= 0 and b < len(ids):
                r, m = _probe(p, np.array([ids[a]]), np.array([ids[b]]))
                if r[0] != _NEVER:
                    heapq.heappush(queue, (int(r[0]), a, ids[a], ids[b], int(m[0])))
    return np.array([k for k in ids if k is not None], np.int64)


def _with_bytes(p: Pieces, ids: np.ndarray) -> np.ndarray:
    """Characters without a piece (held as minus their code, minus one) become pieces of single bytes."""
    parts = [[k] if k >= 0 else [p.first_byte + b for b in chr(-k - 1).encode("utf-8", "surrogatepass")] for k in ids.tolist()]
    return np.array([k for part in parts for k in part], np.int64)


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def _encode_words(p: Pieces, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of the words, one after another, with each word's start and length."""
    size = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    known, place = np.unique(codes, return_inverse=True)
    ids = np.array([p.chars.get(chr(c), -int(c) - 1) for c in known], np.int64)[place]
    begins = np.cumsum(size) - size
    done: list[tuple[np.ndarray, np.ndarray]] = []  # word numbers, and a row of ids for each
    for length in np.unique(size):
        chosen = np.flatnonzero(size == length)
        rows = ids[begins[chosen][:, None] + np.arange(length)]
        merged = ((np.array([k]), _merge_long(p, row)[None]) for k, row in enumerate(rows)) if length > _LONG else _merge_together(p, rows)
        for number, row in merged:
            odd = (row < 0).any(axis=1)
            done.append((chosen[number[~odd]], row[~odd]))
            done.extend((chosen[number[k]][None], _with_bytes(p, row[k])[None]) for k in np.flatnonzero(odd))
    lengths = np.empty(len(words), np.int64)
    for number, rows in done:
        lengths[number] = rows.shape[1]
    starts = np.cumsum(lengths) - lengths
    flat = np.empty(int(lengths.sum()), np.int64)
    for number, rows in done:
        flat[starts[number][:, None] + np.arange(rows.shape[1])] = rows
    return flat, starts, lengths


def encode_texts(p: Pieces, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, one after another, and how many each text has."""
    split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
    codes, words = pd.factorize(np.array([w for s in split for w in s], object))
    if not len(words):
        return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
    flat, starts, lengths = _encode_words(p, words)
    of_word = lengths[codes]
    upto = np.concatenate([[0], np.cumsum(of_word)])[np.concatenate([[0], np.cumsum([len(s) for s in split])])]
    return _gather(flat, starts[codes], of_word).astype(np.int32), np.diff(upto)


def decode_ids(p: Pieces, ids: np.ndarray) -> str:
    """The text of one list of ids, without the space that encoding puts before it."""
    data = _gather(p.data, p.starts[ids], p.starts[ids + 1] - p.starts[ids]).tobytes().decode("utf-8", "replace")
    return data.removeprefix(" ")


def encode_column(docs: DataFrame, pieces: Pieces, text: str, ids: str) -> DataFrame:
    """``docs`` with the column ``ids`` (array<int>): the piece ids of the column ``text``.

    Null and empty texts have no ids.  The character ``▁`` reads as a space, as in
    the sentencepiece library.  Characters without a piece become byte pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        size = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        parts, counts, at = [np.empty(0, np.int32)], [np.zeros(1, np.int64)], 0
        while at < len(batch):  # so many texts at a time that their words stay small in memory
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + _SLICE, "right")))
            flat, count = encode_texts(shared.value, batch.slice(at, end - at).to_pylist())
            parts.append(flat)
            counts.append(count)
            at = end
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(parts)))

    return docs.withColumn(ids, encode(text))


def decode_column(docs: DataFrame, pieces: Pieces, ids: str, text: str) -> DataFrame:
    """``docs`` with the column ``text``: the text of the piece ids in the column ``ids``; no ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        lists = ((row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.empty(0)).astype(np.int64) for row in batch)
        return pa.array([decode_ids(shared.value, row) for row in lists], pa.string())

    return docs.withColumn(text, decode(ids))
