"""SentencePiece encoding for unigram models: a batched Viterbi search with numpy.

The words of a batch that have equal length advance together, one character at
a time.  For every place, the hashes of all substrings that end there are looked
up in the sorted hashes of the pieces; the best way to get there is the maximum
over these, and the place where its last piece starts is stored.  Walking back
over these places gives the pieces.
"""

from __future__ import annotations

import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftsync.llm.byte_pairs import Words, slices, text_bytes

SPACE = "▁"
#: Two odd multipliers; a substring's hash has 64 bits of the first and is checked by the second.
_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
#: What a character without a piece costs below the least piece, as in the sentencepiece library.
UNKNOWN_PENALTY = np.float32(10)


class Unigram(NamedTuple):
    hashes: np.ndarray  # sorted, of all pieces
    checks: np.ndarray  # a second hash of each
    ids: np.ndarray
    scores: np.ndarray
    longest: int  # characters of the longest piece
    unknown: int
    first_byte: int | None  # id of the piece for byte 0, if the model has pieces for bytes
    data: np.ndarray  # all pieces' bytes, one after another; those of unknown and control pieces are none
    starts: np.ndarray


def _hashes(codes: np.ndarray, factor: np.uint64) -> np.ndarray:
    """Hash of every prefix of each row of code points, the empty one first."""
    out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for k in range(codes.shape[1]):
        out[:, k + 1] = out[:, k] * factor + codes[:, k] + np.uint64(1)
    return out


def load_unigram(model_file: str | None = None, content: bytes | None = None) -> Unigram:
    """Tables for a unigram SentencePiece model whose pieces never run past a word's end, from its file or its bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file) if model_file else SentencePieceProcessor(model_proto=content)
    plain, first_byte, texts = [], None, [b""] * model.get_piece_size()
    for k in range(model.get_piece_size()):
        if model.is_byte(k):
            first_byte = k if first_byte is None else first_byte
            texts[k] = bytes([k - first_byte])
        elif not (model.is_control(k) or model.is_unknown(k)):
            plain.append((model.id_to_piece(k), k, model.get_score(k)))
            texts[k] = plain[-1][0].replace(SPACE, " ").encode()
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _, _ in plain):
        raise ValueError("the model has pieces that cross word boundaries")
    found = []
    for piece, k, score in plain:
        codes = np.frombuffer(piece.encode("utf-32-le"), np.uint32).astype(np.uint64)[None]
        found.append((*(int(_hashes(codes, f)[0, -1]) for f in _FACTORS), k, score))
    found.sort()
    hashes, checks, ids, scores = zip(*found)
    return Unigram(
        np.array(hashes, np.uint64), np.array(checks, np.uint64), np.array(ids), np.array(scores, np.float32), max(len(p) for p, _, _ in plain),
        model.unk_id(), first_byte, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]),
    )


def _search(model: Unigram, codes: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each row of ``codes``, its best pieces as (id, length); a character without a piece has the id -1."""
    n, width = codes.shape
    prefixes = [_hashes(codes, f) for f in _FACTORS]
    powers = [np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(width, f))]) for f in _FACTORS]
    best = np.full((n, width + 1), -np.inf, np.float32)
    best[:, 0] = 0
    origin, piece = np.zeros((n, width + 1), np.int64), np.full((n, width + 1), -1)
    unknown = model.scores.min() - UNKNOWN_PENALTY
    every = np.arange(n)
    for stop in range(1, width + 1):
        starts = np.arange(max(0, stop - model.longest), stop)
        wanted, check = (p[:, stop, None] - p[:, starts] * power[stop - starts] for p, power in zip(prefixes, powers))
        at = np.minimum(np.searchsorted(model.hashes, wanted), len(model.hashes) - 1)
        known = (model.hashes[at] == wanted) & (model.checks[at] == check)
        totals = best[:, starts] + np.where(known, model.scores[at], np.float32(-np.inf))
        alone = ~known[:, -1]
        totals[alone, -1] = best[alone, stop - 1] + unknown
        chosen = totals.argmax(axis=1)  # of equal ones the earliest start, so the longest piece
        best[:, stop], origin[:, stop] = totals[every, chosen], starts[chosen]
        piece[:, stop] = np.where(known[every, chosen], model.ids[at[every, chosen]], -1)
    found = []
    for row in range(n):
        stop, pieces = width, []
        while stop:
            start = int(origin[row, stop])
            pieces.append((int(piece[row, stop]), start))
            stop = start
        found.append(pieces[::-1])
    return found


def encode_words(model: Unigram, words: list[str]) -> list[list[int]]:
    """The ids of each word, which holds ``▁`` for a space.

    Characters without a piece become pieces of single bytes if the model has
    those; otherwise a run of them is one unknown piece.  An empty word has no ids.
    """
    out: list[list[int]] = [[] for _ in words]
    by_length: dict[int, list[int]] = {}
    for k, word in enumerate(words):
        by_length.setdefault(len(word), []).append(k)
    by_length.pop(0, None)
    for length, numbers in by_length.items():
        codes = np.frombuffer("".join(words[k] for k in numbers).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).astype(np.uint64)
        for k, pieces in zip(numbers, _search(model, codes)):
            for id_, start in pieces:
                if id_ >= 0:
                    out[k].append(id_)
                elif model.first_byte is not None:
                    out[k] += [model.first_byte + b for b in words[k][start].encode("utf-8", "surrogatepass")]
                elif not out[k] or out[k][-1] != model.unknown:
                    out[k].append(model.unknown)
    return out


def encode_column(docs: DataFrame, model: Unigram, text: str, ids: str) -> DataFrame:
    """``docs`` with the column ``ids`` (array<int>): the piece ids of the column ``text``.

    :func:`driftsync.llm.pieces.decode_column` reads them back, with nothing in
    place of unknown pieces.  Words are encoded one by one; where two ways to cut a
    word have the same total score, the library may choose the other one, as its
    rounding depends on the text before.  Null and empty texts have no ids.  Repeated rows
    have equal ids, and an empty table gives an empty table.  A column that is
    named as ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encode(batch: pa.Array) -> pa.Array:
        words = Words(lambda new: encode_words(shared.value, new))
        flat, lengths = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
        for a, b in slices(text_bytes(batch)):
            split = [re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + t.replace(" ", SPACE)) if t else [] for t in batch.slice(a, b - a).to_pylist()]
            found, counts = words.ids(list(chain.from_iterable(split)))
            flat.append(found)
            lengths.append(np.diff(np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, split)])]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(lengths)), pa.int32()), pa.array(np.concatenate(flat), pa.int32()))

    return docs.withColumn(ids, encode(text))
