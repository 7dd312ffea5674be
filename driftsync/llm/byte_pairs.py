"""Byte-level BPE encoding and decoding of text columns, with the ids of the tiktoken library.

A text is first split into words: contractions, letters, numbers, other signs
(each with a space before them) and white space.  No regular expression runs.
Every character has a class, every class is a function on the states of a small
automaton, and composing functions is associative; so the states of all places
of a batch come from a scan with numpy, and a word starts where the state says so.
Each different word is merged once and remembered.
"""

from __future__ import annotations

import base64
import heapq
import json
from array import array
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Character classes.  An apostrophe is SHORT before s, t, m or d, and LONG before re, ve or ll.  White space is BLANKS
#: before more of it and at the end of the text; before anything else, it is SPACE (U+0020) or BLANK.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACE, BLANK, BLANKS = range(8)
#: States after a character: what the word it belongs to may go on with.
FRESH, LETTERS, NUMBERS, OTHERS, ANY, WHITE, ONE_MORE, TWO_MORE = range(8)
#: Per class: the states in which a character joins the word before it, the state then, and the state if it starts a word.
_RULES = {
    LETTER: ((LETTERS, ANY), LETTERS, LETTERS), NUMBER: ((NUMBERS, ANY), NUMBERS, NUMBERS), OTHER: ((OTHERS, ANY), OTHERS, OTHERS),
    SHORT: ((OTHERS, ANY), OTHERS, ONE_MORE), LONG: ((OTHERS, ANY), OTHERS, TWO_MORE),
    SPACE: ((), FRESH, ANY), BLANK: ((), FRESH, FRESH), BLANKS: ((WHITE,), WHITE, WHITE),
}
_BLOCK = 64
_SHORT = 48
#: Bytes of text to encode at a time, and ids of remembered words after which a worker forgets them all.
_SLICE = 1 << 19
_REMEMBERED = 1 << 21
PACKED = "struct<ids:binary,stops:binary>"


def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Per class and state: the next state, and whether a word starts."""
    after, starts = np.zeros((8, 8), np.uint8), np.ones((8, 8), bool)
    for kind, (joins, joined, opened) in _RULES.items():
        after[kind] = opened
        after[kind, list(joins)], starts[kind, list(joins)] = joined, False
    after[LETTER, [ONE_MORE, TWO_MORE]], starts[LETTER, [ONE_MORE, TWO_MORE]] = (FRESH, ONE_MORE), False
    return after, starts


def _functions(after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All functions that runs of characters make: their values by state, and the number of each pair's composition.

    Number k is class k, number 8 + k class k at the start of a text, and 16 leaves states as they are.
    """
    known = [*map(tuple, after), *((row[FRESH],) * 8 for row in after), tuple(range(8))]
    place = {f: k for k, f in reversed(list(enumerate(known)))}
    for f in known:  # grows while it is read
        for g in known[:16]:
            both = tuple(g[s] for s in f)
            if both not in place:
                place[both] = len(known)
                known.append(both)
    return np.array(known, np.uint8), np.array([[place[tuple(g[s] for s in f)] for g in known] for f in known], np.uint8)


AFTER, STARTS = _automaton()
VALUES, THEN = _functions(AFTER)


def _states(runs: np.ndarray) -> np.ndarray:
    """The state before each place, by an associative scan over blocks, then over the blocks' totals."""
    blocks = np.full(-(-len(runs) // _BLOCK) * _BLOCK, 16, np.uint8)
    blocks[: len(runs)] = runs
    rows = np.ascontiguousarray(blocks.reshape(-1, _BLOCK).T)
    for k in range(1, _BLOCK):
        rows[k] = THEN[rows[k - 1], rows[k]]
    first = _states(rows[-1]) if rows.shape[1] > 1 else np.zeros(1, np.uint8)
    return np.concatenate([first[None], VALUES[rows[:-1], first]]).T.reshape(-1)[: len(runs)]


class BytePairs(NamedTuple):
    ranks: dict[bytes, int]  # lower ones merge first; a token's rank is its id
    classes: np.ndarray  # LETTER, NUMBER, BLANK or OTHER per code point
    data: np.ndarray  # all tokens' bytes, one after another
    starts: np.ndarray


def load_byte_pairs(path: str) -> BytePairs:
    """Tables for a file of ranks in tiktoken's format, or for a byte-level BPE ``.json`` of the tokenizers library."""
    with open(path, "rb") as file:
        if path.endswith(".json"):
            # The format writes printable Latin-1 bytes as themselves, and the others as the characters from U+0100 on.
            shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
            letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
            table = json.load(file)
            special = {t["id"] for t in table["added_tokens"]}
            ranks = {bytes(letters[c] for c in name): k for name, k in table["model"]["vocab"].items() if k not in special}
        else:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    texts = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        texts[rank] = token
    return BytePairs(ranks, _classes(), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))


def _classes() -> np.ndarray:
    """The class of every code point, by the Unicode tables of the tiktoken library itself."""
    from tiktoken import Encoding

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (BLANK, r"\s")):
        matches = Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={}).encode_ordinary(every)
        found[np.frombuffer(bytes(matches).decode().encode("utf-32-le"), np.uint32)] = kind
    return found


def word_starts(classes: np.ndarray, texts: list[str]) -> np.ndarray:
    """Where the words of the joined texts start; each text starts afresh."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    stops = np.cumsum([len(t) for t in texts])
    opens, stops = np.unique(np.concatenate([[0], stops[:-1]])[np.diff(stops, prepend=0) > 0]), np.unique(stops[stops > 0])
    kinds = classes[codes]
    blank, ends = kinds == BLANK, np.zeros(len(codes), bool)
    ends[stops - 1] = True
    inner = blank & (ends | np.append(blank[1:], True))
    kinds[blank & (codes == 32)] = SPACE
    kinds[inner] = BLANKS
    marks = np.flatnonzero(codes == ord("'"))
    room = stops[np.searchsorted(stops, marks, "right")] - marks
    one, two = (np.where(room > k, codes[np.minimum(marks + k, len(codes) - 1)], 0).astype(np.int64) for k in (1, 2))
    kinds[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    kinds[marks[np.isin(one << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    runs = kinds.copy()
    runs[opens] += 8
    before = _states(runs)
    before[opens] = FRESH
    return np.flatnonzero(STARTS[kinds, before])


def _merge_short(ranks: dict[bytes, int], word: bytes) -> list[int]:
    """The merges of :func:`merge_word` by looking at all pairs each time, which is faster for a few."""
    cuts, never = list(range(len(word) + 1)), len(ranks)
    pairs = [ranks.get(word[k : k + 2], never) for k in range(len(word) - 1)]
    while pairs and (least := min(pairs)) != never:
        k = pairs.index(least)
        del cuts[k + 1], pairs[k]
        if k < len(pairs):
            pairs[k] = ranks.get(word[cuts[k] : cuts[k + 2]], never)
        if k:
            pairs[k - 1] = ranks.get(word[cuts[k - 1] : cuts[k + 1]], never)
    return [ranks[word[a:b]] for a, b in zip(cuts, cuts[1:])]


def merge_word(ranks: dict[bytes, int], word: bytes) -> list[int]:
    """The ids of one word: the neighbours of lowest rank merge first, the left ones of equal ranks."""
    if word in ranks:
        return [ranks[word]]
    if len(word) <= _SHORT:
        return _merge_short(ranks, word)
    n = len(word)
    stop, before = list(range(1, n + 1)), list(range(-1, n - 1))  # a piece is known by its start; merged ones stop at 0
    queue = [(ranks[word[k : k + 2]], k, k + 2) for k in range(n - 1) if word[k : k + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, start, end = heapq.heappop(queue)
        middle = stop[start]
        if not 0 < middle < end or stop[middle] != end:
            continue
        stop[start], stop[middle] = end, 0
        if end < n:
            before[end] = start
        for left, right in ((before[start], end), (start, stop[end] if end < n else 0)):
            if left >= 0 and right and word[left:right] in ranks:
                heapq.heappush(queue, (ranks[word[left:right]], left, right))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[word[at : stop[at]]])
        at = stop[at]
    return ids


class Words(dict):
    """Word to number, and the ids of each word; new words are encoded together, until there are too many and all are forgotten."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], most: int = _REMEMBERED) -> None:
        self.most, self.encode, self.new, self.flat, self.stops = most, encode, [], array("I"), array("q", [0])

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, one after another, and how many each word has."""
        if len(self.flat) > self.most:
            self.clear()
            self.flat, self.stops = array("I"), array("q", [0])
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        for ids in self.encode(self.new):
            self.flat.extend(ids)
            self.stops.append(len(self.flat))
        self.new = []
        stops = np.array(self.stops)
        lengths = np.diff(stops)[numbers]
        return gather(np.array(self.flat), stops[numbers], lengths), lengths


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


class Encoder:
    """Encodes lists of texts; words seen before are not merged again."""

    def __init__(self, model: BytePairs) -> None:
        self.model, self.words = model, Words(lambda words: (merge_word(model.ranks, w.encode()) for w in words))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after another, and how many each text has."""
        joined = "".join(texts)
        if not joined:
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        at = word_starts(self.model.classes, texts)
        places = at.tolist()
        ids, lengths = self.words.ids([joined[a:b] for a, b in zip(places, [*places[1:], len(joined)])])
        upto = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(at, np.cumsum([0, *map(len, texts)]))]
        return ids, np.diff(upto)


def slices(lengths: np.ndarray, most: int = _SLICE) -> list[tuple[int, int]]:
    """Ranges of rows with about ``most`` bytes each, or one row if it has more."""
    size, cuts = np.cumsum(lengths), [0]
    while cuts[-1] < len(size):
        done = size[cuts[-1] - 1] if cuts[-1] else 0
        cuts.append(max(cuts[-1] + 1, int(np.searchsorted(size, done + most, "right"))))
    return list(zip(cuts, cuts[1:]))


def text_bytes(batch: pa.Array) -> np.ndarray:
    return pa.compute.fill_null(pa.compute.binary_length(batch), 0).to_numpy(zero_copy_only=False).astype(np.int64)


_kept: list[Encoder] = []


def worker_encoder(model: BytePairs) -> Encoder:
    """The worker's encoder for ``model``, kept from one task to the next with the words it remembers."""
    if not _kept or _kept[0].model is not model:
        _kept[:] = [Encoder(model)]
    return _kept[0]


def _binary(data: pa.BufferOutputStream, sizes: list[np.ndarray]) -> pa.Array:
    """An array of byte strings of the given sizes, without a copy of ``data``."""
    stops = np.cumsum(np.concatenate([np.zeros(1, np.int64), *sizes]))
    return pa.Array.from_buffers(pa.binary(), len(stops) - 1, [None, pa.py_buffer(stops.astype(np.int32)), data.getvalue()])


def _numbers(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in an array of packed ones, and where each row's start."""
    _, stops, data = packed.buffers()
    stops = np.frombuffer(stops, np.int32)[packed.offset : packed.offset + len(packed) + 1] // 4
    return np.frombuffer(data or b"", "<u4", int(stops[-1])), stops


def encode_column(docs: DataFrame, model: BytePairs, text: str, tokens: str) -> DataFrame:
    """``docs`` with the column ``tokens``: the token ids of the column ``text``, and where each token stops in its bytes.

    ``ids`` and ``stops`` are packed as little-endian unsigned 32-bit numbers, the
    form in which trainers read them.  Null and empty texts have none.  Special
    tokens are never used: their strings are plain text.  A column that is named
    as ``tokens`` is replaced.  An empty table gives an empty table.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PACKED)
    def encode(batch: pa.Array) -> pa.Array:
        sizes, ids, stops, lengths = np.diff(shared.value.starts), pa.BufferOutputStream(), pa.BufferOutputStream(), []
        for a, b in slices(text_bytes(batch)):
            found, counts = worker_encoder(shared.value).encode([t or "" for t in batch.slice(a, b - a).to_pylist()])
            upto = np.concatenate([[0], np.cumsum(sizes[found])])
            ids.write(found.astype("<u4"))
            stops.write((upto[1:] - np.repeat(upto[np.cumsum(counts) - counts], counts)).astype("<u4"))
            lengths.append(4 * counts)
        return pa.StructArray.from_arrays([_binary(ids, lengths), _binary(stops, lengths)], ["ids", "stops"])

    return docs.withColumn(tokens, encode(text))


def decode_column(docs: DataFrame, model: BytePairs, tokens: str, text: str) -> DataFrame:
    """``docs`` with the column ``text``: the bytes of ``tokens``, each put where :func:`encode_column` found it.

    The bytes are UTF-8 for whole texts, but a token alone may hold part of a
    character.  Null tokens give no bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("binary")
    def decode(batch: pa.Array) -> pa.Array:
        (ids, rows), (stops, _) = (_numbers(batch.field(name)) for name in ("ids", "stops"))
        decoded, lengths = pa.BufferOutputStream(), []
        for a, b in slices(np.diff(rows)):
            part = slice(rows[a], rows[b])
            places = np.concatenate([[0], stops[part]]).astype(np.int64)
            first = rows[a:b][np.diff(rows[a : b + 1]) > 0] - rows[a]
            sizes = np.diff(places)
            sizes[first] = places[first + 1]
            decoded.write(gather(shared.value.data, shared.value.starts[ids[part]], sizes))
            lengths.append(np.diff(np.concatenate([[0], np.cumsum(sizes)])[rows[a : b + 1] - rows[a]]))
        return _binary(decoded, lengths)

    return docs.withColumn(text, decode(tokens))
