"""Hashes of words and word shingles, computed with numpy inside Spark tasks.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Each word gets a 64-bit hash from random byte weights, each shingle a 64-bit
hash from its words' hashes.  Work memory depends on the longest text alone.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = (_RANDOM.integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1))[_LOWER]
_PLACE = _RANDOM.integers(0, 2**64, 1 << 16, dtype=np.uint64) | np.uint64(1)
_BLOCK = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_words(codes: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(~_SPACE[codes])
    if not len(at):
        return np.empty(0, np.uint64)
    starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    place = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    return _mix(np.add.reduceat(_BYTE[codes[at]] * _PLACE[place & (len(_PLACE) - 1)], starts))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order; none for null or blank texts."""
    codes = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(codes) <= _BLOCK:
        return _block_words(codes)
    parts, start = [], 0
    while start < len(codes):
        end = start + _BLOCK
        while end < len(codes):  # move the cut to the next white space, so no word is halved
            gap = np.flatnonzero(_SPACE[codes[end : end + _BLOCK]])
            end += int(gap[0]) if len(gap) else _BLOCK
            if len(gap):
                break
        parts.append(_block_words(codes[start:end]))
        start = end
    return np.concatenate(parts)


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code-point offsets where each word of :func:`word_hashes` starts and stops."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = np.concatenate([[False], ~_SPACE[np.minimum(codes, 255)], [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


def run_hashes(words: np.ndarray, size: int, weights_from: int = 0) -> np.ndarray:
    """One hash per run of ``size`` words, at every word; other weights give independent hashes."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    return _mix(np.lib.stride_tricks.sliding_window_view(words, size) @ _PLACE[weights_from : weights_from + size])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words counts as one shingle of all its words; a text
    without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total + words[k : k + len(total)] * _PLACE[k]
    return np.unique(_mix(total))
