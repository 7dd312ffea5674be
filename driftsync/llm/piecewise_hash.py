"""Fingerprints of texts by context-triggered piecewise hashing.

A rolling hash of the last seven bytes decides where chunks end, so an edit
moves only the chunk ends near it.  Each chunk gives one letter.  Fingerprints
are compared by edit distance where their block sizes are equal or adjacent.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
MOST = 63
_SPAN = 7
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**32, 256, dtype=np.uint32)
_BLOCK = 1 << 20


def _letters(sums: np.ndarray, total: np.uint32) -> str:
    chunks = np.diff(np.concatenate([[np.uint32(0)], sums, [total]]).astype(np.uint32))
    return LETTERS[((chunks * np.uint32(2654435761)) >> np.uint32(26))].tobytes().decode()


def piecewise_fingerprint(text: str | None) -> str:
    """``block:letters:letters``, the second list for blocks of twice the size; empty for null and empty texts.

    The block size is the least power of two that gives at most 64 chunks.
    """
    codes = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(codes):
        return ""
    level = max(0, (len(codes) // MOST).bit_length() - 3)
    total, rolls, sums = np.uint32(0), [], []
    for start in range(0, len(codes), _BLOCK):
        weights = _BYTE[codes[max(0, start - _SPAN + 1) : start + _BLOCK]]
        if start == 0:
            weights = np.concatenate([np.zeros(_SPAN - 1, np.uint32), weights])
        roll = weights[_SPAN - 1 :].copy()
        for k in range(1, _SPAN):  # Horner's rule over the window, oldest byte last
            roll *= np.uint32(0x01000193)
            roll += weights[_SPAN - 1 - k : len(weights) - k]
        roll ^= roll >> np.uint32(15)
        roll *= np.uint32(0x85EBCA6B)
        roll ^= roll >> np.uint32(13)
        running = np.cumsum(roll, dtype=np.uint32) + total
        cut = np.flatnonzero((roll & np.uint32((1 << level) - 1)) == 0)
        rolls.append(roll[cut])
        sums.append(running[cut])
        total = running[-1]
    roll, at = np.concatenate(rolls), np.concatenate(sums)
    while len(roll) > MOST and level < 32:
        level += 1
        keep = (roll & np.uint32((1 << level) - 1)) == 0
        roll, at = roll[keep], at[keep]
    coarse = at[(roll & np.uint32(min(2**32 - 1, (2 << level) - 1))) == 0]
    return f"{1 << level}:{_letters(at, total)}:{_letters(coarse, total)}"


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of each text of a column; see :func:`piecewise_fingerprint`."""
    return texts.map(piecewise_fingerprint)


def likeness(a: str, b: str) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1: one less the edit distance over the longer length.

    Equal fingerprints, two empty ones included, score 1.  Fingerprints whose
    block sizes differ by more than a factor of two score 0.
    """
    one, other = f"split({a}, ':')", f"split({b}, ':')"

    def alike(x: str, y: str) -> str:
        return f"(1D - levenshtein({x}, {y}) / greatest(length({x}), length({y})))"

    return F.expr(
        f"""CASE WHEN {a} = {b} THEN 1D WHEN {a} = '' OR {b} = '' THEN 0D
        WHEN {one}[0] = {other}[0] THEN greatest({alike(one + "[1]", other + "[1]")}, {alike(one + "[2]", other + "[2]")})
        WHEN bigint({one}[0]) = 2 * bigint({other}[0]) THEN {alike(one + "[1]", other + "[2]")}
        WHEN 2 * bigint({one}[0]) = bigint({other}[0]) THEN {alike(one + "[2]", other + "[1]")}
        ELSE 0D END"""
    )
