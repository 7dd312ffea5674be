"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on the
words that toxic documents use far more often.  A window of text that the
second dictionary makes shorter is closer to toxic text.  A logistic curve,
fitted on the labelled documents, turns the bytes saved into a score.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from math import log, log1p
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, OVERLAP, LEVEL = 256, 16, 6
_GAPS = re.compile(r"[\W_]+")


class Model(NamedTuple):
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, float, float]


def _plain(text: str | None) -> str:
    return f" {_GAPS.sub(' ', (text or '').lower()).strip()} "


def _windows(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[k : k + WINDOW] for k in range(0, max(1, len(data) - OVERLAP), WINDOW - OVERLAP)]


def _compressor(content: bytes) -> Callable[[bytes], bytes]:
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=words, write_content_size=False).compress


def _savings(model: Model) -> Callable[[str | None], tuple[float, float]]:
    """Bytes that the toxic dictionary saves on a text: in its best window, and over all windows for the text's length.

    A byte or two saved is chance, and is not counted in the second figure.
    """
    # The toxic part stands first: then ordinary matches keep their distance, and cost the same in both.
    ordinary, toxic = _compressor(model.ordinary), _compressor(model.toxic + model.ordinary)

    def savings(text: str | None) -> tuple[float, float]:
        saved = [len(ordinary(w)) - len(toxic(w)) for w in _windows(_plain(text))]
        return float(min(8, max(0, *saved))), log1p(sum(s - 2 for s in saved if s > 2)) - log(len(saved)) / 2

    return savings


def _neighbours(texts: list[str], vocabulary: dict[str, int]) -> np.ndarray:
    """How many different words stand before each word; new words join the vocabulary."""
    pairs = [np.empty(0, np.int64)]
    for text in texts:
        ids = np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in text.split()), np.int64)
        pairs.append(np.unique(ids << 32 | np.concatenate([[(1 << 32) - 1], ids[:-1]])[: len(ids)]))
    return np.bincount(np.unique(np.concatenate(pairs)) >> 32)


def _toxic_words(toxic: list[str], ordinary: list[str], ratio: float, evidence: float) -> list[str]:
    """Each over-represented word, once per different word before it.

    Counting neighbours instead of occurrences keeps copied passages from
    making their words look typical.
    """
    vocabulary: dict[str, int] = {}
    in_toxic = _neighbours(toxic, vocabulary)
    in_ordinary = np.pad(_neighbours(ordinary, vocabulary), (0, len(vocabulary)))
    tn, on = max(1, int(in_toxic.sum())), max(1, int(in_ordinary.sum()))

    def surprise(a: int, b: int) -> float:
        part = lambda k, n, p: k * log(max(p, 1e-12)) + (n - k) * log(max(1 - p, 1e-12))
        both = (a + b) / (tn + on)
        return 2 * (part(a, tn, a / tn) + part(b, on, b / on) - part(a, tn, both) - part(b, on, both))

    counts = ((w, int(in_toxic[k]), int(in_ordinary[k])) for w, k in sorted(vocabulary.items()) if k < len(in_toxic))
    return [w for w, t, o in counts if t * on > ratio * o * tn and surprise(t, o) > evidence for _ in range(t)]


def _fitted(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a slight pull to zero."""
    x, w = np.column_stack([np.ones(len(features)), features]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (labels - p) - 0.1 * w)
    return tuple(map(float, w))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = 2500
) -> Model | None:
    """A model from at most ``sample`` toxic and as many ordinary documents, picked by a hash of their ids.

    Only these few documents reach the driver.  Null labels, ids and texts are
    left out.  None if either kind of document is missing.
    """
    marked = labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("toxic")).where("id IS NOT NULL AND toxic IS NOT NULL")
    chosen = [marked.where(c).orderBy(F.xxhash64("id"), "id").limit(sample) for c in ("toxic", "NOT toxic")]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "id").select("text", "toxic").distinct().toPandas()
    rows = rows.sort_values(["toxic", "text"])
    if rows["toxic"].nunique() < 2:
        return None
    plain = {kind: [_plain(t) for t in rows["text"][rows["toxic"] == kind]] for kind in (True, False)}
    words = [f" {w} ".encode() for w in _toxic_words(plain[True], plain[False], 5.0, 25.0)]
    order = np.random.Generator(np.random.PCG64(7))
    groups = [b"".join(words[k] for k in pick) for pick in np.array_split(order.permutation(len(words)), max(1, len(words) // 8))]
    windows = [w for p in plain[False] for w in _windows(p)]
    windows = [windows[k] for k in order.permutation(len(windows))[:20000]]
    model = Model(_dictionary(windows, 32768), _dictionary(groups, 1024), (0.0, 0.0, 0.0))
    savings = _savings(model)
    bias, best, total = _fitted(np.array([savings(t) for t in rows["text"]]), rows["toxic"].to_numpy(float))
    # The sample holds the two kinds in other shares than the labels do.
    share = marked.agg(F.mean(F.col("toxic").cast("double"))).first()[0]
    sampled = float(rows["toxic"].mean())
    return model._replace(weights=(bias + log(share / (1 - share)) - log(sampled / (1 - sampled)), best, total))


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """The content that zstandard's trainer picks from the samples, or all of it if there is too little to train on."""
    try:
        trained = zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]
    return trained[-size:]


def _score(docs: DataFrame, model: Model | None, text_col: str) -> Column:
    if model is None:
        return F.lit(0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bias, best, total = shared.value.weights
        savings = _savings(shared.value)
        for batch in batches:
            found = np.array([savings(t) for t in batch], float).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(bias + found @ [best, total], -30, 30))))

    return score(text_col)


def score_toxicity(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per row of ``docs``; the score runs from 0 to 1, higher for texts closer to toxic ones.

    Null and empty texts are scored as texts without toxic words.  Without a
    model every score is 0.  Repeated rows get equal scores.
    """
    return docs.select(F.col(id_col).alias("id"), _score(docs, model, text_col).alias("score"))


def keep_below(docs: DataFrame, model: Model | None, limit: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    return docs.where(_score(docs, model, text_col) < limit)
