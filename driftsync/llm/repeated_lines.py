"""Removal of lines and long passages that already occurred in an earlier document.

Lines are normalised and hashed, the hashes are grouped over the whole corpus,
the earliest occurrence stays and every later one is cut out of its text.

Passages of ``RUN`` words are compared at every word position, wherever they
stand in a line.  To keep this small, a first grouping holds only seeds: the
least hash of ``SEED`` words in every window that spans ``RUN`` words.  Equal
passages have equal seeds, so only runs with a repeated seed are hashed in full.
A seed whose copies all stand in the same whole lines doesn't count as repeated:
those lines go as lines, and leave one of the copies.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from driftsync.llm.shingles import run_hashes, word_hashes, word_places
from driftsync.session import new_run_dir

RUN, SEED = 50, 12
#: Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana and Han.  Two of their characters count as a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: A negative ``stop`` marks runs of words instead of a line: ``-stop`` of them, the first from word number ``start``.  Passages are one run.
WORDS = -1
UNITS = "id long, version long, start int, stop int, high long, low long"
CUT = StructType().add("text", "string").add("starts", ArrayType(IntegerType())).add("stops", ArrayType(IntegerType()))


def _seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the seeds, and the range of runs that each is the seed of; this depends on the run alone."""
    if len(words) < RUN:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes = run_hashes(words, SEED)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, RUN - SEED + 1)
    blocks = range(0, len(windows), 1 << 16)  # argmin copies its input
    seeds = np.concatenate([windows[k : k + (1 << 16)].argmin(axis=1) + np.arange(k, min(k + (1 << 16), len(windows))) for k in blocks])
    first = np.flatnonzero(np.diff(seeds, prepend=-1))
    return seeds[first], hashes[seeds[first]], first, np.append(first[1:], len(seeds))


def _around(text: str, lines: list[int], digests: list[bytes | None], at: np.ndarray, first: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Per seed, a hash of the lines that hold all its runs and of its place in them; 0 if one of them can't be removed."""
    begins, _ = word_places(text)
    top = np.searchsorted(lines, begins[first], "right") - 1
    end = np.searchsorted(lines, begins[after + RUN - 2], "right")
    place = at - np.searchsorted(begins, np.array(lines)[top])
    found = []
    for i, j, n in zip(top.tolist(), end.tolist(), place.tolist()):
        held = digests[i:j]
        found.append(bytes(8) if None in held else hashlib.blake2b(b"%d " % n + b"".join(held), digest_size=8).digest())
    return np.frombuffer(b"".join(found), np.int64)


def _frame(batch: pd.DataFrame, parts: list[tuple], names: tuple[str, ...] = ("start", "stop", "high", "low")) -> pd.DataFrame:
    """Units of a batch from (row, starts, stops, high, low) of each part, or from other ``names``."""
    rows = np.repeat([p[0] for p in parts], [len(p[1]) for p in parts]).astype(np.int64)
    frame = pd.DataFrame({"id": batch["id"].astype("Int64").take(rows).array, "version": batch["version"].take(rows).array})
    for k, name in enumerate(names, 1):
        kind = np.int32 if k < 3 else np.int64
        frame[name] = np.concatenate([np.asarray(p[k]).astype(kind) for p in parts]) if parts else np.empty(0, kind)
    return frame


def _units(min_words: int):
    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for row, text in enumerate(batch["text"]):
                start, starts, stops, lines, digests = 0, [], [], [], []
                for line in text.split("\n"):
                    words = line.lower().split()
                    if len(words) >= min_words or not line.isascii() and len(words) + len(_UNSPACED.findall(line)) // 2 >= min_words:
                        lines.append(start)
                        digests.append(hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest())
                        starts.append(start)
                        stops.append(start + len(line))
                    elif line.strip(" \t\r\f\v"):
                        lines.append(start)
                        digests.append(None)
                    start += len(line) + 1
                halves = np.frombuffer(b"".join(filter(None, digests)), np.int64).reshape(-1, 2)
                parts.append((row, starts, stops, halves[:, 0], halves[:, 1], np.zeros(len(starts))))
                at, hashes, first, after = _seeds(word_hashes(text))
                if len(at):
                    parts.append((row, first, first - after, hashes, np.zeros(len(at)), _around(text, lines, digests, at, first, after)))
            yield _frame(batch, parts, ("start", "stop", "high", "low", "around"))

    return units


def _covered(n: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, stops, -1)
    return np.cumsum(steps[:-1]) > 0


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of all runs of ``RUN`` words with a repeated seed, save those that lie in removed lines altogether."""
    for batch in batches:
        parts = []
        for row, (text, starts, stops) in enumerate(zip(batch["text"], batch["starts"], batch["stops"])):
            words, lines = word_hashes(text), stops >= 0
            wanted = _covered(len(words) - RUN + 1, starts[~lines], starts[~lines] - stops[~lines])
            if lines.any():
                begins, _ = word_places(text)
                gone = _covered(len(words), np.searchsorted(begins, starts[lines]), np.searchsorted(begins, stops[lines]))
                stay = np.concatenate([[0], np.cumsum(~gone)])
                wanted &= stay[RUN:] > stay[:-RUN]
            at = np.flatnonzero(wanted)
            parts.append((row, at, np.full(len(at), WORDS), run_hashes(words, RUN)[at], run_hashes(words, RUN, RUN)[at]))
        yield _frame(batch, parts)


@F.pandas_udf(CUT)
def _cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
    """Each text without its repeats, and the places of these.

    Whole lines go with their line breaks.  Within a line, the space after a
    passage goes too, and a passage over several lines leaves one line break.
    """
    out = []
    for text, begins, ends in zip(texts, starts, stops):
        if begins is None or not len(begins):
            out.append((text, [], []))
            continue
        lines = ends != WORDS
        spans = list(zip(begins[lines].tolist(), ends[lines].tolist()))
        if not lines.all():
            firsts, lasts = word_places(text)
            at = begins[~lines]
            spans += zip(firsts[at].tolist(), lasts[at + RUN - 1].tolist())
        merged = []
        for start, stop in sorted(spans):
            if merged and start < merged[-1][1]:
                merged[-1][1] = max(stop, merged[-1][1])
            else:
                merged.append([start, stop])
        kept, at = [], 0
        for start, stop in merged:
            kept.append(text[at:start])
            opens, closes = start == 0 or text[start - 1] == "\n", stop == len(text) or text[stop] == "\n"
            if not opens and not closes and "\n" in text[start:stop]:
                kept.append("\n")
            at = stop if closes and not opens else stop + 1
        left = "".join([*kept, text[at:]])
        out.append((left.removesuffix("\n") if at > len(text) else left, [s for s, _ in merged], [s for _, s in merged]))
    return pd.DataFrame(out, columns=["text", "starts", "stops"])


def _with_first(units: DataFrame, repeated: DataFrame, folder: str) -> DataFrame:
    """The units whose hash is in ``repeated``, with the ``first`` place that this gives.

    First places are written before they are joined, so that both sides of the
    join are plain exchanges and a very common hash can be split over tasks.
    """
    repeated.select("high", "low", "first").write.parquet(folder)
    return units.join(units.sparkSession.read.parquet(folder), ["high", "low"])


def _with_places(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``texts`` with the places ``found`` in each row's text, as the arrays ``starts`` and ``stops``."""
    places = found.groupBy(F.col("id").alias("cut_id"), F.col("version").alias("cut_version")).agg(F.collect_set(F.struct("start", "stop")).alias("places"))
    same = F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("version") == F.col("cut_version"))
    joined = texts.join(places, same, how).drop("cut_id", "cut_version")
    return joined.withColumn("starts", F.col("places.start")).withColumn("stops", F.col("places.stop")).drop("places")


def _marked(docs: DataFrame, id_col: str, text_col: str, min_words: int, others: list[str]) -> DataFrame:
    """(id, cut, others): each row's text less what an earlier row has with the places of that, and its ``others`` columns in a struct."""
    folder = new_run_dir(docs.sparkSession, "repeated-lines")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    named = [F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("version")]
    texts = docs.select(*named).where("text IS NOT NULL")
    place = F.struct("id", "version", "start")
    units = written(texts.mapInPandas(_units(min_words), f"{UNITS}, around long"), "all-units")
    first = F.min(F.when(F.col("stop") >= 0, place)).alias("first")  # seeds need none
    repeated = units.groupBy("high", "low").agg(first, F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most"))
    repeated = _with_first(units, repeated.where("n > 1 AND (least < most OR least = 0)"), f"{folder}/first-units")
    units = written(repeated.where((F.col("stop") < 0) | ~place.eqNullSafe(F.col("first"))).select("id", "version", "start", "stop"), "units")
    seeded = _with_places(texts, units, "inner").where("exists(stops, x -> x < 0)")
    overlaps = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("version") == F.col("first.version")) & (F.col("start") < F.col("first.start") + RUN)
    runs = written(seeded.mapInPandas(_runs, UNITS), "runs")
    repeated = runs.groupBy("high", "low").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    passages = _with_first(runs, repeated, f"{folder}/first-runs").where(~overlaps).select("id", "version", "start", "stop")
    found = _with_places(docs.select(*named, F.struct(*others).alias("others")), units.where("stop >= 0").unionByName(passages), "left")
    return found.select("id", "others", _cut("text", "starts", "stops").alias("cut"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 3) -> DataFrame:
    """(id, text, removed) per row of ``docs``: the text without lines and passages seen earlier, and their original spans.

    Lines equal after lower-casing and joining words by one space are copies.
    The first by (id, position) stays.  Lines of fewer than ``min_words`` words
    are never units: fragments of one or two words recur in unrelated texts.
    In scripts without spaces, two characters count as a word.
    Passages of 50 words or more that also stand earlier go too, wherever in a
    line they start; in them, only A-Z are lower-cased.  ``removed`` holds
    code-point offsets (stop exclusive) into the text as given.

    Null texts stay null with nothing removed, and empty texts stay empty.  Rows
    that repeat both id and text are one document and are cut alike.  A null id
    ranks first.  An empty table gives an empty table.
    """
    marked = _marked(docs, id_col, text_col, min_words, [id_col])
    removed = F.arrays_zip(F.col("cut.starts").alias("start"), F.col("cut.stops").alias("stop"))
    return marked.select("id", "cut.text", removed.alias("removed"))


def cut_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 3) -> DataFrame:
    """``docs`` with all its columns and rows, and ``text_col`` as :func:`remove_repeated_lines` leaves it."""
    marked = _marked(docs, id_col, text_col, min_words, [c for c in docs.columns if c != text_col])
    return marked.select(*(F.col("cut.text").alias(c) if c == text_col else F.col("others").getField(c).alias(c) for c in docs.columns))
