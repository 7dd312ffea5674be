"""The batched Viterbi search against the sentencepiece library, on small models written by hand."""

from __future__ import annotations

import random
import re
import struct

import pytest

from driftsync.llm.pieces import decode_column
from driftsync.llm.unigram import encode_column, encode_words, load_unigram


def model_bytes(pieces: list[tuple[str, float, int]]) -> bytes:
    """A unigram model in the library's file format; kinds are 1 normal, 2 unknown and 6 byte."""

    def part(number: int, data: bytes) -> bytes:
        assert len(data) < 128
        return bytes([number << 3 | 2, len(data)]) + data

    listed = b"".join(part(1, part(1, p.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind])) for p, score, kind in pieces)
    # A unigram model (field 3), and whether it has pieces for bytes (field 35).
    trainer = b"\x18\x01" + b"\x98\x02\x01" * any(kind == 6 for *_, kind in pieces)
    # The text is taken as it is: with a space before it, and all its spaces.
    return listed + part(2, trainer) + part(3, b"\x18\x01\x20\x00\x28\x01")


@pytest.mark.parametrize("with_bytes", [False, True])
def test_best_pieces_equal_the_library(spark, with_bytes):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(6)
    names = sorted({"▁", *"abcde", *(rng.choice(["", "▁"]) + "".join(rng.choices("abcdeé", k=rng.randrange(2, 6))) for _ in range(60))})
    pieces = [("<unk>", 0.0, 2), *((f"<0x{b:02X}>", -30.0, 6) for b in range(256 if with_bytes else 0)), *((n, -rng.uniform(1, 12), 1) for n in names)]
    content = model_bytes(pieces)
    library, model = SentencePieceProcessor(model_proto=content), load_unigram(content=content)
    texts = ["", "a", "xyz", "a b", "  a  ", "日本a", "é", *("".join(rng.choices("abcdeéx 日", k=rng.randrange(1, 25))) for _ in range(800))]
    found = encode_words(model, ["▁" + t.replace(" ", "▁") if t else "" for t in texts])
    assert found == library.encode(texts)
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id int, text string")
    rows = decode_column(encode_column(docs, model, "text", "ids"), model, "ids", "back").orderBy("doc_id").collect()
    # Words are encoded one by one, each with the spaces before it, one of which the library adds, but not to an empty text.
    space = [library.piece_to_id("▁")]
    assert [r.ids for r in rows] == [[k for w in re.findall(" +[^ ]*", f" {t}" if t else "") for k in library.encode(w[1:]) or space] for t in [*texts, ""]]
    if with_bytes:
        assert [r.back for r in rows] == [*texts, ""]
