"""Byte-pair tokens, token alignment and conversation tries on odd, repeated and missing rows."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from driftsync.llm import byte_pairs, prefix_trie, token_alignment
from tests.llm.test_corpus_operators import ODD, table


@pytest.fixture(scope="module")
def models():
    def path(name):
        return os.path.join(os.environ["TOKENIZER_DIR"], name)

    return byte_pairs.load_byte_pairs(path("byte_bpe_50k.json")), token_alignment.load_piece_model(path("piece_bpe_32k.model"))


def test_tokens_of_odd_rows_read_back(spark, models):
    docs = table(spark, [*ODD, (1, "it's <|endoftext|>\t  é😀 "), (1, "it's <|endoftext|>\t  é😀 ")])
    found = byte_pairs.decode_column(byte_pairs.encode_column(docs, models[0], "text", "id"), models[0], "id", "removed")
    assert found.columns == docs.columns
    assert found.where(F.col("removed") != F.coalesce("text", F.lit("")).cast("binary")).count() == 0 and found.count() == len(ODD) + 2
    assert byte_pairs.encode_column(docs.limit(0), models[0], "text", "tokens").count() == 0


def test_pieces_of_words_equal_those_of_whole_texts(models):
    from sentencepiece import SentencePieceProcessor

    library, aligner = SentencePieceProcessor(model_proto=models[1].file), token_alignment._Aligner(*models)
    for text in ("a ", " ", "  ", "a  ", " \n ", "\n", "ab " * 7, "  a b", "é 😀 \t", "x" * 999):
        ids, _ = aligner.words.ids(token_alignment._WORD.findall(f" {text}"))
        assert ids.tolist() == library.encode(text)
        assert aligner.align([text])[1].to_pylist() == [len(ids)]


@pytest.mark.parametrize("frequent", [1, 1 << 20])
def test_links_of_rare_and_frequent_pairs_count_alike(spark, models, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    docs = table(spark, [*ODD, (1, "one two"), (2, "one two"), (3, "two ▁ two")])
    aligned = token_alignment.align_tokens(docs, *models)
    assert aligned.where("n_a = 0 AND n_b = 0 AND groups = '' AND size(links) = 0").count() == 4
    found = token_alignment.with_link_counts(aligned.withColumn("n_best", F.lit("clash")))
    assert found.columns == ["id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert [tuple(r) for r in found.where("id IN (1, 2)").select("n_links", "n_best", "count_sum").collect()] == [(2, 2, 4)] * 2
    assert token_alignment.with_link_counts(token_alignment.align_tokens(docs.limit(0), *models)).count() == 0


def test_trie_of_odd_conversations(spark):
    # Made-up turns: a null turn number, null texts, repeated rows, equal beginnings, and a conversation without an id.
    turns = [(1, None, "user", "a"), (1, 1, None, None), (2, 0, "user", "a"), (2, 0, "user", "a"), (3, 7, "user", "a"), (None, 0, "user", "a")]
    frame = spark.createDataFrame(turns, "conversation int, turn int, role string, text string").withColumn("depth", F.lit("clash"))
    silent = spark.createDataFrame([(3,), (9,), (9,), (None,)], "conversation int")
    found = prefix_trie.conversation_trie(frame, silent).orderBy("depth", "conv_id").collect()

    def ends(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert [tuple(r) for r in found] == [
        (1, 0, None, 4, 1, 2, 2, ends("9")), (1, 1, 1, 3, 2, 2, 2, ends("3")), (1, 2, 1, 1, 0, 1, 0, ends("1")), (2, 2, 1, 1, 0, 1, 0, ends("2")),
    ]
    assert prefix_trie.conversation_trie(frame.limit(0)).count() == 0


def test_a_spilled_queue_keeps_its_order():
    queue, items = prefix_trie.SpillingQueue(2, most=10), [(k * 37 % 101, k) for k in range(200)]
    for item in items:
        queue.push(item)
    assert [queue.pop() for _ in items] == sorted(items) and queue.first() is None
