"""Ready-to-run corpus jobs over a folder of exported tables; each is ``job(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftsync.llm import byte_pairs, metric_tree, near_duplicates, packing, personal_data, pieces, repeated_lines, secret_scan, token_alignment, toxicity
from driftsync.sources.tables import read_plain

TOXIC_FROM = 0.3


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier one already has, and where those lines stood."""
    found = repeated_lines.remove_repeated_lines(read_plain(spark, root, "documents"))
    return found.select(F.col("id").alias("doc_id"), "text", F.size("removed").alias("n_removed"), "removed")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.9 between their sets of three-word shingles."""
    found = near_duplicates.near_duplicate_groups(read_plain(spark, root, "documents"), size=3, similarity=0.9)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """The training window and place of every document, or of each piece of a long one."""
    return packing.pack_documents(read_plain(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score per document; a quarter of the documents, by a hash of the id, is held out from training."""
    docs, labels = read_plain(spark, root, "documents"), read_plain(spark, root, "labels")

    def held_out(id_: str):
        return F.coalesce(F.crc32(F.col(id_).cast("string")) % 4 == 2, F.lit(False))

    model = toxicity.train_toxicity(docs, labels.where(~held_out("doc_id")))
    scored = toxicity.score_toxicity(docs, model)
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", predicted.alias("predicted"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts and a digest of those that stand in the text, and all spans, encoded ones included."""
    found = secret_scan.find_secrets(read_plain(spark, root, "documents"))
    counts = (F.expr(f"size(filter(plain, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in secret_scan.KINDS)
    order = "s -> struct(s.start, array_position(array('assign', 'access', 'hex'), s.kind), s.stop, s.kind)"
    merged = f"transform(array_sort(transform(concat(plain, hidden), {order})), s -> struct(s.kind AS kind, s.start AS start, s.stop AS stop))"
    return found.select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(F.expr(personal_data.span_list("plain")), 256).alias("base_sha256"),
        F.expr(personal_data.span_list(merged)).alias("spans"),
    )


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back.

    ``model_file`` is a SentencePiece model; by default ``piece_bpe_32k.model``
    in the folder that the environment variable TOKENIZER_DIR names.
    """
    model = pieces.load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_plain(spark, root, "documents").select("doc_id", "text")
    decoded = pieces.decode_column(pieces.encode_column(docs, model, "text", "piece_ids"), model, "piece_ids", "decoded")
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", exact.alias("round_trip"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector, in steps of 1/1024."""
    table = read_plain(spark, root, "embeddings")
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    whole = F.expr("transform(embedding, x -> double(floor(1024 * double(x))))")
    vectors = table.where(finite).select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"))
    return metric_tree.nearest_by_product(vectors, "id % 100 = 0")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts and a digest of the four basic kinds, and all spans with their scores."""
    found = personal_data.find_personal_data(read_plain(spark, root, "documents"))
    counts = (F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.BASE)
    base, every = (F.concat(*kinds) for kinds in (personal_data.BASE, personal_data.KINDS))
    listed = found.select("id", *counts, base.alias("base"), every.alias("found"))
    return listed.select(
        F.col("id").alias("doc_id"),
        *(f"n_{k}" for k in personal_data.BASE),
        F.sha2(F.expr(personal_data.span_list("base")), 256).alias("base_sha256"),
        F.expr(personal_data.span_list("found")).alias("spans"),
        F.col("found").alias("scored_spans"),
    )


def document_tokens(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Byte-pair tokens of every document: their number, and digests of the ids and of the text decoded from them.

    ``ranks_file`` holds the tokenizer's ranks; by default it is
    ``byte_bpe_multi_50k.tiktoken`` in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    model = byte_pairs.load_byte_pairs(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read_plain(spark, root, "documents").select("doc_id", "text")
    decoded = byte_pairs.decode_column(byte_pairs.encode_column(docs, model, "text", "tokens"), model, "tokens", "decoded")
    return decoded.select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover every document, and how usual the pairs of overlapping tokens are.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``; by default, the environment variable TOKENIZER_DIR names it.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    first = byte_pairs.load_byte_pairs(os.path.join(folder, "byte_bpe_50k.json"))
    second = token_alignment.load_piece_model(os.path.join(folder, "piece_bpe_32k.model"))
    aligned = token_alignment.align_tokens(read_plain(spark, root, "documents"), first, second)
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return token_alignment.with_link_counts(aligned.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", digest, "links"))
