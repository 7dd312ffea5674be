"""The corpus pipeline: raw documents to packed training windows, in five stages.

Each stage takes (spark, docs, root) and works on what the stage before it kept.
All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftsync.llm import near_duplicates, packing, personal_data, repeated_lines, toxicity
from driftsync.llm.jobs import TOXIC_FROM
from driftsync.session import new_run_dir
from driftsync.sources.tables import read_plain


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.train_toxicity(docs, read_plain(spark, root, "labels"))
    return toxicity.keep_below(docs, model, TOXIC_FROM)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by five-word shingles at a similarity of 0.8.

    A document is a row with its id and text, so an id used for two texts names
    two of them, and rows repeated whole are one.
    """
    name = F.xxhash64("doc_id", "text").alias("name")
    groups = near_duplicates.near_duplicate_groups(docs.select(name, "text"), id_col="name", size=5, similarity=0.8)
    rows = groups.groupBy(F.col("id").alias("name")).agg(F.count("*").alias("n"), F.min(F.expr("component < id")).alias("copy"))
    named = docs.select(F.struct("*").alias("doc"), name).join(rows.where("copy OR n > 1").select("name", "copy"), "name", "left")
    return named.where("copy IS NULL").union(named.where("NOT copy").dropDuplicates(["name"])).select("doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier one already has."""
    return _counted(repeated_lines.cut_repeated_lines(docs))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the kind of each piece of personal data in its place."""
    return _counted(personal_data.mask_personal_data(docs))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training window and place of every document kept, or of each piece of a long one."""
    return packing.pack_documents(docs).withColumnRenamed("id", "doc_id")


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated lines", without_repeated_lines),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared work folder and read again."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_plain(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
