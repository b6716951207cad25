"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on, with all their columns; the last returns the packed sequences. Between
stages the documents are written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import decontamination, jobs, near_duplicates, packing, secrets, tokens, toxicity
from hitparade.llm.text import sample_labelled
from hitparade.sources.warehouse import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    labelled = sample_labelled(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels"), "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(labelled), name="_toxicity")
    return scored.where("_toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    grouped = near_duplicates.group_near_duplicates(docs, jobs.new_folder(spark, "near-duplicates"))
    return _without(docs, grouped.where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` brought up to date."""
    masked = secrets.mask_secrets(docs, secrets.train_secret_model(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences with their token ids."""
    path = jobs.new_folder(spark, "sequences")
    packing.write_sequences(docs, path, tokens.share_vocabulary(spark), end_id=1)
    return packing.read_sequences(spark, path)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    ids = dropped.select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(ids, F.col("doc_id") == F.col("_id"), "left_anti")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; every stage's result is kept in a new shared folder."""
    folder = jobs.new_folder(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
