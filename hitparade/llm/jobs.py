"""Ready-made corpus jobs over stored tables: ``(spark, data_dir) -> DataFrame``.

Intermediate tables go to a new folder below ``spark.checkpoint.dir`` each time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import decontamination, html, near_duplicates, neighbours, packing, quality, repeats, secrets, tokens, toxicity, urls, whitening
from hitparade.llm.text import sample_labelled
from hitparade.session import work_path
from hitparade.sources.warehouse import read_table


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path for one run's intermediate tables in the shared work folder."""
    return work_path(spark, "llm", f"{purpose}-{uuid.uuid4().hex}")


def bucket_of_id(parts: int):
    """``crc32`` of the document id's digits modulo ``parts``, which splits documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of at most 2048 ids, one row per piece with its ids' checksum."""
    path = new_folder(spark, "sequences")
    packing.write_sequences(read_table(spark, data_dir, "documents"), path, tokens.share_vocabulary(spark), end_id=1)
    pieces = packing.read_sequences(spark, path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place and checksum as read back from freshly written token files."""
    path = new_folder(spark, "tokens")
    tokens.write_token_files(read_table(spark, data_dir, "documents"), path, tokens.share_vocabulary(spark), end_id=2)
    stored = tokens.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", tokens.ids_crc32("tokens").alias("ids_crc32"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = bucket_of_id(5) == 0
    labelled = sample_labelled(docs, read_table(spark, data_dir, "labels").where(~held_out), "toxic")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(labelled), name="score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def judge_page_urls(spark: SparkSession, data_dir: str, rules: list[tuple[str, str]] = URL_RULES) -> DataFrame:
    """Every page's URL with the rule that decides on it and the verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = urls.judge_urls(pages, urls.rules_frame(spark, rules))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text counts and whether the adaptive quality rules keep it."""
    path = new_folder(spark, "counts")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    quality.count_texts(docs).drop("text").write.parquet(path)
    judged = quality.apply_rules(spark.read.parquet(path))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept", *quality.RATES)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document holds, word for word or with other values in its slots."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, items)


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one to keep."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents"), new_folder(spark, "near-duplicates")
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each secret in the documents, with its place, score and digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.scan_secrets(docs, secrets.train_secret_model(docs))
    return found.select("doc_id", F.inline("secrets"))


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from labels outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = bucket_of_id(4) == 2
    labelled = sample_labelled(docs, read_table(spark, data_dir, "labels").where(~held_out), "quality")
    scored = neighbours.score_by_neighbours(docs, neighbours.train_neighbours(labelled), name="score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = html.extract_main_text(pages, html.train_block_labeller(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the leading components, one row for each of them.

    ``deviation`` is null where it exceeds a long.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    whitened = whitening.whiten(vectors, model)
    rows = whitened.select("vec_id", "whitened.deviation", F.posexplode("whitened.values").alias("k", "whitened"))
    explained = F.array(*map(F.lit, model.explained)) if model.explained else F.array().cast("array<double>")
    return rows.select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, "k").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many an earlier document holds in the same passage, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = repeats.remove_repeats(docs, new_folder(spark, "repeats"))
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2(F.col("kept.text").cast("binary"), 256).alias("kept_sha256"))
