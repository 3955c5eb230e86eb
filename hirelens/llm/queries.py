"""The corpus operators applied to the tables of a folder, each as ``fn(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import bpe, contamination, divergence, main_text, personal_data, quality, repeats, secret_scan, \
    sharding, simhash, token_counts, whitening


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred before."""
    found = repeats.remove_repeats(read_documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data, plain or disguised."""
    return personal_data.find_personal_data(read_documents(spark, folder))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, and where."""
    found = contamination.overlaps(read_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"),
                                   ["doc_id"])
    return found.select("doc.doc_id", *[c for c in found.columns if c != "doc"])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold secrets."""
    return secret_scan.secret_digests(read_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same words."""
    return simhash.near_duplicates(read_documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules."""
    judged = quality.judge(read_documents(spark, folder), ["doc_id"])
    return judged.select("doc.doc_id", *[F.col(c) for c in judged.columns if c != "doc"])


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Check values of every document's token ids and of what they decode to."""
    return bpe.encoding_digests(read_documents(spark, folder), bpe.read_ranks())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token counts of every document."""
    return token_counts.count_tokens(read_documents(spark, folder), bpe.read_ranks())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and slot for every document."""
    return sharding.assign_shards(read_documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return main_text.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened components of every embedding vector; ``deviation`` is NULL where it exceeds 64 bits."""
    found = whitening.whitened_components(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that tell them."""
    return divergence.source_divergence(read_documents(spark, folder))
