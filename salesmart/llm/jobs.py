"""The corpus jobs: each takes (spark, folder) and reads the folder's Parquet tables whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    centroids,
    curriculum,
    embedding_links,
    lattice_lm,
    ngram_join,
    outliers,
    packing,
    personal_data,
    quality_model,
    secret_scan,
    sharding,
    url_filter,
)
from salesmart.session import new_run_folder
from salesmart.sources.scratch import written

#: Host with its subdomains, start of the path, verdict.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
SHARD_BYTES = 128 << 20
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality_model.document_quality(_table(spark, base, "documents"), _table(spark, base, "labels"))


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix with mean weights of 1, 2 and 3 takes of every document, and where in the run it reads them."""
    return curriculum.mixed_words(_table(spark, base, "documents"))


def join_similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share most of their five-word sequences."""
    return ngram_join.ngram_groups(_table(spark, base, "documents")).drop("row_key", "leader")


def filter_urls(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(_table(spark, base, "pages"), rules)


def find_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.personal_data(_table(spark, base, "documents"))


def shard_documents(spark: SparkSession, base: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Write the documents in shards of at most ``limit`` bytes of text, and return the shard of each."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    stored = sharding.write_shards(docs, ["doc_id", "text"], F.octet_length("text"), limit, new_run_folder(spark, "shards"))
    return stored.drop("text")


def pack_documents(spark: SparkSession, base: str, context: int = CONTEXT_TOKENS) -> DataFrame:
    """Length bucket and batch of every document's sequences."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    # The histogram and the batches both need the lengths, so texts are encoded once.
    return packing.length_batches(written(packing.sequences(docs, context, keep_text=False), "sequence-lengths"))


def score_language_model(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under word counts and a subword lattice."""
    return lattice_lm.score_texts(_table(spark, base, "documents"))


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return outliers.judge_quality(_table(spark, base, "documents"))


def link_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-equal embeddings of one label."""
    return embedding_links.embedding_groups(_table(spark, base, "embeddings"))


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Spans of secrets in every document."""
    return secret_scan.secrets(_table(spark, base, "documents"))


def cluster_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of every embedding, with the spread of the clusters."""
    return centroids.cluster_vectors(_table(spark, base, "embeddings"))
