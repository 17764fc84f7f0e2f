"""From raw documents to batches for training a language model.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and works
on all documents that the step before it kept. ``run`` writes the result of
each step to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import curriculum, ngram_join, outliers, packing, personal_data
from salesmart.llm.names import unused
from salesmart.sources.scratch import written

CONTEXT_TOKENS = 2048


def drop_poor_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality rules reject, each row by its own text.

    A null or empty text is rejected, since it has too few words. Repeated rows
    share one verdict."""
    row = F.xxhash64("doc_id", "lang", "source", "text")
    name = unused(docs, "row")
    judged = outliers.judge_quality(docs.withColumn("doc_id", row))
    rejected = judged.where(~F.col("kept")).select(F.col("doc_id").alias(name)).distinct()
    return docs.withColumn(name, row).join(rejected, name, "left_anti").select(*docs.columns)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word sequences.

    Documents without an id stay, and repeated rows become one. Null and empty
    texts are like no other text."""
    return ngram_join.one_per_group(docs, ngram_join.ngram_groups(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in the texts by its kind. Null texts stay null, and every row stays."""
    clean = personal_data.without_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents until the sources meet their weights, in training order.

    Null and empty texts have no words to give and are left out; repeated rows count once."""
    position = unused(docs, "position")
    return curriculum.training_order(docs, curriculum.mix_plan(docs), position=position).select(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut the documents into sequences and pack those of similar length into batches.

    The rows' order is the training order, which the batches follow. A null or
    empty text is a sequence without tokens; repeated rows are packed apart."""
    position = unused(docs, "position")
    ordered = packing.with_order(docs, position)
    cut = written(packing.sequences(ordered, CONTEXT_TOKENS), "corpus-sequences")
    return packing.length_batches(cut, position=position)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("n-gram Jaccard join", drop_similar_documents),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base), f"corpus-{name.replace(' ', '-')}")
    return docs
