"""From raw documents to training tokens.

Toxic documents go, one document of each near-duplicate group stays, documents with
benchmark passages go, sources are mixed to their target weights, and the result is
written as token ids in the mixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from marketframe.llm.jobs import vocabulary_file
from marketframe.llm.tables import written
from marketframe.sources.landed import read_landed


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a lexicon learned from the labelled ones finds toxic."""
    return toxicity.without_toxic(docs, toxicity.learn_lexicon(spark, docs, read_landed(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(spark, docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.without_benchmark_passages(docs, read_landed(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs)).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids in an order that keeps the copies of a document apart, and read them back."""
    mixed = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    path = token_files.write_token_files(spark, mixed, vocabulary_file(), order=[F.xxhash64("row"), F.col("row")])
    return token_files.read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source_mixture", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = read_landed(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name)
    return docs
