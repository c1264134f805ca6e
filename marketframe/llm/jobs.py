"""Corpus jobs: each applies one operator to the landed tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import (
    chat, decontamination, exact_search, language, mixing, near_duplicates, quality, source_divergence, spelling,
    token_files, toxicity, warc_archive,
)
from marketframe.sources.landed import read_landed


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_scores(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Score every document; fold 1 of 3 is held out from learning."""
    docs, held_out = read_landed(spark, landing_dir, "documents"), fold_of("doc_id", 3) == 1
    lexicon = toxicity.learn_lexicon(spark, docs, read_landed(spark, landing_dir, "labels").where(~held_out))
    return toxicity.toxicity_scores(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def similar_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Class and number of near-duplicates of every document."""
    return near_duplicates.near_duplicates(spark, read_landed(spark, landing_dir, "documents"))


def benchmark_passages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.benchmark_passages(read_landed(spark, landing_dir, "documents"),
                                              read_landed(spark, landing_dir, "benchmark"))


def source_mixture(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The documents repeated so that small sources gain weight, in random order."""
    docs = read_landed(spark, landing_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def token_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Token files of all documents in ascending doc_id order, read back: position, length and checksum of each."""
    path = token_files.write_token_files(spark, read_landed(spark, landing_dir, "documents"), vocabulary_file())
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def document_languages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Predict the language of every document; fold 0 of 5 is held out from learning."""
    docs, held_out = read_landed(spark, landing_dir, "documents"), fold_of("doc_id", 5) == 0
    model = language.learn_languages(spark, docs.where(~held_out))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality.judge_quality(spark, read_landed(spark, landing_dir, "documents"))


def formatted_chats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every turn of the conversations, with its role repaired and its text rendered."""
    return chat.format_chats(spark, read_landed(spark, landing_dir, "conversations"))


def archived_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All pages written to WARC archives, and the records read back from them."""
    folder, packages = warc_archive.write_archives(spark, read_landed(spark, landing_dir, "pages"))
    return warc_archive.read_archives(folder, packages).drop("payload")


def source_differences(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How far the word use of each source is from the other sources of its language, and its most typical terms."""
    return source_divergence.source_divergence(spark, read_landed(spark, landing_dir, "documents"))


def nearest_vectors(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = exact_search.whole_vectors(read_landed(spark, landing_dir, "embeddings"), "embedding", 64)
    return exact_search.top_products(spark, vectors, F.col("vec_id") % 20 == 0, 20)


def word_variants(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Spelling variants of all words, with a known share of planted errors."""
    return spelling.spelling_variants(spark, read_landed(spark, landing_dir, "documents"), spelling.TYPO_ONE_IN)
