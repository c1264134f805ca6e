"""Language identification: multinomial naive Bayes over hashed character n-grams.

Runs of one to three letters are hashed into a fixed number of buckets. Their counts per
language give a matrix of log-probabilities, which goes to every task; a text's score
in each language is the sum of the matrix rows of its n-grams.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.batches import text_pieces
from marketframe.llm.words import constants

UNDETERMINED = "und"
BUCKET_BITS = 15
LONGEST = 3
SAMPLE_DOCS = 4_000
# N-gram arrays over this much text stay in the processor's cache, which makes numpy several times faster.
PIECE_BYTES = 1 << 17

_PLACE = constants(LONGEST, 23)


@functools.cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def letter_grams(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all letter n-grams of the texts, and the text of each. A gap between words counts as one letter."""
    lowered = [(text or "").lower() for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
    is_letter = letters[codes]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1]
    codes, row, is_letter = np.where(is_letter, codes, 0)[keep].astype(np.uint64), row[keep], is_letter[keep]
    grams, rows, total = [], [], np.zeros(len(codes), np.uint64)
    for n in range(LONGEST):
        size = max(0, len(codes) - n)
        total = total[:size] + (codes[n:] + np.uint64(1)) * _PLACE[n]
        whole = (row[n:] == row[:size]) & (is_letter[:size] | is_letter[n:])
        grams.append(((total[whole] * _PLACE[0]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        rows.append(row[:size][whole])
    return np.concatenate(grams), np.concatenate(rows)


@dataclass
class LanguageModel:
    """languages in order, and their log-probabilities: one row per bucket, one column per language."""

    languages: list[str]
    log_probability: np.ndarray

    def predict(self, texts: list[str | None], letters: np.ndarray) -> tuple[list[str], np.ndarray]:
        grams, rows = letter_grams(texts, letters)
        total = np.stack([np.bincount(rows, self.log_probability[grams, k], len(texts))
                          for k in range(len(self.languages))], axis=1) if self.languages else np.zeros((len(texts), 1))
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        known = (np.bincount(rows, minlength=len(texts)) > 0) & bool(self.languages)
        best = total.argmax(axis=1)
        return ([self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)],
                np.where(known, 1 / odds.sum(axis=1), 0.0))


def _count_grams(languages: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, seen = letter_table(), np.zeros(len(languages) << BUCKET_BITS, np.int64)
        place = {language: k for k, language in enumerate(languages)}
        for batch in text_pieces(batches, 0, PIECE_BYTES):
            grams, rows = letter_grams(batch.column(0).to_pylist(), letters)
            own = np.array([place[language] for language in batch.column(1).to_pylist()], np.int64)
            seen += np.bincount((own[rows] << BUCKET_BITS) + grams, minlength=len(seen))
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["cell", "n"])
    return count


def learn_languages(spark: SparkSession, docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from the text and lang of documents whose lang is not null.

    About sample_docs documents of each language are read, or all where there are fewer,
    chosen by a hash of their id, so frequent languages get no advantage. A language whose
    texts are all null or without letters is not learned.
    """
    labelled = docs.where("lang is not null")
    # One row per language, like the matrix.
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy("lang").collect()}
    languages = list(sizes)
    counts = np.zeros(len(languages) << BUCKET_BITS)
    if languages:
        share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample_docs / n))])
        uniform = F.xxhash64(F.coalesce(F.col("doc_id"), F.lit(0))) / F.lit(2.0**64) + 0.5
        sample = labelled.where(uniform <= share[F.col("lang")]).select("text", "lang")
        # At most one row per language and bucket.
        cells = sample.mapInArrow(_count_grams(languages), "cell long, n long").groupBy("cell").agg(
            F.sum("n").alias("n")).toArrow()
        counts[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    counts = counts.reshape(len(languages), 1 << BUCKET_BITS)
    learned = counts.any(axis=1)
    languages, counts = [name for name, ok in zip(languages, learned) if ok], counts[learned] + 0.5
    return LanguageModel(languages, np.ascontiguousarray(np.log(counts / counts.sum(axis=1, keepdims=True)).T))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score, the posterior probability.

    A text that is null or has no letter gets `und` and score 0, as does every text if the
    model knows no language. Equal scores go to the first language in order. Each input
    row gives one row; columns other than doc_id and text are never looked at.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in text_pieces(batches, 1, PIECE_BYTES):
            language, score = model.predict(batch.column(1).to_pylist(), letters)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(language, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
