"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick on folded text.

Texts are folded first: lower case, look-alike letters of other scripts and digits
standing for letters become the plain letters, everything else becomes a space. The
lexicon holds word beginnings, so inflected forms match, and words of up to three letters
as whole words. Exception phrases cancel the terms inside them. Evidence is normalised by length: the evidence that a clean text of
the same length shows by chance is subtracted.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.batches import text_pieces
from marketframe.llm.tables import written

THRESHOLD = 0.7
SAMPLE_DOCS = 20_000
STEM = range(4, 13)
PURITY = 0.95
COMPANY = 0.9
WORDS = "\twords"

# Letters of other scripts and digits that stand in for Latin letters; l, 1 and i look alike.
LOOKALIKES = str.maketrans(
    "абвеёзіїјкмнорстухѕԁԛԝαβεηικνορτυχωł013457@$l",
    "abbeeziijkmhopctyxsdqwabeniknoptuxwioieastasi")


class _Folding(dict):
    """Translates one character at a time: a look-alike to its letter, other non-letters to a space."""

    def __missing__(self, code: int) -> int | None:
        char = chr(code)
        self[code] = value = None if code in (0xAD, 0x200B, 0x200C, 0x200D, 0xFEFF) else (
            code if char.isalpha() or 0x300 <= code < 0x370 else 32)
        return value


_FOLDING = _Folding(LOOKALIKES)


def fold(text: str) -> str:
    return text.lower().translate(_FOLDING)


@dataclass
class Lexicon:
    """terms: word beginnings with their log-likelihood ratios; exceptions: phrases of whole words.

    A term that ends in a space matches whole words only.
    chance is the evidence per word that clean texts show, prior the log-odds of a toxic text.
    """

    terms: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    chance: float = 0.0
    prior: float = -2.0

    def scorer(self) -> Callable[[str | None], float]:
        automaton = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            automaton.add_word(" " + fold(term), (len(term) + 1, term, weight))
        for phrase in self.exceptions:
            automaton.add_word(f" {fold(phrase)} ", (len(phrase) + 2, None, 0.0))
        if len(automaton):
            automaton.make_automaton()

        def score(text: str | None) -> float:
            folded = f" {fold(text or '')} "
            found = [(end - size + 1, end, term, weight) for end, (size, term, weight) in automaton.iter(folded)
                     ] if len(automaton) else []
            excepted = [(at, end) for at, end, term, _ in found if term is None]
            evidence = {term: weight for at, end, term, weight in found
                        if term and not any(a <= at and end <= b for a, b in excepted)}
            net = sum(evidence.values())
            if net:
                net = max(0.0, net - self.chance * len(folded.split()))
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.prior + net))))
        return score


def _beginnings(words: set[str]) -> set[str]:
    """The beginnings of longer words, and short words as a whole, with a space behind them."""
    return {word[:n] for word in words for n in STEM if n <= len(word)} | {f"{w} " for w in words if len(w) < STEM.start}


def _counted(terms: Counter) -> Iterator[pa.RecordBatch]:
    names, numbers = list(terms.keys()), list(terms.values())
    for at in range(0, len(names), 50_000):
        yield pa.RecordBatch.from_arrays([pa.array(names[at:at + 50_000], pa.string()),
                                          pa.array(numbers[at:at + 50_000], pa.int64())], ["term", "texts"])


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word beginning stands."""
    for batch in text_pieces(batches, 0):
        seen: Counter = Counter()
        for text in batch.column(0).to_pylist():
            seen.update(_beginnings(set(fold(text or "").split())))
        yield from _counted(seen)


def _count_clean(terms: set[str]):
    """In how many texts each of the terms stands, and each whole word that begins with one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, 0):
            seen: Counter = Counter()
            for text in batch.column(0).to_pylist():
                words = fold(text or "").split()
                seen.update(_beginnings(set(words)) & terms)
                seen[WORDS] += len(words)
            yield from _counted(seen)
    return count


def _fold_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches, 0):
        folded = [" ".join(fold(t or "").split()) for t in batch.column(0).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(folded, pa.string()), batch.column(1)], ["text", "toxic"])


def _held_terms(terms: set[str]):
    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, 0):
            found = [sorted(_beginnings(set(fold(t or "").split())) & terms) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["terms"])
    return held


def _extensions(terms: set[str]):
    """The whole words of each text that begin with one of the terms."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, 0):
            seen: Counter = Counter()
            for text in batch.column(0).to_pylist():
                seen.update(w for w in set(fold(text or "").split()) if any(w[:n] in terms for n in STEM))
            yield from _counted(seen)
    return extend


def _independent(held: list[set[str]]) -> list[str]:
    """Terms that do not just accompany a more frequent one.

    Longer and shorter forms of a term stand in the same texts, and so do the other words
    of a toxic text that has many near copies; only the most frequent of such terms is kept.
    Short whole words are often plain words of address, so they also have to stand in
    texts that hold none of the longer terms.
    """
    places: dict[str, set[int]] = {}
    for k, terms in enumerate(held):
        for term in terms:
            places.setdefault(term, set()).add(k)
    chosen: list[str] = []
    explained: set[int] = set()
    for term in sorted(places, key=lambda t: (t.endswith(" "), -len(places[t]), -len(t), t)):
        others = [*(places[c] for c in chosen), *([explained] if term.endswith(" ") else [])]
        if all(len(places[term] & other) < COMPANY * len(places[term]) for other in others):
            chosen.append(term)
            if not term.endswith(" "):
                explained |= places[term]
    return chosen


def learn_lexicon(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Lexicon:
    """Learn a lexicon from labelled documents.

    labels has doc_id and toxic (0 or 1; other values and nulls are ignored). At most
    sample_docs labelled documents are read, chosen by a hash of their id. Copies of a
    text count once, with the label that most of them have. A word beginning may enter the lexicon if nearly all sampled texts that hold it are toxic
    and chance does not explain their number, unless it only accompanies a more frequent
    term. Words of clean texts that start like a term become exceptions.
    Without toxic examples the lexicon is empty.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    labelled = docs.select(F.col("doc_id"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    sample = written(spark, labelled.select("text", "toxic").mapInArrow(_fold_texts, "text string, toxic int")
                     .groupBy("text").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic")), "labelled")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Lexicon({})
    share = toxic / (toxic + clean)
    # All of n texts drawn at random are toxic with the chance share^n, which has to be under 0.00001.
    least = max(3, math.ceil(math.log(1e-5) / math.log(min(0.5, share))))
    bad, good = sample.where("toxic = 1").select("text"), sample.where("toxic = 0").select("text")

    def totals(texts: DataFrame, count) -> DataFrame:
        return texts.mapInArrow(count, "term string, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))

    in_bad = {r.term: r.texts for r in totals(bad, _count_beginnings).where(F.col("texts") >= least).collect()}
    in_good = {r.term: r.texts for r in totals(good, _count_clean(set(in_bad))).collect()}
    pure = {t for t, n in in_bad.items() if n >= PURITY * (n + in_good.get(t, 0))}
    held = [set(r.terms) for r in bad.mapInArrow(_held_terms(pure), "terms array<string>").collect()]
    terms = {t: math.log((in_bad[t] + 0.5) / (toxic + 1)) - math.log((in_good.get(t, 0) + 0.5) / (clean + 1))
             for t in _independent(held)}
    exceptions = []
    if any(in_good.get(t) for t in terms):
        innocent = totals(good, _extensions(set(terms))).where("texts >= 2")
        guilty = totals(bad, _extensions(set(terms))).withColumnRenamed("texts", "bad")
        exceptions = [r.term for r in innocent.join(guilty, "term", "left").where("texts > coalesce(bad, 0)").collect()]
    chance = 0.5 * max(terms.values(), default=0.0) / (in_good.get(WORDS, 0) + 1)
    return Lexicon(terms, exceptions, chance, math.log(share / (1 - share + 1e-9)))


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: doc_id, score from 0 to 1, and predicted (1 from the threshold on).

    Null and empty texts get the score of a text without any term. Every input row gives
    one row, repeated ones too; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = lexicon.scorer()
        for batch in text_pieces(batches, 1):
            values = np.array([scorer(t) for t in batch.column(1).to_pylist()], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values),
                                              pa.array((values >= threshold).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """Drop the documents whose text scores at the threshold or above; the others keep all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = lexicon.scorer()
        for batch in text_pieces(batches, at):
            yield batch.filter(pa.array([scorer(t) < threshold for t in batch.column(at).to_pylist()], pa.bool_()))
    return docs.mapInArrow(keep, docs.schema)
