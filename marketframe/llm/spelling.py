"""Spelling variants: words that differ in one letter, grouped around the most frequent form.

Near words are found by pivotal grams (Deng, Li and Feng, "A Pivotal Prefix Based Filtering
Algorithm for String Similarity Search", 2014). All bigrams have one order, rarest first;
a word's gram prefix is its three first bigrams, and two disjoint ones of them, the least
frequent pair, are its pivots. One edit cannot touch both pivots, so of two near words one
has a pivot among the other's prefix, in the same place or one beside it. The edit then lies
wholly on one side of that gram: the other side is equal, and so is one half of the
edited side. Words are therefore joined on gram, equal side and equal half, which keeps the
groups of the join small however common a gram is, and the edit distance decides.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.batches import text_pieces
from marketframe.llm.tables import written

LEAST_LETTERS = 5
LEAST_USES = 3
FORM_RATIO = 2
TYPO_ONE_IN = 97
COUNTED_WORDS = 500_000
PREFIX_GRAMS = 3

_RUN = re.compile("[A-Za-zÀ-ÿ]{%d,}" % LEAST_LETTERS)


def drop_letter(word: str, seed: int, one_in: int) -> str:
    """The word without one letter if one_in divides the CRC-32 that goes on from seed over the word."""
    value = zlib.crc32(word.encode(), seed)
    if value % one_in:
        return word
    at = value % len(word)
    return word[:at] + word[at + 1:]


def _count_words(typo_one_in: int | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in text_pieces(batches, 1):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = Counter(_RUN.findall(text.lower().decode("utf-8", "replace")))
                if typo_one_in:
                    seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                    for word, n in words.items():
                        total[drop_letter(word, seed, typo_one_in)] += n
                else:
                    total.update(words)
            if len(total) > COUNTED_WORDS:
                yield pa.RecordBatch.from_arrays([pa.array(total), pa.array(total.values())], ["word", "n"])
                total.clear()
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(total), pa.array(total.values())], ["word", "n"])
    return count


def word_counts(docs: DataFrame, typo_one_in: int | None = None) -> DataFrame:
    """The words of at least five letters that occur three times or more, and how often (n).

    A word is a run of Latin letters, with A to Z in lower case. With typo_one_in, one in that many
    words of each document loses a letter, by a hash of doc_id and word: a source of known
    errors to measure a correction with. Null texts have no words.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return (texts.mapInArrow(_count_words(typo_one_in), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= LEAST_USES) & (F.length("word") >= LEAST_LETTERS)))


def gram_prefix(word: str, frequency: dict[str, int]) -> list[tuple[int, str, int]]:
    """The rarest three bigrams with their places, and further places of the last of them."""
    grams = sorted((frequency[word[k:k + 2]], word[k:k + 2], k) for k in range(len(word) - 1))
    end = PREFIX_GRAMS
    while end < len(grams) and grams[end][1] == grams[end - 1][1]:
        end += 1
    return grams[:end]


def pivots(prefix: list[tuple[int, str, int]]) -> list[int]:
    """The places of the two disjoint bigrams with the least total frequency.

    Going through the places in order, the best pair that ends at a place joins its gram
    to the least frequent gram that ended before it.
    """
    grams = sorted((place, frequency) for frequency, _, place in prefix)
    best, least, begun = (float("inf"), 0, 0), (float("inf"), 0), 0
    for place, frequency in grams:
        while grams[begun][0] <= place - 2:
            least = min(least, (grams[begun][1], grams[begun][0]))
            begun += 1
        best = min(best, (least[0] + frequency, least[1], place))
    return [best[1], best[2]]


def _sides(word: str, place: int) -> tuple[tuple[str, str, str], tuple[str, str, str]]:
    """For an edit after and before a gram: name of the case, equal side with the gram, edited side."""
    return ("a", word[:place + 2], word[place + 2:]), ("b", word[place:], word[:place])


def prefix_keys(word: str, place: int) -> Iterator[str]:
    """What a word with a gram in its prefix is found by: each half of either side, with the other side."""
    for case, equal, edited in _sides(word, place):
        size = len(edited)
        half = size // 2
        yield f"{case}1{size}{equal} {edited[:half]}"
        if half:
            yield f"{case}2{size}{equal} {edited[half:]}"


def pivot_keys(word: str, place: int) -> Iterator[str]:
    """The keys of all words one edit away that keep the pivot: their edited side may be one letter longer or shorter."""
    for case, equal, edited in _sides(word, place):
        for size in range(max(0, len(edited) - 1), len(edited) + 2):
            half = size // 2
            yield f"{case}1{size}{equal} {edited[:half]}"
            if half and size - half <= len(edited):
                yield f"{case}2{size}{equal} {edited[len(edited) - size + half:]}"


def _keys(frequency: dict[str, int], by_pivot: bool):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part, found, row = batch.slice(start, 2_000), [], []
                for k, word in enumerate(part.column(0).to_pylist()):
                    prefix = gram_prefix(word, frequency)
                    own = ({key for place in pivots(prefix) for key in pivot_keys(word, place)} if by_pivot else
                           {key for _, _, place in prefix for key in prefix_keys(word, place)})
                    found += own
                    row += [k] * len(own)
                at = pa.array(row, pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *(c.take(at) for c in part.columns)],
                                                 ["key", "word", "n"])
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, in both directions: word, near, near_n."""
    grams = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda k: F.substring("word", k, F.lit(2))))
    # At most the square of the alphabet's 90 letters.
    frequency = {r.gram: r["count"] for r in words.select(grams.alias("gram")).groupBy("gram").count().collect()}

    def keyed(by_pivot: bool) -> DataFrame:
        keys = words.select("word", "n").mapInArrow(_keys(frequency, by_pivot), "key string, word string, n long")
        return keys.select(F.xxhash64("key").alias("key"), "word", "n")

    other = keyed(False).select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = keyed(True).join(other, "key").where(
        (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    both = F.explode(F.array(F.struct("word", "near", "near_n"),
                             F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: word, root. Every step doubles the distance covered."""
    links = written(spark, forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = written(spark, links.join(after, "root", "left").select("word", "root", "further"), "forms")
        links = steps.select("word", F.coalesce("further", "root").alias("root"))
        if steps.where("further is not null").isEmpty():
            return links


def spelling_variants(spark: SparkSession, docs: DataFrame, typo_one_in: int | None = None) -> DataFrame:
    """Group the words of all documents by spelling: word, form, root, n, n_near, form_n.

    form is the most frequent near word (ties: the first in code-point order) if it occurs at least
    twice as often as the word, root the last word that forms lead to, or the word itself. Null and empty
    texts have no words; a repeated row counts again; an empty table gives no rows. Other
    columns are ignored.
    """
    words = written(spark, word_counts(docs, typo_one_in), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first"))
    known = written(spark, words.join(near, "word", "left").withColumn("best_n", -F.col("first.less")).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best_n") >= FORM_RATIO * F.col("n"), F.col("first.near")).alias("form"),
        F.when(F.col("best_n") >= FORM_RATIO * F.col("n"), F.col("best_n")).alias("form_n")), "variants")
    return known.join(roots(spark, known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
