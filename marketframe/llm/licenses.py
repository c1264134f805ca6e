"""Licences of files: TF-IDF cosine of their parts to licence texts, and inheritance from directories.

A file has the licence that its own text states. Without one it has that of the nearest
directory above it with a licence file, found by joining directories on their paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import text_pieces
from marketframe.llm.license_texts import HEADERS, NOTICES, TITLES
from marketframe.llm.tables import written

THRESHOLD = 0.75
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
RAREST = 1000
PARAGRAPHS = 8
FLUSH_WORDS = 200_000

# From the surest kind of statement to the least sure.
TEMPLATES = [TITLES, HEADERS, NOTICES]
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_PARAGRAPH = re.compile(r"\n(?:[^\w\n]*\n)+")
_SENTENCE = re.compile(r"(?<=[.!?])\s[\W_]{0,9}(?=[A-Z])")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class NoticeMatcher:
    """Compares the parts of a text with licence templates by the cosine of their TF-IDF weights.

    Parts are lines, sentences and runs of paragraphs. A template of an earlier kind
    goes before one of a later kind, and then the closest one counts. A template with a
    version matches only parts that state that version.
    """

    def __init__(self, templates: list[list[tuple[str, str]]], weights: dict[str, float], unseen: float,
                 threshold: float) -> None:
        self.weights, self.unseen, self.threshold = weights, unseen, threshold
        self.names: list[tuple[int, str, set[str]]] = []
        self.places: dict[str, list[tuple[int, float]]] = {}
        self.anchors: set[str] = set()
        self.longest = 0
        for kind, group in enumerate(templates):
            for name, text in group:
                words = _words(text)
                vector = self.vector(words)
                number = re.search(r"-(\d+)\.(\d+)", name)
                version = {f"{v}{n}" for v in ("", "v") for n in (f"{number[1]}.{number[2]}", number[1])
                           if number[2] == "0" or "." in n} if number else set()
                for word, weight in vector.items():
                    self.places.setdefault(word, []).append((len(self.names), weight))
                self.names.append((kind, name, version if version & set(words) else set()))
                self.longest = max(self.longest, len(words))
                # Without any of a template's heaviest words, a part's cosine with it is at most the length of the rest.
                rest = 1.0
                for word, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
                    if rest < threshold**2 - 1e-9:
                        break
                    self.anchors.add(word)
                    rest -= weight**2

    def vector(self, words: list[str]) -> dict[str, float]:
        vector = {word: n * self.weights.get(word, self.unseen) for word, n in Counter(words).items()}
        length = math.sqrt(sum(x * x for x in vector.values())) or 1.0
        return {word: x / length for word, x in vector.items()}

    def _parts(self, text: str) -> Iterator[list[str]]:
        """The words of every part that holds an anchor."""
        paragraphs = _PARAGRAPH.split(text)
        words = [_words(p) for p in paragraphs]
        held = [not self.anchors.isdisjoint(w) for w in words]
        for k, paragraph in enumerate(paragraphs):
            if held[k]:
                lines = paragraph.split("\n")
                for part in {*lines, *_SENTENCE.split(paragraph), *(s for line in lines for s in _SENTENCE.split(line))}:
                    own = _words(part)
                    if not self.anchors.isdisjoint(own):
                        yield own
            if any(held[k:k + PARAGRAPHS]):
                run: list[str] = []
                for j in range(k, min(k + PARAGRAPHS, len(words))):
                    # A run twice as long as the longest template is no copy of it.
                    if run and len(run) + len(words[j]) > 2 * self.longest:
                        break
                    run = run + words[j]
                    if any(held[k:j + 1]):
                        yield run

    def best(self, text: str) -> tuple[str | None, float]:
        """The closest template over all parts of a text; the first in order of equal ones."""
        found: tuple[int, float, int] | None = None
        for words in self._parts(text):
            cosines: dict[int, float] = {}
            for word, weight in self.vector(words).items():
                for k, x in self.places.get(word, ()):
                    cosines[k] = cosines.get(k, 0.0) + x * weight
            for k, cosine in cosines.items():
                if cosine >= self.threshold and (not self.names[k][2] or not self.names[k][2].isdisjoint(words)):
                    found = min(found or (99, 0.0, 0), (self.names[k][0], -round(cosine, 9), k))
        return (self.names[found[2]][1], min(1.0, -found[1])) if found else (None, 0.0)


def word_weights(files: DataFrame) -> tuple[dict[str, float], float]:
    """Inverse document frequencies of all words of the files, and that of a rare word.

    Words in under one file of RAREST weigh alike, so the table stays small however many files there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                              ["word", "n"])
        for batch in text_pieces(batches, 0):
            for text in batch.column(0).to_pylist():
                seen.update(set(_words(text or "")))
                if len(seen) > FLUSH_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    total = files.count()
    found = (files.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
             .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") * RAREST >= total))
    weights = {r.word: math.log((total + 1) / (r.n + 1)) + 1 for r in found.collect()}
    return weights, math.log((total + 1) / (total / RAREST + 1)) + 1


def scan_licenses(files: DataFrame, templates: list[list[tuple[str, str]]] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """The licence of every file: path, license, origin and similarity.

    files has path (parts divided by /) and text. origin is `text` for a licence stated in
    the file itself, `directory` for an inherited one, and null, as is license, for none.
    Whole texts are read. Null and empty texts state nothing; a null path inherits
    nothing. Repeated rows are answered alike, and other columns are ignored. Of several
    licence files in a directory the most similar counts, then the first name.
    """
    weights, unseen = word_weights(files)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = NoticeMatcher(templates, weights, unseen, threshold)
        for batch in text_pieces(batches, 1):
            names, scores = zip(*(matcher.best(text or "") for text in batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["path", "own", "similarity"])

    stated = files.select(F.col("path").cast("string"), F.col("text").cast("string")).mapInArrow(
        match, "path string, own string, similarity double")
    parts = F.split("path", "/")
    # Written, as three later steps read it and comparing texts costs most.
    placed = written(files.sparkSession, stated.withColumn(
        "directory", F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")), "stated")
    granted = (placed.where(F.col("own").isNotNull() & F.element_at(parts, -1).rlike(LICENSE_FILE))
               .groupBy(F.col("directory").alias("above"))
               .agg(F.min_by(F.struct("own", "similarity"), F.struct(-F.col("similarity"), "own")).alias("granted")))
    levels = F.split("directory", "/")
    inherited = (placed.where("own is null and directory is not null").select("directory").distinct()
                 .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(levels))))
                 .withColumn("above", F.when(F.col("depth") == 0, "").otherwise(F.array_join(F.slice(levels, 1, F.greatest("depth", F.lit(1))), "/")))
                 .join(granted, "above").groupBy("directory").agg(F.max_by("granted", "depth").alias("granted")))
    answer = placed.join(inherited, "directory", "left")
    own = F.col("own").isNotNull()
    return answer.select(
        "path", F.coalesce("own", "granted.own").alias("license"),
        F.when(own, "text").when(F.col("granted").isNotNull(), "directory").alias("origin"),
        F.when(own, F.col("similarity")).otherwise(F.col("granted.similarity")).alias("similarity"))
