"""Benchmark decontamination: documents that hold a passage of a benchmark item.

Windows of each item's own length slide over a document and get a SimHash of their
five-word shingles; a document shorter than the item is one window. A multi-index of the items' fingerprints finds every item within
the Hamming radius (Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space
with Multi-Index Hashing", 2014), and the exact weighted Jaccard similarity of the
shingles decides. A window without any shingle of the benchmark has similarity zero,
so no fingerprint is made for it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.batches import text_pieces
from marketframe.llm.words import SHINGLE_WORDS, WordHasher, shingles

THRESHOLD = 0.8
RADIUS = 19
BLOCKS = 4
ITEMS_AT_ONCE = 20_000
PIECE = 20_000

_BITS = np.arange(64, dtype=np.uint64)


def _within(radius: int) -> np.ndarray:
    """All 16-bit values with at most that many bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(radius + 1)
                     for bits in itertools.combinations(range(16), n)], np.uint16)


def votes(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each shingle's weight for or against every bit of a fingerprint, summed from the start."""
    signs = ((values[:, None] >> _BITS) & np.uint64(1)).astype(np.float64) * 2 - 1
    out = np.zeros((len(values) + 1, 64))
    np.cumsum(signs * weights[:, None], axis=0, out=out[1:])
    return out


def fingerprints(total: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of that many shingles."""
    return np.packbits(total[size:] - total[:-size] > 1e-9, axis=1, bitorder="little").view(np.uint64)[:, 0]


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many items hold each shingle, and, under a null shingle, how many are long enough to count."""
    hasher = WordHasher()
    for batch in text_pieces(batches, 1):
        words, offsets = hasher(batch.column(1))
        values, at = shingles(words, offsets)
        own = [np.unique(values[at[k]:at[k + 1]]) for k in np.flatnonzero(np.diff(offsets) >= SHINGLE_WORDS)]
        held, number = np.unique(np.concatenate(own or [values[:0]]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array([None, *held.view(np.int64).tolist()], pa.int64()),
                                          pa.array([len(own), *number.tolist()], pa.int64())], ["shingle", "n"])


class ShingleWeights:
    """Weights by how few of all items hold a shingle: log(1 + items / holders).

    Only shingles that several items hold are stored, as all others weigh the same.
    """

    def __init__(self, items: int, counts: dict[int, int]) -> None:
        self.rare = float(np.log1p(items))
        self.shared = np.sort(np.array(list(counts), np.int64).view(np.uint64))
        self.weight = np.log1p(items / np.array([counts[int(v)] for v in self.shared.view(np.int64)], np.float64))

    def __call__(self, values: np.ndarray) -> np.ndarray:
        if not len(self.shared):
            return np.full(len(values), self.rare)
        place = np.minimum(np.searchsorted(self.shared, values), len(self.shared) - 1)
        return np.where(self.shared[place] == values, self.weight[place], self.rare)

    @staticmethod
    def of(benchmark: DataFrame) -> ShingleWeights:
        """The weights over a whole benchmark (item_id, text)."""
        counts = benchmark.mapInArrow(_item_shingles, "shingle long, n long").groupBy("shingle").agg(
            F.sum("n").alias("n")).where("n > 1 or shingle is null").collect()
        found = {r.shingle: r.n for r in counts}
        return ShingleWeights(found.pop(None, 0), found)


class PassageIndex:
    """Finds some items of a benchmark in documents."""

    def __init__(self, items: list[tuple[int, str]], threshold: float, radius: int, weights: ShingleWeights) -> None:
        self.threshold, self.radius, self.weights, self.hasher = threshold, radius, weights, WordHasher()
        words, offsets = self.hasher(pa.array([text for _, text in items], pa.string()))
        values, at = shingles(words, offsets)
        long_enough = np.flatnonzero(np.diff(offsets) >= SHINGLE_WORDS)
        self.ids = [items[k][0] for k in long_enough]
        own = [values[at[k]:at[k + 1]] for k in long_enough]
        self.known = np.unique(np.concatenate(own or [values[:0]]))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.known >> np.uint64(44)] = True
        self.sets = [np.unique(v) for v in own]
        self.sizes: dict[int, list] = {}
        for k, v in enumerate(own):
            self.sizes.setdefault(len(v), []).append(k)
        near = _within(radius // BLOCKS)
        for size, members in self.sizes.items():
            prints = np.array([fingerprints(votes(own[k], self.weigh(own[k])[0]), size)[0] for k in members])
            tables = np.zeros((BLOCKS, 1 << 16), bool)
            for b in range(BLOCKS):
                tables[b][(prints.view(np.uint16).reshape(-1, BLOCKS)[:, b, None] ^ near).ravel()] = True
            self.sizes[size] = [np.array(members), prints, tables]

    def weigh(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights of shingles, and which of them the benchmark holds."""
        place = np.minimum(np.searchsorted(self.known, values), len(self.known) - 1)
        return self.weights(values), self.known[place] == values

    def similarity(self, window: np.ndarray, item: int) -> float:
        window = np.unique(window)
        weights, _ = self.weigh(window)
        shared = weights[np.isin(window, self.sets[item])].sum()
        return float(shared / (weights.sum() + self.weigh(self.sets[item])[0].sum() - shared))

    def find(self, text: pa.Array) -> list[tuple[int, int, int, float]]:
        """Row, item, first word and similarity of the best window for each row and item."""
        if not self.sizes:
            return []
        words, offsets = self.hasher(text)
        values, at = shingles(words, offsets)
        hits = np.flatnonzero(self.maybe[values >> np.uint64(44)])
        hits = hits[self.weigh(values[hits])[1]] if len(hits) else hits
        if not len(hits):
            return []
        reach, row = max(self.sizes), np.searchsorted(at, hits, "right") - 1
        low, high = np.maximum(hits - reach + 1, at[row]), np.minimum(hits + reach, at[row + 1])
        fresh = np.flatnonzero(np.concatenate([[True], (low[1:] > high[:-1]) | (row[1:] != row[:-1])]))
        spans = list(zip(row[fresh], low[fresh], np.maximum.reduceat(high, fresh)))
        piece = max(PIECE, 2 * reach)
        cut = [(r, a, min(a + piece, b)) for r, lo, b in spans for a in range(lo, max(lo + 1, b - reach + 1), piece - reach)]
        best: dict[tuple[int, int], tuple[float, int]] = {}
        while cut:
            count = max(1, int(np.searchsorted(np.cumsum([b - a for _, a, b in cut]), piece, "right")))
            self._search(cut[:count], values, at, best)
            cut = cut[count:]
        return [(r, k, int(w), s) for (r, k), (s, w) in sorted(best.items())]

    def _search(self, spans: list, values: np.ndarray, at: np.ndarray, best: dict) -> None:
        place = np.concatenate([np.arange(a, b) for _, a, b in spans])
        span = np.repeat(np.arange(len(spans)), [b - a for _, a, b in spans])
        weights, held = self.weigh(values[place])
        total, holds = votes(values[place], weights), np.concatenate([[0], np.cumsum(held)])
        # Texts shorter than the longest item lie whole in their span.
        ends = np.cumsum([b - a for _, a, b in spans])
        begins = np.concatenate([[0], ends[:-1]])
        whole = np.array([a == at[r] and b == at[r + 1] for r, a, b in spans])
        prints_of_spans = np.packbits(total[ends] - total[begins] > 1e-9, axis=1, bitorder="little").view(np.uint64)[:, 0]
        for size, (members, prints, tables) in self.sizes.items():
            short = np.flatnonzero(whole & (ends - begins < size))
            starts, own = begins[short], prints_of_spans[short]
            if len(place) >= size:
                full = np.flatnonzero((span[size - 1:] == span[:len(span) - size + 1]) & (holds[size:] > holds[:-size]))
                starts, own = np.concatenate([full, starts]), np.concatenate([fingerprints(total, size)[full], own])
            blocks = own.view(np.uint16).reshape(-1, BLOCKS)
            near = np.flatnonzero(np.logical_or.reduce([tables[b][blocks[:, b]] for b in range(BLOCKS)]))
            for k, item in enumerate(members):
                for w in near[np.bitwise_count(own[near] ^ prints[k]) <= self.radius]:
                    first = place[starts[w]]
                    row = spans[span[starts[w]]][0]
                    s = self.similarity(values[first:min(first + size, at[row + 1])], item)
                    if s >= self.threshold and s > best.get((row, item), (0.0,))[0]:
                        best[row, item] = (s, first - at[row])


def _items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where(
        "item_id is not null and text is not null")


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items, at most about ITEMS_AT_ONCE at a time."""
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    for b in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD,
                       radius: int = RADIUS) -> DataFrame:
    """Every benchmark item that a document holds: doc_id, item_id, first_word and similarity of the best window.

    The whole text of every document is searched. Null and empty texts hold nothing; items
    that are null or under five words are passed over, as they prove nothing. A repeated
    document row gives its findings again. Other columns are ignored, and an empty
    benchmark gives no rows.
    """
    schema = "doc_id long, item_id long, first_word long, similarity double"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found, benchmark = [], _items(benchmark)
    weights = ShingleWeights.of(benchmark)
    for items in _item_blocks(benchmark):
        def search(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(items, threshold, radius, weights)
            for batch in text_pieces(batches, 1):
                rows = index.find(batch.column(1))
                if rows:
                    row, item, word, similarity = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row, pa.int64())), pa.array([index.ids[k] for k in item], pa.int64()),
                         pa.array(word, pa.int64()), pa.array(similarity, pa.float64())],
                        ["doc_id", "item_id", "first_word", "similarity"])
        found.append(texts.mapInArrow(search, schema))
    result = texts.limit(0).selectExpr("doc_id", "doc_id item_id", "doc_id first_word", "double(doc_id) similarity")
    for part in found:
        result = part if part is found[0] else result.unionByName(part)
    return result


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD,
                               radius: int = RADIUS) -> DataFrame:
    """Drop the documents that hold a benchmark item; the others keep all their columns."""
    at, benchmark = docs.columns.index("text"), _items(benchmark)
    weights = ShingleWeights.of(benchmark)
    for items in _item_blocks(benchmark):
        def keep(batches: Iterator[pa.RecordBatch], items: list = items) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(items, threshold, radius, weights)
            for batch in text_pieces(batches, at):
                mask = np.ones(batch.num_rows, bool)
                mask[[row for row, *_ in index.find(batch.column(at))]] = False
                yield batch.filter(pa.array(mask))
        docs = docs.mapInArrow(keep, docs.schema)
    return docs
