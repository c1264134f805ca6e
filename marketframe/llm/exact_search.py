"""Exact top-k search by inner product, with a table of distances to pivots.

The distances of every vector to a set of pivots are computed once and stored beside it.
By the triangle inequality a query lies at least as far from a vector as their distances
to any pivot differ; the largest difference bounds the inner product from above.
Candidates are evaluated in the order of their bounds until the next bound falls below the
k-th best score, so the rest needs no look and the result is exact.

The table lies on shared storage. Queries are dealt out to tasks, and each task reads the
table piece by piece, keeping its best scores, so no candidate list ever leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.tables import open_store
from marketframe.session import new_work_dir

PIVOTS = 32
PIVOT_SAMPLE = 2_048
PIECE_ROWS = 8_192
QUERIES_AT_ONCE = 4_096
FIRST_LOOK = 512
LONGEST = np.iinfo(np.int64)


def whole_vectors(table: DataFrame, vector: str, scale: float) -> DataFrame:
    """vec_id and the vector with every component x as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return table.where(F.col(vector).isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("double")).alias("vector"))


def choose_pivots(sample: list[list[float]], count: int) -> np.ndarray:
    """Vectors far from each other, out of those with the most common length."""
    lengths = [len(v) for v in sample]
    usual = max(set(lengths), key=lengths.count, default=0)
    if not usual:
        return np.empty((0, 0))
    vectors = np.array([v for v in sample if len(v) == usual])
    chosen, gap = [0], ((vectors - vectors[0]) ** 2).sum(axis=1)
    while len(chosen) < count and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
    return vectors[chosen]


def _matrix(lists: pa.Array) -> np.ndarray:
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(1, len(lists)))


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch in groups of equal vector length; usually there is one."""
    lengths = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield int(length), batch.filter(pa.array(lengths == length))


def _add_distances(pivots: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows in _by_length(batch):
                vectors = _matrix(rows.column("vector"))
                known = pivots if length == pivots.shape[1] else pivots[:0, :0]
                gaps = np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in known], axis=1) if len(
                    known) else np.empty((len(vectors), 0))
                ends = np.arange(len(vectors) + 1, dtype=np.int32) * gaps.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(gaps.ravel()))],
                    ["vec_id", "vector", "distances"])
    return add


class Best:
    """The best k candidates of one query so far, ties to the smaller id."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, -np.inf
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort([ids, ~scores])[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond a long become the nearest long."""
    if vectors.dtype != object:
        return (vectors @ query).astype(np.int64)
    totals = [sum(int(x) * int(y) for x, y in zip(vector, query)) for vector in vectors]
    return np.array([min(max(total, LONGEST.min), LONGEST.max) for total in totals], np.int64)


class Piece:
    """Some rows of the pivot table, all of one vector length."""

    def __init__(self, rows: pa.RecordBatch, largest_query: float) -> None:
        vectors = _matrix(rows.column("vector"))
        self.ids = rows.column("vec_id").to_numpy(zero_copy_only=False)
        self.distances = np.ascontiguousarray(_matrix(rows.column("distances")).T)
        self.squares = (vectors ** 2).sum(axis=1)
        # Sums of whole numbers are exact as long as none can outgrow the digits of the type.
        reach = np.abs(vectors).max(initial=0) * largest_query * max(1, vectors.shape[1])
        self.vectors = vectors.astype(np.float32 if reach < 2 ** 24 else np.float64 if reach < 2 ** 53 else object)

    def search(self, own: int, query: np.ndarray, distances: np.ndarray, best: Best) -> None:
        """Add the candidates that belong to the query's best."""
        square = float(query @ query)
        if len(distances):
            rounding = 1e-14 * (self.distances.max() + distances.max())
            gap = np.maximum(np.abs(self.distances - distances[:, None]).max(axis=0) - rounding, 0)
        else:
            gap = 0.0
        bound = (self.squares + square) * (0.5 + 1e-12) - gap ** 2 / 2
        open_ = np.flatnonzero((bound >= best.least) & (self.ids != own))
        order, query = open_[np.argsort(-bound[open_])], query.astype(self.vectors.dtype)
        at, step = 0, FIRST_LOOK
        while at < len(order) and bound[order[at]] >= best.least:
            look = order[at:at + step]
            scores = products(self.vectors[look], query)
            good = scores >= best.least
            best.add(scores[good], self.ids[look[good]])
            at, step = at + step, step * 4


def _search_table(table: str, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(table)
        files = sorted(f.path for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet"))
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES_AT_ONCE):
                for length, rows in _by_length(batch.slice(start, QUERIES_AT_ONCE)):
                    yield _answers(store, files, length, rows, k)
    return search


def _answers(store: fs.FileSystem, files: list[str], length: int, rows: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The best candidates of some queries of one length, from one reading of the table."""
    ids, vectors = rows.column("vec_id").to_pylist(), _matrix(rows.column("vector"))
    distances, best = _matrix(rows.column("distances")), [Best(k) for _ in ids]
    largest = float(np.abs(vectors).max(initial=0))
    for file in files:
        with store.open_input_file(file) as source:
            for batch in parquet.ParquetFile(source).iter_batches(PIECE_ROWS):
                for other, candidates in _by_length(batch):
                    if other == length:
                        piece = Piece(candidates, largest)
                        for q, own in enumerate(ids):
                            piece.search(own, vectors[q], distances[q], best[q])
    found = [(own, rank, int(other), int(score)) for own, b in zip(ids, best)
             for rank, (other, score) in enumerate(zip(b.ids, b.scores), 1)]
    return pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], t) for c, t in enumerate(
        (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["query_id", "rank", "vec_id", "score"])


def top_products(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int,
                 pivots: int = PIVOTS) -> DataFrame:
    """The k vectors with the largest inner product for every query: query_id, rank, vec_id, score.

    vectors has vec_id and a vector of whole numbers (see ``whole_vectors``); is_query picks
    the queries among them. Rows with the query's own vec_id are no candidates; ties go to
    the smaller vec_id. Vectors of different lengths are not compared. Rows without a vec_id take no part. A
    repeated row is a candidate, or a query, again. A query without candidates and an
    empty table give no rows.
    """
    vectors = vectors.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()
    chosen = choose_pivots([row.vector for row in sample], pivots)
    path, schema = new_work_dir(spark, "pivots"), "vec_id long, vector array<double>, distances array<double>"
    vectors.mapInArrow(_add_distances(chosen), schema).write.parquet(path)
    table = spark.read.schema(schema).parquet(path)
    queries = table.where(is_query)
    width = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-queries.count() // QUERIES_AT_ONCE))
    return queries.repartition(width, "vec_id").mapInArrow(
        _search_table(path, k), "query_id long, rank int, vec_id long, score long")
