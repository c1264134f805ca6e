"""Exact search against all inner products, on made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from marketframe.llm import exact_search


def expected_matches(rows, k):
    out = []
    for own, query in rows:
        if own is not None and own % 5 == 0:
            scores = [(-sum(int(x) * int(y) for x, y in zip(query, v)), other) for other, v in rows
                      if other is not None and other != own and len(v) == len(query)]
            scores = [(max(s, -(2**63 - 1)), other) for s, other in scores]
            out += [(own, rank, other, -s) for rank, (s, other) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_top_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "PIECE_ROWS", 64)
    monkeypatch.setattr(exact_search, "QUERIES_AT_ONCE", 7)
    monkeypatch.setattr(exact_search, "FIRST_LOOK", 8)
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in rng.integers(-9, 9, 6)]) for k in range(300)]
    rows += [(k, [3.0] * 6) for k in range(300, 420)]                                     # one very common vector
    rows += [(k, [float(k), 1.0]) for k in range(500, 506)] + [(510, [1.0] * 3)]          # other lengths
    rows += [(600, [4.0e9] * 6), (601, [-4.0e9] * 6), (605, [1.0e7] * 6), (rows[5][0], rows[5][1]), (None, [1.0] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<double>, score string")
    got = exact_search.top_products(spark, table, F.col("vec_id") % 5 == 0, 9)
    assert sorted(map(tuple, got.collect())) == expected_matches(rows, 9)
    assert exact_search.top_products(spark, table.limit(0), F.col("vec_id") % 5 == 0, 9).count() == 0


def test_far_vectors_are_not_looked_at(monkeypatch):
    looked = []
    monkeypatch.setattr(exact_search, "products", lambda vectors, query: looked.append(len(vectors)) or (vectors @ query).astype(int))
    import pyarrow as pa
    near, far = np.full((600, 2), 50.0) + np.arange(1200).reshape(600, 2) % 3, np.full((5_000, 2), -50.0)
    vectors, pivot = np.concatenate([near, far]), np.array([50.0, 50.0])
    gaps = np.sqrt(((vectors - pivot) ** 2).sum(axis=1, keepdims=True))
    rows = pa.RecordBatch.from_arrays([pa.array(range(len(vectors))), pa.array(vectors.tolist()), pa.array(gaps.tolist())],
                                      ["vec_id", "vector", "distances"])
    best = exact_search.Best(10)
    exact_search.Piece(rows, 60.0).search(-1, pivot, np.zeros(1), best)
    assert sum(looked) <= 600 and best.scores[0] == (vectors @ pivot).max()


def test_whole_vectors(spark):
    rows = [(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, None), (4, [1.0, None]), (5, [float("inf"), 0.0]), (6, [])]
    table = spark.createDataFrame(rows, "vec_id long, e array<float>")
    assert {r.vec_id: r.vector for r in exact_search.whole_vectors(table, "e", 64).collect()} == {1: [32.0, -1.0], 6: []}
