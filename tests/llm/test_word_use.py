"""Source divergence and spelling variants on made-up words, against direct calculation."""

import random
import re
from collections import Counter

import duckdb
import numpy as np

from marketframe.llm import source_divergence, spelling

DOCS = "doc_id long, text string, lang string, source string, rank string"


def some_docs():
    """Texts made up for the test, with odd rows among them."""
    rng = random.Random(5)
    words = ["".join(rng.choices(["an", "er", "Th", "é", "st", "ou", "ß"], k=rng.randint(1, 4))) for _ in range(60)]
    docs = [(k, " ".join(rng.choices(words, k=rng.randint(1, 80))), rng.choice(["de", "en", None]), f"s{k % 4}", "x")
            for k in range(120)]
    return [*docs, docs[0], (200, None, "en", "silent", "x"), (201, "12 [!]", "fr", "a", "x"), (202, "once", "fr", "b", "x"),
            (203, None, None, None, "x"), (204, "ananerst " * 9_000, "de", "long", "x")]


def test_source_divergence_equals_sql(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", 20)
    monkeypatch.setattr(source_divergence, "COUNTED_TERMS", 50)
    docs = spark.createDataFrame(some_docs(), DOCS)
    got = source_divergence.source_divergence(spark, docs)
    with duckdb.connect() as con:
        con.register("documents", docs.toPandas())
        expected = con.execute(source_divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert {r.value for r in got.where("lang = 'fr'").collect()} == {0}
    assert source_divergence.source_divergence(spark, docs.limit(0)).count() == 0


def test_runs_hold_the_whole_column():
    rng = np.random.default_rng(1)
    for size, used in ((1, 0), (1, 1), (40, 7), (40, 40), (40, 0)):
        places = np.sort(rng.choice(size, used, replace=False))
        column = np.full(size, 5)
        column[places] = rng.integers(5, 8, used)
        starts, values = source_divergence.encode_runs(places, column[places], 5, size)
        assert (np.repeat(values, np.diff(starts, append=size)) == column).all()
        assert (values[1:] != values[:-1]).all()


def test_shares_of_very_large_counts():
    counts, total = np.array([0, 10**12, 8 * 10**15]), 9 * 10**15
    assert source_divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(n) + 1) // total for n in counts]


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def expected_variants(words):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_spelling_variants_equal_brute_force(spark):
    # Few letters, so that many words are near each other and share their bigrams.
    rng = random.Random(2)
    words = ["".join(rng.choices("abÿ", k=rng.randint(5, 8))) for _ in range(400)]
    uses = Counter({w: rng.choice([1, 2, 3, 5, 11, 24, 60]) for w in words})
    chain = {"chainaaa": 4, "chainaab": 8, "chainabb": 16, "chainbbb": 32, "chaibbbb": 64, "chabbbbb": 128}
    uses |= chain
    text = [w for w, n in uses.items() for _ in range(n)]
    rng.shuffle(text)
    rows = [(k, " 7".join(text[k::50]), "", "", "x") for k in range(50)]
    docs = spark.createDataFrame([*rows, (77, None, "", "", "x"), (78, "", "", "", "x"), (79, "Tiny", "", "", "x")], DOCS)
    got = spelling.spelling_variants(spark, docs)
    kept = {w: n for w, n in uses.items() if n >= 3}
    assert {tuple(r) for r in got.collect()} == expected_variants(kept)
    assert got.where("word = 'chainaaa'").first().root == "chabbbbb"
    assert spelling.spelling_variants(spark, docs.limit(0)).count() == 0


def test_planted_errors_drop_one_letter(spark):
    texts = [(k, "Straßen ALLEE allée kurz " * 3, "", "", "x") for k in range(600)]
    counts = {r.word: r.n for r in spelling.word_counts(spark.createDataFrame(texts, DOCS), 97).collect()}
    assert counts["straßen"] + sum(n for w, n in counts.items() if len(w) == 6) == 1_800
    assert 1_700 < counts["straßen"] < 1_800 and not any(re.search("[A-Z]", w) for w in counts)
