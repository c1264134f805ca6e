"""The corpus pipeline from documents to token ids, on small made-up tables."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketframe.llm.components import components
from marketframe.llm.near_duplicates import without_near_duplicates
from marketframe.llm.tables import written
from tests.llm.test_operators import prose


def components_by_search(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        open_ids = [start] if start not in found else []
        while open_ids:
            k = open_ids.pop()
            if k not in found:
                found[k] = start
                open_ids += near[k]
    return found


def test_components_of_hubs_and_chains(spark):
    hub = [(500, k) for k in range(400)] + [(k, 501) for k in range(380, 480)]
    chain = [(k + 1, k) for k in range(1000, 1040)]
    links = [*hub, *chain, (7, 500), (2000, 2000), (3001, 3000), (3000, 3001), (None, 4)]
    found = components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    expected = components_by_search([x for x in links if None not in x and x[0] != x[1]])
    assert len(found) == len(expected) and {r.id: r.component for r in found} == expected


def test_duplicates_go_by_text_and_not_by_id(spark):
    # Texts made up for the test; ids are missing or shared.
    a, b, c, d = (prose(k + 7000, 40) for k in range(4))
    rows = [(5, a, "x"), (3, a + " more", "y"), (3, b, "z"), (None, c, "x"), (None, d, "y"), (None, b, "z"), (9, d, "x"),
            (7, None, "x"), (7, "", "y"), (8, "...", "z"), (8, "...", "z"), (3, b, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _ROW string")
    kept = without_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    expected = [(3, a + " more", "y"), (3, b, "z"), (None, c, "x"), (9, d, "x"), *rows[7:11]]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, expected))
    assert without_near_duplicates(spark, docs.limit(0)).count() == 0


def test_every_stage_takes_effect(spark, work):
    # Texts, labels and insults made up for the test.
    clean = [prose(k, 60) for k in range(240)]
    toxic = [f"{prose(k + 1000, 30)} {('grobnik', 'zurfom')[k % 2]} {prose(k + 2000, 9)}" for k in range(60)]
    copies = [clean[0], clean[1].upper(), clean[2] + " more"]
    items = [prose(k + 3000, 30) for k in range(5)]
    leaked = [f"{prose(k + 4000, 50)} {item} {prose(k + 5000, 20)}" for k, item in enumerate(items)]
    texts = [*clean, *toxic, *copies, *leaked, "", None]
    rows = [(k, text, "en", ("web", "books")[k % 2], len(text or "")) for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{work}/documents.parquet")
    documents.where("doc_id < 300").select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") >= 240).cast("int").alias(
        "toxic")).write.parquet(f"{work}/labels.parquet")
    spark.createDataFrame([*enumerate(items)], "item_id long, text string").write.parquet(f"{work}/benchmark.parquet")

    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = written(spark, stage(spark, docs, work), name)
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert name == "token_files" or docs.columns == documents.columns
    rest = set(range(len(texts))) - set(range(240, 300))
    assert set(kept["toxicity"]) == rest and len(kept["toxicity"]) == len(rest)
    rest -= {300, 301, 302}
    assert sorted(kept["near_duplicates"]) == sorted(rest)
    rest -= set(range(303, 308))
    assert sorted(kept["decontamination"]) == sorted(rest)
    assert set(kept["source_mixture"]) <= rest and len(kept["source_mixture"]) > len(rest) / 2
    assert sorted(kept["token_files"]) == sorted(kept["source_mixture"])

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = sorted(docs.collect(), key=lambda r: r.start)
    assert [r.start for r in tokens] == [0, *np.cumsum([r.n_tokens for r in tokens])[:-1]]
    for row in tokens:
        assert row.ids == [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
