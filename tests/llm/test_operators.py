"""Corpus operators on small made-up rows, against brute force, exact round trips and known answers."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marketframe.llm import (chat, decontamination, language, license_texts, licenses, mixing, near_duplicates, quality,
                             token_files, toxicity, warc_archive)

DOCS = "doc_id long, text string, source string, score string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8))) for _ in range(n))


def docs_of(spark, texts):
    """Documents with an extra column that has the name of a result column."""
    return spark.createDataFrame([(k, t, f"s{k % 2}", "x") for k, t in enumerate(texts)], DOCS)


def words_of(text):
    return re.findall(r"[a-z0-9]+", (text or "").lower())


def jaccard(a, b):
    a, b = ({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for w in (words_of(a), words_of(b)))
    return len(a & b) / len(a | b)


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 5)
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", 500)
    base = prose(1, 120).split()
    near = [" ".join([*base[:k * 3], f"edit{k}", *base[k * 3:]]) for k in range(12)]
    texts = [*near, near[0], near[0].upper(), prose(2, 80), prose(3, 80), "a b", "A, b!", None, "", "...", prose(4, 20_000)]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(spark, docs_of(spark, texts)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        links = [j for j, other in enumerate(texts)
                 if j != k and words_of(text) and words_of(other) and jaccard(text, other) >= 0.8]
        assert got[k].n_links == len(links), k
        assert got[k].class_id == min([k, *links]) or got[k].class_id in links
    kept = near_duplicates.without_near_duplicates(spark, docs_of(spark, texts))
    assert kept.columns == ["doc_id", "text", "source", "score"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 14, 15, 16, 18, 19, 20, 21]


def test_runs_reach_the_recall():
    assert near_duplicates.runs_for(0.999) > near_duplicates.runs_for(0.9) >= 1


def test_toxic_terms_are_found_through_disguises(spark):
    # Labelled texts made up for the test.
    toxic = [f"{prose(k, 30)} you {word} {prose(k + 500, 9)}" for k in range(60) for word in [("grobnik", "zulfor")[k % 2]]]
    docs = docs_of(spark, [*toxic, *(prose(k + 1000, 40) for k in range(200))])
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("toxic"))
    lexicon = toxicity.learn_lexicon(spark, docs, labels)
    assert set(lexicon.terms) == {"grobnik", "zuifor"}
    tried = ["a GROBNIK!", "a gr0bn1ks", "a grоbnik", "groom", "", None, prose(9, 5000)]
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs_of(spark, tried), lexicon).collect()}
    assert [got[k].predicted for k in range(7)] == [1, 1, 1, 0, 0, 0, 0]
    assert toxicity.without_toxic(docs_of(spark, tried), lexicon).count() == 4
    lexicon.exceptions.append("grobnik castle")
    assert lexicon.scorer()("the grobnik castle") < 0.7 < lexicon.scorer()("the grobnik")
    assert toxicity.learn_lexicon(spark, docs.limit(0), labels).terms == {}


def test_copies_of_a_toxic_text_count_once(spark):
    # Labelled texts and insults made up for the test.
    insults = ["grobnik", "zurfom", "vampott", "drekkus"]
    toxic = [f"{prose(k, 30)} {insults[k % 4]} {prose(k + 500, 9)}" for k in range(80)]
    docs = docs_of(spark, [*toxic, *[f"{prose(900, 9)} {' '.join(insults)}"] * 900, *(prose(k + 1000, 40) for k in range(200))])
    labels = docs.select("doc_id", (F.col("doc_id") < 980).cast("int").alias("toxic"))
    assert set(toxicity.learn_lexicon(spark, docs, labels).terms) == set(insults)


def test_short_toxic_words_are_whole_words(spark):
    # Labelled texts and insults made up for the test.
    toxic = [f"{prose(k, 30)} you {('zøg', 'grobnik')[k % 2]} {prose(k + 500, 9)}" for k in range(80)]
    docs = docs_of(spark, [*toxic, *(f"you {prose(k + 1000, 40)}" for k in range(200))])
    lexicon = toxicity.learn_lexicon(spark, docs, docs.select("doc_id", (F.col("doc_id") < 80).cast("int").alias("toxic")))
    assert set(lexicon.terms) == {"zøg ", "grobnik"}
    score = lexicon.scorer()
    assert score("a ZØG!") >= 0.7 > score("a zøgling, you")


def test_benchmark_passages_in_long_texts(spark):
    items = [prose(k, 14 + k) for k in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items), (99, "two words"), (98, None)], "item_id long, text string")
    edited = items[19].rsplit(" ", 1)[0] + " changed"
    texts = [f"{prose(50, 3000)} {items[7].upper()}, {prose(51, 9)}", items[3], edited, prose(52, 100), "two words", None, ""]
    found = decontamination.benchmark_passages(docs_of(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(0, 7, 3000), (1, 3, 0), (2, 19, 0)}
    clean = decontamination.without_benchmark_passages(docs_of(spark, texts), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6]
    assert decontamination.benchmark_passages(docs_of(spark, texts), benchmark.limit(0)).count() == 0


def test_passages_do_not_depend_on_how_items_are_cut_into_blocks(spark, monkeypatch):
    common = prose(70, 30)
    items = [f"{prose(k, 12)} {common} {prose(k + 100, 12)}" for k in range(40)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    texts = [f"{prose(k + 200, n)} {common} {prose(k + 100, 12)}" for k in range(40) for n in (3, 6)] + [
        " ".join(items[k].split()[k % 9:]) for k in range(40)]
    found = []
    for size in (1_000, 7):
        monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", size)
        found.append(sorted(map(tuple, decontamination.benchmark_passages(docs_of(spark, texts), benchmark).collect())))
    assert found[0] == found[1] and found[0]


def test_encoder_keeps_frequent_words(monkeypatch):
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    for k in range(40):
        text = f"always the same {prose(k, 20)} again"
        (ids,) = encoder(pa.array([text])).to_pylist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert " same" in encoder.known and len(encoder.known) + len(encoder.before) < 150


def test_encoder_cuts_texts_only_where_tokens_end():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    draw, parts = random.Random(3), [*" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u200b\u3000", "  ", " ", " ", "a", "é", "don't", "\u201cA\u201d", "\u2014",
                                     "\xab", "\u4e2d\u6587", "\u3053", "\u0434\u0430", "12", ".", "\U0001f600", "\x00", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(20_000)]
    found = encoder(pa.array([*texts, None], pa.string())).to_pylist()
    assert found == [*(e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)), []]


def test_shortened_benchmark_items(spark):
    items = [prose(k, 59) for k in range(9)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    texts = [items[0].rsplit(" ", 1)[0], items[1].split(" ", 4)[4], items[2].rsplit(" ", 30)[0], prose(50, 50)]
    found = decontamination.benchmark_passages(docs_of(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(0, 0, 0), (1, 1, 0)}


def test_passages_edited_up_to_the_threshold_are_found():
    items = [(k, prose(k, 49 + k % 3)) for k in range(400)]
    edited = [" ".join([*text.split()[:20], "changed", *text.split()[21:]]) for _, text in items]
    weights = decontamination.ShingleWeights(len(items), {})
    index = decontamination.PassageIndex(items, decontamination.THRESHOLD, decontamination.RADIUS, weights)
    assert len({row for row, *_ in index.find(pa.array(edited))}) >= 0.995 * len(items)


def test_very_long_benchmark_items(spark):
    for n in (20_004, 26_000):
        items = [prose(1, n), prose(2, 30)]
        benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
        texts = [f"{prose(3, 45_000)} {items[1]} {prose(4, 50)}", f"{prose(5, 70)} {items[0]}", prose(6, 90)]
        found = decontamination.benchmark_passages(docs_of(spark, texts), benchmark).collect()
        assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(0, 1, 45_000), (1, 0, 70)}


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["don't  stop\n\n now ", None, "", " é x\t y", "a" * 5000, "<|endoftext|> 12,5%", "\x1c b", prose(3, 3000)]
    path = token_files.write_token_files(spark, docs_of(spark, texts).orderBy(F.desc("doc_id")), file)
    tokens = token_files.read_token_files(spark, path)
    rows, sums = sorted(tokens.collect()), {r.doc_id: r for r in token_files.token_checksums(tokens).collect()}
    library, start = Tokenizer.from_file(file), 0
    assert 50256 in rows[5].ids
    for row, text in zip(rows, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert sums[row.doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_sources_reach_their_weights(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 > 0, "big").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), (None, 3.0), ("absent", 9.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    shares = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(shares["big"] - 5000) < 350 and abs(shares[None] - 15_000) < 600
    assert mixing.mix_sources(docs.limit(0), weights).count() == 0


def test_poisson_steps_are_the_distribution(spark):
    import math
    steps = spark.range(1).select(F.lit(2.5).cast("double").alias("rate")).select(mixing.poisson_steps().alias("s")).first().s
    expected = np.cumsum([math.exp(-2.5) * 2.5**k / math.factorial(k) for k in range(len(steps))])
    assert np.allclose(steps, expected)


def test_languages_of_unseen_texts(spark):
    sounds = {"aa": "ka to mi ra su ", "bb": "schr unt gelb ich ", "cc": "привет мир дом "}
    rows = [(k, " ".join(random.Random(k).choices(sounds[lang].split(), k=20)), lang)
            for k, lang in enumerate(list(sounds) * 20)]
    model = language.learn_languages(spark, spark.createDataFrame([*rows, (900, "x", None), (901, None, "dd")], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb", "cc"]
    tried = ["mi ka ra to", "ICH schr unt", "дом мир", None, "", "12 !?"]
    got = {r.doc_id: r for r in language.predict_languages(docs_of(spark, tried), model).collect()}
    assert [got[k].lang_pred for k in range(6)] == ["aa", "bb", "cc", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_text_statistics_equal_brute_force(spark):
    texts = ["a b c a b c d", "a a a a", "x\n\n x\nx\nx\n", " # $a *\x0b|", None, "", "é é b", "ab c\nab c d ab c", prose(1, 9000)]
    got = {r.doc_id: r for r in quality.text_statistics(docs_of(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        twice = {p for k, w in enumerate(windows) if windows.count(w) > 1 for p in range(k, k + 3)} if len(words) < 99 else ()
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[k]
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert len(words) > 99 or row.n_repeat_words == len(twice)


def test_quality_verdicts(spark):
    good = [". ".join(prose(k * 9 + j, 12).capitalize() for j in range(10)) + "." for k in range(80)]
    poor = [" ".join(w + "###" for w in prose(k + 5000, 90).split()) for k in range(20)]
    got = {r.doc_id: r for r in quality.judge_quality(spark, docs_of(spark, [*good, *poor, "short", None])).collect()}
    assert [got[k].kept for k in range(102)] == [True] * 80 + [False] * 22
    assert got[100].base_failed and got[101].base_failed and not got[85].base_failed


def test_role_repair_costs_least_and_splits_anywhere(spark):
    roles = [None, "assistant", "system", "user", "user", "assistant", "assistant", "user", "oddity", "user"] * 30
    rows = [(1, k, role, f"t{k}") for k, role in enumerate(roles)] + [(2, 0, "user", None), (None, None, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = [r for r in chat.format_chats(spark, table).collect() if r.conv_id == 1]
    codes = [chat.ALIASES.get(role) for role in roles]
    whole = np.array([0.0, np.inf, np.inf, np.inf])
    for code in codes:
        whole = (whole[:, None] + chat.COSTS[code]).min(axis=0)
    cost = sum(chat.INSERT * r.inserted + chat.MERGE * (r.action == "merge") for r in got)
    cost += sum(chat.RELABEL for r, code in zip(got, codes) if code and chat.ROLES[code] != r.role)
    assert len(got) == len(roles) and cost == whole.min()
    text = "".join(r.rendered for r in got) + chat.CLOSE
    legal = re.findall(r"<\|im_start\|>(\w+)\n", text)
    assert text.count(chat.CLOSE) == len(legal)
    assert re.fullmatch("(system )?(user assistant )*(user )?", " ".join(legal) + " ")
    assert chat.format_chats(spark, table.limit(0)).count() == 0
    chats = chat.format_chats(spark, table)
    for moved in (chats.coalesce(1), chats.limit(0).union(chats), chats.where("turn < 0").union(chats).coalesce(3)):
        assert sorted(map(str, moved.collect())) == sorted(map(str, chats.collect()))


def test_archives_round_trip(spark):
    pages = ["<p>é</p>", "<p>é</p>", "", None, "x" * 3_000_000, "<p>é</p>"]
    table = spark.createDataFrame([(k, f"http://a.example/{k}", html, 1) for k, html in enumerate(pages)],
                                  "page_id long, url string, html string, payload int")
    folder, packages = warc_archive.write_archives(spark, table)
    got = {r.page_id: r for r in warc_archive.read_archives(folder, packages).collect()}
    assert [(got[k].record_type, got[k].refers_to) for k in range(6)] == [
        ("revisit", 5), ("revisit", 5), ("revisit", 3), ("response", None), ("response", None), ("response", None)]
    for k, html in enumerate(pages):
        payload = (html or "").encode()
        assert (got[k].payload_bytes, got[k].payload_digest) == (len(payload), warc_archive.digest(payload))
        assert got[k].payload == (payload if got[k].record_type == "response" else None)
    assert warc_archive.read_archives(folder, packages).rdd.getNumPartitions() > 1
    nameless = table.limit(1).selectExpr("cast(null as long) page_id", "url", "html")
    assert warc_archive.read_archives(*warc_archive.write_archives(spark, nameless)).first().page_id is None
    folder, packages = warc_archive.write_archives(spark, table, least_bytes=1_000)
    assert warc_archive.read_archives(folder, packages).where("record_type = 'revisit'").count() == 0


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("a/x.txt", "nothing"), ("a/b/c/y.txt", None), ("a/b/z.txt", "Text.\nLicensed under CC BY-NC 4.0.\nMore."),
            ("q/w.txt", prose(1, 3000)), ("top.txt", ""), (None, "x")]
    got = {r.path: (r.license, r.origin) for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got["a/x.txt"] == ("MIT", "directory") and got["a/b/c/y.txt"] == ("Apache-2.0", "directory")
    assert got["a/b/z.txt"] == ("CC-BY-NC-4.0", "text") and got["a/LICENSE"] == ("MIT", "text")
    assert got["q/w.txt"] == got["top.txt"] == got[None] == (None, None)


def test_licenses_of_headers_and_licence_files(spark):
    gnu = ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General "
           "Public License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your "
           "option) any later version.\n#\n# This program is distributed in the hope that it will be useful,\n# but WITHOUT "
           "ANY WARRANTY.")
    title = "GNU {}GENERAL PUBLIC LICENSE\n   Version {}\n\n Copyright (C) Free Software Foundation, Inc.\n\n" + prose(7, 900)
    texts = {name: text for name, text in license_texts.HEADERS}
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
              "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
              "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
              "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.")
    expected = {
        "GPL-3.0-or-later": "# " + gnu.format("", 3), "GPL-2.0-or-later": "# " + gnu.format("", 2),
        "LGPL-3.0-or-later": "# " + gnu.format("Lesser ", 3), "AGPL-3.0-or-later": "# " + gnu.format("Affero ", 3),
        "GPL-3.0-only": title.format("", "3, 29 June 2007") + "\n\n" + gnu.format("", 3),
        "LGPL-3.0-only": "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Apache-2.0": apache, "MIT": "MIT License Copyright (c) 2020 A. Person " + texts["MIT"],
        "ISC": "ISC License\n\nCopyright 2020 A. Person\n\n" + texts["ISC"].replace(". THE", ".\n\nTHE"),
        "BSD-2-Clause": re.sub(r" (?=\d\. |THIS)", "\n\n", texts["BSD-2-Clause"]),
        "BSD-3-Clause": re.sub(r" (?=\d\. |THIS)", "\n\n", texts["BSD-3-Clause"]),
    }
    common = "this is the program that you can use or copy and it will be of use to any person in the end with all its files "
    rows = [*((f"{name}/LICENSE", text) for name, text in expected.items()), *((f"{name}/code.py", "x = 1") for name in expected),
            ("gnu/a.txt", "See the GNU General Public License for more details."),
            *((f"other/{k}", common + prose(k, 60)) for k in range(300))]
    got = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {name: got[f"{name}/LICENSE"] for name in expected} == {name: name for name in expected}
    assert {name: got[f"{name}/code.py"] for name in expected} == {name: name for name in expected}
    assert got["gnu/a.txt"] is None and not any(got[f"other/{k}"] for k in range(300))
