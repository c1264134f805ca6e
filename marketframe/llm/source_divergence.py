"""Source divergence audit: how the word use of each source differs from the others of its language.

Every source has a column of word counts over the vocabulary of its language. Comparing
all pairs of columns word by word would repeat the same little sum for the many words
that are equally rare in both, so the columns are kept as runs: the vocabulary is
reordered until words with equal counts stand together, every column is run-length
encoded, and a pair is compared once per piece between the run boundaries of both,
times the length of the piece. A vocabulary is cut into blocks of bounded size, whose
sums add up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.batches import text_pieces
from marketframe.llm.tables import written

LEAST_DOCUMENTS = 3
TOP_TERMS = 200
BLOCK_COUNTS = 1_000_000
COUNTED_TERMS = 400_000
ORDERING_COLUMNS = 8

# A term is a run of ASCII letters and characters beyond ASCII; only ASCII letters are lower-cased.
_TERM_BYTES = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                     coalesce(text, '') AS text FROM documents),
words AS (SELECT id, lang, source, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 3),
used AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT g.*, coalesce((SELECT sum(n) FROM used u WHERE u.lang = g.lang AND u.source = g.source), 0)
                  + (SELECT count(*) FROM kept k WHERE k.lang = g.lang) AS total
           FROM (SELECT DISTINCT lang, source FROM docs) g),
shares AS (SELECT g.lang, g.source, k.term, coalesce(u.n, 0) AS n,
                  CAST(1 + 1000000000::HUGEINT * (coalesce(u.n, 0) + 1) // g.total AS HUGEINT) AS p,
                  CAST(1 + 1000000000::HUGEINT * (k.n + 1) // (sum(k.n) OVER (PARTITION BY g.lang, g.source)
                       + count(*) OVER (PARTITION BY g.lang, g.source)) AS HUGEINT) AS whole
           FROM groups g JOIN kept k USING (lang) LEFT JOIN used u USING (lang, source, term)),
pairs AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
          FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
          UNION ALL
          SELECT lang, source, 'term', term, (p - whole) * (p - whole) // whole FROM shares WHERE n > 0 AND p > whole)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term per language and source, summed up over about COUNTED_TERMS terms."""
    def counted() -> pa.RecordBatch:
        rows = [(lang, source, term.decode("utf-8", "replace"), n, documents[lang, source][term])
                for (lang, source), terms in uses.items() for term, n in terms.items()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
            ["lang", "source", "term", "n", "documents"])

    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for batch in text_pieces(batches, 2):
        for lang, source, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
            terms = text.translate(_TERM_BYTES).split()
            if terms:
                uses[lang, source].update(terms)
                documents[lang, source].update(set(terms))
        if sum(map(len, uses.values())) > COUNTED_TERMS:
            yield counted()
            uses.clear()
            documents.clear()
    if uses:
        yield counted()


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The vocabulary: lang, term, and the count of the term in each source that uses it (array of source, n)."""
    partial = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        _count_terms, "lang string, source string, term string, n long, documents long")
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (partial.repartition(width, "lang", "term")
            .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"),
                                         F.sum("documents").alias("documents"))
            .where(F.col("documents") >= least_documents).drop("documents"))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10^9 (count + 1) / total), exact for totals up to 9 * 10^15."""
    out, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // total, rest * 1000 % total
    return out + 1


def encode_runs(places: np.ndarray, values: np.ndarray, filler: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode a sparse column: where each run begins, and its value.

    places are ascending; the other places up to size hold the filler.
    """
    after = places + 1
    gaps = after[np.concatenate([after[:-1] != places[1:], after[-1:] < size])]
    lead = np.zeros(int(size > 0 and (not len(places) or places[0] > 0)), np.int64)
    starts = np.concatenate([lead, places, gaps])
    held = np.concatenate([np.full(len(lead), filler), values, np.full(len(gaps), filler)])
    order = np.argsort(starts, kind="stable")
    starts, held = starts[order], held[order]
    new = np.ones(len(starts), bool)
    new[1:] = held[1:] != held[:-1]
    return starts[new], held[new]


def compare_runs(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], size: int) -> tuple[int, int]:
    """Divergence of column a from b and of b from a: the sum of floor((p - q)^2 / q) over all places."""
    if not size:
        return 0, 0
    cuts = np.union1d(a[0], b[0])
    length = np.diff(cuts, append=size)
    p = a[1][np.searchsorted(a[0], cuts, "right") - 1]
    q = b[1][np.searchsorted(b[0], cuts, "right") - 1]
    square = (p - q) ** 2
    return int((square // q * length).sum()), int((square // p * length).sum())


def _cluster(term: np.ndarray, source: np.ndarray, n: np.ndarray, size: int, sources: int) -> np.ndarray:
    """The new place of each term: sorted by the counts of the most used sources, then by all counts together."""
    weight = np.random.default_rng(0).integers(1, 1 << 62, sources)
    whole = np.zeros(size, np.int64)
    np.add.at(whole, term, n * weight[source])
    keys = [whole]
    for s in np.argsort(np.bincount(source, minlength=sources))[-ORDERING_COLUMNS:]:
        column = np.zeros(size, np.int64)
        column[term[source == s]] = n[source == s]
        keys.append(column)
    place = np.empty(size, np.int64)
    place[np.lexsort(keys)] = np.arange(size)
    return place


def _compare_block(table: pa.Table) -> pa.Table:
    """Divergences of all pairs of sources over one block of a vocabulary."""
    table = table.combine_chunks()
    is_head = pc.is_valid(table["vocabulary"])
    head = table.filter(is_head).slice(0, 1).to_pylist()[0]
    names, totals = [c["source"] for c in head["counts"]], [c["n"] + head["vocabulary"] for c in head["counts"]]
    lists = table.filter(pc.invert(is_head))["counts"].combine_chunks()
    size, flat = len(lists), lists.flatten()
    term = np.repeat(np.arange(size), lists.value_lengths().to_numpy(zero_copy_only=False))
    source = pc.index_in(flat.field("source"), value_set=pa.array(names, pa.string())).to_numpy(zero_copy_only=False)
    n = flat.field("n").to_numpy(zero_copy_only=False)
    place = _cluster(term, source, n, size, len(names))[term]
    order = np.lexsort([place, source])
    place, n, ends = place[order], n[order], np.searchsorted(source[order], np.arange(len(names) + 1))
    runs = [encode_runs(place[a:b], shares(n[a:b], total), int(shares(np.zeros(1, np.int64), total)[0]), size)
            if size else (place, n) for a, b, total in zip(ends, ends[1:], totals)]
    rows = []
    for i, name in enumerate(names):
        for j in range(i):
            there, back = compare_runs(runs[i], runs[j], size)
            rows += [(head["lang"], name, names[j], there), (head["lang"], names[j], name, back)]
    return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate(
        (pa.string(), pa.string(), pa.string(), pa.int64()))], ["lang", "source", "item", "value"])


def _share(n: Column, total: Column) -> Column:
    """The same share as ``shares``, as a column."""
    wide = (n + 1).cast("decimal(19,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", wide, total.cast("decimal(19,0)")) + 1


def source_divergence(spark: SparkSession, docs: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the word use of every source with the others of its language: lang, source, part, item, value, rank.

    Part ``pair`` has a row for each other source of the language, most different first;
    part ``term`` the top_terms terms that the source uses most beyond the language as a whole. Terms
    in fewer than least_documents documents of the language do not count. A null text,
    lang or source is empty text. A repeated row is a document again. Sources without
    terms are compared too; a language without kept terms has divergences of 0, and an
    empty table gives no rows. Other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = written(spark, term_counts(docs, least_documents), "terms")
    uses = terms.select("lang", "term", F.explode("counts").alias("use")).select("lang", "term", "use.source", "use.n")
    sizes = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum(F.size("counts")).alias("entries"))
    sums = uses.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = written(spark, docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left")
                     .join(sizes, "lang", "left").na.fill(0), "sources")

    blocks = F.ceil((F.max("entries") + 1) / BLOCK_COUNTS).cast("int").alias("blocks")
    heads = groups.groupBy("lang").agg(blocks, F.max("vocabulary").alias("vocabulary"),
                                       F.collect_list(F.struct("source", "n")).alias("counts"))
    parts = terms.join(heads.select("lang", "blocks"), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"),
        F.lit(None).cast("long").alias("vocabulary"), "counts")
    heads = heads.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "vocabulary", "counts")
    pairs = (parts.unionByName(heads).groupBy("lang", "block")
             .applyInArrow(_compare_block, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    wholes = groups.groupBy("lang").agg((F.sum("n") + F.max("vocabulary")).alias("whole_total"))
    totals = groups.join(wholes, "lang").select("lang", "source", (F.col("n") + F.col("vocabulary")).alias("total"), "whole_total")
    whole = F.aggregate("counts", F.lit(0).cast("long"), lambda total, use: total + use["n"]).alias("whole_n")
    used = terms.select("lang", "term", whole, F.explode("counts").alias("use")).select(
        "lang", "term", "whole_n", "use.source", "use.n").join(totals, ["lang", "source"])
    p, q = _share(F.col("n"), F.col("total")), _share(F.col("whole_n"), F.col("whole_total"))
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q"))
    typical = used.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where(
        "p > q").select("lang", "source", "item", value.alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("part", F.lit(name)).withColumn("rank", F.row_number().over(order))
              for name, part in (("pair", pairs), ("term", typical))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms)).select(
        "lang", "source", "part", "item", "value", "rank")
