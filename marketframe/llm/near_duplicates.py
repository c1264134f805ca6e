"""Near-duplicate texts: all pairs whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

The join follows the chosen-path method (Christiani and Pagh, "Set Similarity
Search Beyond MinHash", 2017; Christiani, Pagh and Sivertsen, "Scalable and Robust
Set Similarity Join", 2018). Each run splits the collection again and again on
tokens sampled from the sets, so sets stay together only while they share the
sampled tokens; small buckets are then compared by brute force. Runs are repeated
until a pair at the threshold is found with the target probability.

1. Texts with equal word sequences become one class before anything is compared.
2. Buckets compare short sketches and link classes that may be similar.
3. The groups these links form are checked on their full shingle sets.

Buckets and groups of any size are cut into blocks, and each pair of blocks is a
separate piece of work, so no task holds a whole group and no pair is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.batches import text_pieces
from marketframe.llm.components import components
from marketframe.llm.tables import written
from marketframe.llm.words import WordHasher, constants, mix, shingles

THRESHOLD = 0.8
RECALL = 0.999
DEPTH = 3
SKETCH = 64
BLOCK_SETS = 1_000
BLOCK_WORDS = 1_000_000

_MULTIPLIERS = constants(SKETCH, 3)
_SIGNATURE = "doc_id long, first long, second long, n_words long, sketch binary, paths array<long>"


def runs_for(recall: float, threshold: float = THRESHOLD, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold has shared a bucket with the given probability.

    A set follows 1/threshold sampled tokens per level: always one, and a second
    one with the remaining probability. A pair stays together along a token that
    both sets have, so its survival is that of a branching process.
    """
    second = 1 / threshold - 1
    together = 1.0
    for _ in range(depth):
        lost = 1 - threshold * together
        together = 1 - ((1 - second) * lost + second * lost**2)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def sketches(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SKETCH min-wise samples of each non-empty set of hashes."""
    out = np.empty((len(offsets) - 1, SKETCH), np.uint64)
    at = 0
    while at < len(out):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + 32_768)) - 1)
        own, starts = values[offsets[at]:offsets[to]], offsets[at:to] - offsets[at]
        for k in range(SKETCH):
            out[at:to, k] = np.minimum.reduceat(own * _MULTIPLIERS[k], starts)
        at = to
    return mix(out)


def chosen_paths(sketch: np.ndarray, runs: int, threshold: float, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves each set reaches in all runs: the row of the set, and the hash of the path."""
    rows = np.repeat(np.arange(len(sketch)), runs)
    path = np.tile(constants(runs, 5), len(sketch))
    second = np.uint64(int((1 / threshold - 1) * 2**32))
    for _ in range(depth):
        draw = mix(path)
        one = (draw % np.uint64(SKETCH)).astype(np.int64)
        other = (one + 1 + ((draw >> np.uint64(8)) % np.uint64(SKETCH - 1)).astype(np.int64)) % SKETCH
        also = (draw >> np.uint64(32)) < second
        token = np.concatenate([one, other[also]])
        rows, path = np.concatenate([rows, rows[also]]), np.concatenate([path, path[also]])
        path = mix(path + mix(sketch[rows, token] + token.astype(np.uint64)))
    return rows, path


def _signer(runs: int, threshold: float, depth: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in text_pieces(batches, 1):
            words, offsets = hasher(batch.column(1))
            full = np.flatnonzero(np.diff(offsets))
            if not len(full):
                continue
            starts = offsets[:-1][full]
            place = np.arange(len(words), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
            first = np.add.reduceat(mix(words + place), starts)
            second = np.add.reduceat(mix(words ^ mix(place + np.uint64(99))), starts)
            values, sets = shingles(words, offsets)
            sketch = sketches(values, np.concatenate([sets[:-1][full], sets[-1:]]))
            rows, path = chosen_paths(sketch, runs, threshold, depth)
            order = np.argsort(rows, kind="stable")
            bounds = np.searchsorted(rows[order], np.arange(len(full) + 1)).astype(np.int32)
            short = (sketch & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(full)), pa.array(first.view(np.int64)), pa.array(second.view(np.int64)),
                pa.array(np.diff(offsets)[full]), pa.array([r.tobytes() for r in short], pa.binary()),
                pa.ListArray.from_arrays(pa.array(bounds), pa.array(path[order].view(np.int64)))],
                ["doc_id", "first", "second", "n_words", "sketch", "paths"])
    return sign


def in_blocks(members: DataFrame, key: str, blocks: str) -> DataFrame:
    """Give each member of a group the pairs of blocks it takes part in, as columns i <= j; own is its block.

    blocks names the column with the group's number of blocks. A member of one of n
    blocks is copied n times, whatever the size of the group.
    """
    own = members.withColumn("own", F.pmod(F.xxhash64("rep"), F.col(blocks)))
    return (own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("other", blocks)
            .repartition(F.col(key), F.col("i"), F.col("j")).sortWithinPartitions(key, "i", "j", "rep"))


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The rows of each group in turn, from batches sorted by their first columns."""
    left: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        changed = np.zeros(batch.num_rows, bool)
        for column in columns:
            changed[1:] |= column[1:] != column[:-1]
        if left:
            changed[0] = any(left[-1].column(k)[-1] != batch.column(k)[0] for k in range(keys))
        cuts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for at, to in zip(cuts, cuts[1:]):
            if at and left or left and changed[0]:
                yield pa.Table.from_batches(left)
                left = []
            if to > at:
                left.append(batch.slice(at, to - at))
    if left:
        yield pa.Table.from_batches(left)


def forest(linked: np.ndarray) -> np.ndarray:
    """The least index of each item's component, from a symmetric matrix of links."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        least = np.where(linked, label, len(label)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare_sketches(least: int):
    """Link the sets of each bucket whose sketches agree in at least `least` places."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 3):
            if group.num_rows < 2:
                continue
            rep, own = group.column("rep").to_numpy(), group.column("own").to_numpy()
            sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
            linked = np.empty((len(rep), len(rep)), bool)
            for at in range(0, len(rep), 64):
                linked[at:at + 64] = (sketch[at:at + 64, None] == sketch).sum(axis=2, dtype=np.uint8) >= least
            if own[0] != own[-1] or (own != own[0]).any():
                linked &= own[:, None] != own
            root = forest(linked)
            moved = root != np.arange(len(rep))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(rep[moved]), pa.array(rep[root[moved]])], ["a", "b"])
    return compare


def _verify(threshold: float):
    """Exact similarities within each piece of work: a forest of the links, and every class's linked copies."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for group in groups(batches, 3):
            rep, own, copies = (group.column(c).to_numpy() for c in ("rep", "own", "copies"))
            fresh = np.concatenate([[True], rep[1:] != rep[:-1]])
            if fresh.sum() < 2:
                continue
            group, rep, own, copies = group.filter(pa.array(fresh)), rep[fresh], own[fresh], copies[fresh]
            values, offsets = shingles(*hasher(group.column("text").combine_chunks()))
            sets = [np.unique(values[a:b]) for a, b in zip(offsets, offsets[1:])]
            size = np.array([len(s) for s in sets])
            order = np.argsort(size, kind="stable")
            ids = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)[1]
            size, own, rep, copies = size[order], own[order], rep[order], copies[order]
            at = np.concatenate([[0], np.cumsum(size)])
            has = np.zeros(ids.max() + 1, np.int32)
            across = (own != own[0]).any()
            parent, links = np.arange(len(rep)), np.zeros(len(rep), np.int64)

            def root(k: int) -> int:
                while parent[k] != k:
                    parent[k] = parent[parent[k]]
                    k = parent[k]
                return k

            for k in range(len(rep) - 1):
                to = int(np.searchsorted(size, size[k] / threshold, "right"))
                if to <= k + 1:
                    continue
                has[ids[at[k]:at[k + 1]]] = 1
                shared = np.add.reduceat(has[ids[at[k + 1]:at[to]]], at[k + 1:to] - at[k + 1])
                has[ids[at[k]:at[k + 1]]] = 0
                similar = shared >= threshold * (size[k] + size[k + 1:to] - shared) - 1e-9
                if across:
                    similar &= own[k + 1:to] != own[k]
                found = np.flatnonzero(similar) + k + 1
                links[k] += copies[found].sum()
                links[found] += copies[k]
                for f in found:
                    a, b = root(k), root(f)
                    parent[max(a, b)] = min(a, b)
            top = np.array([root(k) for k in range(len(rep))])
            some = links > 0
            if some.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rep[some]), pa.array(rep[top[some]]), pa.array(links[some])], ["a", "b", "links"])
    return verify


def near_duplicates(spark: SparkSession, docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL,
                    depth: int = DEPTH) -> DataFrame:
    """Group near-duplicate texts and count each document's links.

    Returns one row per input row: doc_id, class_id (the least doc_id of the group
    that links connect) and n_links (other documents whose text has a Jaccard
    similarity of at least the threshold). Texts with equal words count as links of
    each other. Null texts and texts without a word link to nothing and keep a class
    of their own. Texts under five words are one shingle. A repeated row is a copy;
    rows that share a doc_id share a class. An empty table gives no rows. Columns
    other than doc_id and text are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    runs = runs_for(recall, threshold, depth)
    signed = written(spark, docs.where("doc_id is not null").mapInArrow(_signer(runs, threshold, depth), _SIGNATURE),
                     "signatures")
    same = written(spark, signed.groupBy("first", "second").agg(
        F.min("doc_id").alias("rep"), F.count("doc_id").alias("copies"), F.first("n_words").alias("n_words"),
        F.first("sketch").alias("sketch"), F.first("paths").alias("paths")), "classes")

    leaves = same.select("rep", F.explode("paths").alias("path")).distinct()
    shared = (leaves.groupBy("path").agg(F.count("rep").alias("n")).where("n > 1")
              .withColumn("blocks", F.ceil(F.col("n") / BLOCK_SETS)).drop("n"))
    members = leaves.join(shared, "path").join(same.select("rep", "sketch"), "rep")
    # A sketch place agrees with the probability of the similarity; five standard deviations below are let through.
    least = math.floor(SKETCH * threshold - 5 * math.sqrt(SKETCH * threshold * (1 - threshold)))
    maybe = (in_blocks(members, "path", "blocks").select("path", "i", "j", "own", "rep", "sketch")
             .mapInArrow(_compare_sketches(least), "a long, b long"))
    candidates = written(spark, components(spark, maybe), "candidates")

    weight = same.select(F.col("rep").alias("id"), "n_words", "copies")
    sized = candidates.join(weight, "id")
    sums = sized.groupBy("component").agg(F.ceil(F.sum("n_words") / BLOCK_WORDS).alias("blocks"))
    work = (sized.join(sums, "component").select("component", "blocks", "copies", F.col("id").alias("rep"))
            .join(docs.withColumnRenamed("doc_id", "rep"), "rep"))
    checked = written(spark, in_blocks(work, "component", "blocks")
                      .select("component", "i", "j", "own", "rep", "copies", "text")
                      .mapInArrow(_verify(threshold), "a long, b long, links long"), "verified")

    classes = components(spark, checked).withColumnRenamed("id", "rep")
    links = checked.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    found = same.select("first", "second", "rep", "copies").join(classes, "rep", "left").join(links, "rep", "left")
    result = signed.select("doc_id", "first", "second").join(found, ["first", "second"]).select(
        "doc_id", F.coalesce("component", "rep").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    wordless = docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]"))
    unnamed = docs.where("doc_id is null").select("doc_id", "text")
    return result.unionByName(wordless.where("doc_id is not null").unionByName(unnamed).select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, **options: float) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the least doc_id, with all its columns.

    Rows are told apart by their place in a written copy of the table, so texts that
    share a doc_id or have none are compared like all others. A null doc_id comes after
    all others, and of rows with the same doc_id the first one stays. A repeated row is
    a near duplicate of its copy. All documents without a word are kept.
    """
    row = "_row"
    while row in (c.lower() for c in docs.columns):
        row += "_"
    rows = written(spark, docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    found = near_duplicates(spark, rows.select(F.col(row).alias("doc_id"), "text"), **options).where("n_links > 0")
    linked = written(spark, found.select(F.col("doc_id").alias(row), "class_id").join(rows.select(row, "doc_id"), row),
                     "linked")
    first = linked.groupBy("class_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(row).alias("row")))["row"].alias(row))
    return rows.join(linked.join(first, row, "left_anti"), row, "left_anti").drop(row)
