"""Token ids as Parquet files that can be read in part.

Each row holds a document's ids as a list column. Ids are dictionary-encoded (a
vocabulary fits one dictionary page), document ids and positions delta-encoded. Row
groups are small, and pages carry an index, so a reader can take the metadata alone or
the tokens of a few documents. The files are in order: their rows, one file after the
other, are the token stream.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.batches import text_pieces
from marketframe.session import new_work_dir

END_ID = 0
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1_000
CACHED_WORDS = 300_000
LINES_AT_ONCE = 10_000

# A space before any other character always starts a new token. In UTF-8, white space besides ASCII begins with the
# bytes c2, e1, e2 or e3; of the characters that begin so too, only frequent ones are told apart, as a missing cut does no harm.
_WORD_START = rb" ([^\s\x0b\x1c-\x1f\xc2\xe1-\xe3]|\xc2[^\x85\xa0]|\xe2\x80[\x90-\xa7]|\xe3[^\x80])"
_CUT = b"\xff"      # a byte that no UTF-8 text holds
_PLAIN = re.compile(r" ?\S+(?:\n\S+)*")


class Encoder:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Byte-level BPE never joins characters across the space that starts a word, so a text
    is cut there and each different piece is encoded by the library once and remembered. When
    CACHED_WORDS new pieces have come together, those not used since the last time are forgotten.
    """

    def __init__(self, vocabulary: str) -> None:
        # One thread per task: Spark has given every core its own task, and more threads cost more than they bring here.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        (self.line_break,) = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.before = {}, self.known
        cut = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.binary()), pattern=_WORD_START, replacement=_CUT + rb" \1")
        pieces = pc.split_pattern(cut, pattern=_CUT)
        coded = pieces.values.dictionary_encode()
        different = coded.dictionary.cast(pa.string()).to_pylist()
        self._learn(different)
        ids = [self.known[piece] for piece in different]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32) // 4
        joined = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32))).take(coded.indices)
        return pa.ListArray.from_arrays(joined.offsets.take(pieces.offsets), joined.values)

    def _learn(self, pieces: list[str]) -> None:
        """Make sure that the ids of these pieces are known."""
        missing = [piece for piece in pieces if piece not in self.known]
        self.known.update((piece, self.before[piece]) for piece in missing if piece in self.before)
        self._learn_lines([piece for piece in missing if piece not in self.known and _PLAIN.fullmatch(piece)])
        others = [piece for piece in missing if piece not in self.known]
        for piece, encoding in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[piece] = array("i", encoding.ids).tobytes()

    def _learn_lines(self, pieces: list[str]) -> None:
        """Encode pieces without inner white space but single line breaks as the lines of one text, which costs a
        fraction of a call for each.

        A line break between other characters is a token of its own, so the ids are cut there.
        """
        for start in range(0, len(pieces), LINES_AT_ONCE):
            lines = pieces[start:start + LINES_AT_ONCE]
            ids = np.array(self.tokenizer.encode_batch_fast(["\n".join(lines)], add_special_tokens=False)[0].ids, np.int32)
            data, ends = ids.tobytes(), [*(np.flatnonzero(ids == self.line_break) * 4).tolist(), len(ids) * 4]
            at, line = 0, -1
            for piece in lines:
                line += 1 + piece.count("\n")
                self.known[piece] = data[at:ends[line]]
                at = ends[line] + 4


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """Spark gives a Python worker one task after another, and each starts with the words of those before."""
    return Encoder(vocabulary)


def _encode(vocabulary: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, at = _encoder(vocabulary), TaskContext.get().partitionId(), 0
        for batch in text_pieces(batches, 1):
            own = encoder(batch.column(1))
            ends = own.offsets.to_numpy()
            ids = np.insert(own.values.to_numpy(), ends[1:], end_id)
            ends = ends + np.arange(len(ends), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(own), shard, np.int32)), pa.array(at + ends[:-1].astype(np.int64)),
                 pa.array(np.diff(ends).astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                ["doc_id", "shard", "shard_start", "n_tokens", "ids"])
            at += int(ends[-1])
    return encode


def write_token_files(spark: SparkSession, docs: DataFrame, vocabulary_file: str, order: list[Column] | None = None,
                      end_id: int = END_ID, path: str | None = None) -> str:
    """Encode every whole text, append end_id to each, and write the ids in order; returns the folder.

    The order is ascending doc_id unless another is given. A null text is empty and has
    the end id alone. Repeated rows are written again, next to each other. The name of a
    special token in a text gives the id of that token. Other columns are ignored.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    path = path or new_work_dir(spark, "tokens")
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                          F.struct(*(order or [F.col("doc_id")])).alias("_order"))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = ordered.repartitionByRange(width, "_order").sortWithinPartitions("_order").select("doc_id", "text")
    (ranged.mapInArrow(_encode(vocabulary, end_id),
                       "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.row.count.limit", PAGE_ROWS)
     .option("parquet.writer.version", "PARQUET_2_0").option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#shard_start", "false").option("compression", "zstd").parquet(path))
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: doc_id, start (ids before it in the whole stream), n_tokens, ids.

    Columns that are not used are not read, so counts and positions cost no token bytes.
    """
    rows = spark.read.schema("doc_id long, shard int, shard_start long, n_tokens long, ids array<int>").parquet(path)
    # One row per written file.
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(starts), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        values, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Per document of read_token_files: doc_id, start, n_tokens, and the CRC-32 of its ids as 32-bit little-endian integers."""
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
