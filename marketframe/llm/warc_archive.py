"""WARC records in ZIP packages, written by many tasks and read back by byte range.

Each package holds a stored (uncompressed) member with the records, each compressed on
its own, and a stored index of their places. A reader parses the package's central
directory, ZIP64 fields included, finds the members inside the file, and reads single
records by range, without unpacking anything.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.batches import text_pieces
from marketframe.llm.tables import open_store, written
from marketframe.session import new_work_dir

RECORDS, INDEX = "archive/records.warc.gz", "indexes/index.jsonl"
RANGE_RECORDS = 500
RECORDS_PER_TASK = 20_000
LEAST_REVISIT_BYTES = 0
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(urn: str) -> int | None:
    return int(urn[10:-1]) if urn[10:-1] else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit with the HTTP headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": page_urn(page_id),
            "WARC-Target-URI": "".join((url or "").split()) or page_urn(page_id)[1:-1],
            "WARC-Payload-Digest": "sha1:" + digest(payload), "Content-Type": "application/http; msgtype=response",
            "Content-Length": str(len(block))}
    if refers_to is not None:
        head |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": page_urn(refers_to)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    packed = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packed.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packed.flush()


def parse_record(packed: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one compressed record."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member begins in a ZIP file, and its length."""
    size = file.size()
    file.seek(max(0, size - 65_557))
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of a central directory: not a ZIP file, or cut short")
    count, length, at = struct.unpack("<10xHII", tail[end:end + 20])
    locator = tail[end - 20:end] if end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        file.seek(struct.unpack("<8xQ4x", locator)[0])
        count, length, at = struct.unpack("<32xQQQ", file.read(56))
    file.seek(at)
    directory, members, place = file.read(length), {}, 0
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_comment, start = struct.unpack(
            "<10xH8xIIHHH8xI", directory[place:place + 46])
        name = directory[place + 46:place + 46 + n_name].decode()
        extra, wide = directory[place + 46 + n_name:place + 46 + n_name + n_extra], b""
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            wide, extra = (extra[4:4 + n], b"") if kind == 1 else (wide, extra[4 + n:])
        values = [v for (v,) in struct.iter_unpack("<Q", wide[:len(wide) // 8 * 8])]
        full = values.pop(0) if full == 0xFFFFFFFF else full
        packed = values.pop(0) if packed == 0xFFFFFFFF else packed
        start = values.pop(0) if start == 0xFFFFFFFF else start
        if method == zipfile.ZIP_STORED:
            file.seek(start + 26)
            members[name] = (start + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
        place += 46 + n_name + n_extra + n_comment
    return members


def _write_packages(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        name, places, at = f"{path}/{uuid.uuid4().hex}.zip", [], 0
        batches = text_pieces(batches, 2)
        first = next(batches, None)
        if first is None:
            return
        with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                while first is not None:
                    for page_id, url, html, refers_to in zip(*(first.column(k).to_pylist() for k in range(4))):
                        record = warc_record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), refers_to)
                        records.write(record)
                        places.append((at, len(record)))
                        at += len(record)
                    first = next(batches, None)
            # One line for each run of records, so that a reader's tasks can share a package.
            runs = [places[k:k + RANGE_RECORDS] for k in range(0, len(places), RANGE_RECORDS)]
            package.writestr(INDEX, "".join(json.dumps({"offset": r[0][0], "lengths": [n for _, n in r]}) + "\n" for r in runs))
        yield pa.RecordBatch.from_arrays([pa.array([name.rsplit("/", 1)[1]]), pa.array([len(places)], pa.int64())],
                                         ["package", "records"])
    return write


def write_archives(spark: SparkSession, pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> tuple[str, DataFrame]:
    """Write a WARC record per page; returns the folder and the table of its packages (package, records).

    Of pages with equal payloads of at least least_bytes bytes, the one with the largest
    page_id is a response and the others revisit it. A null html is an empty payload; a
    null page_id is kept. A
    repeated row becomes a record again. Only packages in the returned table count: a
    task that was lost may have left another file.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("sha", F.sha1("html"))
    copies = (pages.where(F.octet_length("html") >= least_bytes).groupBy("sha")
              .agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    marked = pages.join(copies, "sha", "left").select(
        "page_id", "url", "html", F.when(F.col("newest") != F.col("page_id"), F.col("newest")).alias("refers_to"))
    folder = new_work_dir(spark, "archives")
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    return folder, written(spark, marked.mapInArrow(_write_packages(folder), "package string, records long"), "packages")


def _read_index(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for package in batch.column(0).to_pylist():
                with store.open_input_file(f"{path}/{package}") as file:
                    members = zip_members(file)
                    start, length = members[INDEX]
                    file.seek(start)
                    runs = [json.loads(line) for line in file.read(length).splitlines()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([package] * len(runs)), pa.array([members[RECORDS][0] + r["offset"] for r in runs], pa.int64()),
                         pa.array([r["lengths"] for r in runs], pa.list_(pa.int64()))], ["package", "start", "lengths"])
    return read


def _read_records(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for package, start, lengths in zip(*(batch.column(k).to_pylist() for k in range(3))):
                rows = []
                with store.open_input_file(f"{path}/{package}") as file:
                    file.seek(start)
                    for length in lengths:
                        fields, http, payload = parse_record(file.read(length))
                        refers_to = fields.get("WARC-Refers-To")
                        rows.append((page_of(fields["WARC-Record-ID"]), int(http["Content-Length"]),
                                     fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"],
                                     page_of(refers_to) if refers_to else None, payload if refers_to is None else None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string(),
                                                                 pa.int64(), pa.binary()))],
                    ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
    return read


def read_archives(folder: str, packages: DataFrame) -> DataFrame:
    """All records of the packages: page_id, payload_bytes, payload_digest, record_type, refers_to and payload.

    Indexes are read first, then runs of records are dealt out to tasks. payload is null
    for a revisit, whose content its response holds.
    """
    runs = packages.select("package").mapInArrow(_read_index(folder), "package string, start long, lengths array<long>")
    # The index is small, so the number of tasks follows the records it points to.
    records = packages.agg(F.sum("records")).first()[0] or 0
    width = max(int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions")), records // RECORDS_PER_TASK)
    return runs.repartition(width, "package", "start").mapInArrow(_read_records(folder), """
        page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary""")
