"""Versioned Parquet tables.

A table is two folders under its root:

* ``data/write=<token>/<partition directories>`` holds the rows each write added;
* ``_loads/<number>.json`` holds one record per finished write.

A replacing load starts a new chain; an append continues the previous chain; a
partition overwrite continues it but hides the rows of earlier loads in the
partitions it names. Version ``v`` is the chain ending at load ``v``.

Rows are written first, under a name of their own. The record is then moved to
the next free number, which the file system grants to one writer only, so any number of
writers can append at the same time and readers see whole loads. Only load records
ever reach the driver; rows stay on executors.
"""

from __future__ import annotations

import json
import shutil
import threading
import uuid
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Paths this process created; upkeep deletes nothing else.
_CREATED: set[str] = set()

# Local file systems have no move that fails if the target exists, so writers of one process take turns.
_COMMIT = threading.Lock()


class VersionError(ValueError):
    """A version or instant that the table's history cannot serve."""


class TableNotFound(FileNotFoundError):
    """The table has no finished load."""


class WriteConflict(RuntimeError):
    """The table changed since the rows of a rewriting load were read."""


@dataclass
class Load:
    load_id: int
    base_load_id: int
    loaded_at: datetime
    operation: str
    row_count: int
    schema_json: str
    partition_cols: list[str]
    replaced_json: str | None = None
    source: str | None = None
    batch_id: int | None = None
    folder: str = ""
    expired: bool = field(default=False)

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema_json))

    def as_json(self) -> str:
        kept = {k: v for k, v in asdict(self).items() if k not in ("load_id", "expired")}
        return json.dumps(kept | {"loaded_at": self.loaded_at.isoformat()})

    @staticmethod
    def from_json(load_id: int, text: str) -> Load:
        kept = json.loads(text)
        return Load(load_id, **kept | {"loaded_at": datetime.fromisoformat(kept["loaded_at"])})


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _to_utc_naive(ts: datetime | str) -> datetime:
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts


def _is_local(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


class Store:
    """The few file operations that load records need, on any file system Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm = spark.sparkContext._jvm
        self.gateway = spark.sparkContext._gateway
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.files = self.path(root).getFileSystem(conf)
        self.context = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.files.getUri(), conf)

    def path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(name)

    def names(self, folder: str) -> list[str]:
        if not self.files.exists(self.path(folder)):
            return []
        return sorted(s.getPath().getName() for s in self.files.listStatus(self.path(folder)))

    def put(self, name: str, text: str) -> None:
        out = self.files.create(self.path(name), True)
        out.write(bytearray(text.encode()))
        out.close()

    def move_if_free(self, name: str, target: str) -> bool:
        """Give a file its final name unless another file has it."""
        options = getattr(self.jvm.org.apache.hadoop.fs, "Options$Rename")
        try:
            self.context.rename(self.path(name), self.path(target), self.gateway.new_array(options, 0))
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                raise
            return False
        return True

    def delete(self, name: str) -> None:
        self.files.delete(self.path(name), True)


def remove_created(spark: SparkSession, path: str) -> bool:
    """Delete a folder only if this process created it; report whether it was removed."""
    if path not in _CREATED:
        return False
    if _is_local(path):
        shutil.rmtree(_local(path), ignore_errors=True)
    else:
        Store(spark, path).delete(path)
    _CREATED.discard(path)
    return True


def partition_match(cols: list[str], values: list[list]) -> Column:
    """True for rows whose partition columns equal one of the value lists, null equal to null.

    The columns are compared as one text with a set, so many partitions cost no more than a few,
    and the filter still prunes folders.
    """
    def text(value) -> str:
        return "null" if value is None else f"={str(value).lower() if isinstance(value, bool) else value}"
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("null")) for c in cols]
    return F.concat_ws("\x00", *parts).isin(["\x00".join(map(text, own)) for own in values])


def text_partitions(parts: list[str], schema: T.StructType) -> list[str]:
    return [c for c in parts if isinstance(schema[c].dataType, T.StringType)]


def escape_empty(column: str) -> Column:
    """Text as a partition folder can hold it: Spark reads the folder of an empty text as null, so it becomes
    ``~``, and text of tildes alone gets one more."""
    return F.when(F.col(column).rlike("^~*$"), F.concat(F.lit("~"), column)).otherwise(F.col(column)).alias(column)


def unescape_empty(column: str) -> Column:
    return F.when(F.col(column).rlike("^~+$"), F.expr(f"substring(`{column}`, 2)")).otherwise(
        F.col(column)).alias(column)


def keep_small_tasks(spark: SparkSession) -> None:
    """Let adaptive execution keep small partitions apart, as a partitioned write costs time per file more than per byte.

    The setting stays for the session; changing it back after each write would disturb other writes.
    """
    key, size = "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
    if spark.conf.get(key) != size:
        spark.conf.set(key, size)


class LakeTable:
    """One versioned table rooted at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.data_path = f"{self.path}/data"
        self.loads_path = f"{self.path}/_loads"
        self.expired_path = f"{self.path}/_expired"
        self.store = Store(spark, self.path)
        self._loads: dict[int, Load] = {}

    # ----- history -----------------------------------------------------------------
    def exists(self) -> bool:
        return bool(self.history())

    def history(self) -> list[Load]:
        """All finished loads in order, with expiry marks; only records not seen before are read."""
        numbers = [int(n[:-5]) for n in self.store.names(self.loads_path) if n.endswith(".json") and n[0] != "."]
        fresh = [n for n in numbers if n not in self._loads]
        if fresh:
            read = self.spark.read.option("wholetext", True).text([self.record_path(n) for n in fresh]).select(
                F.element_at(F.split(F.input_file_name(), "/"), -1), "value")
            self._loads |= {int(name[:-5]): Load.from_json(int(name[:-5]), text) for name, text in read.collect()}
        for name in self.store.names(self.expired_path):
            if name.isdigit():
                self._loads[int(name)].expired = True
        return [self._loads[n] for n in sorted(numbers)]

    def record_path(self, load_id: int) -> str:
        return f"{self.loads_path}/{load_id:09d}.json"

    def row_count(self, version: int | None = None) -> int:
        """Rows of a version from load metadata (exact unless partitions were overwritten)."""
        v = self.resolve_version(version)
        return sum(ld.row_count for ld in self.chain(v))

    def latest_version(self) -> int:
        h = self.history()
        if not h:
            raise TableNotFound(self.path)
        return h[-1].load_id

    def resolve_version(self, version: int | None = None,
                        timestamp: datetime | str | None = None) -> int:
        """A version number wins over a timestamp; neither means the latest."""
        h = self.history()
        if not h:
            raise TableNotFound(self.path)
        if version is not None:
            if version not in {ld.load_id for ld in h}:
                raise VersionError(f"version {version} is none of the {len(h)} up to {h[-1].load_id}")
            return int(version)
        if timestamp is not None:
            t = _to_utc_naive(timestamp)
            eligible = [ld.load_id for ld in h if ld.loaded_at <= t]
            if not eligible:
                raise VersionError(f"{t} is before the first load of {self.path}")
            return max(eligible)
        return h[-1].load_id

    def chain(self, version: int) -> list[Load]:
        """Loads that version ``version`` reads, oldest first."""
        loads = self.history()
        base = next(ld.base_load_id for ld in loads if ld.load_id == version)
        return [ld for ld in loads if base <= ld.load_id <= version]

    # ----- reading -----------------------------------------------------------------
    def read(self, version: int | None = None, timestamp: datetime | str | None = None) -> DataFrame:
        v = self.resolve_version(version, timestamp)
        chain = self.chain(v)
        gone = [ld.load_id for ld in chain if ld.expired]
        if gone:
            raise VersionError(f"version {v} needs expired loads {gone}")
        return self._rows(chain)

    def read_load(self, load: Load) -> DataFrame:
        """The rows that one load added."""
        return self._rows([load])

    def _rows(self, chain: list[Load]) -> DataFrame:
        head = chain[-1]
        cols = [f.name for f in head.schema.fields]
        folders = [ld for ld in chain if ld.row_count > 0]
        if not folders:
            return self.spark.createDataFrame([], head.schema)
        df = (self.spark.read.schema(T.StructType([*head.schema.fields, T.StructField("write", T.StringType())]))
              .option("basePath", self.data_path).parquet(*[self.load_path(ld) for ld in folders]))
        text = text_partitions(head.partition_cols, head.schema)
        df = df.select(*[unescape_empty(c) if c in text else c for c in df.columns])
        for k, ld in enumerate(chain):
            if ld.replaced_json:
                spec = json.loads(ld.replaced_json)
                hidden = F.col("write").isin([e.folder for e in chain[:k]]) & partition_match(spec["columns"], spec["values"])
                df = df.where(~hidden)
        return df.select(*cols)

    # ----- writing -----------------------------------------------------------------
    def load_path(self, load: Load) -> str:
        return f"{self.data_path}/write={load.folder}"

    def write(self, df: DataFrame, mode: str = "replace", partition_cols: list[str] | None = None,
              operation: str | None = None, loaded_at: datetime | None = None,
              source: str | None = None, batch_id: int | None = None,
              replaced: dict | None = None, max_records_per_file: int | None = None,
              writer_options: dict | None = None, optimize_write: bool = True, after: int | None = None) -> Load:
        """Write ``df`` as a new load; ``mode`` is replace, append or overwrite_partitions.

        With ``optimize_write`` (the default) a partitioned write first
        rebalances rows on the partition columns: adaptive execution gives
        each table partition about one file and splits partitions that are
        larger than the advisory size, instead of every input task writing a
        small file into every partition it sees. Frames already arranged for
        the write (clustered or compacted) pass ``optimize_write=False``.

        A load made of the table's own rows names the version they were read from in
        ``after``; if another load came in since, it is not recorded and ``WriteConflict`` is raised.
        """
        if mode not in ("replace", "append", "overwrite_partitions"):
            raise ValueError(f"unknown write mode {mode!r}")
        if mode == "overwrite_partitions" and not replaced:
            raise ValueError("overwrite_partitions needs the partitions it replaces")
        h = self.history()
        parts = list(partition_cols or [])
        if mode != "replace" and h:
            parts, known = h[-1].partition_cols, [f.name for f in h[-1].schema.fields]
            if sorted(known) != sorted(df.columns):
                raise ValueError(f"append columns {df.columns} differ from table columns {known}")
            df = df.select(*known)
        missing = [c for c in parts if c not in df.columns]
        if missing:
            raise ValueError(f"partition columns {missing} are not in the frame")
        text = text_partitions(parts, df.schema)
        if text:
            df = df.select(*[escape_empty(c) if c in text else F.col(f"`{c}`") for c in df.columns])
        if optimize_write and parts:
            df = df.hint("rebalance", *parts)
        folder = uuid.uuid4().hex
        obs = Observation(f"write_{folder}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if parts:
            writer = writer.partitionBy(*parts)
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
        for k, v in (writer_options or {}).items():
            writer = writer.option(k, v)
        load = Load(-1, -1, _to_utc_naive(loaded_at) if loaded_at else _now(), operation or mode, 0, df.schema.json(), parts,
                    json.dumps(replaced, default=str) if replaced else None, source, batch_id, folder)
        target = self.load_path(load)
        _CREATED.add(target)
        keep_small_tasks(df.sparkSession)
        try:
            writer.parquet(target)
            load.row_count = int(obs.get["rows"])
            return self._record(load, mode, after)
        except BaseException:
            remove_created(self.spark, target)
            raise

    def write_many(self, df: DataFrame, loads: list[Load]) -> list[Load]:
        """Write several loads in one job: ``df`` carries a ``load_id`` column.

        Used for bulk history builds, where a load per day would otherwise be a
        job per day. Each given load's row_count is filled from the data.
        """
        parts = loads[0].partition_cols
        clash = {ld.load_id for ld in self.history()} & {ld.load_id for ld in loads}
        if clash:
            raise ValueError(f"loads {sorted(clash)} already exist")
        token = uuid.uuid4().hex
        text = text_partitions(parts, df.schema)
        rows = df.select(*[escape_empty(c) if c in text else F.col(f"`{c}`") for c in df.columns if c != "load_id"],
                         F.concat(F.lit(f"{token}-"), "load_id").alias("write"))
        # new names only, so appending to the data folder never touches existing files
        rows.write.mode("append").partitionBy("write", *parts).parquet(self.data_path)
        counts = {r["load_id"]: r["count"] for r in df.groupBy("load_id").count().collect()}
        for ld in loads:
            ld.folder = f"{token}-{ld.load_id}"
            _CREATED.add(self.load_path(ld))
            ld.row_count = int(counts.get(ld.load_id, 0))
            ld.schema_json = rows.drop("write").schema.json()
            if not self._claim(ld):
                raise WriteConflict(f"another writer has recorded load {ld.load_id} of {self.path}")
        return loads

    def _claim(self, load: Load) -> bool:
        """Put a load's record under its number; False if another writer was faster."""
        draft = f"{self.loads_path}/.{load.folder}"
        self.store.put(draft, load.as_json())
        if self.store.move_if_free(draft, self.record_path(load.load_id)):
            self._loads[load.load_id] = load
            return True
        self.store.delete(draft)
        return False

    def _record(self, load: Load, mode: str, after: int | None) -> Load:
        """Make a written load the table's next version."""
        with _COMMIT:
            while True:
                h = self.history()
                if after is not None and h[-1].load_id != after:
                    raise WriteConflict(f"{self.path} has moved on from version {after} to {h[-1].load_id}")
                load.load_id = h[-1].load_id + 1 if h else 0
                load.base_load_id = load.load_id if mode == "replace" or not h else h[-1].base_load_id
                if mode != "replace" and h and h[-1].partition_cols != load.partition_cols:
                    raise WriteConflict(f"{self.path} is now partitioned by {h[-1].partition_cols}")
                if self._claim(load):
                    return load

    def mark_expired(self, loads: list[Load]) -> None:
        for ld in loads:
            self.store.put(f"{self.expired_path}/{ld.load_id}", "")
