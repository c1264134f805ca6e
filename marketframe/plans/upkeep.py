"""Table upkeep over versioned tables: clustering, compaction, expiry, backup,
restore, audit, statistics and Bloom-filtered point lookups."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.zorder import cluster_for_write, zorder_key
from marketframe.plans.tables import LakeTable, Load, VersionError, _now, partition_match, remove_created

TARGET_FILE_BYTES = 128 * 1024 * 1024
FILES_PER_TASK = 16


def files_per_partition(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Per table partition: number of data files and their total bytes (file metadata only)."""
    files = (df.select(*partition_cols, F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_size").alias("_size"))
             .groupBy(*partition_cols, "_file").agg(F.max("_size").alias("_size")))
    return files.groupBy(*partition_cols).agg(F.count("_file").alias("files"),
                                              F.sum("_size").alias("bytes"))


def compact_files(table: LakeTable, target_bytes: int = TARGET_FILE_BYTES,
                  cluster_cols: list[str] | None = None, loaded_at: datetime | None = None) -> Load:
    """Rewrite the partitions that hold more files than they need; the others keep their files.

    A partition needs ``ceil(bytes / target)`` files. Rows are spread over them by
    their clustering key when given (keeping files narrow in that key), else by a row
    hash. Rows, values and partition columns are unchanged; earlier versions stay readable
    until expired. Returns the new load, or the latest one if no partition needs work.
    """
    latest = table.history()[-1]
    parts = latest.partition_cols
    current = table.read(version=latest.load_id)
    slots = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("int")
    crowded = files_per_partition(current, parts).withColumn("_slots", slots).where(
        F.col("files") > F.col("_slots")).drop("bytes").collect()
    if not crowded:
        return latest
    rows = current.where(partition_match(parts, [[r[c] for c in parts] for r in crowded])) if parts else current
    if cluster_cols:
        bits = 8
        key = zorder_key(rows, cluster_cols, bits, table.row_count()).cast("double") / F.lit(float(2 ** (bits * len(cluster_cols))))
    else:
        key = F.pmod(F.xxhash64(*current.columns), F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))
    if parts:
        sizes = table.spark.createDataFrame([(*[r[c] for c in parts], r["_slots"]) for r in crowded],
                                            T.StructType([*[current.schema[c] for c in parts], T.StructField("_slots", T.IntegerType())]))
        rows = rows.join(sizes, on=[rows[c].eqNullSafe(sizes[c]) for c in parts]).select(rows["*"], sizes["_slots"])
    else:
        rows = rows.withColumn("_slots", F.lit(crowded[0]["_slots"]))
    rows = rows.withColumn("_slot", F.least(F.floor(key * F.col("_slots")), F.col("_slots") - 1).cast("int"))
    width = max(int(table.spark.conf.get("spark.sql.shuffle.partitions")), sum(r["_slots"] for r in crowded) // FILES_PER_TASK)
    out = rows.repartition(width, *parts, "_slot").sortWithinPartitions(*parts, "_slot", *(cluster_cols or []))
    replaced = {"columns": parts, "values": [[r[c] for c in parts] for r in crowded]} if parts else None
    return table.write(out.select(*current.columns), mode="overwrite_partitions" if parts else "replace",
                       replaced=replaced, partition_cols=parts, operation="compact", loaded_at=loaded_at,
                       optimize_write=False, after=latest.load_id)


def cluster_rewrite(table: LakeTable, cluster_cols: list[str] | None = None,
                    loaded_at: datetime | None = None, max_records_per_file: int | None = None) -> Load:
    """Rewrite the latest version clustered on the given (or silver's) columns, as one new load.

    With none of the columns present, the rows are written unclustered, still as one load.
    """
    latest = table.history()[-1]
    current = table.read(version=latest.load_id)
    wanted = cluster_cols if cluster_cols is not None else ["customer_id", "transaction_type"]
    present = [c for c in wanted if c in current.columns]
    out = cluster_for_write(current, latest.partition_cols, present, row_count=table.row_count())
    return table.write(out, mode="replace", partition_cols=latest.partition_cols,
                       operation="cluster" if present else "rewrite", loaded_at=loaded_at,
                       max_records_per_file=max_records_per_file, optimize_write=not present, after=latest.load_id)


def retained_loads(loads: list[Load], now: datetime, retention: timedelta) -> set[int]:
    """Loads that some needed version reads.

    Needed versions: the latest, and each whose successor was loaded after
    ``now - retention`` (it was current inside the retention period).
    """
    if not loads:
        return set()
    cutoff = now - retention
    ids = [ld.load_id for ld in loads]
    by_id = {ld.load_id: ld for ld in loads}
    needed = {ids[-1]}
    for cur, nxt in zip(ids, ids[1:]):
        if by_id[nxt].loaded_at > cutoff:
            needed.add(cur)
    keep = set()
    for v in needed:
        keep.update(i for i in ids if by_id[v].base_load_id <= i <= v)
    return keep


def expire_history(table: LakeTable, retention: timedelta = timedelta(days=7),
                   now: datetime | None = None) -> DataFrame:
    """Drop the data of loads only versions older than the retention period need.

    Load records stay for audit; versions that needed an expired load raise on
    read. Returns one row per load: load_id, loaded_at, row_count, retained.
    Data folders are deleted only when this process wrote them; others are
    marked expired and left in place.
    """
    loads = table.history()
    now = now or _now()
    keep = retained_loads(loads, now, retention)
    drop = [ld for ld in loads if ld.load_id not in keep and not ld.expired]
    table.mark_expired(drop)
    for ld in drop:
        remove_created(table.spark, table.load_path(ld))
    rows = [(ld.load_id, ld.loaded_at, ld.row_count, ld.load_id in keep) for ld in loads]
    schema = "load_id bigint, loaded_at timestamp, row_count bigint, retained boolean"
    return table.spark.createDataFrame(rows, schema)


def row_checksum(df: DataFrame) -> DataFrame:
    """Row count and an order-free content checksum (sum of a 64-bit row hash, as a decimal)."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("checksum"))


def backup_copy(source: LakeTable, backup: LakeTable, loaded_at: datetime | None = None) -> DataFrame:
    """Copy the source's current rows to the backup table as its new replacing load.

    The partitioning is kept; history is not copied. Row count and content
    checksum of the copy are compared with the source, and a mismatch raises.
    """
    latest = source.history()[-1]
    rows = source.read()
    backup.write(rows, mode="replace", partition_cols=latest.partition_cols,
                 operation="backup", loaded_at=loaded_at, source=source.path)
    copied = backup.read()
    a, b = row_checksum(rows).first(), row_checksum(copied).first()
    if (a["rows"], a["checksum"]) != (b["rows"], b["checksum"]):
        raise RuntimeError(f"backup of {source.path} does not match: {a} vs {b}")
    # older backups of this run are superseded; drop their files
    for ld in backup.history()[:-1]:
        remove_created(backup.spark, backup.load_path(ld))
    return copied


def restore_version(table: LakeTable, version: int, loaded_at: datetime | None = None) -> Load:
    """Write an earlier version's rows as a new replacing load with operation ``restore``."""
    rows = table.read(version=version)
    parts = [ld for ld in table.history() if ld.load_id == version][0].partition_cols
    return table.write(rows, mode="replace", partition_cols=parts, operation="restore",
                       loaded_at=loaded_at)


def version_audit(table: LakeTable) -> DataFrame:
    """Per load: operation, rows in the version, and rows added and removed against the previous one.

    An append adds exactly its own rows and removes none. Replacing and
    partition-overwriting loads are compared with their predecessor as
    multisets over all columns, all such comparisons in one aggregation. Where either
    version has expired, the rows added and removed are unknown (null).
    """
    loads, differences, sides = table.history(), {}, []
    for before, ld in zip([None, *loads], loads):
        if before and (ld.base_load_id == ld.load_id or ld.replaced_json):
            try:
                new, old = table.read(version=ld.load_id), table.read(version=before.load_id)
            except VersionError:
                differences[ld.load_id] = (None, None)
                continue
            sides += [rows.select(F.lit(ld.load_id).alias("load_id"), F.to_json(F.struct(*sorted(rows.columns))).alias("row"),
                                  F.lit(sign).alias("n")) for rows, sign in ((new, 1), (old, -1))]
    if sides:
        both = reduce(DataFrame.unionByName, sides).groupBy("load_id", "row").agg(F.sum("n").alias("n"))
        differences |= {r[0]: (r[1], r[2]) for r in both.groupBy("load_id").agg(
            F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))).collect()}
    out, size = [], 0
    for ld in loads:
        added, removed = differences.get(ld.load_id, (ld.row_count, 0))
        if ld.base_load_id == ld.load_id:
            size = ld.row_count
        elif size is not None:
            size = None if added is None else size + added - removed
        out.append((ld.load_id, ld.loaded_at, ld.operation, size, added, removed))
    return table.spark.createDataFrame(out, """load_id bigint, loaded_at timestamp, operation string, row_count bigint,
                                               rows_added bigint, rows_removed bigint""")


def table_statistics(df: DataFrame, by: list[str], columns: dict[str, list[str]]) -> DataFrame:
    """Per partition: rows, bytes of the files holding it, and per-column statistics.

    ``columns`` maps a column to the statistics wanted among ``min``, ``max``
    and ``nulls``. Bytes come from file metadata: each file's size counts once
    per partition it holds.
    """
    aggs = []
    for c, stats in columns.items():
        for s in stats:
            if s == "min":
                aggs.append(F.min(c).alias(f"{c}_min"))
            elif s == "max":
                aggs.append(F.max(c).alias(f"{c}_max"))
            elif s == "nulls":
                aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}_nulls"))
    per_file = (df.select("*", F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.file_size").alias("_size"))
                .groupBy(*by, "_file")
                .agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size"), *aggs))
    roll = []
    for c, stats in columns.items():
        for s in stats:
            name = f"{c}_{s}"
            fn = {"min": F.min, "max": F.max, "nulls": F.sum}[s]
            roll.append(fn(name).alias(name))
    return per_file.groupBy(*by).agg(F.sum("_rows").alias("row_count"),
                                     F.sum("_size").alias("byte_count"), *roll)


BLOOM_OPTION = "parquet.bloom.filter.enabled#{}"


def bloom_options(columns: list[str], expected_ndv: int, fpp: float = 0.01) -> dict:
    """Parquet writer options that add a Bloom filter on each column, sized for
    ``expected_ndv`` distinct values per file at false-positive rate ``fpp``.

    Without a size, the writer gives every file a filter of the maximum size
    (1 MiB), which dwarfs small files.
    """
    opts = {}
    for c in columns:
        opts[BLOOM_OPTION.format(c)] = "true"
        opts[f"parquet.bloom.filter.expected.ndv#{c}"] = str(max(1, int(expected_ndv)))
        opts[f"parquet.bloom.filter.fpp#{c}"] = str(fpp)
    return opts


def distinct_per_partition(df: DataFrame, column: str, partition_cols: list[str]) -> int:
    """The largest approximate count of distinct ``column`` values in any table partition,
    an upper bound for the values one file holds."""
    per = df.groupBy(*partition_cols).agg(F.approx_count_distinct(column).alias("_d"))
    return int(per.agg(F.max("_d")).first()[0] or 1)


def point_lookup(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose column equals one of the values exactly; the In filter reaches the
    Parquet reader, which skips row groups by statistics and Bloom filters."""
    return df.where(F.col(column).isin(list(values)))
