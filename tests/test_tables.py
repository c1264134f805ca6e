"""Versioned tables and upkeep: versions, time travel, expiry, restore, audit, compaction, clustering, lookups."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketframe.operators.layers import add_bronze_keys
from marketframe.plans import upkeep
from marketframe.plans.keyed import KeyedTable
from marketframe.plans.tables import LakeTable, VersionError, WriteConflict

D0 = datetime(2024, 1, 1)


def rows(spark, n, region="US", start=0):
    data = [(f"T{start + i}", f"C{i % 7}", float(i + 1), "2024-01-0" + str(1 + i % 3), region, "DEPOSIT")
            for i in range(n)]
    df = spark.createDataFrame(data, "transaction_id string, customer_id string, amount double, "
                                     "transaction_date string, country string, transaction_type string")
    return add_bronze_keys(df)


def test_replace_and_versions(spark, work):
    t = LakeTable(spark, f"{work}/t")
    t.write(rows(spark, 3), partition_cols=["date", "region"], loaded_at=D0)
    t.write(rows(spark, 1, "GB", 10), partition_cols=["date", "region"], loaded_at=D0 + timedelta(days=1))
    assert t.read().count() == 1
    assert t.read(version=0).count() == 3
    t.write(rows(spark, 2, "FR", 20), mode="append", loaded_at=D0 + timedelta(days=2))
    assert t.read().count() == 3
    assert t.read(version=1).count() == 1
    with pytest.raises(VersionError):
        t.read(version=9)


def test_time_travel(spark, work):
    t = LakeTable(spark, f"{work}/t")
    t.write(rows(spark, 3), loaded_at=D0)
    t.write(rows(spark, 5), loaded_at=D0 + timedelta(days=1))
    assert t.read(version=0, timestamp=D0 + timedelta(days=5)).count() == 3
    assert t.read(timestamp=D0 + timedelta(hours=1)).count() == 3
    assert t.read(timestamp=D0 + timedelta(days=30)).count() == 5
    with pytest.raises(VersionError):
        t.read(timestamp=D0 - timedelta(days=1))


def test_expiry_keeps_versions_current_inside_retention(spark, work):
    t = LakeTable(spark, f"{work}/t")
    for day in (0, 1, 9):
        t.write(rows(spark, 2 + day), loaded_at=D0 + timedelta(days=day))
    first = t.load_path(t.history()[0])
    assert os.path.exists(first)
    out = {r["load_id"]: r["retained"] for r in
           upkeep.expire_history(t, timedelta(days=7), now=D0 + timedelta(days=10)).collect()}
    assert out == {0: False, 1: True, 2: True}
    assert not os.path.exists(first)
    with pytest.raises(VersionError):
        t.read(version=0)
    assert t.read(version=1).count() == 3


def test_restore_and_audit(spark, work):
    t = LakeTable(spark, f"{work}/t")
    t.write(rows(spark, 3), loaded_at=D0)
    t.write(rows(spark, 2, "GB", 10), mode="append", loaded_at=D0 + timedelta(days=1))
    t.write(rows(spark, 1, "FR", 20), loaded_at=D0 + timedelta(days=2))
    upkeep.restore_version(t, 1)
    assert t.history()[-1].operation == "restore"
    assert sorted(r["transaction_id"] for r in t.read().collect()) == sorted(
        r["transaction_id"] for r in t.read(version=1).collect())
    audit = {r["load_id"]: (r["operation"], r["row_count"], r["rows_added"], r["rows_removed"])
             for r in upkeep.version_audit(t).collect()}
    assert audit[0] == ("replace", 3, 3, 0)
    assert audit[1] == ("append", 5, 2, 0)
    assert audit[2] == ("replace", 1, 1, 5)
    assert audit[3] == ("restore", 5, 5, 1)
    with pytest.raises(VersionError):
        upkeep.restore_version(t, 42)


def test_partition_overwrite_hides_older_rows(spark, work):
    t = LakeTable(spark, f"{work}/t")
    t.write(rows(spark, 6), partition_cols=["date", "region"])
    fresh = rows(spark, 1, start=100).withColumn("date", F.lit("2024-01-01").cast("date"))
    t.write(fresh, mode="overwrite_partitions", replaced={"columns": ["date"], "values": [["2024-01-01"]]})
    got = t.read()
    assert got.where("date = '2024-01-01'").count() == 1
    assert got.where("date <> '2024-01-01'").count() == 4


def count_files(path):
    return {root: len([f for f in files if f.endswith(".parquet")]) for root, _, files in os.walk(path)
            if any(f.endswith(".parquet") for f in files)}


def test_compaction_reduces_files_and_keeps_rows(spark, work):
    t = LakeTable(spark, f"{work}/t")
    t.write(rows(spark, 60).repartition(6), partition_cols=["date", "region"], max_records_per_file=3,
            optimize_write=False)
    before = count_files(t.load_path(t.history()[0]))
    upkeep.compact_files(t)
    after = count_files(t.load_path(t.history()[1]))
    assert max(after.values()) == 1 and sum(after.values()) < sum(before.values())
    assert sorted(map(tuple, t.read().collect())) == sorted(map(tuple, t.read(version=0).collect()))


def test_clustering_narrows_file_ranges(spark, work):
    data = [(f"T{i}", f"C{(i * 7919) % 1000:06d}", 1.0, "2024-01-01", "US", "DEPOSIT" if i % 2 else "WITHDRAWAL")
            for i in range(4000)]
    df = add_bronze_keys(spark.createDataFrame(data, "transaction_id string, customer_id string, amount double, "
                                                     "transaction_date string, country string, "
                                                     "transaction_type string"))
    t = LakeTable(spark, f"{work}/t")
    t.write(df.repartition(4), max_records_per_file=250, optimize_write=False)
    upkeep.cluster_rewrite(t, ["customer_id", "transaction_type"], max_records_per_file=250)
    spans = (t.read().groupBy(F.col("_metadata.file_path"))
             .agg((F.max("customer_id").substr(2, 6).cast("int") - F.min("customer_id").substr(2, 6).cast("int"))
                  .alias("span")).collect())
    assert len(spans) >= 4
    assert sum(r["span"] for r in spans) / len(spans) < 500


def test_backup_is_current_rows_only(spark, work):
    src = LakeTable(spark, f"{work}/src")
    src.write(rows(spark, 4), partition_cols=["date", "region"])
    src.write(rows(spark, 2, "GB", 10), partition_cols=["date", "region"])
    backup = LakeTable(spark, f"{work}/backup")
    copied = upkeep.backup_copy(src, backup)
    assert copied.count() == 2 and len(backup.history()) == 1
    assert backup.history()[-1].partition_cols == ["date", "region"]


def test_bloom_lookup(spark, work):
    t = LakeTable(spark, f"{work}/t")
    t.write(rows(spark, 50), writer_options=upkeep.bloom_options(["customer_id"], 10))
    got = upkeep.point_lookup(t.read(), "customer_id", ["C1", "C999"])
    assert got.count() == len([i for i in range(50) if i % 7 == 1])
    plan = got._jdf.queryExecution().executedPlan().toString()
    sizes = [os.path.getsize(os.path.join(r, f)) for r, _, fs in os.walk(t.data_path) for f in fs
             if f.endswith(".parquet")]
    assert max(sizes) < 64 * 1024
    assert "PushedFilters: [In(customer_id" in plan or "customer_id IN" in plan


def test_keyed_upsert_bulk_equals_one_by_one(spark, work):
    data = [("A", 1, 5.0), ("A", 2, 7.0), ("B", 1, 1.0), ("A", 2, 9.0), ("C", 3, 2.0), ("B", 3, 0.5)]
    df = spark.createDataFrame(data, "id string, ts int, amount double")
    batches = df.withColumn("batch", F.col("ts") - 1)
    bulk = KeyedTable(LakeTable(spark, f"{work}/bulk"), "id", ["ts", "amount"])
    bulk.upsert_batches(batches, "batch")
    single = KeyedTable(LakeTable(spark, f"{work}/single"), "id", ["ts", "amount"])
    for b in range(3):
        single.upsert(df.where(F.col("ts") == b + 1), batch_id=b)
    want = {("A", 2, 9.0), ("B", 3, 0.5), ("C", 3, 2.0)}
    assert {tuple(r) for r in bulk.read().collect()} == want
    assert {tuple(r) for r in single.read().collect()} == want
    assert single.upsert(df.where(F.col("ts") == 3)) is None


def test_failed_write_is_retried_cleanly(spark, work):
    from pyspark.sql.functions import udf

    t = LakeTable(spark, f"{work}/t")
    t.write(rows(spark, 3))

    @udf("double")
    def boom(x):
        raise ValueError("made-up failure for the test")

    bad = rows(spark, 2).withColumn("amount", boom("amount"))
    with pytest.raises(Exception):
        t.write(bad, mode="append")
    assert len(t.history()) == 1 and t.read().count() == 3
    t.write(rows(spark, 2, "GB", 10), mode="append")
    assert t.history()[-1].load_id == 1 and t.read().count() == 5


def test_empty_text_in_partition_columns_survives_and_prunes(spark, work):
    t = LakeTable(spark, f"{work}/t")
    regions = ["", None, "~", "~~", "US", "a b"]
    t.write(spark.createDataFrame(list(enumerate(regions)), "id int, region string"), partition_cols=["region"])
    assert {r.id: r.region for r in t.read().collect()} == dict(enumerate(regions))
    us = t.read().where("region = 'US'")
    assert [r.id for r in us.collect()] == [4]
    plan = us._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_unfinished_load_of_another_process_is_not_read(spark, work):
    t = LakeTable(spark, f"{work}/t")
    t.write(rows(spark, 3))
    left = f"{t.data_path}/write=left"
    rows(spark, 2).write.parquet(left)
    t.write(rows(spark, 2, "GB", 10), mode="append")
    assert LakeTable(spark, t.path).read().count() == 5 and os.path.exists(left)


def test_two_table_objects_write_in_turn(spark, work):
    first, second = LakeTable(spark, f"{work}/t"), LakeTable(spark, f"{work}/t")
    assert first.history() == second.history() == []
    for k, table in enumerate((first, second, first, first, second)):
        table.write(rows(spark, k + 1, start=10 * k), mode="append")
    assert first.read().count() == second.read().count() == 15
    assert [second.read(version=v).count() for v in range(5)] == [1, 3, 6, 10, 15]


def test_writers_append_at_the_same_time(spark, work):
    tables = [LakeTable(spark, f"{work}/t") for _ in range(6)]
    frames = [rows(spark, k + 1, start=10 * k) for k in range(6)]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda t, f: t.write(f, mode="append", partition_cols=["date", "region"]), tables, frames))
    loads = tables[0].history()
    assert [ld.load_id for ld in loads] == list(range(6)) and tables[0].read().count() == 21
    sizes = [tables[0].read(version=v).count() for v in range(6)]
    assert sorted(b - a for a, b in zip([0, *sizes], sizes)) == [1, 2, 3, 4, 5, 6]


def test_rewrites_do_not_hide_newer_rows(spark, work):
    t = LakeTable(spark, f"{work}/t")
    t.write(rows(spark, 5))
    read = t.read()
    LakeTable(spark, t.path).write(rows(spark, 2, start=50), mode="append")
    with pytest.raises(WriteConflict):
        t.write(read, after=0)
    assert t.read().count() == 7 and len(os.listdir(t.data_path)) == 2


def test_compaction_leaves_packed_partitions_alone(spark, work):
    t = LakeTable(spark, f"{work}/t")
    t.write(rows(spark, 30), partition_cols=["date", "region"])
    assert upkeep.compact_files(t).load_id == 0
    more = rows(spark, 4, region=None, start=100).where("date = '2024-01-02'").unionByName(rows(spark, 3, start=200).where(
        "date = '2024-01-01'"))
    t.write(more, mode="append")
    before = {r[0] for r in t.read().where("date <> '2024-01-01'").select("_metadata.file_path").distinct().collect()}
    upkeep.compact_files(t)
    after = {r[0] for r in t.read().where("date <> '2024-01-01'").select("_metadata.file_path").distinct().collect()}
    assert before == after and t.read().select("_metadata.file_path").distinct().count() == len(after) + 1
    assert sorted(map(tuple, t.read().collect()), key=str) == sorted(map(tuple, t.read(version=1).collect()), key=str)


def test_audit_after_expiry(spark, work):
    t = LakeTable(spark, f"{work}/t")
    for day, mode in ((0, "replace"), (1, "append"), (9, "replace"), (10, "append"), (11, "replace")):
        t.write(rows(spark, 2 + day, start=0), mode=mode, loaded_at=D0 + timedelta(days=day))
    upkeep.expire_history(t, timedelta(days=1), now=D0 + timedelta(days=11))
    assert [tuple(r)[2:] for r in upkeep.version_audit(t).collect()] == [
        ("replace", 2, 2, 0), ("append", 5, 3, 0), ("replace", 11, None, None), ("append", 23, 12, 0), ("replace", 13, 1, 11)]
