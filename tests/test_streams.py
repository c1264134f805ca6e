"""Streaming operators on small made-up file streams compared with their batch forms."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from marketframe.operators import alerts
from marketframe.operators.research import cross_tab, slice_by
from marketframe.plans.tables import LakeTable
from marketframe.streaming import jobs as S

SCHEMA = "tick_id bigint, symbol string, ts timestamp, price double"


def made_up_ticks(spark, n=300):
    rows = []
    for i in range(n):
        sym = "HOT.XQ" if i % 4 else "COLD.XQ"
        price = 50.0 + (i % 11) * 0.05 + (9.0 if i % 61 == 0 else 0.0)
        rows.append((i, sym, datetime(2024, 1, 2, 14, 30) + timedelta(seconds=10 * i), price))
    return spark.createDataFrame(rows, SCHEMA)


def test_sink_skips_a_batch_seen_before(spark, work):
    table = LakeTable(spark, f"{work}/t")
    sink = S.BatchSink(table)
    df = made_up_ticks(spark, 5)
    sink(df, 0)
    sink(df, 0)
    sink(df, 1)
    assert table.read().count() == 10 and len(table.history()) == 2


def test_two_streams_into_one_table_keep_all_rows(spark, work):
    table_path = f"{work}/t"

    def run(name):
        stream = spark.readStream.schema(SCHEMA).parquet(f"{work}/{name}")
        (stream.writeStream.foreachBatch(S.BatchSink(LakeTable(spark, table_path)))
         .option("checkpointLocation", f"{work}/{name}-checkpoint").trigger(availableNow=True).start().awaitTermination())

    made_up_ticks(spark, 3).write.parquet(f"{work}/first")
    made_up_ticks(spark, 5).write.parquet(f"{work}/second")
    for name in ("first", "second", "first"):
        run(name)
    table = LakeTable(spark, table_path)
    assert table.read().count() == 8
    assert len({ld.source for ld in table.history()}) == 2 and None not in {ld.source for ld in table.history()}


def test_landed_records_are_skipped_in_every_later_batch(spark, work):
    # Quote records made up for the test, some of them not decodable.
    def record(topic, partition, offset):
        value = f'{{"symbol": "AB.XQ", "ts": "2024-01-02T14:30:00Z", "price": {offset + 1}}}' if offset % 5 else "broken"
        return topic, partition, offset, datetime(2024, 1, 2), bytearray(value, "utf-8")

    ticks, quarantine = LakeTable(spark, f"{work}/ticks"), LakeTable(spark, f"{work}/quarantine")
    sink = S.TickLandingSink(ticks, quarantine)
    batches = [[("a", p, k) for p in (0, 1) for k in range(20)], [("a", 0, k) for k in range(15, 40)] + [("b", 0, 3)],
               [], [("a", 0, 2), ("a", 1, 30), ("a", 1, 30), ("b", 0, 5), ("b", 0, 3), ("a", 0, 39)]]
    for number, keys in enumerate(batches):
        sink(spark.createDataFrame([record(*k) for k in keys],
                                   "topic string, partition int, offset bigint, timestamp timestamp, value binary"), number)
    expected = sorted({k for keys in batches for k in keys})
    for table, good in ((ticks, True), (quarantine, False)):
        found = sorted(tuple(r) for r in table.read().select("topic", "partition", "offset").collect())
        assert found == [k for k in expected if bool(k[2] % 5) == good]
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    later = spark.createDataFrame([("a", 0, 900), ("a", 1, 950)], "topic string, partition int, offset bigint")
    plan = ticks.read().where(S.offsets_of(later))._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(offset,900)" in plan[plan.index("PushedFilters"):]


def test_cube_and_cross_tab(spark):
    df = spark.createDataFrame([("2024-01", "TECH", "US", 1.0), ("2024-01", "TECH", "GB", 2.0),
                                ("2024-02", "ENERGY", "US", 4.0)], "month string, sector string, country string, v double")
    cube = slice_by(df, ["sector", "country"], [F.sum("v").alias("v")], "cube")
    assert cube.where("level = 2").first()["v"] == 7.0
    assert cube.count() == 3 + 2 + 2 + 1
    tab = {r["sector"]: (r["US"], r["GB"]) for r in cross_tab(df, ["sector"], "country", F.sum("v"), ["US", "GB"]).collect()}
    assert tab == {"TECH": (1.0, 2.0), "ENERGY": (4.0, None)}
