"""Alerts on made-up ticks: chunked lookback equals a plain per-symbol window; threshold rules."""

from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketframe.operators import alerts


def made_up_ticks(spark, n=400):
    rows = []
    for i in range(n):
        sym = "HOT.XQ" if i % 5 else "COLD.XQ"
        price = 100.0 + (i % 13) * 0.1 + (25.0 if i % 97 == 0 else 0.0)
        rows.append((i, sym, datetime(2024, 1, 2, 14, 30) + timedelta(hours=3 * (i // 7), seconds=i % 7), price))
    rows.append((n, "HOT.XQ", rows[-1][2], 100.0))  # same timestamp as the previous tick
    return spark.createDataFrame(rows, "tick_id bigint, symbol string, ts timestamp, price double")


def plain(ticks, n, z):
    w = Window.partitionBy("symbol").orderBy("ts", "tick_id").rowsBetween(-n, -1)
    s = ticks.select("tick_id", F.count("price").over(w).alias("c"), F.avg("price").over(w).alias("m"),
                     F.stddev_samp("price").over(w).alias("s"), "price")
    return {r["tick_id"] for r in s.where((F.col("c") == n) & (F.col("s") > 0)
                                          & (F.abs(F.col("price") - F.col("m")) > z * F.col("s"))).collect()}


def test_chunked_anomalies_equal_plain_window(spark):
    ticks = made_up_ticks(spark)
    want = plain(ticks, 10, 2.0)
    assert want
    for chunk in (11, 37, 1000):
        got = {r["tick_id"] for r in alerts.anomaly_alerts(ticks, 10, 2.0, chunk_rows=chunk).collect()}
        assert got == want


def test_series_index_is_dense(spark):
    ticks = made_up_ticks(spark)
    idx = alerts.series_index(ticks, "symbol", ["ts", "tick_id"], F.to_date("ts"))
    for sym in ("HOT.XQ", "COLD.XQ"):
        g = [r["_g"] for r in idx.where(F.col("symbol") == sym).orderBy("ts", "tick_id").collect()]
        assert g == list(range(len(g)))


def test_threshold_rules(spark):
    ticks = spark.createDataFrame([(1, "A", datetime(2024, 1, 2), 5.0), (2, "A", datetime(2024, 1, 2), 50.0)],
                                  "tick_id bigint, symbol string, ts timestamp, price double")
    rules = spark.createDataFrame([(1, "A", 10.0, 20.0, True), (2, "A", 30.0, 3.0, True), (3, "A", None, None, True),
                                   (4, "A", 10.0, None, False)],
                                  "rule_id bigint, symbol string, low double, high double, active boolean")
    got = sorted((r["rule_id"], r["tick_id"], r["breach"]) for r in alerts.threshold_alerts(ticks, rules).collect())
    assert got == [(1, 1, "LOW"), (1, 2, "HIGH"), (2, 1, "LOW"), (2, 2, "HIGH")]
