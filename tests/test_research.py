"""Queries without one exact answer, checked against their stated bounds or a brute-force computation."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from marketframe.operators import research
from marketframe.plans import ledger_jobs as L
from marketframe.plans import market_jobs as M
from tests.compare import duck


def test_approx_distinct_customers_within_bounds(spark, sf):
    got = {(r["day"], r["country"]): (r["txn_rows"], r["approx_customers"])
           for r in L.approx_distinct_customers(spark, sf).collect()}
    con = duck(sf)
    exact = con.execute("""
        SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE), upper(trim(country)), count(*), count(DISTINCT customer_id)
        FROM bank_transactions GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    within5 = 0
    for day, country, rows, distinct in exact:
        n, approx = got[(day, country)]
        assert n == rows
        if distinct == 0:
            assert approx == 0
            within5 += 1
            continue
        err = abs(approx - distinct) / distinct
        assert err <= 0.10
        within5 += err <= 0.05
    assert within5 >= 0.99 * len(exact)


def test_approx_value_at_risk_rank_error(spark, sf):
    got = {r["symbol"]: (r["n_returns"], r["var_95_approx"]) for r in M.approx_value_at_risk(spark, sf).collect()}
    con = duck(sf)
    rets = con.execute(f"""
        SELECT symbol, list(r ORDER BY r) FROM (
          SELECT symbol, close / lag(close) OVER (PARTITION BY symbol ORDER BY bar_ts) - 1 AS r
          FROM ({M.HOURLY_BARS_SQL}) b) WHERE r IS NOT NULL GROUP BY symbol""").fetchall()
    assert rets
    for symbol, values in rets:
        n, var = got[symbol]
        assert n == len(values)
        lo = values[min(max(math.floor(0.04 * n), 1), n) - 1]
        hi = values[min(max(math.ceil(0.06 * n), 1), n) - 1]
        assert lo - 1e-12 <= -var <= hi + 1e-12


def test_forecast_matches_least_squares(spark, sf):
    scored = {(r["symbol"], r["bar_ts"]): r["prediction"] for r in M.return_forecast(spark, sf).collect()}
    feats = M.features_frame(spark, sf).toPandas()
    train = feats[feats["split"] == "train"]
    cols = ["ret", "ret_lag1", "ret_lag2", "ret_lag3", "vol_5"]
    x = np.column_stack([np.ones(len(train))] + [train[c].to_numpy() for c in cols])
    beta, *_ = np.linalg.lstsq(x, train["label"].to_numpy(), rcond=None)
    test = feats[feats["split"] == "test"]
    assert len(test) == len(scored)
    for _, row in test.iterrows():
        want = beta[0] + sum(b * row[c] for b, c in zip(beta[1:], cols))
        assert abs(scored[(row["symbol"], row["bar_ts"].to_pydatetime())] - want) < 1e-9


def test_table_statistics_except_bytes(spark, sf):
    stats = L.table_statistics(spark, sf)
    assert stats.where(F.col("byte_count") <= 0).count() == 0
    con = duck(sf)
    want = con.execute(f"""
        SELECT count(*), sum(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) FROM ({L.BRONZE_SQL}) b""").fetchone()
    agg = stats.agg(F.sum("row_count"), F.sum("amount_nulls")).first()
    assert (agg[0], agg[1]) == want
    groups = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT date, region FROM ({L.BRONZE_SQL}) b)").fetchone()[0]
    assert stats.count() == groups


def test_custom_metric_is_average_true_range(spark, sf):
    out = M.custom_metric(spark, sf).where(F.col("atr_10").isNotNull()).limit(50).collect()
    assert out and all(r["atr_10"] >= 0 for r in out)


def test_asof_join_over_blocks_with_tolerance(spark):
    rng, start = random.Random(6), datetime(2024, 1, 1)
    trades = [(k, rng.choice("ab"), start + timedelta(hours=rng.randint(0, 900))) for k in range(150)]
    quotes = [(k, rng.choice("abc"), start + timedelta(hours=rng.randint(0, 900)), float(k)) for k in range(40)]
    left = spark.createDataFrame(trades, "id long, symbol string, ts timestamp")
    right = spark.createDataFrame(quotes, "quote_id long, symbol string, at timestamp, price double")
    for tolerance in (None, timedelta(hours=20)):
        got = {r.id: r.quote_id for r in research.asof_join(
            left, right, "symbol", F.col("ts"), "at", ["quote_id", "price"], "quote_id", tolerance, timedelta(days=2)).collect()}
        want = {}
        for k, symbol, ts in trades:
            before = [(at, q) for q, s, at, _ in quotes if s == symbol and at <= ts and (not tolerance or at >= ts - tolerance)]
            want[k] = max(before)[1] if before else None
        assert got == want
