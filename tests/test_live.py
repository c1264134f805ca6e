"""Live alerts and positions on made-up streams, for different cuts into batches, against their batch forms."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketframe.operators.alerts import anomaly_alerts, threshold_alerts
from marketframe.operators.bars import clean_ticks
from marketframe.operators.portfolio import realized_profit
from marketframe.plans.tables import LakeTable
from marketframe.streaming import live

T0 = datetime(2024, 1, 2, 14, 30)
TICKS = ("tick_id long, symbol string, ts timestamp, price double, size long, venue string, condition string, "
         "received_at timestamp")
TRADES = ("trade_id long, portfolio_id long, symbol string, ts timestamp, side string, quantity long, price double, "
          "fee double, currency string, status string, booked_at timestamp")


def made_up_ticks(spark):
    """Ticks with late ones, copies at another price that come much later, and rows that are not clean."""
    rng, rows = random.Random(4), []
    for k in range(240):
        price = 50 + k % 7 * 0.1 + 9 * (k % 41 == 0)
        late = timedelta(hours=3 * (k % 29 == 0))
        row = [k, rng.choice(["HOT.XQ", "hot.xq ", "COLD.XQ"]), T0 + timedelta(seconds=k), price, 5, "V", None,
               T0 + timedelta(seconds=k + 1) + late]
        rows.append(tuple(row))
        if k % 13 == 0:
            rows.append((*row[:3], price + 40, *row[4:7], row[7] + timedelta(hours=rng.choice([0, 5]), seconds=2)))
    rows += [(900, "HOT.XQ", T0, None, 5, "V", None, T0), (901, "NONE.XQ", T0, 99.0, 5, "V", None, T0)]
    return spark.createDataFrame(rows, TICKS)


def securities(spark):
    return spark.createDataFrame([("HOT.XQ",), ("COLD.XQ",)], "symbol string")


def stream(spark, rows, order, batches, folder, build, sink, mode="append"):
    """Send rows through a stream in that many batches, cut by time."""
    stamps = sorted(r[0] for r in rows.select(order).distinct().collect())
    cuts = [stamps[k * len(stamps) // batches] for k in range(batches)] + [datetime(2100, 1, 1)]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        rows.where((F.col(order) >= F.lit(a)) & (F.col(order) < F.lit(b))).coalesce(1).write.mode("append").parquet(f"{folder}/in/{k:03d}")
        source = spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true").parquet(f"{folder}/in")
        (build(source).writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
        yield


@pytest.mark.parametrize("batches", [2, 5])
def test_live_alerts_for_any_cut(spark, work, batches):
    ticks, known = made_up_ticks(spark), securities(spark)
    rules = spark.createDataFrame([(1, "HOT.XQ", 50.05, 58.0, True), (2, "COLD.XQ", None, 50.5, True), (3, "HOT.XQ", 99.0, None, False)],
                                  "rule_id long, symbol string, low double, high double, active boolean")
    thresholds, anomalies = LakeTable(spark, f"{work}/thresholds"), LakeTable(spark, f"{work}/anomalies")
    sinks = live.ThresholdSink(thresholds, rules), live.AnomalySink(anomalies, LakeTable(spark, f"{work}/recent"), 10, 3.0)

    def both(rows, batch_id):
        for sink in sinks:
            sink(rows, batch_id)
            sink(rows, batch_id)

    list(stream(spark, ticks, "received_at", batches, work, lambda s: live.first_copies(s, known), both, "update"))
    clean = clean_ticks(ticks, known)
    assert sorted(map(tuple, thresholds.read().collect())) == sorted(map(tuple, threshold_alerts(clean, rules).collect()))
    want = {r.tick_id: r.mean_prev for r in anomaly_alerts(clean, 10, 3.0, order=live.ARRIVAL).collect()}
    got = {r.tick_id: r.mean_prev for r in anomalies.read().collect()}
    assert want and got == pytest.approx(want) and anomalies.read().count() == len(want)


def made_up_trades(spark):
    rng, rows = random.Random(8), []
    for k in range(60):
        ts = T0 + timedelta(minutes=k)
        row = (k, k % 3, rng.choice(["HOT.XQ", "COLD.XQ", "DEAD.XQ"]), ts, rng.choice(["BUY", "SELL"]), rng.randint(0, 9),
               float(rng.randint(5, 9)), None, "USD", "CANCELLED" if k % 17 == 0 else "FILLED", ts)
        rows.append(row)
        if k % 9 == 0:
            rows.append(row)
        if k % 10 == 0:                                            # a later booking with another symbol and quantity
            rows.append((*row[:2], "COLD.XQ", *row[3:5], 50, *row[6:10], ts + timedelta(hours=2)))
    return spark.createDataFrame(rows, TRADES)


@pytest.mark.parametrize("paces", [(2, 3), (4, 1)])
def test_live_portfolio_at_any_pace(spark, work, monkeypatch, paces):
    monkeypatch.setattr(live.merge_down, "__defaults__", (3,))
    ticks, trades, known = made_up_ticks(spark), made_up_trades(spark), securities(spark)
    monitor = live.LivePortfolio(spark, f"{work}/live")
    booked = stream(spark, trades, "booked_at", paces[0], f"{work}/trades", lambda s: s, monitor.add_trades)
    priced = stream(spark, ticks, "received_at", paces[1], f"{work}/ticks", lambda s: live.first_copies(s, known), monitor.add_ticks, "update")
    for _ in range(max(paces)):
        next(booked, None)
        next(priced, None)
    latest, prices, held = {}, {}, defaultdict(int)
    for t in sorted((t for t in trades.collect() if t.status == "FILLED"), key=lambda t: t.booked_at):
        latest[t.trade_id] = t
    for t in latest.values():
        held[t.portfolio_id, t.symbol] += t.quantity if t.side == "BUY" else -t.quantity
    for t in clean_ticks(ticks, known).collect():
        prices[t.symbol] = max(prices.get(t.symbol, (T0, -1, 0.0)), (t.ts, t.tick_id, t.price))
    got = {(r.portfolio_id, r.symbol): r for r in monitor.current().collect()}
    pairs = {k for k in got if got[k].position or k in held}
    assert pairs >= set(held)
    for key, position in held.items():
        at, _, price = prices.get(key[1], (None, None, None))
        assert (got[key].position, got[key].last_price, got[key].priced_at) == (position, price, at)
        assert got[key].market_value == (None if price is None else pytest.approx(position * price))


def test_realized_profit_unit_by_unit(spark):
    trades = made_up_trades(spark)
    latest = {}
    for t in sorted((t for t in trades.collect() if t.status == "FILLED"), key=lambda t: t.booked_at):
        latest[t.trade_id] = t
    units = defaultdict(lambda: ([], []))
    for t in sorted(latest.values(), key=lambda t: (t.ts, t.trade_id)):
        units[t.portfolio_id, t.symbol][t.side == "SELL"].extend([t] * t.quantity)
    want = defaultdict(int)
    for bought, sold in units.values():
        for b, s in zip(bought, sold):
            want[b.trade_id, s.trade_id, b.price, s.price, max(b.ts, s.ts)] += 1
    got = {(r.buy_trade_id, r.sell_trade_id, r.buy_price, r.sell_price, r.closed_at): r for r in realized_profit(trades).collect()}
    assert {k: r.quantity for k, r in got.items()} == dict(want)
    assert all(r.profit == pytest.approx(r.quantity * (r.sell_price - r.buy_price)) for r in got.values())
