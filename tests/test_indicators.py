"""Hand-worked series: one symbol, five daily closes 100, 110, 99, 118.8, 89.1."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketframe.operators import indicators

CLOSES = [100.0, 110.0, 99.0, 118.8, 89.1]


@pytest.fixture()
def bars(spark):
    t0 = datetime(2024, 1, 2)
    rows = [("ABC.XQ", t0 + timedelta(days=i), c) for i, c in enumerate(CLOSES)]
    return spark.createDataFrame(rows, "symbol string, bar_ts timestamp, close double")


def col(df, name):
    return [r[name] for r in df.orderBy("bar_ts").collect()]


def approx(values, expected, tol=1e-6):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        assert (v is None and e is None) or (v is not None and e is not None and abs(v - e) < tol), (values, expected)


def test_returns(bars):
    approx(col(indicators.returns(bars), "ret"), [None, 0.1, -0.1, 0.2, -0.25])


def test_moving_average(bars):
    approx(col(indicators.trend(bars, 3), "sma_3"), [None, None, 103.0, 109.266667, 102.3])


def test_ema_span_3(bars):
    approx(col(indicators.ema(bars, 3), "ema_3"), [100, 105, 102, 110.4, 99.75])


def test_rsi_2(bars):
    approx(col(indicators.rsi(bars, 2), "rsi_2"), [None, None, 47.619048, 81.848185, 27.647715])


def test_drawdown(bars):
    approx(col(indicators.drawdown(bars), "drawdown"), [0, 0, -0.1, 0, -0.25])


def test_macd_starts_at_zero(bars):
    first = indicators.macd(bars).orderBy("bar_ts").first()
    assert first["macd_line"] == 0 and first["signal_line"] == 0 and first["histogram"] == 0


def test_later_bars_never_change_earlier_values(spark, bars):
    short = bars.where(F.col("close") != 89.1)
    for fn, name in ((lambda b: indicators.ema(b, 3), "ema_3"), (lambda b: indicators.rsi(b, 2), "rsi_2")):
        approx(col(fn(short), name), col(fn(bars), name)[:4])


def test_crossover_signal_needs_previous_bar(spark):
    rows = [("A", datetime(2024, 1, 1) + timedelta(days=i), float(v))
            for i, v in enumerate([5, 4, 3, 2, 1, 2, 3, 4, 5, 6])]
    bars = spark.createDataFrame(rows, "symbol string, bar_ts timestamp, close double")
    sig = indicators.crossings(
        bars.select("symbol", "bar_ts", indicators.moving_average("close", 2).alias("a"),
                    indicators.moving_average("close", 4).alias("b")), "a", "b")
    assert [r["signal"] for r in sig.orderBy("bar_ts").collect()] == ["BUY"]


def loop_ema(values, span):
    out = [values[0]]
    for v in values[1:]:
        out.append(2 / (span + 1) * v + (1 - 2 / (span + 1)) * out[-1])
    return out


def loop_rsi(closes, n):
    changes = [b - a for a, b in zip(closes, closes[1:])]
    gains, losses = [max(c, 0) for c in changes], [max(-c, 0) for c in changes]
    out = [None] * len(closes)
    for k in range(n, len(closes)):
        if k == n:
            g, lo = sum(gains[:n]) / n, sum(losses[:n]) / n
        else:
            g, lo = ((n - 1) * g + gains[k - 1]) / n, ((n - 1) * lo + losses[k - 1]) / n
        out[k] = 100 * g / (g + lo) if g + lo else None
    return out


@pytest.mark.parametrize("days", [4, 90])
def test_recurrences_equal_a_loop_for_any_chunk(spark, days):
    rng, chunk = random.Random(4), timedelta(days=days)
    series = {name: [round(rng.uniform(5, 50), 2) for _ in range(n)] for name, n in (("A", 70), ("B", 9), ("C", 1))}
    series["D"] = [7.0] * 20
    rows = [(s, datetime(2024, 1, 2) + timedelta(days=k + k // 5 * 2), c) for s, own in series.items() for k, c in enumerate(own)]
    bars = spark.createDataFrame(rows, "symbol string, bar_ts timestamp, close double")
    lines = {name: [a - b for a, b in zip(loop_ema(own, 12), loop_ema(own, 26))] for name, own in series.items()}
    for frame, column, expected in (
            (indicators.ema(bars, 10, chunk), "ema_10", {s: loop_ema(own, 10) for s, own in series.items()}),
            (indicators.rsi(bars, 14, chunk), "rsi_14", {s: loop_rsi(own, 14) for s, own in series.items()}),
            (indicators.rsi(bars, 1, chunk), "rsi_1", {s: loop_rsi(own, 1) for s, own in series.items()}),
            (indicators.macd(bars, chunk=chunk), "signal_line", {s: loop_ema(line, 9) for s, line in lines.items()})):
        found = sorted(frame.collect(), key=lambda r: r.bar_ts)
        for name in series:
            approx([r[column] for r in found if r.symbol == name], expected[name], 1e-9)
