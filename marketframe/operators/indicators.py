"""Technical indicators over bar series.

Every series is ordered by ``bar_ts`` within a symbol; gaps are not filled and
a rolling value is null until its frame is full. Window frames cover the
stateless indicators; recurrences (EMA, RSI, MACD) run in chunks of time, so
one long series spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.recurrences import CHUNK, in_chunks, smoothed, time_chunk

ANNUAL_PERIODS = 252


def series_window(by: str | list[str] = "symbol", order: str = "bar_ts") -> Window:
    by = [by] if isinstance(by, str) else by
    return Window.partitionBy(*by).orderBy(order)


def rolling(w: Window, n: int) -> Window:
    return w.rowsBetween(-(n - 1), 0)


def full(frame_count: Column, n: int, value: Column) -> Column:
    """``value`` only when the frame holds ``n`` non-null inputs."""
    return F.when(frame_count == n, value)


def returns(bars: DataFrame, by: str = "symbol") -> DataFrame:
    """Simple, log and cumulative returns of ``close`` against the previous observed bar."""
    w = series_window(by)
    prev = F.lag("close").over(w)
    first = F.first("close").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return bars.select(
        by, "bar_ts", "close",
        F.when(prev != 0, F.col("close") / prev - 1).alias("ret"),
        F.when((prev > 0) & (F.col("close") > 0), F.log(F.col("close") / prev)).alias("log_ret"),
        F.when(first != 0, F.col("close") / first - 1).alias("cum_ret"))


def rolling_volatility(rets: DataFrame, n: int = 20, ppy: int = ANNUAL_PERIODS) -> DataFrame:
    """Sample deviation of the last ``n`` returns times sqrt(ppy); null until ``n`` returns exist."""
    w = rolling(series_window(), n)
    return rets.select("symbol", "bar_ts", "ret",
                       full(F.count("ret").over(w), n,
                            F.stddev_samp("ret").over(w) * F.sqrt(F.lit(float(ppy)))).alias(f"vol_{n}"))


def trend(bars: DataFrame, n: int = 20) -> DataFrame:
    """Simple moving average and least-squares slope (price per bar) over ``n`` closes."""
    w = series_window()
    pos = F.row_number().over(w)
    staged = bars.select("symbol", "bar_ts", "close", pos.alias("_pos"))
    wr = rolling(series_window(), n)
    cnt = F.count("close").over(wr)
    return staged.select(
        "symbol", "bar_ts", "close",
        full(cnt, n, F.avg("close").over(wr)).alias(f"sma_{n}"),
        full(cnt, n, F.regr_slope("close", "_pos").over(wr)).alias(f"slope_{n}"))


def moving_average(value: str, n: int, by: str = "symbol") -> Column:
    wr = rolling(series_window(by), n)
    return full(F.count(value).over(wr), n, F.avg(value).over(wr))


def drawdown(df: DataFrame, value: str = "close", by: str = "symbol") -> DataFrame:
    """Running peak, ``value / peak - 1`` and the deepest drawdown so far."""
    w = series_window(by).rowsBetween(Window.unboundedPreceding, 0)
    staged = df.select(by, "bar_ts", value, F.max(value).over(w).alias("peak"))
    staged = staged.withColumn("drawdown", F.when(F.col("peak") != 0, F.col(value) / F.col("peak") - 1))
    return staged.withColumn("max_drawdown", F.min("drawdown").over(w))


def crossing(a: str, b: str, by: str | list[str] = "symbol") -> Column:
    """BUY where ``a`` rises above ``b`` after being at or below it; SELL on the mirror case; else null."""
    w = series_window(by)
    pa, pb = F.lag(a).over(w), F.lag(b).over(w)
    return (F.when((F.col(a) > F.col(b)) & (pa <= pb), F.lit("BUY"))
            .when((F.col(a) < F.col(b)) & (pa >= pb), F.lit("SELL")))


def crossings(df: DataFrame, a: str, b: str, by: str = "symbol") -> DataFrame:
    """The rows where ``a`` crosses ``b``, with the ``signal`` that this gives."""
    return df.withColumn("signal", crossing(a, b, by)).where(F.col("signal").isNotNull())


def crossover_signals(bars: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Signals where the ``fast``-bar average of closes crosses the ``slow``-bar average."""
    staged = bars.select("symbol", "bar_ts", moving_average("close", fast).alias("fast"),
                         moving_average("close", slow).alias("slow"))
    return crossings(staged, "fast", "slow").select("symbol", "bar_ts", "signal", "fast", "slow")


# ----- recurrences ------------------------------------------------------------------------

def ema(bars: DataFrame, span: int = 10, chunk: timedelta = CHUNK) -> DataFrame:
    """Exponential average of ``close`` with weight 2 / (span + 1), starting at the first close."""
    def run(close: np.ndarray, state: np.ndarray) -> tuple[list[np.ndarray], list[float]]:
        average = smoothed(close, state[0], 2 / (span + 1))
        return [average], [average[-1]]
    return in_chunks(bars.select("symbol", "bar_ts", "close"), "close", [f"ema_{span}"], run, lambda close: close, 1, chunk)


def close_changes(bars: DataFrame, chunk: timedelta = CHUNK) -> DataFrame:
    """Each bar's ``change`` against the close before it, 0 for the first; the last close of a chunk of time
    is handed on to the next one, so no window spans a whole series."""
    rows = bars.select("symbol", "bar_ts", "close", time_chunk(chunk).alias("_chunk"))
    handed = (rows.groupBy("symbol", "_chunk").agg(F.max_by("close", "bar_ts").alias("_handed"))
              .withColumn("_handed", F.lag("_handed").over(Window.partitionBy("symbol").orderBy("_chunk"))))
    before = F.lag("close").over(Window.partitionBy("symbol", "_chunk").orderBy("bar_ts"))
    return rows.join(handed, ["symbol", "_chunk"]).select(
        "symbol", "bar_ts", "close", F.coalesce(F.col("close") - F.coalesce(before, "_handed"), F.lit(0.0)).alias("change"))


def rsi(bars: DataFrame, n: int = 14, chunk: timedelta = CHUNK) -> DataFrame:
    """Wilder's relative strength: gains and losses start as means of the first ``n`` changes, then are smoothed
    with 1 / n. Null before the ``n``-th change and while the price has never moved."""
    def moves(change: np.ndarray, state: np.ndarray) -> list[np.ndarray]:
        return [smoothed(np.maximum(sign * change, 0), start, 1 / n) for sign, start in zip((1, -1), state)]

    def first(change: np.ndarray) -> list[float]:
        # The start values from which smoothing arrives at the means of the first n changes.
        left = (1 - 1 / n) ** len(change)
        reached = moves(change, np.zeros(2))
        means = [np.maximum(sign * change, 0).sum() / n for sign in (1, -1)]
        return [(mean - own[-1]) / left if left else 0.0 for mean, own in zip(means, reached)]

    def run(change: np.ndarray, state: np.ndarray) -> tuple[list[np.ndarray], list[float]]:
        gain, loss = moves(change, state)
        with np.errstate(invalid="ignore"):
            return [100 * gain / (gain + loss)], [gain[-1], loss[-1]]
    return in_chunks(close_changes(bars, chunk), "change", [f"rsi_{n}"], run, first, n + 1, chunk).drop("change")


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, chunk: timedelta = CHUNK) -> DataFrame:
    """Difference of two exponential averages of ``close``, the average of that difference, and how far they are apart."""
    def run(close: np.ndarray, state: np.ndarray) -> tuple[list[np.ndarray], list[float]]:
        quick, calm = (smoothed(close, start, 2 / (span + 1)) for start, span in zip(state, (fast, slow)))
        line = quick - calm
        average = smoothed(line, state[2], 2 / (signal + 1))
        return [line, average, line - average], [quick[-1], calm[-1], average[-1]]
    return in_chunks(bars.select("symbol", "bar_ts", "close"), "close", ["macd_line", "signal_line", "histogram"], run,
                     lambda close: [close[0], close[0], 0.0], 1, chunk)


def apply_metric(df: DataFrame, metric: Column | Callable[[pd.DataFrame], pd.DataFrame],
                 name: str | None = None, by: str = "symbol", order_by: str = "bar_ts",
                 schema: str | None = None) -> DataFrame:
    """Apply a user's metric to each series.

    A Column (for example ``F.avg("close").over(series_window())``) is added as
    ``name`` and stays in the JVM. A Python function receives one ordered
    series as pandas and returns rows of ``schema``; it runs per group with
    ``applyInPandas``.
    """
    if isinstance(metric, Column):
        return df.withColumn(name or "metric", metric)
    if schema is None:
        raise ValueError("a function metric needs an output schema")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return metric(pdf.sort_values(order_by, kind="mergesort").reset_index(drop=True))
    return df.groupBy(by).applyInPandas(run, schema)
