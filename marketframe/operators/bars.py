"""Ticks to OHLCV bars.

Clean ticks are deduplicated by tick_id with a partial-aggregating hash
aggregation, then bars are one grouped aggregation on (symbol, interval). A
hot symbol spreads over its many intervals, and partial aggregation shrinks
every task's output to one row per bar before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.operators.accounts import earliest_per_key

TICK_COLUMNS = ["tick_id", "symbol", "ts", "price", "size", "venue", "condition", "received_at"]
PRICE_COLUMNS = ["tick_id", "symbol", "ts", "price", "size", "received_at"]
BAR_COLUMNS = ["symbol", "bar_ts", "open", "high", "low", "close", "volume", "vwap", "trade_count"]


def normalize_symbol(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def clean_ticks(ticks: DataFrame, securities: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Ticks with a known symbol (trimmed, upper-cased), positive price and size, one per tick_id.

    Of copies sharing a tick_id the earliest received_at is kept. The symbol
    master is a reference table sized by the listed universe; Catalyst
    broadcasts it by its measured size. ``columns`` limits what is read; bars need
    only ``PRICE_COLUMNS``.
    """
    known = securities.select(F.col("symbol").alias("_known")).distinct()
    t = (ticks.select(*(columns or TICK_COLUMNS))
         .withColumn("symbol", normalize_symbol("symbol"))
         .where(F.col("price").isNotNull() & (F.col("price") > 0) & (F.col("size") > 0)))
    t = t.join(known, t["symbol"] == known["_known"], "left_semi")
    return earliest_per_key(t, "tick_id", ["received_at"])


def interval_start(ts: Column | str, interval: str) -> Column:
    """Start of the left-closed interval holding ``ts`` (UTC-aligned)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    unit = interval.strip().lower()
    trunc = {"1 day": "day", "day": "day", "1 hour": "hour", "hour": "hour",
             "1 minute": "minute", "minute": "minute"}.get(unit)
    if trunc:
        return F.date_trunc(trunc, ts)
    return F.window(ts, interval)["start"]


def ohlcv_aggregations() -> list[Column]:
    order = F.struct("ts", "tick_id")
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
        (F.sum(F.col("price") * F.col("size")) / F.sum("size")).alias("vwap"),
        F.count(F.lit(1)).alias("trade_count"),
    ]


def bars(clean: DataFrame, interval: str) -> DataFrame:
    """OHLCV bars per symbol and interval; bar_ts is the interval start; empty intervals have no bar."""
    return (clean.groupBy("symbol", interval_start("ts", interval).alias("bar_ts"))
            .agg(*ohlcv_aggregations()).select(*BAR_COLUMNS))
