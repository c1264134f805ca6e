"""Executed trades judged against the market."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.portfolio import counted_trades
from marketframe.operators.research import asof_join


def execution_quality(trades: DataFrame, clean_ticks: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Compare each trade's price with the last market price before it and with the day's average price.

    Costs are shares of the market price, positive where the trade did worse than the market. The price of the
    trade's own instant is not yet known to the trader and never counts. Without a market price, it and its
    cost are null.
    """
    t = counted_trades(trades).where(F.col("side").isin("BUY", "SELL")).select(
        "trade_id", "portfolio_id", "symbol", "ts", "side", "quantity", "price")
    prints = clean_ticks.select("symbol", "tick_id", F.col("ts").alias("arrival_at"), F.col("price").alias("arrival_price"))
    # Times have microseconds, so the last instant before a trade is one microsecond earlier.
    arrived = asof_join(t, prints, "symbol", F.col("ts") - F.lit(timedelta(microseconds=1)), "arrival_at",
                        ["arrival_price", "arrival_at"], "tick_id", block=timedelta(days=1))
    days = daily_bars.select("symbol", F.to_date("bar_ts").alias("_day"), F.col("vwap").alias("day_vwap"))
    judged = arrived.withColumn("_day", F.to_date("ts")).join(days, ["symbol", "_day"], "left")
    direction = F.when(F.col("side") == "BUY", 1.0).otherwise(-1.0)
    return judged.select(
        *t.columns, "arrival_price", "arrival_at", "day_vwap",
        (direction * (F.col("price") / F.col("arrival_price") - 1)).alias("arrival_cost"),
        (direction * (F.col("price") / F.col("day_vwap") - 1)).alias("vwap_cost"))
