"""One daily price per symbol out of several market feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.bars import normalize_symbol


def daily_closes(quotes: DataFrame, securities: DataFrame) -> DataFrame:
    """Last positive price of each listed symbol and UTC day: symbol, day, close; ties go to the higher price."""
    listed = securities.select("symbol").distinct()
    known = quotes.withColumn("symbol", normalize_symbol("symbol")).where("ts is not null and price > 0").join(
        listed, "symbol", "left_semi")
    return known.groupBy("symbol", F.to_date("ts").alias("day")).agg(F.max_by("price", F.struct("ts", "price")).alias("close"))


def price_master(feeds: dict[str, DataFrame]) -> DataFrame:
    """Agree on one close per symbol and day from feeds of (symbol, day, close), in order of preference.

    Returns each feed's close as ``<name>_close``, the first that is there as close, its
    feed as source, and how far the feeds are apart as spread: highest over lowest, less 1.
    """
    rows = reduce(DataFrame.unionByName, [f.select("symbol", "day", "close", F.lit(name).alias("_feed")) for name, f in feeds.items()])
    closes = [F.max(F.when(F.col("_feed") == name, F.col("close"))).alias(f"{name}_close") for name in feeds]
    wide = rows.groupBy("symbol", "day").agg(*closes, (F.max("close") / F.min("close") - 1).alias("spread"))
    names = [f"{name}_close" for name in feeds]
    source = F.coalesce(*[F.when(F.col(f"{name}_close").isNotNull(), F.lit(name.upper())) for name in feeds])
    return wide.select("symbol", "day", *names, F.coalesce(*names).alias("close"), source.alias("source"), "spread")
