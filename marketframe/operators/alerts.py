"""Alerts over ticks: threshold rules and statistical anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 200_000


def threshold_alerts(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per tick and active rule of its symbol that the tick breaches.

    LOW when ``price < low``, otherwise HIGH when ``price > high``; a null
    bound is open. The rules table is reference data joined on symbol; the
    same expression works on a streaming tick frame (stream-static join).
    """
    active = rules.where(F.col("active")).select("rule_id", F.col("symbol").alias("_rsym"), "low", "high")
    j = ticks.join(active, ticks["symbol"] == active["_rsym"])
    breach = (F.when(F.col("low").isNotNull() & (F.col("price") < F.col("low")), F.lit("LOW"))
              .when(F.col("high").isNotNull() & (F.col("price") > F.col("high")), F.lit("HIGH")))
    return j.select("rule_id", "tick_id", "symbol", "ts", "price", breach.alias("breach")) \
        .where(F.col("breach").isNotNull())


def series_index(df: DataFrame, by: str, order: list[str], block: Column) -> DataFrame:
    """Add ``_g``, each row's 0-based position in its ``by`` series ordered by ``order``.

    ``block`` must be monotone in the order (a day of the timestamp, say).
    Rows are numbered inside each (series, block) and shifted by the rows of
    earlier blocks, taken from a per-block count table of one row per series
    and block, so no window ever spans a whole series.
    """
    staged = df.withColumn("_block", block)
    counts = staged.groupBy(by, "_block").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(by, "_block", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_offset"))
    wr = Window.partitionBy(by, "_block").orderBy(*order)
    return staged.join(offsets, [by, "_block"]).withColumn(
        "_g", F.col("_offset") + F.row_number().over(wr) - 1).drop("_offset", "_block")


def lookback_frame(df: DataFrame, by: str, order: list[str], block: Column, lookback: int,
                   chunk_rows: int = CHUNK_ROWS) -> tuple[DataFrame, Window]:
    """Rows split into chunks of ``chunk_rows`` positions per series, each chunk carrying the
    ``lookback`` rows before it as a halo; returns the frame and a window over (series, chunk).

    A window ``rowsBetween(-lookback, ...)`` over the returned window is exact
    for every non-halo row, and the largest task holds ``chunk_rows +
    lookback`` rows whatever the share of one series.
    """
    if chunk_rows <= lookback:
        raise ValueError("chunks must be longer than the lookback")
    indexed = series_index(df, by, order, block)
    chunk = F.floor(F.col("_g") / F.lit(chunk_rows)).cast("long")
    tail = (F.col("_g") % F.lit(chunk_rows)) >= F.lit(chunk_rows - lookback)
    own = indexed.withColumn("_chunk", chunk).withColumn("_halo", F.lit(False))
    halo = indexed.where(tail).withColumn("_chunk", chunk + 1).withColumn("_halo", F.lit(True))
    w = Window.partitionBy(by, "_chunk").orderBy("_g")
    return own.unionByName(halo), w


def anomaly_alerts(ticks: DataFrame, n: int = 50, z: float = 4.0, chunk_rows: int = CHUNK_ROWS,
                   order: list[str] | None = None) -> DataFrame:
    """Ticks whose price lies more than ``z`` sample deviations from the mean of the previous ``n``.

    Ordered by (ts, tick_id) per symbol unless another order is given, which
    begins with a timestamp; only ticks with ``n`` earlier ticks
    and a positive deviation are tested. The series is cut into chunks with
    an ``n``-row halo, so a symbol holding a large share of ticks spreads over
    many tasks.
    """
    order = order or ["ts", "tick_id"]
    columns = dict.fromkeys(["tick_id", "symbol", "ts", "price", *order])
    framed, w = lookback_frame(ticks.select(*columns), "symbol", order, F.to_date(order[0]), n, chunk_rows)
    prev = w.rowsBetween(-n, -1)
    staged = framed.select("tick_id", "symbol", "ts", "price", "_halo",
                           F.count("price").over(prev).alias("_n"),
                           F.avg("price").over(prev).alias("mean_prev"),
                           F.stddev_samp("price").over(prev).alias("std_prev"))
    hits = staged.where(~F.col("_halo") & (F.col("_n") == n) & (F.col("std_prev") > 0)
                        & (F.abs(F.col("price") - F.col("mean_prev")) > F.lit(z) * F.col("std_prev")))
    return hits.select("tick_id", "symbol", "ts", "price", "mean_prev", "std_prev",
                       ((F.col("price") - F.col("mean_prev")) / F.col("std_prev")).alias("z_score"))
