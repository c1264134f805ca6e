"""Research analytics: as-of fundamentals, event windows, slicing, top movers,
news sentiment, ML features and forecasts, and approximate dashboard measures."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.accounts import earliest_per_key
from marketframe.operators.bars import normalize_symbol
from marketframe.operators.indicators import series_window

# Sentiment lexicon (positive and negative words), matched on lower-cased words.
POSITIVE_WORDS = ["gain", "gains", "growth", "strong", "profit", "beat", "upgrade", "record", "surge", "rally"]
NEGATIVE_WORDS = ["loss", "losses", "weak", "miss", "downgrade", "lawsuit", "decline", "default", "plunge",
                  "warning"]

REPORT_COLUMNS = ["report_id", "fiscal_period", "published_at", "eps", "eps_estimate", "esg_score"]


def asof_join(left: DataFrame, right: DataFrame, by: str, left_time: Column, right_time: str,
              right_cols: list[str], tie_breaker: str, tolerance: timedelta | None = None,
              block: timedelta = timedelta(days=30)) -> DataFrame:
    """Attach to each left row the right row with the latest time at or before the left row's time.

    Right rows older than ``tolerance`` do not count. Both sides are unioned and cut into
    blocks of time per ``by`` key; inside a block, ordered by time with right rows
    before left rows (and among right rows by ``tie_breaker``), the latest
    right row is carried forward. A table with one row per key and block hands the last right
    row on to later blocks, so one very active key spreads over many tasks.
    """
    lcols = left.columns
    fields = ",".join(f"`{c}`:{right.schema[c].dataType.simpleString()}" for c in right_cols)
    found = f"struct<_at:timestamp,_tb:{right.schema[tie_breaker].dataType.simpleString()},_row:struct<{fields}>>"
    rows = left.select(*lcols, left_time.alias("_t"), F.lit(None).cast(found).alias("_r")).unionByName(right.select(
        *[F.col(by) if c == by else F.lit(None).cast(left.schema[c].dataType).alias(c) for c in lcols], F.col(right_time).alias("_t"),
        F.struct(F.col(right_time).alias("_at"), F.col(tie_breaker).alias("_tb"), F.struct(*right_cols).alias("_row")).cast(found).alias("_r")))
    rows = rows.withColumn("_block", F.floor(F.unix_seconds("_t") / F.lit(int(block.total_seconds()))))
    lasts = rows.groupBy(by, "_block").agg(F.max_by("_r", F.when(F.col("_r").isNotNull(), F.struct("_r._at", "_r._tb"))).alias("_last"))
    before = Window.partitionBy(by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    lasts = lasts.select(F.col(by).alias("_by"), F.col("_block").alias("_of"), F.last("_last", ignorenulls=True).over(before).alias("_handed"))
    inside = Window.partitionBy(by, "_block").orderBy("_t", F.col("_r").isNull(), "_r._tb").rowsBetween(Window.unboundedPreceding, 0)
    carried = rows.withColumn("_own", F.last("_r", ignorenulls=True).over(inside)).where(F.col("_r").isNull())
    matched = carried.join(lasts, F.col(by).eqNullSafe(F.col("_by")) & F.col("_block").eqNullSafe(F.col("_of")), "left").withColumn(
        "_asof", F.coalesce("_own", "_handed"))
    fresh = F.lit(True) if tolerance is None else F.col("_asof._at") >= F.col("_t") - F.lit(tolerance)
    return matched.select(*lcols, *[F.when(fresh, F.col(f"_asof._row.{c}")).alias(c) for c in right_cols])


def fundamentals_asof(daily_bars: DataFrame, reports: DataFrame, close_hour: int = 21) -> DataFrame:
    """Each daily bar with the latest report published by that day's market close (21:00 UTC)."""
    bars = daily_bars.select("symbol", "bar_ts", "close")
    asof_t = F.col("bar_ts") + F.make_dt_interval(F.lit(0), F.lit(close_hour))
    out = asof_join(bars, reports.select("symbol", *REPORT_COLUMNS), "symbol", asof_t, "published_at",
                    REPORT_COLUMNS, "report_id")
    return out.select("symbol", "bar_ts", "close", *REPORT_COLUMNS)


def event_windows(daily_bars: DataFrame, reports: DataFrame, before: int = 3, after: int = 3) -> DataFrame:
    """Price move, volume and earnings surprise over the bars dated e - before .. e + after.

    Each report is expanded to its window's calendar dates and equi-joined to
    bars on (symbol, date), so the join never compares a report with bars
    outside its window.
    """
    ev = reports.select("report_id", "symbol", F.to_date("published_at").alias("event_date"),
                        (F.col("eps") - F.col("eps_estimate")).alias("surprise"))
    days = ev.select("report_id", "symbol", F.explode(F.sequence(
        F.date_sub("event_date", before), F.date_add("event_date", after))).alias("bar_date"))
    b = daily_bars.select("symbol", F.to_date("bar_ts").alias("bar_date"), "bar_ts", "open", "close", "volume")
    hits = days.join(b, ["symbol", "bar_date"])
    agg = hits.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("n_bars"), F.min_by("open", "bar_ts").alias("first_open"),
        F.max_by("close", "bar_ts").alias("last_close"), F.sum("volume").alias("volume"))
    j = ev.join(agg, "report_id", "left")
    return j.select("report_id", "symbol", "event_date",
                    F.coalesce("n_bars", F.lit(0)).cast("long").alias("n_bars"), "first_open", "last_close",
                    F.when(F.col("first_open") != 0, F.col("last_close") / F.col("first_open") - 1)
                    .alias("window_return"), F.col("volume").cast("long").alias("volume"), "surprise")


def slice_by(df: DataFrame, dims: list[str], measures: list[Column], mode: str = "rollup") -> DataFrame:
    """Measures with subtotals: ``rollup`` (hierarchical), ``cube`` (all combinations) or plain ``group``.

    ``level`` counts the rolled-up dimensions (0 = finest, len(dims) = grand total).
    """
    if mode == "rollup":
        g = df.rollup(*dims)
    elif mode == "cube":
        g = df.cube(*dims)
    elif mode == "group":
        g = df.groupBy(*dims)
    else:
        raise ValueError(mode)
    level = F.bit_count(F.grouping_id()).cast("int") if mode != "group" else F.lit(0)
    return g.agg(level.alias("level"), *measures)


def cross_tab(df: DataFrame, rows: list[str], column: str, measure: Column, values: list | None = None) -> DataFrame:
    """A cross-tab: one row per ``rows`` key, one column per value of ``column``.

    Pass ``values`` when they are known, which spares Spark the pass that
    finds the distinct values.
    """
    g = df.groupBy(*rows)
    p = g.pivot(column, values) if values is not None else g.pivot(column)
    return p.agg(measure)


def sector_rollup(daily_bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Turnover, trades and distinct symbols by month, sector and country, with subtotals."""
    sec = securities.select("symbol", "sector", "country")
    b = daily_bars.join(sec, "symbol").select(
        F.trunc(F.to_date("bar_ts"), "month").alias("month"), "sector", "country", "symbol",
        (F.col("vwap") * F.col("volume")).alias("turnover"), "trade_count")
    out = slice_by(b, ["month", "sector", "country"], [
        F.sum("turnover").alias("turnover"), F.sum("trade_count").cast("long").alias("trades"),
        F.count_distinct("symbol").alias("symbols")])
    return out.select("level", "month", "sector", "country", "turnover", "trades", "symbols")


def top_movers(rets: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest and smallest returns per bar date; ties by symbol ascending.

    ``row_number() <= k`` over a window is planned as a group limit, so each
    day keeps at most ``k`` rows per direction before the final ranking.
    """
    r = rets.where(F.col("ret").isNotNull()).select(F.to_date("bar_ts").alias("bar_date"), "symbol", "ret")
    gw = Window.partitionBy("bar_date").orderBy(F.col("ret").desc(), F.col("symbol").asc())
    lw = Window.partitionBy("bar_date").orderBy(F.col("ret").asc(), F.col("symbol").asc())
    gains = r.withColumn("rank", F.row_number().over(gw)).where(F.col("rank") <= k) \
        .withColumn("direction", F.lit("GAIN"))
    losses = r.withColumn("rank", F.row_number().over(lw)).where(F.col("rank") <= k) \
        .withColumn("direction", F.lit("LOSS"))
    return gains.unionByName(losses).select("bar_date", "direction", F.col("rank").cast("int"), "symbol", "ret")


def words(text: Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"(\p{L}+)"), F.lit(1)),
                       lambda w: F.lower(w))


def lexicon_counts(texts: list[Column], positive: list[str], negative: list[str]) -> tuple[Column, Column]:
    """Occurrences of positive and negative lexicon words across the texts (no explode, no shuffle)."""
    pos_arr = F.array(*[F.lit(w) for w in positive])
    neg_arr = F.array(*[F.lit(w) for w in negative])
    pos = sum((F.size(F.filter(words(t), lambda w: F.array_contains(pos_arr, w))) for t in texts), F.lit(0))
    neg = sum((F.size(F.filter(words(t), lambda w: F.array_contains(neg_arr, w))) for t in texts), F.lit(0))
    return pos, neg


def count_story_words(news: DataFrame, positive: list[str] | None = None, negative: list[str] | None = None) -> DataFrame:
    """Each story with its word counts in place of its text."""
    pos, neg = lexicon_counts([F.col("headline"), F.col("body")], positive or POSITIVE_WORDS, negative or NEGATIVE_WORDS)
    return news.select("news_id", "published_at", "symbols", "ingested_at", pos.alias("positive"), neg.alias("negative"))


def per_symbol(stories: DataFrame) -> DataFrame:
    """One row per counted story and mentioned symbol (trimmed, upper-cased, distinct per story)."""
    syms = F.array_distinct(F.filter(F.transform(F.coalesce("symbols", F.array().cast("array<string>")),
                                                 lambda s: normalize_symbol(s)), lambda s: s.isNotNull()))
    return stories.select("news_id", "published_at", "positive", "negative", F.explode(syms).alias("symbol"))


def scored_stories(news: DataFrame, positive: list[str] | None = None,
                   negative: list[str] | None = None) -> DataFrame:
    """One row per distinct story (earliest ingested copy) and mentioned symbol, with word counts.

    Words are counted first, so that no text is shuffled to find the copies.
    """
    return per_symbol(earliest_per_key(count_story_words(news, positive, negative), "news_id", ["ingested_at"]))


def sentiment_ratio(pos: Column, neg: Column) -> Column:
    return F.when((pos + neg) > 0, (pos - neg) / (pos + neg))


def news_sentiment(news: DataFrame) -> DataFrame:
    """Per symbol and UTC day: stories, matched positive and negative words, and their balance."""
    s = scored_stories(news)
    agg = s.groupBy("symbol", F.to_date("published_at").alias("day")).agg(
        F.count(F.lit(1)).alias("stories"), F.sum("positive").cast("long").alias("positive"),
        F.sum("negative").cast("long").alias("negative"))
    return agg.withColumn("sentiment", sentiment_ratio(F.col("positive"), F.col("negative")))


def return_features(rets: DataFrame, cutoff: str = "2024-05-01", lags: int = 3, vol_n: int = 5) -> DataFrame:
    """Lagged returns, rolling deviation and the next return as label, split by the label's date."""
    w = series_window()
    wr = w.rowsBetween(-(vol_n - 1), 0)
    cols = [F.lag("ret", i).over(w).alias(f"ret_lag{i}") for i in range(1, lags + 1)]
    staged = rets.select(
        "symbol", "bar_ts", "ret", *cols,
        F.when(F.count("ret").over(wr) == vol_n, F.stddev_samp("ret").over(wr)).alias(f"vol_{vol_n}"),
        F.lead("ret").over(w).alias("label"), F.lead("bar_ts").over(w).alias("_next"))
    needed = ["ret", *[f"ret_lag{i}" for i in range(1, lags + 1)], f"vol_{vol_n}", "label"]
    for c in needed:
        staged = staged.where(F.col(c).isNotNull())
    split = F.when(F.to_date("_next") < F.lit(cutoff).cast("date"), F.lit("train")).otherwise(F.lit("test"))
    return staged.select("symbol", "bar_ts", *needed[:-1], "label", split.alias("split"))


FEATURES = ["ret", "ret_lag1", "ret_lag2", "ret_lag3", "vol_5"]


def fit_forecast(features: DataFrame, feature_cols: list[str] | None = None):
    """Ordinary least squares with an intercept on the train rows, pooled over symbols (MLlib)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    cols = feature_cols or FEATURES
    assembler = VectorAssembler(inputCols=cols, outputCol="_features")
    train = assembler.transform(features.where(F.col("split") == "train"))
    lr = LinearRegression(featuresCol="_features", labelCol="label", predictionCol="prediction",
                          fitIntercept=True, regParam=0.0, elasticNetParam=0.0, standardization=False,
                          solver="normal")
    return assembler, lr.fit(train)


def score_forecast(features: DataFrame, assembler, model) -> DataFrame:
    test = assembler.transform(features.where(F.col("split") == "test"))
    return model.transform(test).select("symbol", "bar_ts", "label", "prediction")


def approx_distinct_customers(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct customers per UTC day and cleaned country."""
    return transactions.groupBy(F.to_date("event_ts").alias("day"),
                                F.upper(F.trim("country")).alias("country")).agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def approx_value_at_risk(hourly_bars: DataFrame, level: float = 0.95, accuracy: int = 10000) -> DataFrame:
    """Per symbol: hourly return count and minus the approximate ``1 - level`` quantile.

    ``percentile_approx`` keeps a bounded summary per symbol (rank error about
    1 / accuracy), so a symbol's history never has to be sorted in one task.
    """
    w = Window.partitionBy("symbol").orderBy("bar_ts")
    r = hourly_bars.select("symbol", (F.col("close") / F.lag("close").over(w) - 1).alias("ret"))
    agg = r.groupBy("symbol").agg(F.count("ret").alias("n_returns"),
                                  F.percentile_approx("ret", 1.0 - level, accuracy).alias("_q"))
    return agg.select("symbol", "n_returns", F.when(F.col("n_returns") > 0, -F.col("_q")).alias("var_95_approx"))
