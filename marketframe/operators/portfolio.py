"""Backtests, positions, portfolio valuation and portfolio risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.accounts import latest_per_key
from marketframe.operators.indicators import ANNUAL_PERIODS, crossing, moving_average, series_window

TRADE_COLUMNS = ["trade_id", "portfolio_id", "symbol", "ts", "side", "quantity", "price", "fee",
                 "currency", "status", "booked_at"]


def backtest(rets: DataFrame, signals: DataFrame, strategy_id: str, cost_rate: float = 0.001) -> DataFrame:
    """Position from the last signal strictly before each bar, earning that bar's return, less costs.

    ``strategy_ret = p * ret - cost_rate * |p - previous p|`` (0 on the first
    bar) and ``equity`` compounds it. A signal never affects its own bar.
    """
    s = signals.select("symbol", "bar_ts", "signal")
    j = rets.select("symbol", "bar_ts", "ret").join(s, ["symbol", "bar_ts"], "left")
    staged = follow_signals(j, ["symbol"], cost_rate)
    growth = F.product(F.lit(1.0) + F.col("strategy_ret")).over(
        series_window().rowsBetween(Window.unboundedPreceding, 0))
    return staged.select(F.lit(strategy_id).alias("strategy_id"), "symbol", "bar_ts",
                         F.col("position").cast("int").alias("position"), "strategy_ret",
                         growth.alias("equity"))


def follow_signals(rows: DataFrame, series: list[str], cost_rate: float) -> DataFrame:
    """Add ``position`` and ``strategy_ret`` to bars that carry ``ret`` and, where there is one, a ``signal``."""
    w = series_window(series)
    last_sig = F.last("signal", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    staged = rows.withColumn("position", F.when(last_sig == "BUY", F.lit(1)).otherwise(F.lit(0)))
    prev = F.coalesce(F.lag("position").over(w), F.lit(0))
    first = F.row_number().over(w) == 1
    return staged.withColumn(
        "strategy_ret",
        F.when(first, F.lit(0.0)).otherwise(
            F.col("position") * F.coalesce(F.col("ret"), F.lit(0.0))
            - F.lit(cost_rate) * F.abs(F.col("position") - prev)))


def walk_forward(rets: DataFrame, fast: list[int], slow: list[int], cost_rate: float = 0.001) -> DataFrame:
    """Choose each symbol's crossover lengths on the months before, then measure them on the month itself.

    Every pair of lengths is run once over the whole history, as a series of its own, and reduced to its growth
    per month. The pair that grew most before a month is chosen for it; ties (to 9 decimals) go to the smaller
    lengths. The first month of a symbol has nothing to learn from and gives no row.
    """
    averages = rets.select("symbol", "bar_ts", "ret", *[
        moving_average("close", n).alias(f"_{n}") for n in sorted({*fast, *slow})])
    pairs = F.array(*[F.struct(F.lit(f).alias("fast"), F.lit(s).alias("slow"), F.col(f"_{f}").alias("_quick"), F.col(f"_{s}").alias("_calm"))
                      for f in fast for s in slow])
    series = ["symbol", "fast", "slow"]
    tried = averages.select("symbol", "bar_ts", "ret", F.inline(pairs)).withColumn("signal", crossing("_quick", "_calm", series))
    month = F.trunc(F.to_date("bar_ts"), "month").alias("month")
    months = follow_signals(tried, series, cost_rate).groupBy(*series, month).agg(
        F.count(F.lit(1)).alias("bars"), F.product(1 + F.col("strategy_ret")).alias("test_growth"),
        F.product(1 + F.coalesce("ret", F.lit(0.0))).alias("hold_growth"))
    before = Window.partitionBy(*series).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    trained = months.withColumn("train_growth", F.product("test_growth").over(before)).where("train_growth is not null")
    found = F.struct("fast", "slow", "train_growth", "bars", "test_growth", "hold_growth")
    best = F.struct(F.round("train_growth", 9), -F.col("fast"), -F.col("slow"))
    return trained.groupBy("symbol", "month").agg(F.max_by(found, best).alias("_best")).select("symbol", "month", "_best.*")


def strategy_report(results: DataFrame, ppy: int = ANNUAL_PERIODS) -> DataFrame:
    """Per strategy and symbol: bars, total return, Sharpe (no risk-free rate), deepest drawdown, changes."""
    w = Window.partitionBy("strategy_id", "symbol").orderBy("bar_ts")
    staged = results.select(
        "*",
        (F.col("equity") / F.max("equity").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
        .alias("_dd"),
        (F.col("position") != F.coalesce(F.lag("position").over(w), F.lit(0))).alias("_chg"))
    agg = staged.groupBy("strategy_id", "symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.max_by("equity", "bar_ts").alias("_last"),
        F.avg("strategy_ret").alias("_m"), F.stddev_samp("strategy_ret").alias("_s"),
        F.min("_dd").alias("max_drawdown"), F.count_if("_chg").alias("position_changes"))
    return agg.select(
        "strategy_id", "symbol", "bars", (F.col("_last") - 1).alias("total_return"),
        F.when((F.col("bars") >= 2) & (F.col("_s") != 0),
               F.col("_m") / F.col("_s") * F.sqrt(F.lit(float(ppy)))).alias("sharpe"),
        "max_drawdown", "position_changes")


def counted_trades(trades: DataFrame) -> DataFrame:
    """Filled trades, one per trade_id (the booking with the latest booked_at)."""
    filled = trades.select(*TRADE_COLUMNS).where(F.col("status") == "FILLED")
    return latest_per_key(filled, "trade_id", ["booked_at"])


def signed_quantity() -> Column:
    """Units bought, or units sold as a negative number."""
    return F.when(F.col("side") == "BUY", F.col("quantity")).otherwise(-F.col("quantity"))


def realized_profit(trades: DataFrame) -> DataFrame:
    """Match each sale with the purchases it closes, first in, first out; one row per matched pair of trades.

    Units bought and units sold are numbered from 0 in trade order, so every trade is a
    range of numbers, and overlapping ranges match, whichever came first. Instead of comparing all
    purchases with all sales, both are put in the order of their first unit: each
    trade then meets the latest trade of the other side that began before it.
    """
    t = counted_trades(trades).where(F.col("quantity") >= 1)
    same_side = Window.partitionBy("portfolio_id", "symbol", "side").orderBy("ts", "trade_id").rowsBetween(
        Window.unboundedPreceding, 0)
    end = F.sum("quantity").over(same_side)
    ranges = t.select("portfolio_id", "symbol", "side", (end - F.col("quantity")).alias("start"),
                      F.struct("trade_id", "price", "ts", (end - F.col("quantity")).alias("start"), end.alias("end")).alias("trade"))
    begun = Window.partitionBy("portfolio_id", "symbol").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    buy, sell = (F.max_by(F.when(F.col("side") == side, F.col("trade")), F.when(F.col("side") == side, F.col("start")))
                 .over(begun).alias(name) for side, name in (("BUY", "buy"), ("SELL", "sell")))
    shared = F.least("buy.end", "sell.end") - F.greatest("buy.start", "sell.start")
    # Where two ranges begin together, both rows show the same pair, and the purchase's is kept.
    twice = (F.col("side") == "SELL") & (F.col("buy.start") == F.col("sell.start"))
    pairs = ranges.select("portfolio_id", "symbol", "side", buy, sell).where(
        F.col("buy").isNotNull() & F.col("sell").isNotNull() & (shared > 0) & ~twice)
    return pairs.select(
        "portfolio_id", "symbol", F.col("buy.trade_id").alias("buy_trade_id"), F.col("sell.trade_id").alias("sell_trade_id"),
        shared.cast("long").alias("quantity"), F.col("buy.price").alias("buy_price"), F.col("sell.price").alias("sell_price"),
        F.greatest("buy.ts", "sell.ts").alias("closed_at"),
        (shared * (F.col("sell.price") - F.col("buy.price"))).alias("profit"))


def positions(trades: DataFrame) -> DataFrame:
    """Running position and cash per portfolio and symbol after every counted trade.

    The window partitions by (portfolio, symbol), so a large portfolio spreads
    over its symbols.
    """
    t = counted_trades(trades)
    signed = signed_quantity()
    t = t.select("trade_id", "portfolio_id", "symbol", "ts", "price", signed.cast("long").alias("signed_qty"),
                 (-signed * F.col("price") - F.coalesce(F.col("fee"), F.lit(0.0))).alias("cash_flow"))
    w = Window.partitionBy("portfolio_id", "symbol").orderBy("ts", "trade_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    return t.select("trade_id", "portfolio_id", "symbol", "ts", "signed_qty", "cash_flow",
                    F.sum("signed_qty").over(w).cast("long").alias("position"),
                    F.sum("cash_flow").over(w).alias("cash"))


def daily_holdings(pos: DataFrame, daily_bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per (portfolio, symbol, date): position carried forward and the latest close on or before that date.

    Returns the holdings grid and the portfolio date grid (from the first
    trade date through the last bar date).
    """
    last_day = F.broadcast(daily_bars.agg(F.max(F.to_date("bar_ts")).alias("_end")))      # one row
    days = F.explode(F.sequence("_first", "_end")).alias("date")
    eod = (pos.withColumn("date", F.to_date("ts"))
           .groupBy("portfolio_id", "symbol", "date")
           .agg(F.max_by("position", F.struct("ts", "trade_id")).alias("position")))
    spans = eod.groupBy("portfolio_id", "symbol").agg(F.min("date").alias("_first"))
    grid = spans.crossJoin(last_day).where("_first <= _end").select("portfolio_id", "symbol", days)
    w = Window.partitionBy("portfolio_id", "symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    holdings = grid.join(eod, ["portfolio_id", "symbol", "date"], "left") \
        .select("portfolio_id", "symbol", "date",
                F.last("position", ignorenulls=True).over(w).alias("position"))
    closes = daily_bars.select("symbol", F.to_date("bar_ts").alias("date"), "close")
    price_spans = closes.groupBy("symbol").agg(F.min("date").alias("_first"))
    price_grid = price_spans.crossJoin(last_day).select("symbol", days)
    wp = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    prices = price_grid.join(closes, ["symbol", "date"], "left") \
        .select("symbol", "date", F.last("close", ignorenulls=True).over(wp).alias("price"))
    priced = holdings.join(prices, ["symbol", "date"], "left")
    first_trade = eod.groupBy("portfolio_id").agg(F.min("date").alias("_first"))
    pgrid = first_trade.crossJoin(last_day).where("_first <= _end").select("portfolio_id", days)
    return priced, pgrid


def portfolio_valuation(trades: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Daily market value, gross exposure, cash and total value per portfolio."""
    pos = positions(trades)
    priced, pgrid = daily_holdings(pos, daily_bars)
    value = F.coalesce(F.col("position") * F.col("price"), F.lit(0.0))
    mv = priced.groupBy("portfolio_id", "date").agg(F.sum(value).alias("market_value"),
                                                    F.sum(F.abs(value)).alias("gross_exposure"))
    flows = pos.groupBy("portfolio_id", F.to_date("ts").alias("date")).agg(F.sum("cash_flow").alias("_flow"))
    w = Window.partitionBy("portfolio_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    out = pgrid.join(mv, ["portfolio_id", "date"], "left").join(flows, ["portfolio_id", "date"], "left")
    out = out.select("portfolio_id", "date",
                     F.coalesce("market_value", F.lit(0.0)).alias("market_value"),
                     F.coalesce("gross_exposure", F.lit(0.0)).alias("gross_exposure"),
                     F.sum(F.coalesce("_flow", F.lit(0.0))).over(w).alias("cash"))
    return out.withColumn("total_value", F.col("market_value") + F.col("cash"))


def portfolio_risk(valuation: DataFrame, level: float = 0.95) -> DataFrame:
    """Historical VaR, expected shortfall and worst day of each portfolio's daily profit and loss."""
    from marketframe.operators.risk import historical_var
    w = Window.partitionBy("portfolio_id").orderBy("date")
    pnl = valuation.select("portfolio_id", (F.col("total_value") - F.lag("total_value").over(w)).alias("pnl"))
    ids = valuation.select("portfolio_id").distinct()
    stats = historical_var(pnl.where(F.col("pnl").isNotNull()), "portfolio_id", "pnl", level)
    j = ids.join(stats, "portfolio_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return j.select("portfolio_id", n.alias("n_days"), "var_95", "es_95",
                    F.when(n > 0, F.col("_worst")).alias("worst_pnl"))


def scored_holdings(holdings: DataFrame, reports: DataFrame) -> DataFrame:
    """Add to each holding its ``weight`` (absolute value, 0 without a price) and its ESG ``score`` of the day.

    A holding's score on ``d`` is that of the symbol's latest scored report
    published before ``d + 1`` day. Reports are turned into per-symbol
    validity ranges (a small reference-sized table) and range-joined on symbol.
    """
    scored = reports.where(F.col("esg_score").isNotNull()).select(
        "symbol", F.to_date("published_at").alias("valid_from"), "published_at", "report_id", "esg_score")
    per_day = latest_per_key(scored, ["symbol", "valid_from"], ["published_at", "report_id"])
    wv = Window.partitionBy("symbol").orderBy("valid_from")
    ranges = per_day.select("symbol", "valid_from", "esg_score",
                            F.date_sub(F.lead("valid_from").over(wv), 1).alias("valid_to"))
    h = holdings.alias("h")
    r = ranges.alias("r")
    j = h.join(r, (F.col("h.symbol") == F.col("r.symbol")) & (F.col("r.valid_from") <= F.col("h.date"))
               & (F.col("r.valid_to").isNull() | (F.col("r.valid_to") >= F.col("h.date"))), "left")
    return j.select("h.*", F.abs(F.coalesce(F.col("h.position") * F.col("h.price"), F.lit(0.0))).alias("weight"),
                    F.col("r.esg_score").alias("score"))


def esg_sums() -> list[Column]:
    scored = F.col("score").isNotNull()
    return [F.sum(F.when(scored, F.col("weight") * F.col("score"))).alias("_ws"),
            F.sum(F.when(scored, F.col("weight"))).alias("_w"), F.sum("weight").alias("gross_exposure")]


def esg_ratios() -> list[Column]:
    """Weighted mean score, and the share of gross value that has a score."""
    return [F.when(F.col("_w") > 0, F.col("_ws") / F.col("_w")).alias("esg_score"),
            F.when(F.col("gross_exposure") > 0, F.coalesce(F.col("_w"), F.lit(0.0)) / F.col("gross_exposure")).alias("coverage")]


def esg_exposure(trades: DataFrame, daily_bars: DataFrame, reports: DataFrame) -> DataFrame:
    """Value-weighted ESG score per portfolio and day, with the share of gross value covered."""
    priced, pgrid = daily_holdings(positions(trades), daily_bars)
    sums = scored_holdings(priced, reports).groupBy("portfolio_id", "date").agg(*esg_sums())
    return pgrid.join(sums, ["portfolio_id", "date"], "left").select("portfolio_id", "date", *esg_ratios())


def esg_exposure_by_sector(trades: DataFrame, daily_bars: DataFrame, reports: DataFrame, securities: DataFrame) -> DataFrame:
    """Value-weighted ESG score per portfolio, day and sector; securities without a sector form one of their own.

    Sectors in which a portfolio holds nothing of value on a day have no row.
    """
    priced, _ = daily_holdings(positions(trades), daily_bars)
    held = scored_holdings(priced, reports).where("weight > 0").join(securities.select("symbol", "sector"), "symbol", "left")
    sums = held.groupBy("portfolio_id", "date", "sector").agg(*esg_sums())
    return sums.select("portfolio_id", "date", "sector", "gross_exposure", *esg_ratios())


def sector_attribution(trades: DataFrame, daily_bars: DataFrame, rets: DataFrame, members: DataFrame,
                       securities: DataFrame) -> DataFrame:
    """Each portfolio's daily return against an index, split by sector into weighting and choice of securities.

    Holdings are those of the evening before, at their last closes, and ``members`` are the rows of one
    index. Only days on which the index has a return count. Per portfolio and day, allocation and selection
    add up to the portfolio's return less the index's.
    """
    sectors = securities.select("symbol", "sector")
    day_rets = rets.where("ret is not null").select("symbol", F.to_date("bar_ts").alias("date"), "ret")
    valid = (F.col("valid_from") <= F.col("date")) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("date")))
    counted = day_rets.join(members.select("symbol", "weight", "valid_from", "valid_to"), "symbol").where(valid).join(
        sectors, "symbol", "left")
    by_sector = counted.groupBy("date", "sector").agg(F.sum("weight").alias("_weight"), F.sum(F.col("weight") * F.col("ret")).alias("_earned"))
    # One row per day with its sectors, so that portfolios meet each day once.
    index_days = by_sector.groupBy("date").agg(F.sum("_weight").alias("_total"), F.collect_list(
        F.struct("sector", "_weight", F.coalesce(F.try_divide("_earned", "_weight"), F.lit(0.0)).alias("index_ret"))).alias("_sectors")
    ).where("_total != 0")

    priced, _ = daily_holdings(positions(trades), daily_bars)
    held = priced.select("portfolio_id", "symbol", F.date_add("date", 1).alias("date"),
                         (F.col("position") * F.col("price")).alias("value")).where("value != 0")
    held = held.join(day_rets, ["symbol", "date"], "left").join(sectors, "symbol", "left")
    own = held.groupBy("portfolio_id", "date", "sector").agg(
        F.sum("value").alias("value"), F.sum(F.abs("value")).alias("gross"),
        F.sum(F.col("value") * F.coalesce("ret", F.lit(0.0))).alias("earned"))
    days = own.groupBy("portfolio_id", "date").agg(
        F.sum("gross").alias("gross"), F.collect_list(F.struct("sector", "value", "earned")).alias("_own")).join(index_days, "date")
    nothing = F.lit(0.0)
    of_index = F.transform("_sectors", lambda s: F.struct(
        s["sector"].alias("sector"), nothing.alias("value"), nothing.alias("earned"),
        (s["_weight"] / F.col("_total")).alias("index_weight"), s["index_ret"].alias("index_ret")))
    of_portfolio = F.transform("_own", lambda s: F.struct(
        s["sector"].alias("sector"), s["value"].alias("value"), s["earned"].alias("earned"),
        nothing.alias("index_weight"), nothing.alias("index_ret")))
    rows = days.select("portfolio_id", "date", "gross", F.inline(F.concat(of_portfolio, of_index)))
    # A sector has at most one row from either side, so each sum adds zeros to one value.
    both = rows.groupBy("portfolio_id", "date", "sector").agg(
        (F.sum("value") / F.max("gross")).alias("weight"), (F.sum("earned") / F.max("gross")).alias("contribution"),
        F.sum("index_weight").alias("index_weight"), F.sum("index_ret").alias("index_ret"))
    return both.select(
        "*", ((F.col("weight") - F.col("index_weight")) * F.col("index_ret")).alias("allocation"),
        (F.col("contribution") - F.col("weight") * F.col("index_ret")).alias("selection"))
