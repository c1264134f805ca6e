"""Registered market, risk and portfolio jobs.

Each job takes a session and the landing folder holding the raw Parquet
tables, and returns its result as a DataFrame. Jobs whose result is also a
lake table write it under a fresh folder of the shared working area and
return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import alerts, bars as bars_op, indicators, portfolio, prices, research, risk
from marketframe.plans.tables import LakeTable
from marketframe.session import new_work_dir
from marketframe.sources.landed import read_landed


def _clean_ticks(spark: SparkSession, landing: str, columns: list[str] | None = None) -> DataFrame:
    return bars_op.clean_ticks(read_landed(spark, landing, "market_ticks"),
                               read_landed(spark, landing, "securities"), columns)


def daily_bar_frame(spark: SparkSession, landing: str) -> DataFrame:
    return bars_op.bars(_clean_ticks(spark, landing, bars_op.PRICE_COLUMNS), "1 day")


def hourly_bar_frame(spark: SparkSession, landing: str) -> DataFrame:
    return bars_op.bars(_clean_ticks(spark, landing, bars_op.PRICE_COLUMNS), "1 hour")


def returns_frame(spark: SparkSession, landing: str) -> DataFrame:
    return indicators.returns(daily_bar_frame(spark, landing))


def _write_table(spark: SparkSession, df: DataFrame, name: str, partition_cols: list[str] | None = None,
                 path: str | None = None) -> DataFrame:
    table = LakeTable(spark, path or f"{new_work_dir(spark, name)}/gold/{name}")
    table.write(df, mode="replace", partition_cols=partition_cols or [])
    return table.read()


def ohlcv_bars(spark: SparkSession, landing: str) -> DataFrame:
    """Hourly OHLCV bars with volume-weighted price, written as the hourly bars table."""
    return _write_table(spark, hourly_bar_frame(spark, landing), "hourly_bars")


def daily_bars(spark: SparkSession, landing: str) -> DataFrame:
    """Daily OHLCV bars, the series read by indicator, risk and portfolio jobs."""
    return _write_table(spark, daily_bar_frame(spark, landing), "daily_bars")


def bar_returns(spark: SparkSession, landing: str) -> DataFrame:
    return returns_frame(spark, landing)


def rolling_volatility(spark: SparkSession, landing: str) -> DataFrame:
    return indicators.rolling_volatility(returns_frame(spark, landing), 20)


def moving_average_trend(spark: SparkSession, landing: str) -> DataFrame:
    return indicators.trend(daily_bar_frame(spark, landing), 20)


def top_movers(spark: SparkSession, landing: str) -> DataFrame:
    return research.top_movers(returns_frame(spark, landing), 5)


def ema(spark: SparkSession, landing: str) -> DataFrame:
    return indicators.ema(daily_bar_frame(spark, landing), 10)


def rsi(spark: SparkSession, landing: str) -> DataFrame:
    return indicators.rsi(daily_bar_frame(spark, landing), 14)


def macd(spark: SparkSession, landing: str) -> DataFrame:
    return indicators.macd(daily_bar_frame(spark, landing), 12, 26, 9)


def crossover_signals(spark: SparkSession, landing: str) -> DataFrame:
    return indicators.crossover_signals(daily_bar_frame(spark, landing), 5, 20)


def backtest_frame(spark: SparkSession, landing: str) -> DataFrame:
    bars = daily_bar_frame(spark, landing)
    return portfolio.backtest(indicators.returns(bars), indicators.crossover_signals(bars, 5, 20),
                              "sma_5_20", cost_rate=0.001)


def strategy_backtest(spark: SparkSession, landing: str) -> DataFrame:
    """Moving-average crossover backtest, written as the backtest results table."""
    return _write_table(spark, backtest_frame(spark, landing), "backtest_results")


def strategy_report(spark: SparkSession, landing: str) -> DataFrame:
    return _write_table(spark, portfolio.strategy_report(backtest_frame(spark, landing)), "strategy_report")


def drawdown(spark: SparkSession, landing: str) -> DataFrame:
    return indicators.drawdown(daily_bar_frame(spark, landing).select("symbol", "bar_ts", "close"))


def sharpe_ratio(spark: SparkSession, landing: str) -> DataFrame:
    rets = returns_frame(spark, landing)
    return risk.sharpe(rets.where(F.col("ret").isNotNull()), 0.04)


def custom_metric(spark: SparkSession, landing: str) -> DataFrame:
    """An example user metric: the 10-bar average true range of daily bars, as a Column expression."""
    bars = daily_bar_frame(spark, landing)
    w = indicators.series_window()
    prev_close = F.lag("close").over(w)
    true_range = F.greatest(F.col("high") - F.col("low"),
                            F.abs(F.col("high") - prev_close), F.abs(F.col("low") - prev_close))
    staged = indicators.apply_metric(bars, true_range, "true_range")
    wr = indicators.rolling(w, 10)
    return staged.select("symbol", "bar_ts", "close", "true_range",
                         indicators.full(F.count("true_range").over(wr), 10,
                                         F.avg("true_range").over(wr)).alias("atr_10"))


def index_frame(spark: SparkSession, landing: str) -> DataFrame:
    return risk.custom_index(returns_frame(spark, landing), read_landed(spark, landing, "index_members"))


def custom_index(spark: SparkSession, landing: str) -> DataFrame:
    """Custom index returns and levels, written as the index levels table."""
    return _write_table(spark, index_frame(spark, landing), "index_levels")


def benchmark_tracking(spark: SparkSession, landing: str) -> DataFrame:
    return risk.benchmark_tracking(returns_frame(spark, landing), index_frame(spark, landing), "XQ50")


def beta(spark: SparkSession, landing: str) -> DataFrame:
    return risk.beta(returns_frame(spark, landing), index_frame(spark, landing), "XQ50")


def risk_metrics(spark: SparkSession, landing: str) -> DataFrame:
    """Gold risk table per symbol."""
    bars = daily_bar_frame(spark, landing)
    rets = indicators.returns(bars)
    idx = risk.custom_index(rets, read_landed(spark, landing, "index_members"))
    return _write_table(spark, risk.risk_metrics(rets, bars, idx, "XQ50"), "risk_metrics")


def lead_lag_correlation(spark: SparkSession, landing: str) -> DataFrame:
    """Index members that follow the most-traded symbol, at lags 0 to 5 trading days."""
    clean = _clean_ticks(spark, landing)
    # the leader is one symbol: the most clean ticks, ties to the smallest symbol
    leader = (clean.groupBy("symbol").count()
              .orderBy(F.col("count").desc(), F.col("symbol").asc()).first())
    members = read_landed(spark, landing, "index_members").where(F.col("index_id") == "XQEQW")
    rets = indicators.returns(bars_op.bars(clean, "1 day"))
    if leader is None:
        return spark.createDataFrame([], "leader string, follower string, lag int, n_pairs bigint, corr double")
    return risk.lead_lag(rets, leader["symbol"], members.select("symbol"), 5)


def sector_correlations(spark: SparkSession, landing: str) -> DataFrame:
    return risk.sector_correlations(returns_frame(spark, landing), read_landed(spark, landing, "securities"))


def approx_value_at_risk(spark: SparkSession, landing: str) -> DataFrame:
    return research.approx_value_at_risk(hourly_bar_frame(spark, landing))


def positions(spark: SparkSession, landing: str) -> DataFrame:
    """Running positions and cash, written as the positions table."""
    return _write_table(spark, portfolio.positions(read_landed(spark, landing, "portfolio_trades")), "positions")


def valuation_frame(spark: SparkSession, landing: str) -> DataFrame:
    return portfolio.portfolio_valuation(read_landed(spark, landing, "portfolio_trades"),
                                         daily_bar_frame(spark, landing))


def portfolio_valuation(spark: SparkSession, landing: str) -> DataFrame:
    """Daily portfolio values, written as the portfolio performance table."""
    return _write_table(spark, valuation_frame(spark, landing), "portfolio_performance")


def portfolio_risk(spark: SparkSession, landing: str) -> DataFrame:
    return portfolio.portfolio_risk(valuation_frame(spark, landing))


def portfolio_esg_exposure(spark: SparkSession, landing: str) -> DataFrame:
    return portfolio.esg_exposure(read_landed(spark, landing, "portfolio_trades"),
                                  daily_bar_frame(spark, landing),
                                  read_landed(spark, landing, "company_reports"))


def fundamentals_asof(spark: SparkSession, landing: str) -> DataFrame:
    return research.fundamentals_asof(daily_bar_frame(spark, landing),
                                      read_landed(spark, landing, "company_reports"))


def event_windows(spark: SparkSession, landing: str) -> DataFrame:
    return research.event_windows(daily_bar_frame(spark, landing),
                                  read_landed(spark, landing, "company_reports"), 3, 3)


def sector_rollup(spark: SparkSession, landing: str) -> DataFrame:
    return research.sector_rollup(daily_bar_frame(spark, landing), read_landed(spark, landing, "securities"))


def news_sentiment(spark: SparkSession, landing: str) -> DataFrame:
    return research.news_sentiment(read_landed(spark, landing, "news_items"))


def features_frame(spark: SparkSession, landing: str) -> DataFrame:
    return research.return_features(returns_frame(spark, landing), "2024-05-01")


def return_features(spark: SparkSession, landing: str) -> DataFrame:
    """Lagged-return features and next-day labels, written as the feature table."""
    return _write_table(spark, features_frame(spark, landing), "return_features")


def return_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Fit OLS on train rows, save the model, and return scored test rows (also written)."""
    work = new_work_dir(spark, "return_forecast")
    feats = LakeTable(spark, f"{work}/gold/return_features")
    feats.write(features_frame(spark, landing), mode="replace")
    features = feats.read()
    assembler, model = research.fit_forecast(features)
    model.write().save(f"{work}/models/return_forecast")
    scored = research.score_forecast(features, assembler, model)
    return _write_table(spark, scored, "forecasts", path=f"{work}/gold/forecasts")


def threshold_alerts(spark: SparkSession, landing: str) -> DataFrame:
    """Price-rule breaches, appended to the alerts table."""
    table = LakeTable(spark, f"{new_work_dir(spark, 'threshold_alerts')}/gold/alerts")
    table.write(alerts.threshold_alerts(_clean_ticks(spark, landing), read_landed(spark, landing, "alert_rules")),
                mode="append")
    return table.read()


def anomaly_alerts(spark: SparkSession, landing: str) -> DataFrame:
    """Price anomalies against the previous 50 prices, appended to the alerts table."""
    table = LakeTable(spark, f"{new_work_dir(spark, 'anomaly_alerts')}/gold/anomaly_alerts")
    table.write(alerts.anomaly_alerts(_clean_ticks(spark, landing), 50, 4.0), mode="append")
    return table.read()


def quote_message_decode(spark: SparkSession, landing: str) -> DataFrame:
    """Quote records decoded into typed ticks; valid ticks go to bronze, the rest to quarantine."""
    from marketframe.sources.messages import DECODED_COLUMNS, MESSAGE_KEY, decode_messages, first_delivery
    work = new_work_dir(spark, "quote_message_decode")
    decoded = LakeTable(spark, f"{work}/bronze/decoded_quotes")
    decoded.write(decode_messages(first_delivery(read_landed(spark, landing, "quote_messages"))), mode="append")
    stored = decoded.read()
    LakeTable(spark, f"{work}/bronze/ticks").write(
        stored.where("valid").select(*[c for c in DECODED_COLUMNS if c != "valid"]), mode="append")
    LakeTable(spark, f"{work}/quarantine/quote_messages").write(
        stored.where(~F.col("valid")).select(*MESSAGE_KEY, "broker_ts", F.col("value").alias("raw_value")),
        mode="append")
    return stored.select(*DECODED_COLUMNS)


def quote_payload_ingest(spark: SparkSession, landing: str) -> DataFrame:
    """API payloads of two providers flattened into quotes; rejected payloads are reported."""
    from marketframe.sources.messages import normalize_quotes
    quotes, rejected = normalize_quotes(read_landed(spark, landing, "quote_payloads"))
    work = new_work_dir(spark, "quote_payload_ingest")
    LakeTable(spark, f"{work}/quarantine/rejected_payloads").write(rejected, mode="append")
    table = LakeTable(spark, f"{work}/bronze/quotes")
    table.write(quotes, mode="append")
    return table.read()


def realized_profit(spark: SparkSession, landing: str) -> DataFrame:
    """Realised profit of every portfolio, sale by sale, first in, first out."""
    return portfolio.realized_profit(read_landed(spark, landing, "portfolio_trades"))


def daily_price_master(spark: SparkSession, landing: str) -> DataFrame:
    """One daily close per symbol from prints, topic and API, written as a table; unreadable records are set aside."""
    from marketframe.sources.messages import MESSAGE_KEY, decode_failure, decode_messages, first_delivery, normalize_quotes
    securities, work = read_landed(spark, landing, "securities"), new_work_dir(spark, "daily_price_master")
    decoded = decode_messages(first_delivery(read_landed(spark, landing, "quote_messages")))
    quotes, rejected = normalize_quotes(read_landed(spark, landing, "quote_payloads"))
    LakeTable(spark, f"{work}/quarantine/quote_messages").write(decoded.where("not valid").select(
        *MESSAGE_KEY, decode_failure().alias("reason"), F.col("value").alias("raw_value")))
    LakeTable(spark, f"{work}/quarantine/quote_payloads").write(rejected)
    prints = daily_bar_frame(spark, landing).select("symbol", F.to_date("bar_ts").alias("day"), "close")
    master = prices.price_master({"prints": prints, "topic": prices.daily_closes(decoded.where("valid"), securities),
                                  "api": prices.daily_closes(quotes, securities)}).withColumnRenamed("prints_close", "print_close")
    return _write_table(spark, master, "daily_prices", path=f"{work}/gold/daily_prices")


# ----- reference SQL (DuckDB) over the landed tables, stating what the jobs above return ---------

CLEAN_TICKS_SQL = """
SELECT * FROM (
  SELECT tick_id, upper(trim(symbol)) AS symbol, ts, price, size, venue, condition, received_at
  FROM market_ticks WHERE price > 0 AND size > 0) t
WHERE symbol IN (SELECT symbol FROM securities)
QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY received_at NULLS FIRST, symbol NULLS FIRST,
        ts NULLS FIRST, price NULLS FIRST, size NULLS FIRST, venue NULLS FIRST, condition NULLS FIRST) = 1
"""


def bars_sql(unit: str) -> str:
    return f"""
SELECT symbol, date_trunc('{unit}', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bar_ts,
       first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, tick_id) AS close, CAST(sum(size) AS BIGINT) AS volume,
       sum(price * size) / sum(size) AS vwap, count(*) AS trade_count
FROM ({CLEAN_TICKS_SQL}) c GROUP BY ALL
"""


DAILY_BARS_SQL = bars_sql("day")
HOURLY_BARS_SQL = bars_sql("hour")

RETURNS_SQL = f"""
SELECT symbol, bar_ts, close, close / lag(close) OVER w - 1 AS ret, ln(close / lag(close) OVER w) AS log_ret,
       close / first(close) OVER w - 1 AS cum_ret
FROM ({DAILY_BARS_SQL}) b WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts)
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT symbol, bar_ts, ret,
       CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w * sqrt(252) END AS vol_20
FROM ({RETURNS_SQL}) r
WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

TREND_SQL = f"""
WITH p AS (SELECT symbol, bar_ts, close, row_number() OVER (PARTITION BY symbol ORDER BY bar_ts) AS pos
           FROM ({DAILY_BARS_SQL}) b)
SELECT symbol, bar_ts, close,
       CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS sma_20,
       CASE WHEN count(close) OVER w = 20 THEN regr_slope(close, pos) OVER w END AS slope_20
FROM p WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

DRAWDOWN_SQL = f"""
WITH p AS (SELECT symbol, bar_ts, close,
                  max(close) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS UNBOUNDED PRECEDING) AS peak
           FROM ({DAILY_BARS_SQL}) b)
SELECT symbol, bar_ts, close, peak, close / peak - 1 AS drawdown,
       min(close / peak - 1) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS UNBOUNDED PRECEDING) AS max_drawdown
FROM p
"""

SHARPE_SQL = f"""
SELECT symbol, count(ret) AS n_returns,
       CASE WHEN count(ret) >= 2 AND stddev_samp(ret - 0.04 / 252) <> 0
            THEN avg(ret - 0.04 / 252) / stddev_samp(ret - 0.04 / 252) * sqrt(252) END AS sharpe
FROM ({RETURNS_SQL}) r WHERE ret IS NOT NULL GROUP BY symbol
"""

TOP_MOVERS_SQL = f"""
WITH r AS (SELECT CAST(bar_ts AT TIME ZONE 'UTC' AS DATE) AS bar_date, symbol, ret
           FROM ({RETURNS_SQL}) x WHERE ret IS NOT NULL)
SELECT bar_date, 'GAIN' AS direction,
       CAST(row_number() OVER (PARTITION BY bar_date ORDER BY ret DESC, symbol) AS INTEGER) AS rank, symbol, ret
FROM r QUALIFY rank <= 5
UNION ALL
SELECT bar_date, 'LOSS', CAST(row_number() OVER (PARTITION BY bar_date ORDER BY ret, symbol) AS INTEGER) AS rank,
       symbol, ret
FROM r QUALIFY rank <= 5
"""

MOVING_AVERAGES_SQL = f"""
SELECT symbol, bar_ts, close,
       CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS fast,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS slow
FROM ({DAILY_BARS_SQL}) b
WINDOW w5 AS (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

SIGNALS_SQL = f"""
WITH m AS (SELECT *, lag(fast) OVER w AS pf, lag(slow) OVER w AS ps FROM ({MOVING_AVERAGES_SQL}) x
           WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts))
SELECT symbol, bar_ts,
       CASE WHEN fast > slow AND pf <= ps THEN 'BUY' WHEN fast < slow AND pf >= ps THEN 'SELL' END AS signal,
       fast, slow
FROM m
WHERE fast IS NOT NULL AND slow IS NOT NULL AND pf IS NOT NULL AND ps IS NOT NULL
  AND ((fast > slow AND pf <= ps) OR (fast < slow AND pf >= ps))
"""

BACKTEST_SQL = f"""
WITH j AS (SELECT r.symbol, r.bar_ts, r.ret, s.signal FROM ({RETURNS_SQL}) r
           LEFT JOIN ({SIGNALS_SQL}) s ON r.symbol = s.symbol AND r.bar_ts = s.bar_ts),
p AS (SELECT *, CASE WHEN last(signal IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'BUY' THEN 1 ELSE 0 END AS position,
             row_number() OVER (PARTITION BY symbol ORDER BY bar_ts) AS n FROM j),
q AS (SELECT *, CASE WHEN n = 1 THEN 0.0
                     ELSE position * coalesce(ret, 0) - 0.001 * abs(position - coalesce(lag(position) OVER
                          (PARTITION BY symbol ORDER BY bar_ts), 0)) END AS strategy_ret FROM p)
SELECT 'sma_5_20' AS strategy_id, symbol, bar_ts, CAST(position AS INTEGER) AS position, strategy_ret,
       product(1 + strategy_ret) OVER (PARTITION BY symbol ORDER BY bar_ts ROWS UNBOUNDED PRECEDING) AS equity
FROM q
"""

POSITIONS_SQL = """
WITH t AS (SELECT * FROM portfolio_trades WHERE status = 'FILLED'
           QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY booked_at DESC) = 1),
s AS (SELECT trade_id, portfolio_id, symbol, ts,
             CAST(CASE WHEN side = 'BUY' THEN quantity ELSE -quantity END AS BIGINT) AS signed_qty, price, fee FROM t)
SELECT trade_id, portfolio_id, symbol, ts, signed_qty, -signed_qty * price - coalesce(fee, 0) AS cash_flow,
       CAST(sum(signed_qty) OVER w AS BIGINT) AS position, sum(-signed_qty * price - coalesce(fee, 0)) OVER w AS cash
FROM s WINDOW w AS (PARTITION BY portfolio_id, symbol ORDER BY ts, trade_id ROWS UNBOUNDED PRECEDING)
"""

REALIZED_PROFIT_SQL = """
WITH t AS (SELECT * FROM portfolio_trades WHERE status = 'FILLED'
           QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY booked_at DESC) = 1),
r AS (SELECT *, sum(quantity) OVER (PARTITION BY portfolio_id, symbol, side ORDER BY ts, trade_id
                                    ROWS UNBOUNDED PRECEDING) AS up_to FROM t WHERE quantity >= 1),
m AS (SELECT b.portfolio_id, b.symbol, b.trade_id AS buy_trade_id, s.trade_id AS sell_trade_id,
             CAST(least(b.up_to, s.up_to) - greatest(b.up_to - b.quantity, s.up_to - s.quantity) AS BIGINT) AS quantity,
             b.price AS buy_price, s.price AS sell_price, greatest(b.ts, s.ts) AS closed_at
      FROM r b JOIN r s USING (portfolio_id, symbol) WHERE b.side = 'BUY' AND s.side = 'SELL')
SELECT *, quantity * (sell_price - buy_price) AS profit FROM m WHERE quantity > 0
"""

THRESHOLD_ALERTS_SQL = f"""
SELECT rule_id, tick_id, c.symbol, ts, price,
       CASE WHEN low IS NOT NULL AND price < low THEN 'LOW' WHEN high IS NOT NULL AND price > high THEN 'HIGH' END
         AS breach
FROM ({CLEAN_TICKS_SQL}) c JOIN alert_rules r ON c.symbol = r.symbol AND r.active
WHERE (low IS NOT NULL AND price < low) OR (high IS NOT NULL AND price > high)
"""

ANOMALY_ALERTS_SQL = f"""
WITH s AS (SELECT tick_id, symbol, ts, price, count(price) OVER w AS n, avg(price) OVER w AS mean_prev,
                  stddev_samp(price) OVER w AS std_prev
           FROM ({CLEAN_TICKS_SQL}) c
           WINDOW w AS (PARTITION BY symbol ORDER BY ts, tick_id ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING))
SELECT tick_id, symbol, ts, price, mean_prev, std_prev, (price - mean_prev) / std_prev AS z_score
FROM s WHERE n = 50 AND std_prev > 0 AND abs(price - mean_prev) > 4 * std_prev
"""

NEWS_SENTIMENT_SQL = """
WITH s AS (SELECT * FROM news_items QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY ingested_at) = 1),
w AS (SELECT news_id, published_at, symbols,
             list_transform(regexp_extract_all(coalesce(headline, ''), '\\p{L}+'), lambda x: lower(x))
             || list_transform(regexp_extract_all(coalesce(body, ''), '\\p{L}+'), lambda x: lower(x)) AS words
      FROM s),
c AS (SELECT news_id, published_at, symbols,
             len(list_filter(words, lambda x: x IN ('gain', 'gains', 'growth', 'strong', 'profit', 'beat', 'upgrade',
                                                    'record', 'surge', 'rally'))) AS positive,
             len(list_filter(words, lambda x: x IN ('loss', 'losses', 'weak', 'miss', 'downgrade', 'lawsuit', 'decline',
                                                    'default', 'plunge', 'warning'))) AS negative
      FROM w),
e AS (SELECT DISTINCT news_id, published_at, positive, negative, upper(trim(sym)) AS symbol
      FROM c, unnest(symbols) AS u(sym) WHERE sym IS NOT NULL)
SELECT symbol, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS stories,
       CAST(sum(positive) AS BIGINT) AS positive, CAST(sum(negative) AS BIGINT) AS negative,
       CASE WHEN sum(positive) + sum(negative) > 0
            THEN (sum(positive) - sum(negative)) / (sum(positive) + sum(negative)) END AS sentiment
FROM e GROUP BY ALL
"""

SECTOR_ROLLUP_SQL = f"""
SELECT CAST(bit_count(GROUPING(month, sector, country)) AS INTEGER) AS level, month, sector, country,
       sum(turnover) AS turnover, CAST(sum(trade_count) AS BIGINT) AS trades, count(DISTINCT symbol) AS symbols
FROM (SELECT CAST(date_trunc('month', bar_ts AT TIME ZONE 'UTC') AS DATE) AS month, s.sector, s.country,
             b.symbol, b.vwap * b.volume AS turnover, b.trade_count
      FROM ({DAILY_BARS_SQL}) b JOIN securities s ON b.symbol = s.symbol) x
GROUP BY ROLLUP (month, sector, country)
"""

FUNDAMENTALS_ASOF_SQL = f"""
SELECT b.symbol, b.bar_ts, b.close, r.report_id, r.fiscal_period, r.published_at, r.eps, r.eps_estimate, r.esg_score
FROM ({DAILY_BARS_SQL}) b LEFT JOIN company_reports r
  ON b.symbol = r.symbol AND r.published_at <= b.bar_ts + INTERVAL 21 HOUR
QUALIFY row_number() OVER (PARTITION BY b.symbol, b.bar_ts
                           ORDER BY r.published_at DESC NULLS LAST, r.report_id DESC NULLS LAST) = 1
"""

EVENT_WINDOWS_SQL = f"""
WITH e AS (SELECT report_id, symbol, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS event_date,
                  eps - eps_estimate AS surprise FROM company_reports),
b AS (SELECT symbol, CAST(bar_ts AT TIME ZONE 'UTC' AS DATE) AS bar_date, bar_ts, open, close, volume
      FROM ({DAILY_BARS_SQL}) x),
j AS (SELECT e.report_id, count(b.bar_ts) AS n_bars, first(b.open ORDER BY b.bar_ts) AS first_open,
             last(b.close ORDER BY b.bar_ts) AS last_close, CAST(sum(b.volume) AS BIGINT) AS volume
      FROM e JOIN b ON e.symbol = b.symbol AND b.bar_date BETWEEN e.event_date - 3 AND e.event_date + 3
      GROUP BY e.report_id)
SELECT e.report_id, e.symbol, e.event_date, coalesce(j.n_bars, 0) AS n_bars, j.first_open, j.last_close,
       j.last_close / j.first_open - 1 AS window_return, j.volume, e.surprise
FROM e LEFT JOIN j ON e.report_id = j.report_id
"""

CUSTOM_INDEX_SQL = f"""
WITH r AS (SELECT symbol, CAST(bar_ts AT TIME ZONE 'UTC' AS DATE) AS bar_date, ret FROM ({RETURNS_SQL}) x
           WHERE ret IS NOT NULL),
d AS (SELECT m.index_id, r.bar_date, count(*) AS members, sum(m.weight * r.ret) / sum(m.weight) AS index_ret
      FROM r JOIN index_members m ON r.symbol = m.symbol AND m.valid_from <= r.bar_date
                                 AND (m.valid_to IS NULL OR m.valid_to >= r.bar_date)
      GROUP BY m.index_id, r.bar_date)
SELECT index_id, bar_date, members, index_ret,
       100 * product(1 + index_ret) OVER (PARTITION BY index_id ORDER BY bar_date ROWS UNBOUNDED PRECEDING) AS level
FROM d WHERE index_ret IS NOT NULL
"""

PAIRS_WITH_INDEX_SQL = f"""
SELECT r.symbol, r.ret, i.index_ret
FROM (SELECT symbol, CAST(bar_ts AT TIME ZONE 'UTC' AS DATE) AS bar_date, ret FROM ({RETURNS_SQL}) x) r
JOIN (SELECT bar_date, index_ret FROM ({CUSTOM_INDEX_SQL}) y WHERE index_id = 'XQ50') i ON r.bar_date = i.bar_date
WHERE r.ret IS NOT NULL AND i.index_ret IS NOT NULL
"""

BETA_SQL = f"""
WITH s AS (SELECT symbol, count(*) AS n, regr_slope(ret, index_ret) AS b, regr_intercept(ret, index_ret) AS a,
                  var_pop(index_ret) AS v FROM ({PAIRS_WITH_INDEX_SQL}) p GROUP BY symbol)
SELECT u.symbol, coalesce(s.n, 0) AS n, CASE WHEN s.n >= 2 AND s.v > 0 THEN s.b END AS beta,
       CASE WHEN s.n >= 2 AND s.v > 0 THEN s.a END AS alpha
FROM (SELECT DISTINCT symbol FROM ({DAILY_BARS_SQL}) b) u LEFT JOIN s ON u.symbol = s.symbol
"""

BENCHMARK_SQL = f"""
WITH s AS (SELECT symbol, count(*) AS n, avg(ret - index_ret) AS m, stddev_samp(ret - index_ret) AS sd
           FROM ({PAIRS_WITH_INDEX_SQL}) p GROUP BY symbol)
SELECT u.symbol, coalesce(s.n, 0) AS n, CASE WHEN s.n > 0 THEN s.m * 252 END AS mean_excess,
       CASE WHEN s.n >= 2 AND s.sd <> 0 THEN s.sd * sqrt(252) END AS tracking_error,
       CASE WHEN s.n >= 2 AND s.sd <> 0 THEN s.m * 252 / (s.sd * sqrt(252)) END AS information_ratio
FROM (SELECT DISTINCT symbol FROM ({DAILY_BARS_SQL}) b) u LEFT JOIN s ON u.symbol = s.symbol
"""

RISK_METRICS_SQL = f"""
WITH r AS (SELECT symbol, ret FROM ({RETURNS_SQL}) x WHERE ret IS NOT NULL),
q AS (SELECT symbol, count(*) AS n, stddev_samp(ret) AS sd, quantile_cont(ret, 0.05) AS q5,
             CASE WHEN count(*) >= 2 AND stddev_samp(ret - 0.04 / 252) <> 0
                  THEN avg(ret - 0.04 / 252) / stddev_samp(ret - 0.04 / 252) * sqrt(252) END AS sharpe
      FROM r GROUP BY symbol),
t AS (SELECT r.symbol, avg(r.ret) AS tail FROM r JOIN q ON r.symbol = q.symbol WHERE r.ret <= q.q5 GROUP BY r.symbol),
dd AS (SELECT symbol, min(drawdown) AS max_drawdown FROM ({DRAWDOWN_SQL}) d GROUP BY symbol)
SELECT u.symbol, coalesce(q.n, 0) AS n_returns, CASE WHEN q.n >= 2 THEN q.sd * sqrt(252) END AS volatility,
       dd.max_drawdown, q.sharpe, be.beta, -q.q5 AS var_95, -t.tail AS es_95
FROM (SELECT DISTINCT symbol FROM ({DAILY_BARS_SQL}) b) u
LEFT JOIN q ON u.symbol = q.symbol LEFT JOIN t ON u.symbol = t.symbol LEFT JOIN dd ON u.symbol = dd.symbol
LEFT JOIN ({BETA_SQL}) be ON u.symbol = be.symbol
"""

STRATEGY_REPORT_SQL = f"""
WITH b AS (SELECT *, equity / max(equity) OVER (PARTITION BY strategy_id, symbol ORDER BY bar_ts
                                                ROWS UNBOUNDED PRECEDING) - 1 AS dd,
                  position <> coalesce(lag(position) OVER (PARTITION BY strategy_id, symbol ORDER BY bar_ts), 0)
                    AS chg
           FROM ({BACKTEST_SQL}) x)
SELECT strategy_id, symbol, count(*) AS bars, last(equity ORDER BY bar_ts) - 1 AS total_return,
       CASE WHEN count(*) >= 2 AND stddev_samp(strategy_ret) <> 0
            THEN avg(strategy_ret) / stddev_samp(strategy_ret) * sqrt(252) END AS sharpe,
       min(dd) AS max_drawdown, count_if(chg) AS position_changes
FROM b GROUP BY strategy_id, symbol
"""

FEATURES_SQL = f"""
WITH f AS (SELECT symbol, bar_ts, ret, lag(ret, 1) OVER w AS ret_lag1, lag(ret, 2) OVER w AS ret_lag2,
                  lag(ret, 3) OVER w AS ret_lag3,
                  CASE WHEN count(ret) OVER w5 = 5 THEN stddev_samp(ret) OVER w5 END AS vol_5,
                  lead(ret) OVER w AS label, lead(bar_ts) OVER w AS next_ts
           FROM ({RETURNS_SQL}) r
           WINDOW w AS (PARTITION BY symbol ORDER BY bar_ts),
                  w5 AS (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT symbol, bar_ts, ret, ret_lag1, ret_lag2, ret_lag3, vol_5, label,
       CASE WHEN CAST(next_ts AT TIME ZONE 'UTC' AS DATE) < DATE '2024-05-01' THEN 'train' ELSE 'test' END AS split
FROM f
WHERE ret IS NOT NULL AND ret_lag1 IS NOT NULL AND ret_lag2 IS NOT NULL AND ret_lag3 IS NOT NULL
  AND vol_5 IS NOT NULL AND label IS NOT NULL
"""

SECTOR_CORRELATIONS_SQL = f"""
WITH r AS (SELECT x.symbol, CAST(x.bar_ts AT TIME ZONE 'UTC' AS DATE) AS bar_date, x.ret, s.sector
           FROM ({RETURNS_SQL}) x JOIN securities s ON x.symbol = s.symbol WHERE s.sector IS NOT NULL),
syms AS (SELECT DISTINCT symbol, sector FROM r),
pairs AS (SELECT a.sector, a.symbol AS symbol_a, b.symbol AS symbol_b FROM syms a JOIN syms b
          ON a.sector = b.sector AND a.symbol < b.symbol),
obs AS (SELECT a.sector, a.symbol AS symbol_a, b.symbol AS symbol_b, a.ret AS x, b.ret AS y
        FROM r a JOIN r b ON a.sector = b.sector AND a.bar_date = b.bar_date AND a.symbol < b.symbol
        WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL),
st AS (SELECT sector, symbol_a, symbol_b, count(*) AS n, corr(x, y) AS c, var_pop(x) AS vx, var_pop(y) AS vy
       FROM obs GROUP BY ALL)
SELECT p.sector, p.symbol_a, p.symbol_b, coalesce(st.n, 0) AS n_pairs,
       CASE WHEN st.n >= 3 AND st.vx > 1e-20 AND st.vy > 1e-20 THEN st.c END AS corr
FROM pairs p LEFT JOIN st USING (sector, symbol_a, symbol_b)
"""

LEAD_LAG_SQL = f"""
WITH clean AS ({CLEAN_TICKS_SQL}),
leader AS (SELECT symbol FROM clean GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1),
r AS (SELECT symbol, CAST(bar_ts AT TIME ZONE 'UTC' AS DATE) AS bar_date, ret FROM ({RETURNS_SQL}) x),
cal AS (SELECT bar_date, row_number() OVER (ORDER BY bar_date) AS i FROM (SELECT DISTINCT bar_date FROM r) d),
ri AS (SELECT r.symbol, cal.i, r.ret FROM r JOIN cal USING (bar_date) WHERE r.ret IS NOT NULL),
fol AS (SELECT DISTINCT symbol FROM index_members WHERE index_id = 'XQEQW'
        AND symbol <> (SELECT symbol FROM leader)),
lags AS (SELECT range AS lag FROM range(0, 6)),
obs AS (SELECT f.symbol AS follower, l.lag, a.ret AS x, b.ret AS y
        FROM ri a JOIN lags l ON TRUE JOIN ri b ON b.i = a.i + l.lag JOIN fol f ON b.symbol = f.symbol
        WHERE a.symbol = (SELECT symbol FROM leader)),
st AS (SELECT follower, lag, count(*) AS n, corr(x, y) AS c, var_pop(x) AS vx, var_pop(y) AS vy
       FROM obs GROUP BY ALL)
SELECT (SELECT symbol FROM leader) AS leader, f.symbol AS follower, CAST(l.lag AS INTEGER) AS lag,
       coalesce(st.n, 0) AS n_pairs, CASE WHEN st.n >= 3 AND st.vx > 0 AND st.vy > 0 THEN st.c END AS corr
FROM fol f JOIN lags l ON TRUE LEFT JOIN st ON st.follower = f.symbol AND st.lag = l.lag
"""

HOLDINGS_SQL = f"""
WITH pos AS ({POSITIONS_SQL}),
eod AS (SELECT portfolio_id, symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
               last(position ORDER BY ts, trade_id) AS position FROM pos GROUP BY ALL),
last_bar AS (SELECT max(CAST(bar_ts AT TIME ZONE 'UTC' AS DATE)) AS d FROM ({DAILY_BARS_SQL}) b),
closes AS (SELECT symbol, CAST(bar_ts AT TIME ZONE 'UTC' AS DATE) AS date, close FROM ({DAILY_BARS_SQL}) b),
spans AS (SELECT portfolio_id, symbol, min(date) AS first FROM eod GROUP BY ALL),
grid AS (SELECT portfolio_id, symbol, CAST(g AS DATE) AS date
         FROM spans, last_bar, generate_series(first, d, INTERVAL 1 DAY) AS t(g) WHERE first <= d),
held AS (SELECT g.portfolio_id, g.symbol, g.date, e.position FROM grid g
         ASOF LEFT JOIN eod e ON g.portfolio_id = e.portfolio_id AND g.symbol = e.symbol AND g.date >= e.date)
SELECT h.portfolio_id, h.symbol, h.date, h.position, c.close AS price FROM held h
ASOF LEFT JOIN closes c ON h.symbol = c.symbol AND h.date >= c.date
"""

PORTFOLIO_GRID_SQL = f"""
SELECT portfolio_id, CAST(g AS DATE) AS date
FROM (SELECT portfolio_id, min(CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS first FROM ({POSITIONS_SQL}) p GROUP BY 1) s,
     (SELECT max(CAST(bar_ts AT TIME ZONE 'UTC' AS DATE)) AS d FROM ({DAILY_BARS_SQL}) b) l,
     generate_series(first, d, INTERVAL 1 DAY) AS t(g)
WHERE first <= d
"""

VALUATION_SQL = f"""
WITH mv AS (SELECT portfolio_id, date, sum(coalesce(position * price, 0)) AS market_value,
                   sum(abs(coalesce(position * price, 0))) AS gross_exposure FROM ({HOLDINGS_SQL}) h GROUP BY ALL),
fl AS (SELECT portfolio_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, sum(cash_flow) AS flow
       FROM ({POSITIONS_SQL}) p GROUP BY ALL),
j AS (SELECT g.portfolio_id, g.date, coalesce(mv.market_value, 0) AS market_value,
             coalesce(mv.gross_exposure, 0) AS gross_exposure,
             sum(coalesce(fl.flow, 0)) OVER (PARTITION BY g.portfolio_id ORDER BY g.date
                                              ROWS UNBOUNDED PRECEDING) AS cash
      FROM ({PORTFOLIO_GRID_SQL}) g LEFT JOIN mv USING (portfolio_id, date) LEFT JOIN fl USING (portfolio_id, date))
SELECT portfolio_id, date, market_value, gross_exposure, cash, market_value + cash AS total_value FROM j
"""

PORTFOLIO_RISK_SQL = f"""
WITH p AS (SELECT portfolio_id, total_value - lag(total_value) OVER (PARTITION BY portfolio_id ORDER BY date) AS pnl
           FROM ({VALUATION_SQL}) v),
q AS (SELECT portfolio_id, count(pnl) AS n, quantile_cont(pnl, 0.05) AS q5, min(pnl) AS worst FROM p GROUP BY 1),
t AS (SELECT p.portfolio_id, avg(pnl) AS tail FROM p JOIN q USING (portfolio_id) WHERE pnl <= q5 GROUP BY 1)
SELECT q.portfolio_id, q.n AS n_days, CASE WHEN q.n > 0 THEN -q.q5 END AS var_95,
       CASE WHEN q.n > 0 THEN -t.tail END AS es_95, CASE WHEN q.n > 0 THEN q.worst END AS worst_pnl
FROM q LEFT JOIN t USING (portfolio_id)
"""

ESG_SQL = f"""
WITH h AS ({HOLDINGS_SQL}),
s AS (SELECT h.portfolio_id, h.date, abs(coalesce(h.position * h.price, 0)) AS w,
             (SELECT r.esg_score FROM company_reports r WHERE r.symbol = h.symbol AND r.esg_score IS NOT NULL
                AND r.published_at < CAST(h.date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
              ORDER BY r.published_at DESC, r.report_id DESC LIMIT 1) AS score
      FROM h),
a AS (SELECT portfolio_id, date, sum(CASE WHEN score IS NOT NULL THEN w * score END) AS ws,
             sum(CASE WHEN score IS NOT NULL THEN w END) AS wsum, sum(w) AS gross FROM s GROUP BY ALL)
SELECT g.portfolio_id, g.date, CASE WHEN a.wsum > 0 THEN a.ws / a.wsum END AS esg_score,
       CASE WHEN a.gross > 0 THEN coalesce(a.wsum, 0) / a.gross END AS coverage
FROM ({PORTFOLIO_GRID_SQL}) g LEFT JOIN a USING (portfolio_id, date)
"""

MESSAGE_DECODE_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
                  decode(value) AS v
           FROM quote_messages),
p AS (SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v) AND left(trim(v), 1) = '{' THEN v END AS j FROM m),
d AS (SELECT topic, "partition", "offset", "timestamp" AS broker_ts,
             upper(trim(json_extract_string(j, '$.symbol'))) AS symbol,
             TRY_CAST(json_extract_string(j, '$.ts') AS TIMESTAMPTZ) AS ts,
             TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE) AS price,
             CAST(TRY_CAST(json_extract_string(j, '$.size') AS DOUBLE) AS BIGINT) AS size,
             json_extract_string(j, '$.venue') AS venue, v FROM p)
SELECT topic, "partition", "offset", broker_ts, symbol, ts, price, size, venue,
       coalesce(v IS NOT NULL AND symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL AND price > 0, false)
         AS valid
FROM d
"""

QUOTE_PAYLOADS_SQL = """
WITH ok AS (SELECT * FROM quote_payloads WHERE http_status = 200 AND json_valid(body)),
a AS (SELECT provider, json_extract_string(body, '$.symbol') AS symbol, unnest(json_extract(body, '$.quotes[*]')) AS q,
             trade_date, fetch_id, fetched_at FROM ok WHERE provider = 'feed_alpha'),
af AS (SELECT provider, symbol, TRY_CAST(q ->> 'ts' AS TIMESTAMPTZ) AS ts, TRY_CAST(q ->> 'price' AS DOUBLE) AS price,
              CAST(TRY_CAST(q ->> 'size' AS DOUBLE) AS BIGINT) AS size, trade_date, fetch_id, fetched_at FROM a),
b AS (SELECT provider, json_extract_string(body, '$.meta.ticker') AS symbol, json_extract(body, '$.series') AS s,
             unnest(json_keys(body, '$.series')) AS k, trade_date, fetch_id, fetched_at
      FROM ok WHERE provider = 'feed_beta'),
bf AS (SELECT provider, symbol, timezone('UTC', TRY_STRPTIME(k, '%Y-%m-%d %H:%M:%S')) AS ts,
              TRY_CAST(json_extract_string(s, '$."' || k || '".p') AS DOUBLE) AS price,
              CAST(TRY_CAST(json_extract_string(s, '$."' || k || '".v') AS DOUBLE) AS BIGINT) AS size,
              trade_date, fetch_id, fetched_at FROM b),
u AS (SELECT * FROM af UNION ALL SELECT * FROM bf)
SELECT provider, symbol, ts, price, size, trade_date, fetch_id FROM u
QUALIFY row_number() OVER (PARTITION BY provider, symbol, ts ORDER BY fetched_at DESC, fetch_id DESC,
                           price DESC NULLS LAST, size DESC NULLS LAST) = 1
"""

DAILY_PRICE_MASTER_SQL = f"""
WITH f AS (
  SELECT 1 AS feed, symbol, CAST(bar_ts AT TIME ZONE 'UTC' AS DATE) AS day, close FROM ({DAILY_BARS_SQL}) b
  UNION ALL
  SELECT 2, upper(trim(symbol)), CAST(ts AT TIME ZONE 'UTC' AS DATE), arg_max(price, (ts, price)) FROM ({MESSAGE_DECODE_SQL}) m
  WHERE valid AND upper(trim(symbol)) IN (SELECT symbol FROM securities) GROUP BY ALL
  UNION ALL
  SELECT 3, upper(trim(symbol)), CAST(ts AT TIME ZONE 'UTC' AS DATE), arg_max(price, (ts, price)) FROM ({QUOTE_PAYLOADS_SQL}) p
  WHERE price > 0 AND upper(trim(symbol)) IN (SELECT symbol FROM securities) GROUP BY ALL)
SELECT symbol, day, max(close) FILTER (feed = 1) AS print_close, max(close) FILTER (feed = 2) AS topic_close,
       max(close) FILTER (feed = 3) AS api_close, arg_min(close, feed) AS close,
       ['PRINTS', 'TOPIC', 'API'][min(feed)] AS source, max(close) / min(close) - 1 AS spread
FROM f GROUP BY symbol, day
"""
