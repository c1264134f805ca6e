"""Registered jobs that judge trades, portfolios and strategies, and search the news.

Like the market jobs, each takes a session and the landing folder of the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import bars as bars_op, execution, indicators, portfolio, search
from marketframe.plans.market_jobs import (CLEAN_TICKS_SQL, DAILY_BARS_SQL, HOLDINGS_SQL, RETURNS_SQL, daily_bar_frame,
                                           returns_frame)
from marketframe.plans.tables import LakeTable
from marketframe.session import new_work_dir
from marketframe.sources.landed import read_landed

INDEX = "XQ50"
FAST_LENGTHS, SLOW_LENGTHS = [3, 5, 8, 10], [15, 20, 30, 40]
QUESTIONS = ["Profit warning", "record dividend demand", "lawsuit against the board", "Umsatz Gewinnwarnung",
             "économie en hausse"]


def execution_quality(spark: SparkSession, landing: str) -> DataFrame:
    """Every executed trade against the last market price before it and the day's average price."""
    clean = bars_op.clean_ticks(read_landed(spark, landing, "market_ticks"), read_landed(spark, landing, "securities"),
                                bars_op.PRICE_COLUMNS)
    return execution.execution_quality(read_landed(spark, landing, "portfolio_trades"), clean, bars_op.bars(clean, "1 day"))


def performance_attribution(spark: SparkSession, landing: str) -> DataFrame:
    """Each portfolio's daily return against the index, by sector: weighting and choice of securities."""
    bars = daily_bar_frame(spark, landing)
    members = read_landed(spark, landing, "index_members").where(f"index_id = '{INDEX}'")
    return portfolio.sector_attribution(read_landed(spark, landing, "portfolio_trades"), bars, indicators.returns(bars), members,
                                        read_landed(spark, landing, "securities"))


def portfolio_esg_exposure_by_sector(spark: SparkSession, landing: str) -> DataFrame:
    """Value-weighted ESG score of each portfolio per day and sector, with the share of value covered."""
    return portfolio.esg_exposure_by_sector(
        read_landed(spark, landing, "portfolio_trades"), daily_bar_frame(spark, landing),
        read_landed(spark, landing, "company_reports"), read_landed(spark, landing, "securities"))


def walk_forward_backtest(spark: SparkSession, landing: str) -> DataFrame:
    """Crossover lengths chosen on past months only, and what they earned in the month that followed."""
    return portfolio.walk_forward(returns_frame(spark, landing), FAST_LENGTHS, SLOW_LENGTHS)


def build_news_index(spark: SparkSession, news: DataFrame, path: str) -> tuple[LakeTable, LakeTable]:
    """Write the word index of the news under ``path``: the tables of stories and of words that ``search`` reads."""
    stories, words = LakeTable(spark, f"{path}/stories"), LakeTable(spark, f"{path}/words")
    told = search.news_stories(news)
    stories.write(search.story_lengths(told))
    words.write(search.word_counts(told))
    return stories, words


def news_search(spark: SparkSession, landing: str) -> DataFrame:
    """Index all news, then answer the sample questions with the ten most relevant stories each."""
    stories, words = build_news_index(spark, read_landed(spark, landing, "news_items"),
                                      f"{new_work_dir(spark, 'news_search')}/gold/news_index")
    return search.search(stories.read(), words.read(), QUESTIONS)


# ----- reference SQL (DuckDB) over the landed tables, stating what the jobs above return ---------

COUNTED_TRADES_SQL = """
SELECT * FROM portfolio_trades WHERE status = 'FILLED'
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY booked_at DESC) = 1
"""

EXECUTION_QUALITY_SQL = f"""
WITH t AS (SELECT * FROM ({COUNTED_TRADES_SQL}) x WHERE side IN ('BUY', 'SELL')),
c AS (SELECT symbol, ts, arg_max(price, tick_id) AS price FROM ({CLEAN_TICKS_SQL}) x GROUP BY symbol, ts),
a AS (SELECT t.*, c.price AS arrival_price, c.ts AS arrival_at FROM t ASOF LEFT JOIN c ON t.symbol = c.symbol AND t.ts > c.ts)
SELECT trade_id, portfolio_id, a.symbol, ts, side, quantity, price, arrival_price, arrival_at, b.vwap AS day_vwap,
       CASE side WHEN 'BUY' THEN 1 ELSE -1 END * (price / arrival_price - 1) AS arrival_cost,
       CASE side WHEN 'BUY' THEN 1 ELSE -1 END * (price / b.vwap - 1) AS vwap_cost
FROM a LEFT JOIN ({DAILY_BARS_SQL}) b
  ON a.symbol = b.symbol AND CAST(a.ts AT TIME ZONE 'UTC' AS DATE) = CAST(b.bar_ts AT TIME ZONE 'UTC' AS DATE)
"""

# Positions are added up afresh for each index day from the trades before it.
PERFORMANCE_ATTRIBUTION_SQL = f"""
WITH r AS (SELECT symbol, CAST(bar_ts AT TIME ZONE 'UTC' AS DATE) AS date, close, ret FROM ({RETURNS_SQL}) x),
m AS (SELECT r.date, s.sector, i.weight, r.ret FROM r JOIN index_members i ON r.symbol = i.symbol AND i.index_id = '{INDEX}'
        AND i.valid_from <= r.date AND (i.valid_to IS NULL OR i.valid_to >= r.date)
      LEFT JOIN securities s ON r.symbol = s.symbol WHERE r.ret IS NOT NULL),
days AS (SELECT date, sum(weight) AS total FROM m GROUP BY date),
bench AS (SELECT date, sector, sum(weight) / any_value(total) AS index_weight, sum(weight * ret) / sum(weight) AS index_ret
          FROM m JOIN days USING (date) GROUP BY date, sector),
flows AS (SELECT portfolio_id, symbol, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS traded,
                 sum(CASE side WHEN 'BUY' THEN quantity ELSE -quantity END) AS change FROM ({COUNTED_TRADES_SQL}) x GROUP BY ALL),
pos AS (SELECT portfolio_id, symbol, date, sum(change) AS position FROM flows JOIN days ON traded < date GROUP BY ALL),
held AS (SELECT p.portfolio_id, p.symbol, p.date, p.position * c.close AS value
         FROM pos p ASOF JOIN r c ON p.symbol = c.symbol AND p.date > c.date),
own AS (SELECT h.portfolio_id, h.date, s.sector, sum(value) AS value, sum(abs(value)) AS gross, sum(value * coalesce(r.ret, 0)) AS earned
        FROM held h LEFT JOIN r ON h.symbol = r.symbol AND h.date = r.date LEFT JOIN securities s ON h.symbol = s.symbol
        WHERE value <> 0 GROUP BY ALL),
g AS (SELECT portfolio_id, date, sum(gross) AS total FROM own GROUP BY ALL),
keys AS (SELECT portfolio_id, date, sector FROM own UNION SELECT portfolio_id, date, sector FROM g JOIN bench USING (date)),
j AS (SELECT k.portfolio_id, k.date, k.sector, coalesce(value, 0) / g.total AS weight, coalesce(earned, 0) / g.total AS contribution,
             coalesce(index_weight, 0) AS index_weight, coalesce(index_ret, 0) AS index_ret
      FROM keys k JOIN g ON k.portfolio_id = g.portfolio_id AND k.date = g.date
      LEFT JOIN own o ON k.portfolio_id = o.portfolio_id AND k.date = o.date AND k.sector IS NOT DISTINCT FROM o.sector
      LEFT JOIN bench b ON k.date = b.date AND k.sector IS NOT DISTINCT FROM b.sector)
SELECT *, (weight - index_weight) * index_ret AS allocation, contribution - weight * index_ret AS selection FROM j
"""

ESG_BY_SECTOR_SQL = f"""
WITH s AS (SELECT h.portfolio_id, h.date, c.sector, abs(h.position * h.price) AS w,
                  (SELECT r.esg_score FROM company_reports r WHERE r.symbol = h.symbol AND r.esg_score IS NOT NULL
                     AND r.published_at < CAST(h.date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
                   ORDER BY r.published_at DESC, r.report_id DESC LIMIT 1) AS score
           FROM ({HOLDINGS_SQL}) h LEFT JOIN securities c ON h.symbol = c.symbol)
SELECT portfolio_id, date, sector, sum(w) AS gross_exposure,
       sum(w * score) / sum(w) FILTER (score IS NOT NULL) AS esg_score,
       coalesce(sum(w) FILTER (score IS NOT NULL), 0) / sum(w) AS coverage
FROM s WHERE w > 0 GROUP BY portfolio_id, date, sector
"""

NEWS_SEARCH_SQL = f"""
WITH s AS (SELECT news_id, published_at, headline,
                  list_transform(regexp_extract_all(headline || ' ' || body, '\\p{{L}}+'), lambda x: lower(x)) AS words
           FROM news_items QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY ingested_at) = 1),
q AS (SELECT question, unnest(list_distinct(list_transform(regexp_extract_all(question, '\\p{{L}}+'), lambda x: lower(x)))) AS word
      FROM (SELECT unnest({QUESTIONS!r}) AS question)),
t AS (SELECT count(*) AS stories, avg(len(words)) AS mean_length FROM s),
f AS (SELECT news_id, len(words) AS length, word, len(list_filter(words, lambda x: x = word)) AS occurrences
      FROM s, (SELECT DISTINCT word FROM q) WHERE list_contains(words, word)),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
r AS (SELECT question, news_id, round(sum(ln(1 + (stories - n + 0.5) / (n + 0.5)) * 2.2 * occurrences
                                          / (occurrences + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
      FROM q JOIN f USING (word) JOIN n USING (word), t GROUP BY question, news_id)
SELECT question, CAST(row_number() OVER (PARTITION BY question ORDER BY score DESC, news_id) AS INTEGER) AS rank,
       news_id, published_at, headline, score
FROM r JOIN s USING (news_id) QUALIFY rank <= 10
"""
