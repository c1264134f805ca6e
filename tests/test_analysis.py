"""Execution quality, attribution, walk-forward tests and news search, on made-up rows and by the sums that must hold."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketframe.operators import execution, indicators, portfolio, search
from marketframe.plans import analysis_jobs as A
from marketframe.plans import market_jobs as M

TRADE = ("trade_id long, portfolio_id long, symbol string, ts timestamp, side string, quantity long, price double, fee double, "
         "currency string, status string, booked_at timestamp")


def at(second: float) -> datetime:
    return datetime(2024, 3, 5, 15) + timedelta(seconds=second)


def test_market_price_is_strictly_before_the_trade(spark):
    def trade(number, symbol, second, side="BUY", status="FILLED"):
        return number, 1, symbol, at(second), side, 10, 11.0, None, "EUR", status, at(900)
    trades = spark.createDataFrame([
        trade(1, "A", 10), trade(2, "A", 10.000001, "SELL"), trade(3, "A", 5), trade(4, "B", 10), trade(1, "A", 10),
        trade(5, "A", 10, status="CANCELLED"), trade(6, "A", 86400 * 3)], TRADE)
    ticks = spark.createDataFrame([(1, "A", at(5), 9.0), (2, "A", at(5), 10.0), (3, "A", at(10), 22.0)],
                                  "tick_id long, symbol string, ts timestamp, price double")
    bars = spark.createDataFrame([("A", datetime(2024, 3, 5), 5.5)], "symbol string, bar_ts timestamp, vwap double")
    got = {r["trade_id"]: r for r in execution.execution_quality(trades, ticks, bars).collect()}
    assert sorted(got) == [1, 2, 3, 4, 6]
    assert {n: r["arrival_price"] for n, r in got.items()} == {1: 10.0, 2: 22.0, 3: None, 4: None, 6: 22.0}
    assert got[1]["arrival_cost"] == pytest.approx(0.1) and got[2]["arrival_cost"] == pytest.approx(0.5)
    assert got[1]["vwap_cost"] == pytest.approx(1.0) and got[2]["vwap_cost"] == pytest.approx(-1.0)
    assert got[4]["day_vwap"] is None and got[6]["vwap_cost"] is None and got[3]["arrival_at"] is None


def grown(closes: list[float], fast: int, slow: int, start: int, end: int) -> float:
    """Growth of the crossover strategy over bars ``start`` to ``end``, stepping through the bars before ``end`` only."""
    def mean(i: int, n: int) -> float | None:
        return sum(closes[i - n + 1:i + 1]) / n if i >= n - 1 else None
    growth, position, signal = 1.0, 0, 0
    for i in range(end):
        held, position = position, signal
        if i >= start and i:
            growth *= 1 + position * (closes[i] / closes[i - 1] - 1) - 0.001 * abs(position - held)
        if i and mean(i - 1, slow) is not None:
            now, before = mean(i, fast) - mean(i, slow), mean(i - 1, fast) - mean(i - 1, slow)
            signal = 1 if now > 0 >= before else 0 if now < 0 <= before else signal
    return growth


def test_walk_forward_learns_from_earlier_months_only(spark):
    draw = random.Random(5)
    prices = {}
    for symbol, days in (("LONG", 150), ("SHORT", 40), ("ONE", 5)):
        closes = [100.0]
        while len(closes) < days:
            closes.append(round(closes[-1] * draw.uniform(0.95, 1.055), 2))
        prices[symbol] = closes
    first = date(2024, 1, 10)
    bars = spark.createDataFrame([(s, datetime.combine(first + timedelta(days=i), datetime.min.time()), c)
                                  for s, closes in prices.items() for i, c in enumerate(closes)],
                                 "symbol string, bar_ts timestamp, close double")
    fast, slow = [2, 3], [5, 8]
    want = {}
    for symbol, closes in prices.items():
        months = [(first + timedelta(days=i)).replace(day=1) for i in range(len(closes))]
        for month in sorted(set(months))[1:]:
            start, end = months.index(month), len(months) - months[::-1].index(month)
            tried = {(f, s): grown(closes, f, s, 0, start) for f in fast for s in slow}
            best = min(tried, key=lambda pair: (-round(tried[pair], 9), pair))
            want[symbol, month] = (*best, tried[best], end - start, grown(closes, *best, start, end), closes[end - 1] / closes[start - 1])
    got = {(r["symbol"], r["month"]): tuple(r)[2:] for r in portfolio.walk_forward(indicators.returns(bars), fast, slow).collect()}
    assert got.keys() == want.keys() and len({row[:2] for row in want.values()}) > 1
    for key, row in want.items():
        assert got[key] == pytest.approx(row)


def test_attribution_adds_up_to_the_active_return(spark, sf):
    sums = A.performance_attribution(spark, sf).groupBy("portfolio_id", F.col("date").alias("bar_date")).agg(
        F.sum(F.col("allocation") + F.col("selection")).alias("active"), F.sum("contribution").alias("own"))
    index = M.index_frame(spark, sf).where(f"index_id = '{A.INDEX}'")
    rows = sums.join(index, "bar_date").select("active", (F.col("own") - F.col("index_ret")).alias("expected")).collect()
    assert rows and all(r["active"] == pytest.approx(r["expected"], abs=1e-9) for r in rows)


def test_sector_scores_add_up_to_the_portfolio(spark, sf):
    by_sector = A.portfolio_esg_exposure_by_sector(spark, sf)
    covered = F.col("gross_exposure") * F.col("coverage")
    sums = by_sector.groupBy("portfolio_id", "date").agg(
        (F.try_divide(F.sum(covered * F.col("esg_score")), F.sum(F.when(F.col("esg_score").isNotNull(), covered)))).alias("score"),
        (F.sum(covered) / F.sum("gross_exposure")).alias("share"))
    rows = sums.join(M.portfolio_esg_exposure(spark, sf), ["portfolio_id", "date"]).collect()
    assert rows
    for r in rows:
        assert r["share"] == pytest.approx(r["coverage"])
        assert r["score"] == (None if r["esg_score"] is None else pytest.approx(r["esg_score"]))


def test_search_ranks_rare_words_first(spark, work):
    told = datetime(2024, 3, 5)
    news = spark.createDataFrame([
        (1, told, "Harbour strike ends", "Ships sail again from the harbour", told),
        (1, told, "A later copy on copper", "copper", told + timedelta(days=1)),
        (2, told, "COPPER", "the harbour the copper the sea", told), (4, told, "Copper, the harbour", "copper sea the the", told),
        (3, told, "The weather", "the rain the wind", told), (5, told, "", "", told)],
        "news_id long, published_at timestamp, headline string, body string, ingested_at timestamp")
    stories, words = A.build_news_index(spark, news, work)
    asked = ["copper harbour", "Harbour COPPER, copper!", "zinc", "...", "strike"]
    found = search.search(stories.read(), words.read(), asked, k=2).orderBy("question", "rank").collect()
    ranked = {q: [(r["news_id"], r["score"]) for r in found if r["question"] == q] for q in asked}
    assert ranked["copper harbour"] == ranked["Harbour COPPER, copper!"]
    assert [n for n, _ in ranked["copper harbour"]] == [2, 4] and len({s for _, s in ranked["copper harbour"]}) == 1
    assert [n for n, _ in ranked["strike"]] == [1] and not ranked["zinc"] and not ranked["..."]
    # A second search of the same written index, by another word
    assert [r["news_id"] for r in search.search(stories.read(), words.read(), ["the"], k=1).collect()] == [3]
