"""Each job with a reference SQL statement equals that SQL run by DuckDB over the same tables."""

import pytest

from marketframe.plans import analysis_jobs as A
from marketframe.plans import ledger_jobs as L
from marketframe.plans import market_jobs as M
from tests.compare import compare, duck

CASES = {
    "bronze_ingest": (L.bronze_ingest, L.BRONZE_SQL),
    "silver_refine": (L.silver_refine, L.SILVER_SQL),
    "gold_daily_summaries": (L.gold_daily_summaries, L.GOLD_SQL),
    "region_query": (L.region_query, L.REGION_QUERY_SQL),
    "bronze_filtered_read": (L.bronze_filtered_read, L.BRONZE_FILTERED_SQL),
    "custom_partition_write": (L.custom_partition_write, L.BRONZE_SQL),
    "sql_date_region_query": (L.sql_date_region_query, L.DATE_REGION_QUERY_SQL),
    "point_lookup": (L.point_lookup, L.POINT_LOOKUP_SQL),
    "gold_partition_backfill": (L.gold_partition_backfill, L.BACKFILL_SQL),
    "multi_type_table": (L.multi_type_table, L.MULTI_TYPE_SQL),
    "daily_balances": (L.daily_balances, L.DAILY_BALANCES_SQL),
    "customer_profiles": (L.customer_profiles, L.CUSTOMER_PROFILES_SQL),
    "enrich_transactions": (L.enrich_transactions, L.ENRICH_SQL),
    "holder_dimension_merge": (L.holder_dimension_merge, L.HOLDER_DIMENSION_SQL),
    "transaction_cleanse": (L.transaction_cleanse, L.CLEANSE_SQL),
    "quality_report": (L.quality_report, L.QUALITY_REPORT_SQL),
    "quality_quarantine": (L.quality_quarantine, L.QUARANTINE_SQL),
    "tick_quarantine": (L.tick_quarantine, L.TICK_QUARANTINE_SQL),
    "medallion_refresh": (L.medallion_refresh, L.GOLD_SQL),
    "daily_bars": (M.daily_bars, M.DAILY_BARS_SQL),
    "ohlcv_bars": (M.ohlcv_bars, M.HOURLY_BARS_SQL),
    "bar_returns": (M.bar_returns, M.RETURNS_SQL),
    "rolling_volatility": (M.rolling_volatility, M.ROLLING_VOLATILITY_SQL),
    "moving_average_trend": (M.moving_average_trend, M.TREND_SQL),
    "drawdown": (M.drawdown, M.DRAWDOWN_SQL),
    "sharpe_ratio": (M.sharpe_ratio, M.SHARPE_SQL),
    "top_movers": (M.top_movers, M.TOP_MOVERS_SQL),
    "crossover_signals": (M.crossover_signals, M.SIGNALS_SQL),
    "strategy_backtest": (M.strategy_backtest, M.BACKTEST_SQL),
    "positions": (M.positions, M.POSITIONS_SQL),
    "threshold_alerts": (M.threshold_alerts, M.THRESHOLD_ALERTS_SQL),
    "anomaly_alerts": (M.anomaly_alerts, M.ANOMALY_ALERTS_SQL),
    "news_sentiment": (M.news_sentiment, M.NEWS_SENTIMENT_SQL),
    "sector_rollup": (M.sector_rollup, M.SECTOR_ROLLUP_SQL),
    "fundamentals_asof": (M.fundamentals_asof, M.FUNDAMENTALS_ASOF_SQL),
    "event_windows": (M.event_windows, M.EVENT_WINDOWS_SQL),
    "custom_index": (M.custom_index, M.CUSTOM_INDEX_SQL),
    "beta": (M.beta, M.BETA_SQL),
    "benchmark_tracking": (M.benchmark_tracking, M.BENCHMARK_SQL),
    "risk_metrics": (M.risk_metrics, M.RISK_METRICS_SQL),
    "strategy_report": (M.strategy_report, M.STRATEGY_REPORT_SQL),
    "return_features": (M.return_features, M.FEATURES_SQL),
    "sector_correlations": (M.sector_correlations, M.SECTOR_CORRELATIONS_SQL),
    "lead_lag_correlation": (M.lead_lag_correlation, M.LEAD_LAG_SQL),
    "portfolio_valuation": (M.portfolio_valuation, M.VALUATION_SQL),
    "portfolio_risk": (M.portfolio_risk, M.PORTFOLIO_RISK_SQL),
    "portfolio_esg_exposure": (M.portfolio_esg_exposure, M.ESG_SQL),
    "quote_message_decode": (M.quote_message_decode, M.MESSAGE_DECODE_SQL),
    "silver_cluster_rewrite": (L.silver_cluster_rewrite, L.SILVER_SQL),
    "realized_profit": (M.realized_profit, M.REALIZED_PROFIT_SQL),
    "daily_price_master": (M.daily_price_master, M.DAILY_PRICE_MASTER_SQL),
    "concurrent_ingest": (L.concurrent_ingest, L.BRONZE_SQL),
    "execution_quality": (A.execution_quality, A.EXECUTION_QUALITY_SQL),
    "performance_attribution": (A.performance_attribution, A.PERFORMANCE_ATTRIBUTION_SQL),
    "portfolio_esg_exposure_by_sector": (A.portfolio_esg_exposure_by_sector, A.ESG_BY_SECTOR_SQL),
    "news_search": (A.news_search, A.NEWS_SEARCH_SQL),
    "quote_payload_ingest": (M.quote_payload_ingest, M.QUOTE_PAYLOADS_SQL),
}


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf, con, name):
    job, sql = CASES[name]
    compare(job(spark, sf), con, sql)
