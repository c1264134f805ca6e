"""Registered transaction-lake jobs: medallion layers, serving reads, quality and accounts.

Each job takes a session and the landing folder holding the raw Parquet
tables. Jobs that write lake tables do so under a fresh folder of the shared
working area (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators import accounts, quality, research
from marketframe.operators.layers import add_bronze_keys, daily_summary, refine_to_silver
from marketframe.operators.bars import TICK_COLUMNS
from marketframe.plans.medallion import Lake, medallion_refresh as refresh
from marketframe.plans.sql import run_sql
from marketframe.plans.tables import LakeTable
from marketframe.plans import upkeep
from marketframe.session import new_work_dir
from marketframe.sources.landed import read_landed

BRONZE = "transactions"
SILVER = "enriched_transactions"
GOLD = "daily_summaries"


def _raw(spark: SparkSession, landing: str) -> DataFrame:
    return read_landed(spark, landing, "bank_transactions")


def _lake(spark: SparkSession, name: str) -> Lake:
    return Lake(spark, new_work_dir(spark, name))


def bronze_ingest(spark: SparkSession, landing: str) -> DataFrame:
    """Land bank transactions as bronze (date and region added), replacing the table."""
    lake = _lake(spark, "bronze_ingest")
    lake.write_bronze(_raw(spark, landing), BRONZE)
    return lake.table("bronze", BRONZE).read()


def _silver_lake(spark: SparkSession, landing: str, name: str) -> Lake:
    lake = _lake(spark, name)
    lake.write_bronze(_raw(spark, landing), BRONZE)
    lake.transform_to_silver(BRONZE, SILVER)
    return lake


def silver_refine(spark: SparkSession, landing: str) -> DataFrame:
    """Bronze to silver: calendar parts, positive amounts, partitioned and clustered."""
    return _silver_lake(spark, landing, "silver_refine").table("silver", SILVER).read()


def silver_cluster_rewrite(spark: SparkSession, landing: str) -> DataFrame:
    """Rewrite silver clustered on customer_id and transaction_type as one new version."""
    lake = _silver_lake(spark, landing, "silver_cluster_rewrite")
    silver = lake.table("silver", SILVER)
    upkeep.cluster_rewrite(silver, ["customer_id", "transaction_type"])
    return silver.read()


def gold_daily_summaries(spark: SparkSession, landing: str) -> DataFrame:
    """Silver to the gold daily summary per date, region and transaction type."""
    lake = _silver_lake(spark, landing, "gold_daily_summaries")
    lake.create_gold(SILVER, GOLD)
    return lake.table("gold", GOLD).read()


def medallion_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """The whole batch refresh: bronze, silver, gold, then silver compaction and expiry."""
    return refresh(_lake(spark, "medallion_refresh"), _raw(spark, landing), (BRONZE, SILVER, GOLD))


def region_query(spark: SparkSession, landing: str) -> DataFrame:
    """The gold summary for region 'US' through a strict equality filter.

    The gold table is written straight from the raw rows through the bronze
    and silver transforms (no intermediate tables are needed to serve it);
    the filter on the partition column prunes to the region's folders.
    """
    lake = _lake(spark, "region_query")
    lake.write_gold(daily_summary(refine_to_silver(add_bronze_keys(_raw(spark, landing)))), GOLD)
    return lake.query("gold", GOLD, {"region": "US"})


def bronze_filtered_read(spark: SparkSession, landing: str) -> DataFrame:
    """Bronze read by name with lenient filters (unknown columns ignored)."""
    lake = _lake(spark, "bronze_filtered_read")
    lake.write_bronze(_raw(spark, landing), BRONZE)
    return lake.read_bronze(BRONZE, {"region": "GB", "transaction_type": "WITHDRAWAL", "no_such_column": "x"})


def concurrent_ingest(spark: SparkSession, landing: str) -> DataFrame:
    """Land the transactions of every channel in one bronze table, each by a writer of its own, all at the same time."""
    raw, lake = _raw(spark, landing), _lake(spark, "concurrent_ingest")
    channels = [r[0] for r in raw.select("channel").distinct().collect()]
    parts = [raw.where(F.col("channel").eqNullSafe(F.lit(c).cast("string"))) for c in channels]
    with ThreadPoolExecutor(max(1, len(parts))) as pool:
        list(pool.map(lambda part: lake.write_bronze(part, BRONZE, mode="append"), parts))
    return lake.table("bronze", BRONZE).read()


def custom_partition_write(spark: SparkSession, landing: str) -> DataFrame:
    """Bronze partitioned by region then channel (an unknown requested column is dropped)."""
    lake = _lake(spark, "custom_partition_write")
    lake.write_bronze(_raw(spark, landing), BRONZE, partition_cols=["region", "channel", "no_such_column"])
    return lake.table("bronze", BRONZE).read()


DATE_REGION_SQL = "SELECT * FROM transactions WHERE date >= :since AND region = :region"


def sql_date_region_query(spark: SparkSession, landing: str) -> DataFrame:
    """Bronze rows from a date onward within one region, through SQL with bound parameters."""
    lake = _lake(spark, "sql_date_region_query")
    lake.write_bronze(_raw(spark, landing), BRONZE)
    return run_sql(spark, DATE_REGION_SQL, {"transactions": lake.table("bronze", BRONZE).read()},
                   {"since": date(2024, 6, 1), "region": "US"})


LOOKUP_IDS = ["C000000001", "C000000002", "C010000001", "C999999999"]


def point_lookup(spark: SparkSession, landing: str) -> DataFrame:
    """Bronze rows of a handful of customers, from files written with a Bloom filter on customer_id."""
    lake = _lake(spark, "point_lookup")
    raw = _raw(spark, landing)
    ndv = upkeep.distinct_per_partition(add_bronze_keys(raw), "customer_id", ["date", "region"])
    lake.write_bronze(raw, BRONZE, writer_options=upkeep.bloom_options(["customer_id"], int(ndv * 1.1) + 1))
    return upkeep.point_lookup(lake.table("bronze", BRONZE).read(), "customer_id", LOOKUP_IDS)


def table_statistics(spark: SparkSession, landing: str) -> DataFrame:
    """Per (date, region) partition of bronze: rows, bytes and column statistics."""
    lake = _lake(spark, "table_statistics")
    lake.write_bronze(_raw(spark, landing), BRONZE)
    stats = upkeep.table_statistics(
        lake.table("bronze", BRONZE).read(), ["date", "region"],
        {"amount": ["min", "max", "nulls"], "customer_id": ["nulls"], "event_ts": ["min", "max"]})
    return stats.select("date", "region", "row_count", "byte_count", "amount_min", "amount_max",
                        "amount_nulls", F.col("customer_id_nulls").alias("customer_nulls"),
                        "event_ts_min", "event_ts_max")


BACKFILL_CUTOFF = datetime(2024, 6, 15)


def gold_partition_backfill(spark: SparkSession, landing: str) -> DataFrame:
    """Rebuild only the gold date partitions that late-landing transactions touch.

    Gold is first built from rows landed before the cutoff. The late rows are
    appended to bronze; the bronze dates they carry (a calendar-sized set)
    name the gold partitions to overwrite, recomputed from all of bronze.
    """
    raw = _raw(spark, landing)
    lake = _lake(spark, "gold_partition_backfill")
    cutoff = F.lit(BACKFILL_CUTOFF).cast("timestamp")
    lake.write_bronze(raw.where(F.col("ingested_at") < cutoff), BRONZE)
    lake.write_gold(daily_summary(refine_to_silver(lake.table("bronze", BRONZE).read())), GOLD)
    load = lake.write_bronze(raw.where(F.col("ingested_at") >= cutoff), BRONZE, mode="append")
    late = lake.table("bronze", BRONZE).read_load(load)
    dates = [r["date"] for r in late.select("date").distinct().collect()]
    return backfill_gold_dates(lake, dates)


def backfill_gold_dates(lake: Lake, dates: list) -> DataFrame:
    """Overwrite the gold partitions of the given dates (null allowed) from all of bronze."""
    from marketframe.plans.tables import partition_match
    bronze = lake.table("bronze", BRONZE).read()
    touched = partition_match(["date"], [[d] for d in dates])
    fresh = daily_summary(refine_to_silver(bronze.where(touched)))
    gold = lake.table("gold", GOLD)
    gold.write(fresh, mode="overwrite_partitions", operation="backfill",
               replaced={"columns": ["date"], "values": [[d.isoformat() if d else None] for d in dates]})
    out = gold.read()
    return out.where(partition_match(["date"], [[d] for d in dates]))


def multi_type_table(spark: SparkSession, landing: str) -> DataFrame:
    """Transactions and market ticks in one table, partitioned by data type."""
    tx = _raw(spark, landing).withColumn("data_type", F.lit("transactions"))
    ticks = read_landed(spark, landing, "market_ticks").select(*TICK_COLUMNS) \
        .withColumn("data_type", F.lit("market_data"))
    combined = tx.unionByName(ticks, allowMissingColumns=True)
    table = LakeTable(spark, f"{new_work_dir(spark, 'multi_type_table')}/bronze/multi_type")
    table.write(combined, mode="replace", partition_cols=["data_type"])
    return table.read()


def enrich_transactions(spark: SparkSession, landing: str) -> DataFrame:
    """Transactions with current holder segment, risk tier and country, written as enriched silver."""
    df = accounts.enrich_transactions(_raw(spark, landing), read_landed(spark, landing, "account_holders"))
    table = LakeTable(spark, f"{new_work_dir(spark, 'enrich_transactions')}/silver/enriched")
    table.write(df, mode="replace")
    return table.read()


def daily_balances(spark: SparkSession, landing: str) -> DataFrame:
    """Closing balance per customer and active day, written as the balances table."""
    table = LakeTable(spark, f"{new_work_dir(spark, 'daily_balances')}/gold/balances")
    table.write(accounts.daily_balances(_raw(spark, landing)), mode="replace")
    return table.read()


def customer_profiles(spark: SparkSession, landing: str) -> DataFrame:
    """Per-customer activity profile, written as the customer_profiles table."""
    table = LakeTable(spark, f"{new_work_dir(spark, 'customer_profiles')}/gold/customer_profiles")
    table.write(accounts.customer_profiles(_raw(spark, landing)), mode="replace")
    return table.read()


def approx_distinct_customers(spark: SparkSession, landing: str) -> DataFrame:
    return research.approx_distinct_customers(_raw(spark, landing))


def transaction_cleanse(spark: SparkSession, landing: str) -> DataFrame:
    return accounts.cleanse_transactions(_raw(spark, landing))


def quality_report(spark: SparkSession, landing: str) -> DataFrame:
    return quality.quality_report(_raw(spark, landing), read_landed(spark, landing, "account_holders"))


def quality_quarantine(spark: SparkSession, landing: str) -> DataFrame:
    """Every raw transaction with its failed rules; valid rows go to silver, the rest to quarantine."""
    flagged = quality.quarantine_transactions(_raw(spark, landing), read_landed(spark, landing, "account_holders"))
    work = new_work_dir(spark, "quality_quarantine")
    checked = LakeTable(spark, f"{work}/bronze/checked_transactions")
    checked.write(flagged, mode="replace")
    stored = checked.read()
    valid, rejected = quality.split_valid(stored)
    LakeTable(spark, f"{work}/silver/valid_transactions").write(valid, mode="replace")
    LakeTable(spark, f"{work}/quarantine/transactions").write(rejected, mode="replace")
    return stored


def tick_quarantine(spark: SparkSession, landing: str) -> DataFrame:
    """Every raw tick with its failed rules; valid ticks go to bronze, failures to quarantine."""
    flagged = quality.quarantine_ticks(read_landed(spark, landing, "market_ticks"),
                                       read_landed(spark, landing, "securities"))
    work = new_work_dir(spark, "tick_quarantine")
    checked = LakeTable(spark, f"{work}/bronze/checked_ticks")
    checked.write(flagged, mode="replace")
    stored = checked.read()
    valid, rejected = quality.split_valid(stored)
    LakeTable(spark, f"{work}/bronze/ticks").write(valid, mode="replace")
    LakeTable(spark, f"{work}/quarantine/ticks").write(rejected, mode="replace")
    return stored


def holder_dimension_merge(spark: SparkSession, landing: str) -> DataFrame:
    """Merge the customer extract into the current-profile dimension, then re-merge it (a no-op)."""
    holders = read_landed(spark, landing, "account_holders")
    table = LakeTable(spark, f"{new_work_dir(spark, 'holder_dimension_merge')}/silver/holders")
    for _ in range(2):
        current = table.read() if table.exists() else None
        prepared = holders.select(*accounts.HOLDER_COLUMNS).withColumn("country", F.upper(F.trim("country")))
        merged = accounts.merge_latest(current, prepared, "customer_id",
                                       ["updated_at", "segment", "risk_tier", "country"])
        table.write(merged, mode="replace", operation="merge")
    return table.read()


# ----- reference SQL (DuckDB) over the landed tables, stating what the jobs above return ---------

BRONZE_SQL = """
SELECT *,
       CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(transaction_date AS DATE) END AS date,
       country AS region
FROM bank_transactions
"""

SILVER_SQL = f"""
SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day
FROM ({BRONZE_SQL}) bronze
WHERE amount > 0
"""

GOLD_SQL = f"""
SELECT date, region, transaction_type, sum(amount) AS total_amount,
       count(customer_id) AS transaction_count
FROM ({SILVER_SQL}) silver
GROUP BY date, region, transaction_type
"""

REGION_QUERY_SQL = f"SELECT * FROM ({GOLD_SQL}) gold WHERE region = 'US'"

BRONZE_FILTERED_SQL = f"""
SELECT * FROM ({BRONZE_SQL}) bronze WHERE region = 'GB' AND transaction_type = 'WITHDRAWAL'
"""

DATE_REGION_QUERY_SQL = f"""
SELECT * FROM ({BRONZE_SQL}) bronze WHERE date >= DATE '2024-06-01' AND region = 'US'
"""

POINT_LOOKUP_SQL = f"""
SELECT * FROM ({BRONZE_SQL}) bronze
WHERE customer_id IN ('C000000001', 'C000000002', 'C010000001', 'C999999999')
"""

BACKFILL_SQL = f"""
WITH late AS (SELECT DISTINCT date FROM ({BRONZE_SQL}) b
              WHERE ingested_at >= TIMESTAMPTZ '2024-06-15 00:00:00+00')
SELECT g.* FROM ({GOLD_SQL}) g
WHERE g.date IN (SELECT date FROM late WHERE date IS NOT NULL)
   OR (g.date IS NULL AND EXISTS (SELECT 1 FROM late WHERE date IS NULL))
"""

MULTI_TYPE_SQL = """
SELECT *, 'transactions' AS data_type FROM bank_transactions
UNION ALL BY NAME
SELECT tick_id, symbol, ts, price, size, venue, condition, received_at, 'market_data' AS data_type
FROM market_ticks
"""

LATEST_TRANSACTIONS_SQL = """
SELECT * FROM bank_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY ingested_at DESC NULLS LAST, amount DESC NULLS LAST, memo DESC NULLS LAST) = 1
"""

COUNTED_SQL = f"""
SELECT customer_id, upper(trim(transaction_type)) AS type,
       CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, CAST(amount AS DECIMAL(18,2)) AS cents
FROM ({LATEST_TRANSACTIONS_SQL}) latest
WHERE customer_id IS NOT NULL AND amount > 0 AND NOT isnan(amount)
  AND upper(trim(transaction_type)) IN ('DEPOSIT', 'WITHDRAWAL')
"""

DAILY_BALANCES_SQL = f"""
WITH d AS (SELECT customer_id, day,
                  sum(CASE WHEN type = 'DEPOSIT' THEN cents ELSE 0 END) AS dep,
                  sum(CASE WHEN type = 'WITHDRAWAL' THEN cents ELSE 0 END) AS wd
           FROM ({COUNTED_SQL}) c GROUP BY customer_id, day)
SELECT customer_id, day, CAST(dep AS DECIMAL(18,2)) AS deposits, CAST(wd AS DECIMAL(18,2)) AS withdrawals,
       CAST(dep - wd AS DECIMAL(18,2)) AS net_change,
       CAST(sum(dep - wd) OVER (PARTITION BY customer_id ORDER BY day
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance
FROM d
"""

CUSTOMER_PROFILES_SQL = f"""
SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days,
       count(*) AS txn_count, CAST(sum(cents) AS DECIMAL(18,2)) AS total_amount,
       CAST(sum(cents) AS DOUBLE) / count(*) AS mean_amount, CAST(max(cents) AS DECIMAL(18,2)) AS max_amount
FROM ({COUNTED_SQL}) c GROUP BY customer_id
"""

CURRENT_PROFILE_SQL = """
SELECT * FROM account_holders
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, segment DESC NULLS LAST,
                           risk_tier DESC NULLS LAST, country DESC NULLS LAST) = 1
"""

ENRICH_SQL = f"""
SELECT t.transaction_id, t.customer_id, t.amount, t.transaction_date, t.country, t.transaction_type,
       t.currency, t.channel, t.event_ts, t.ingested_at, t.memo,
       p.segment, p.risk_tier, upper(trim(p.country)) AS holder_country
FROM bank_transactions t LEFT JOIN ({CURRENT_PROFILE_SQL}) p ON t.customer_id = p.customer_id
"""

HOLDER_DIMENSION_SQL = """
WITH h AS (SELECT customer_id, full_name, segment, upper(trim(country)) AS country, risk_tier, opened_on,
                  email, updated_at FROM account_holders)
SELECT * FROM h
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, segment DESC NULLS LAST,
                           risk_tier DESC NULLS LAST, country DESC NULLS LAST) = 1
"""

CLEANSE_SQL = """
WITH c AS (
  SELECT nullif(trim(transaction_id), '') AS transaction_id, nullif(trim(customer_id), '') AS customer_id, amount,
         nullif(trim(transaction_date), '') AS transaction_date, upper(nullif(trim(country), '')) AS country,
         upper(nullif(trim(transaction_type), '')) AS transaction_type, upper(nullif(trim(currency), '')) AS currency,
         upper(nullif(trim(channel), '')) AS channel, event_ts, ingested_at, nullif(trim(memo), '') AS memo
  FROM bank_transactions)
SELECT * FROM c
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY ingested_at DESC NULLS LAST, amount DESC NULLS LAST, memo DESC NULLS LAST) = 1
"""

ROW_RULES_SQL = """
  transaction_id IS NOT NULL AS id_not_null,
  customer_id IS NOT NULL AS customer_not_null,
  (amount >= 0.01 AND amount <= 1000000 AND NOT isnan(amount)) AS amount_range,
  (regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   AND TRY_CAST(transaction_date AS DATE) IS NOT NULL) AS date_pattern,
  country IN ('US', 'GB', 'DE', 'FR', 'JP', 'SG', 'CA', 'AU', 'BR', 'IN') AS country_allowed,
  transaction_type IN ('DEPOSIT', 'WITHDRAWAL') AS type_allowed,
  (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM account_holders WHERE customer_id IS NOT NULL))
    AS customer_known
"""

QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT {ROW_RULES_SQL},
                  count(*) OVER (PARTITION BY transaction_id) > 1 AS dup FROM bank_transactions)
SELECT rule, (SELECT count(*) FROM r) AS checked, violations FROM (
  SELECT 'id_not_null' AS rule, count_if(NOT coalesce(id_not_null, false)) AS violations FROM r
  UNION ALL SELECT 'customer_not_null', count_if(NOT coalesce(customer_not_null, false)) FROM r
  UNION ALL SELECT 'amount_range', count_if(NOT coalesce(amount_range, false)) FROM r
  UNION ALL SELECT 'date_pattern', count_if(NOT coalesce(date_pattern, false)) FROM r
  UNION ALL SELECT 'country_allowed', count_if(NOT coalesce(country_allowed, false)) FROM r
  UNION ALL SELECT 'type_allowed', count_if(NOT coalesce(type_allowed, false)) FROM r
  UNION ALL SELECT 'id_unique', count_if(dup) FROM r
  UNION ALL SELECT 'customer_known', count_if(NOT coalesce(customer_known, false)) FROM r) x
"""

QUARANTINE_SQL = f"""
WITH r AS (SELECT *, {ROW_RULES_SQL} FROM bank_transactions)
SELECT transaction_id, customer_id, amount, transaction_date, country, transaction_type, currency, channel,
       event_ts, ingested_at, memo,
       list_filter([CASE WHEN NOT coalesce(customer_not_null, false) THEN 'customer_not_null' END,
                    CASE WHEN NOT coalesce(amount_range, false) THEN 'amount_range' END,
                    CASE WHEN NOT coalesce(date_pattern, false) THEN 'date_pattern' END,
                    CASE WHEN NOT coalesce(country_allowed, false) THEN 'country_allowed' END,
                    CASE WHEN NOT coalesce(type_allowed, false) THEN 'type_allowed' END,
                    CASE WHEN NOT coalesce(customer_known, false) THEN 'customer_known' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM r
"""

TICK_QUARANTINE_SQL = """
WITH j AS (
  SELECT t.*, s.symbol IS NOT NULL AS known, s.delisted_on,
         row_number() OVER (PARTITION BY t.tick_id, t.symbol, t.ts, t.price, t.size, t.venue, t.condition,
                                         t.received_at) AS k
  FROM market_ticks t LEFT JOIN securities s ON t.symbol = s.symbol)
SELECT tick_id, symbol, ts, price, size, venue, condition, received_at,
       list_filter([CASE WHEN NOT coalesce(price > 0, false) THEN 'price_positive' END,
                    CASE WHEN NOT coalesce(size > 0, false) THEN 'size_positive' END,
                    CASE WHEN NOT known THEN 'symbol_known' END,
                    CASE WHEN known AND delisted_on IS NOT NULL
                              AND NOT (delisted_on > CAST(ts AT TIME ZONE 'UTC' AS DATE)) THEN 'listed' END,
                    CASE WHEN k > 1 THEN 'duplicate' END], lambda x: x IS NOT NULL) AS failed_rules
FROM j
"""
