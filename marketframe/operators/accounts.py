"""Account-side operators: latest-row selection, cleansing, enrichment, balances, profiles, merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.dates import utc_day
from marketframe.functions.numeric import money

TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "amount", "transaction_date", "country",
                       "transaction_type", "currency", "channel", "event_ts", "ingested_at", "memo"]
HOLDER_COLUMNS = ["customer_id", "full_name", "segment", "country", "risk_tier", "opened_on",
                  "email", "updated_at"]
CODE_COLUMNS = ["country", "transaction_type", "currency", "channel"]
COUNTED_TYPES = ["DEPOSIT", "WITHDRAWAL"]


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (each descending, nulls lowest).

    Implemented as a hash aggregation of ``max(struct(order..., row))``, which
    combines partially before the shuffle, so a key holding a large share of
    rows never sits in one task as a sorted window would. Ties on every column
    of the row are identical rows, so the choice is deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"_r{i}") for i, c in enumerate(rest)])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    sel = []
    for c in cols:
        if c in keys:
            sel.append(F.col(c))
        elif c in order:
            sel.append(F.col(f"_best._o{order.index(c)}").alias(c))
        else:
            sel.append(F.col(f"_best._r{rest.index(c)}").alias(c))
    return best.select(*sel)


def earliest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (ascending), ties by the rest of the row."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = df.columns
    rest = [c for c in cols if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"_r{i}") for i, c in enumerate(rest)])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    sel = []
    for c in cols:
        if c in keys:
            sel.append(F.col(c))
        elif c in order:
            sel.append(F.col(f"_best._o{order.index(c)}").alias(c))
        else:
            sel.append(F.col(f"_best._r{rest.index(c)}").alias(c))
    return best.select(*sel)


def latest_transactions(df: DataFrame) -> DataFrame:
    """One row per transaction_id: latest ingested_at, then greater amount, then greater memo."""
    return latest_per_key(df, "transaction_id", ["ingested_at", "amount", "memo"])


def clean_text(c: Column | str) -> Column:
    """Trim spaces; an empty result becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.trim(c), F.lit(""))


def cleanse_strings(df: DataFrame, code_cols: list[str] | None = None) -> DataFrame:
    """Trim every string column, blank to null, and upper-case the code columns."""
    codes = set(CODE_COLUMNS if code_cols is None else code_cols)
    out = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "string":
            e = clean_text(f.name)
            out.append((F.upper(e) if f.name in codes else e).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def cleanse_transactions(df: DataFrame) -> DataFrame:
    """Clean text, then keep the latest landed row per transaction_id."""
    return latest_transactions(cleanse_strings(df)).select(*df.columns)


def counted_transactions(df: DataFrame) -> DataFrame:
    """Latest row per id, kept when it has a customer, a positive numeric amount and a known type.

    Adds ``type`` (trimmed, upper-cased), ``day`` (UTC date of event_ts) and
    ``cents`` (amount as exact decimal).
    """
    latest = latest_transactions(df.select(*TRANSACTION_COLUMNS))
    typ = F.upper(F.trim("transaction_type"))
    return (latest
            .where(F.col("customer_id").isNotNull() & (F.col("amount") > 0) & ~F.isnan("amount")
                   & typ.isin(COUNTED_TYPES))
            .select("customer_id", typ.alias("type"), utc_day("event_ts").alias("day"),
                    money("amount").alias("cents")))


def daily_balances(df: DataFrame) -> DataFrame:
    """Closing balance per customer and active day: deposits less withdrawals, running from zero.

    The daily sums shrink the data to one row per customer-day before the
    running-sum window, which only then partitions by customer.
    """
    counted = counted_transactions(df)
    daily = counted.groupBy("customer_id", "day").agg(
        F.sum(F.when(F.col("type") == "DEPOSIT", F.col("cents")).otherwise(F.lit(0))).alias("dep"),
        F.sum(F.when(F.col("type") == "WITHDRAWAL", F.col("cents")).otherwise(F.lit(0))).alias("wd"))
    w = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "customer_id", "day",
        F.col("dep").cast("decimal(18,2)").alias("deposits"),
        F.col("wd").cast("decimal(18,2)").alias("withdrawals"),
        (F.col("dep") - F.col("wd")).cast("decimal(18,2)").alias("net_change"),
        F.sum(F.col("dep") - F.col("wd")).over(w).cast("decimal(18,2)").alias("balance"))


def customer_profiles(df: DataFrame) -> DataFrame:
    """Per customer: first and last day, active days, count, total, mean and largest amount."""
    counted = counted_transactions(df)
    agg = counted.groupBy("customer_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("active_days"), F.count(F.lit(1)).alias("txn_count"),
        F.sum("cents").alias("_total"), F.max("cents").alias("max_amount"))
    return agg.select(
        "customer_id", "first_day", "last_day", "active_days", "txn_count",
        F.col("_total").cast("decimal(18,2)").alias("total_amount"),
        (F.col("_total").cast("double") / F.col("txn_count")).alias("mean_amount"),
        F.col("max_amount").cast("decimal(18,2)").alias("max_amount"))


def current_profiles(holders: DataFrame) -> DataFrame:
    """One row per customer_id: latest updated_at, ties to greater segment, risk_tier, country."""
    return latest_per_key(holders.select(*HOLDER_COLUMNS), "customer_id",
                          ["updated_at", "segment", "risk_tier", "country"])


def holder_dimension(holders: DataFrame) -> DataFrame:
    """Current-profile dimension: country trimmed and upper-cased, then the latest row per customer."""
    prepared = holders.select(*HOLDER_COLUMNS).withColumn("country", F.upper(F.trim("country")))
    return current_profiles(prepared).select(*HOLDER_COLUMNS)


def enrich_transactions(transactions: DataFrame, holders: DataFrame) -> DataFrame:
    """Transactions with the holder's current segment, risk tier and country; never loses or repeats rows.

    The profile side has one row per customer, so a left join keeps each
    transaction exactly once. Catalyst broadcasts it when its estimated size is
    under the broadcast threshold and sort-merges otherwise; the hot corporate
    customer is split by adaptive skew-join handling.
    """
    profiles = current_profiles(holders).select(
        "customer_id", "segment", "risk_tier",
        F.upper(F.trim("country")).alias("holder_country"))
    return transactions.join(profiles, on="customer_id", how="left").select(
        *transactions.columns, "segment", "risk_tier", "holder_country")


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Upsert: the union of the stored table and a batch, reduced to the winning row per key.

    Re-applying a batch changes nothing, since a row only replaces a strictly
    greater-or-equal stored one by the same order (ties resolve identically).
    """
    rows = batch if current is None else current.unionByName(batch)
    return latest_per_key(rows, key, order).select(*batch.columns)
