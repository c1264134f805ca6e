"""Data quality: rule counts, row-level quarantine and tick validation.

A rule is a named boolean Column that is true for a good row; a null result
counts as a failure. Uniqueness and foreign-key rules need other rows, so they
are computed with a grouped count and a left join against the distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.dates import ISO_DATE_PATTERN

# Allowed values for the transaction rules.
ALLOWED_COUNTRIES = ["US", "GB", "DE", "FR", "JP", "SG", "CA", "AU", "BR", "IN"]
ALLOWED_TYPES = ["DEPOSIT", "WITHDRAWAL"]
AMOUNT_MIN, AMOUNT_MAX = 0.01, 1_000_000.0


def transaction_row_rules() -> dict[str, Column]:
    """Row rules over raw transactions, in their reporting order (true = good)."""
    amount = F.col("amount")
    date_ok = F.col("transaction_date").rlike(ISO_DATE_PATTERN) & \
        F.try_to_date(F.col("transaction_date"), "yyyy-MM-dd").isNotNull()
    return {
        "id_not_null": F.col("transaction_id").isNotNull(),
        "customer_not_null": F.col("customer_id").isNotNull(),
        "amount_range": (amount >= AMOUNT_MIN) & (amount <= AMOUNT_MAX) & ~F.isnan(amount),
        "date_pattern": date_ok,
        "country_allowed": F.col("country").isin(ALLOWED_COUNTRIES),
        "type_allowed": F.col("transaction_type").isin(ALLOWED_TYPES),
    }


def passes(rule: Column) -> Column:
    """A rule result where null counts as failure."""
    return F.coalesce(rule, F.lit(False))


def with_known_flag(df: DataFrame, key: str, reference: DataFrame, ref_key: str,
                    flag: str = "_known") -> DataFrame:
    """Add a flag: true when ``key`` is null or found in ``reference`` (one row per key joined)."""
    keys = reference.select(F.col(ref_key).alias("_ref_key")).where(F.col("_ref_key").isNotNull()) \
        .distinct().withColumn("_hit", F.lit(True))
    joined = df.join(keys, df[key] == keys["_ref_key"], "left")
    return joined.withColumn(flag, F.col(key).isNull() | F.col("_hit").isNotNull()) \
        .drop("_ref_key", "_hit")


def quality_report(df: DataFrame, holders: DataFrame) -> DataFrame:
    """One row per rule: rows checked and rows violating it.

    Repeated ids are counted from the id column alone; all other rules share one pass over the rows.
    """
    rules = transaction_row_rules()
    repeated = df.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").count().where("count > 1").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("id_unique"))
    flagged = with_known_flag(df, "customer_id", holders, "customer_id")
    aggs = [F.count(F.lit(1)).alias("checked")]
    for name, rule in rules.items():
        aggs.append(F.count_if(~passes(rule)).alias(name))
    aggs.append(F.count_if(~F.col("_known")).alias("customer_known"))
    wide = flagged.agg(*aggs).crossJoin(repeated)                    # one row each
    names = list(rules) + ["id_unique", "customer_known"]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) as (rule, violations)", "checked") \
        .select("rule", "checked", F.col("violations").cast("long").alias("violations"))


QUARANTINE_RULES = ["customer_not_null", "amount_range", "date_pattern", "country_allowed",
                    "type_allowed", "customer_known"]


def failed_rules_column(rules: dict[str, Column]) -> Column:
    """The names of failed rules, in order; empty when all pass."""
    return F.array_compact(F.array(*[F.when(~passes(r), F.lit(n)) for n, r in rules.items()]))


def quarantine_transactions(df: DataFrame, holders: DataFrame) -> DataFrame:
    """Every input row with ``failed_rules``; an empty list marks a valid row."""
    base = transaction_row_rules()
    flagged = with_known_flag(df, "customer_id", holders, "customer_id")
    rules = {n: base[n] for n in QUARANTINE_RULES if n in base}
    rules["customer_known"] = F.col("_known")
    return flagged.select(*df.columns, failed_rules_column(rules).alias("failed_rules"))


def split_valid(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (without the rule list) and rejected rows (with it)."""
    valid = flagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    rejected = flagged.where(F.size("failed_rules") > 0)
    return valid, rejected


def quarantine_ticks(ticks: DataFrame, securities: DataFrame) -> DataFrame:
    """Raw ticks with the rules each fails: price_positive, size_positive, symbol_known, listed, duplicate.

    Duplicates: among k identical rows, k - 1 fail. The symbol master is joined
    on the exact symbol; the duplicate rank partitions by every column, so
    only truly identical rows share a task.
    """
    sec = securities.select(F.col("symbol").alias("_sym"), "delisted_on", F.lit(True).alias("_known"))
    joined = ticks.join(sec, ticks["symbol"] == sec["_sym"], "left")
    cols = ticks.columns
    w = Window.partitionBy(*cols).orderBy(F.lit(1))
    rules = {
        "price_positive": F.col("price").isNotNull() & (F.col("price") > 0),
        "size_positive": F.col("size") > 0,
        "symbol_known": F.col("_known").isNotNull(),
        "listed": F.col("_known").isNull() | F.col("delisted_on").isNull()
        | (F.col("delisted_on") > F.to_date("ts")),
        "duplicate": F.row_number().over(w) == 1,
    }
    return joined.select(*cols, failed_rules_column(rules).alias("failed_rules"))
