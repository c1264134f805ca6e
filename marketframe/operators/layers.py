"""Medallion layer transforms: bronze keys, silver refinement, gold summaries, filters.

Every step looks at the columns present and skips what does not apply, so the
same code serves any transaction-shaped input.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.dates import ansi_date, strict_iso_date

GOLD_KEYS = ("date", "region", "transaction_type")
BRONZE_PARTITIONS = ("date", "region")
SILVER_PARTITIONS = ("year", "month", "region")
SILVER_CLUSTER = ("customer_id", "transaction_type")


def find_column(df: DataFrame, name: str) -> str | None:
    """The frame's column matching ``name`` without regard to case, if any."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None


def add_bronze_keys(df: DataFrame, load_date: date | str | None = None,
                    on_error: str = "null") -> DataFrame:
    """Add ``date`` and ``region`` to raw rows.

    ``date``: an existing date column (any case) is kept; otherwise
    ``transaction_date`` read as a strict ISO date (``on_error="null"``, the
    default, gives null for malformed text; ``"raise"`` fails the job as an
    ANSI cast does); with neither, ``load_date`` or today's date.
    ``region``: an existing region column is kept; otherwise ``country`` as
    given, or ``'UNKNOWN'`` when there is no country column.
    """
    out = df
    date_col = find_column(df, "date")
    if date_col is None:
        src = find_column(df, "transaction_date")
        if src is not None:
            parsed = strict_iso_date(src) if on_error == "null" else ansi_date(src)
            out = out.withColumn("date", parsed)
        elif load_date is not None:
            out = out.withColumn("date", F.lit(load_date).cast("date"))
        else:
            out = out.withColumn("date", F.current_date())
    elif date_col != "date":
        out = out.withColumnRenamed(date_col, "date")
    region_col = find_column(out, "region")
    if region_col is None:
        country = find_column(out, "country")
        out = out.withColumn("region", F.col(country) if country else F.lit("UNKNOWN"))
    elif region_col != "region":
        out = out.withColumnRenamed(region_col, "region")
    return out


def add_calendar_parts(df: DataFrame) -> DataFrame:
    """Add or replace ``year``, ``month`` and ``day`` from ``date`` when it exists."""
    if "date" not in df.columns:
        return df
    return df.withColumns({
        "year": F.year("date"),
        "month": F.month("date"),
        "day": F.dayofmonth("date"),
    })


def keep_positive_amounts(df: DataFrame) -> DataFrame:
    """Keep rows whose ``amount`` is non-null and above zero (NaN sorts above all numbers)."""
    if "amount" not in df.columns:
        return df
    return df.where(F.col("amount") > 0)


def refine_to_silver(bronze: DataFrame) -> DataFrame:
    """Bronze to silver rows: calendar parts, then positive amounts only."""
    return bronze.transform(add_calendar_parts).transform(keep_positive_amounts)


def silver_partitions(df: DataFrame) -> list[str]:
    """``year``, ``month`` and ``region``, each only if present."""
    return [c for c in SILVER_PARTITIONS if c in df.columns]


def silver_cluster_columns(df: DataFrame) -> list[str]:
    return [c for c in SILVER_CLUSTER if c in df.columns]


def equality_predicate(filters: dict, columns: list[str] | None = None) -> Column:
    """ANDed equalities; a None value matches no row."""
    terms = []
    for name, value in filters.items():
        if columns is not None and name not in columns:
            continue
        terms.append(F.col(name) == (F.lit(None) if value is None else F.lit(value)))
    return reduce(lambda a, b: a & b, terms) if terms else F.lit(True)


def lenient_filter(df: DataFrame, filters: dict | None) -> DataFrame:
    """Equality filters on the columns the frame has; unknown names are ignored."""
    if not filters:
        return df
    return df.where(equality_predicate(filters, df.columns))


def strict_filter(df: DataFrame, filters: dict | None) -> DataFrame:
    """Equality filters where an unknown column is an error; ``{}`` keeps everything."""
    if not filters:
        return df
    unknown = [c for c in filters if c not in df.columns]
    if unknown:
        raise ValueError(f"filter columns not in table: {unknown}")
    return df.where(equality_predicate(filters))


def daily_summary(df: DataFrame) -> DataFrame:
    """Gold summary over whichever of the keys and measures exist.

    Per (date, region, transaction_type): ``total_amount`` = sum(amount),
    ``transaction_count`` = count of non-null customer_id. With neither measure
    the row count is named ``count``; with no key the result is one global row.
    Null keys form their own groups.
    """
    keys = [k for k in GOLD_KEYS if k in df.columns]
    aggs = []
    if "amount" in df.columns:
        aggs.append(F.sum("amount").alias("total_amount"))
    if "customer_id" in df.columns:
        aggs.append(F.count("customer_id").alias("transaction_count"))
    if not aggs:
        aggs.append(F.count(F.lit(1)).alias("count"))
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return grouped.agg(*aggs)
