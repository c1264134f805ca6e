"""Numeric helpers: safe ratios and exact money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, null when den is zero or null (never an error or infinity)."""
    n, d = col_(num), col_(den)
    return F.when(d != 0, n / d)


def money(c: Column | str) -> Column:
    """An amount as exact cents; values that do not fit give null."""
    return F.try_cast(col_(c), MONEY) if hasattr(F, "try_cast") else col_(c).try_cast(MONEY)


def is_number(c: Column | str) -> Column:
    """True for a non-null, non-NaN value."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)

