"""Figures as they were reported when their month closed, against the figures now."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.layers import refine_to_silver
from marketframe.plans.tables import LakeTable, VersionError


def month_ends(first: date, last: date) -> list[date]:
    """The last days of the months from that of ``first`` on, up to ``last``."""
    out, month = [], first.replace(day=1)
    while True:
        month = (month + timedelta(days=32)).replace(day=1)
        if month - timedelta(days=1) > last:
            return out
        out.append(month - timedelta(days=1))


def month_end_restatements(bronze: LakeTable) -> DataFrame:
    """The daily summaries that gained rows after their month was closed.

    Each month is read once from the version that was current at its end, and only in its own
    date partitions, so all versions together cost one scan of the table; the latest
    version is the second. Months that have not ended by the latest load, and rows without a
    date, are left out; a month that ended before the first load has nothing reported.
    """
    latest = bronze.history()[-1]
    current = bronze.read(version=latest.load_id)
    closed_to = (latest.loaded_at + timedelta(days=1)).date().replace(day=1) - timedelta(days=1)
    first = current.agg(F.min("date")).first()[0]
    parts = [current.where(F.col("date") <= F.lit(closed_to)).withColumn("_reported", F.lit(False))]
    for end in month_ends(first, closed_to) if first else []:
        try:
            then = bronze.read(timestamp=datetime(end.year, end.month, end.day, 23, 59, 59, 999999))
        except VersionError:
            continue
        parts.append(then.where(F.col("date").between(F.lit(end.replace(day=1)), F.lit(end))).withColumn("_reported", F.lit(True)))
    silver = refine_to_silver(reduce(DataFrame.unionByName, parts))
    both = silver.groupBy("date", "region", "transaction_type").agg(*[
        measure(F.when(F.col("_reported") == reported, F.col(column))).alias(f"{name}_{what}")
        for name, reported in (("reported", True), ("current", False))
        for what, measure, column in (("amount", F.sum, "amount"), ("count", F.count, "customer_id"), ("rows", F.count, "_reported"))])
    return both.where("current_rows > reported_rows").select(
        "date", "region", "transaction_type", "reported_amount",
        F.when(F.col("reported_rows") > 0, F.col("reported_count")).alias("reported_count"), "current_amount", "current_count")
