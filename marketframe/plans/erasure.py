"""Erasing customers from tables, with every version that still holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.plans.tables import LakeTable, VersionError, remove_created


def customer_key(column: str) -> Column:
    """A customer id as requests name it: without outer spaces, in upper case."""
    return F.upper(F.trim(column))


def erase_customers(tables: list[LakeTable], requests: DataFrame, log: LakeTable, column: str = "customer_id") -> DataFrame:
    """Remove all rows of the requested customers from every table; returns the log's new rows.

    A table whose data files hold none of them is left as it is, so the same requests again
    change nothing. Otherwise its latest rows without the requested ones become a new version
    with the same partitioning, and every load before it expires: its files
    are deleted if this process wrote them, and counted in ``folders_left`` if not, for
    whoever owns them to delete. ``rows_erased`` counts rows of the latest version. Rows without a
    customer id stay.
    """
    asked = requests.select(customer_key(column).alias("_asked")).where("_asked is not null").distinct()
    entries = []
    for table in tables:
        loads = table.history()
        kept = [ld for ld in loads if not ld.expired]
        rows = table.read(version=loads[-1].load_id)
        erased = rows.join(asked, customer_key(column) == F.col("_asked"), "left_semi").count()
        if not erased and all(table.read_load(ld).join(asked, customer_key(column) == F.col("_asked"), "left_semi").isEmpty()
                              for ld in kept):
            continue
        table.write(rows.join(asked, customer_key(column) == F.col("_asked"), "left_anti"),
                    partition_cols=loads[-1].partition_cols, operation="erase", after=loads[-1].load_id)
        table.mark_expired(kept)
        left = sum(not remove_created(table.spark, table.load_path(ld)) for ld in kept)
        entries.append((table.path, erased, left))
    new = log.spark.createDataFrame(entries, "table_path string, rows_erased long, folders_left int")
    if entries:
        log.write(new, mode="append")
    return new


def holds_customers(table: LakeTable, requests: DataFrame, column: str = "customer_id") -> bool:
    """Whether any version that can still be read holds a row of the requested customers."""
    asked = requests.select(customer_key(column).alias("_asked")).distinct()
    for ld in table.history():
        try:
            rows = table.read(version=ld.load_id)
        except VersionError:
            continue
        if not rows.join(asked, customer_key(column) == F.col("_asked"), "left_semi").isEmpty():
            return True
    return False
