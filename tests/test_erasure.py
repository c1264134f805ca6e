"""Erasing customers and restated months, on small made-up tables."""

import os
from datetime import date, datetime

from marketframe.operators.layers import add_bronze_keys
from marketframe.plans.erasure import erase_customers, holds_customers
from marketframe.plans.restatements import month_end_restatements, month_ends
from marketframe.plans.tables import LakeTable

SCHEMA = "transaction_id string, customer_id string, amount double, transaction_date string, country string, transaction_type string"


def rows(spark, *data):
    return add_bronze_keys(spark.createDataFrame([(f"T{k}", *r) for k, r in enumerate(data)], SCHEMA))


def test_erasure_reaches_every_version_and_file(spark, work):
    t, other = LakeTable(spark, f"{work}/t"), LakeTable(spark, f"{work}/other")
    t.write(rows(spark, ("C1", 1.0, "2024-01-01", "US", "DEPOSIT"), ("C2", 2.0, "2024-01-01", "US", "DEPOSIT")), partition_cols=["region"])
    t.write(rows(spark, (" c1 ", 3.0, "2024-01-02", "GB", "DEPOSIT"), (None, 4.0, "2024-01-02", "GB", "DEPOSIT")), mode="append")
    other.write(rows(spark, ("C3", 1.0, "2024-01-01", "US", "DEPOSIT")))
    requests = spark.createDataFrame([("c1",), ("C1",), (None,), ("C9",)], "customer_id string")
    log = LakeTable(spark, f"{work}/log")
    assert holds_customers(t, requests)
    assert [tuple(r) for r in erase_customers([t, other], requests, log).collect()] == [(t.path, 2, 0)]
    assert sorted(r.amount for r in t.read().collect()) == [2.0, 4.0] and t.history()[-1].partition_cols == ["region"]
    assert not holds_customers(t, requests) and len(os.listdir(t.data_path)) == 1 and len(other.history()) == 1
    assert erase_customers([t, other], requests, log).count() == 0 and len(t.history()) == 3 and log.read().count() == 1


def test_erasure_of_rows_that_only_an_old_version_holds(spark, work):
    t = LakeTable(spark, f"{work}/t")
    t.write(rows(spark, ("C1", 1.0, "2024-01-01", "US", "DEPOSIT")))
    t.write(rows(spark, ("C2", 1.0, "2024-01-01", "US", "DEPOSIT")))
    requests = spark.createDataFrame([("C1",)], "customer_id string")
    erase_customers([t], requests, LakeTable(spark, f"{work}/log"))
    assert not holds_customers(t, requests) and len(os.listdir(t.data_path)) == 1


def test_restated_months(spark, work):
    t = LakeTable(spark, f"{work}/t")
    day = ("C1", 1.0, "2024-01-31", None, "DEPOSIT")
    t.write(rows(spark, day, ("C1", 5.0, "2024-01-30", "US", "DEPOSIT"), ("C1", 9.0, "2023-12-01", "US", "DEPOSIT")), loaded_at=datetime(2024, 1, 31, 23))
    t.write(rows(spark, day, (None, 2.0, "2024-01-02", "US", "DEPOSIT"), ("C1", -2.0, "2024-01-30", "US", "DEPOSIT"),
                 ("C1", 2.0, "2024-02-10", "US", "DEPOSIT"), ("C1", 2.0, None, "US", "DEPOSIT")), mode="append", loaded_at=datetime(2024, 2, 20))
    got = sorted(map(tuple, month_end_restatements(t).collect()))
    assert got == [(date(2023, 12, 1), "US", "DEPOSIT", None, None, 9.0, 1), (date(2024, 1, 2), "US", "DEPOSIT", None, None, 2.0, 0),
                   (date(2024, 1, 31), None, "DEPOSIT", 1.0, 1, 2.0, 2)]


def test_month_ends():
    assert month_ends(date(2023, 12, 5), date(2024, 2, 28)) == [date(2023, 12, 31), date(2024, 1, 31)]
    assert month_ends(date(2024, 2, 29), date(2024, 2, 29)) == [date(2024, 2, 29)]
