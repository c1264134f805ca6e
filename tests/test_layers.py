"""Medallion layer semantics on small made-up rows, including the edge cases of the layers."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from marketframe.operators.layers import (add_bronze_keys, add_calendar_parts, daily_summary, keep_positive_amounts,
                                          lenient_filter, silver_partitions, strict_filter)
from marketframe.plans.medallion import Lake
from marketframe.plans.tables import TableNotFound

# Made up for the rules under test: a missing customer, a zero amount, an unreadable date.
ROWS = [
    {"transaction_id": "A", "customer_id": "anna", "amount": 12.5, "transaction_date": "2023-05-30",
     "country": "NO", "transaction_type": "DEPOSIT"},
    {"transaction_id": "B", "customer_id": None, "amount": 7.5, "transaction_date": "2023-05-30",
     "country": "NO", "transaction_type": "DEPOSIT"},
    {"transaction_id": "C", "customer_id": "ben", "amount": 0.0, "transaction_date": "2023-05-30",
     "country": "PE", "transaction_type": "WITHDRAWAL"},
    {"transaction_id": "D", "customer_id": "ben", "amount": 3.0, "transaction_date": "soon",
     "country": "PE", "transaction_type": "WITHDRAWAL"},
]


def test_rows_through_the_layers(spark, work):
    lake = Lake(spark, work)
    lake.write_bronze(spark.createDataFrame(ROWS), "transactions")
    lake.transform_to_silver("transactions", "enriched")
    lake.create_gold("enriched", "daily")
    gold = {(str(r["date"]), r["region"], r["transaction_type"]): (r["total_amount"], r["transaction_count"])
            for r in lake.table("gold", "daily").read().collect()}
    assert gold == {("2023-05-30", "NO", "DEPOSIT"): (20.0, 1), ("None", "PE", "WITHDRAWAL"): (3.0, 1)}
    assert lake.query("gold", "daily", {"region": "NO"}).count() == 1
    assert lake.table("silver", "enriched").read(version=0).count() == 3
    assert lake.table("silver", "enriched").history()[-1].partition_cols == ["year", "month", "region"]


def test_dates_strict_and_existing_date_kept(spark):
    df = spark.createDataFrame([("2024-02-30",), ("01/05/2024",), ("20240105",), ("N/A",), ("",), (None,),
                                ("2024-03-01",)], "transaction_date string")
    got = [r["date"] for r in add_bronze_keys(df).collect()]
    assert got == [None, None, None, None, None, None, date(2024, 3, 1)]
    with_date = spark.createDataFrame([("2024-03-01", date(2020, 1, 1))], "transaction_date string, Date date")
    assert add_bronze_keys(with_date).first()["date"] == date(2020, 1, 1)


def test_default_date_and_region(spark):
    df = spark.createDataFrame([(1,)], "x int")
    out = add_bronze_keys(df, load_date="2024-02-29").first()
    assert out["date"] == date(2024, 2, 29) and out["region"] == "UNKNOWN"
    nulls = spark.createDataFrame([(None,)], "country string")
    assert add_bronze_keys(nulls, load_date="2024-01-01").first()["region"] is None


def test_malformed_date_can_fail_the_job(spark):
    df = spark.createDataFrame([("not-a-date",)], "transaction_date string")
    with pytest.raises(Exception):
        add_bronze_keys(df, on_error="raise").collect()


def test_positive_amounts_keep_nan(spark):
    df = spark.createDataFrame([(None,), (0.0,), (-5.0,), (0.01,), (float("nan"),)], "amount double")
    kept = sorted(str(r["amount"]) for r in keep_positive_amounts(df).collect())
    assert kept == ["0.01", "nan"]


def test_summary_counts_customers_not_rows(spark):
    df = spark.createDataFrame([("A", 10.0), ("A", 20.0), (None, 30.0)], "customer_id string, amount double") \
        .withColumns({"date": F.lit("2024-01-01").cast("date"), "region": F.lit("US"),
                      "transaction_type": F.lit("DEPOSIT")})
    r = daily_summary(df).first()
    assert (r["total_amount"], r["transaction_count"]) == (60.0, 2)
    assert daily_summary(df.select("amount")).count() == 1
    assert daily_summary(df.select("date")).columns == ["date", "count"]


def test_filters(spark):
    df = spark.createDataFrame([("US", "a"), ("us", "b"), (None, "c")], "region string, x string")
    assert lenient_filter(df, {"nope": "x"}).count() == 3
    with pytest.raises(ValueError):
        strict_filter(df, {"nope": "x"})
    assert strict_filter(df, {"region": None}).count() == 0
    assert strict_filter(df, {"region": "US"}).count() == 1
    assert strict_filter(df, {}).count() == 3


def test_partition_choice(spark, work):
    lake = Lake(spark, work)
    df = spark.createDataFrame(ROWS)
    lake.write_bronze(df, "none", partition_cols=[])
    assert lake.table("bronze", "none").history()[-1].partition_cols == []
    assert "date" in lake.table("bronze", "none").read().columns
    lake.write_bronze(df, "some", partition_cols=["region", "nope"])
    assert lake.table("bronze", "some").history()[-1].partition_cols == ["region"]
    only_year = add_calendar_parts(spark.createDataFrame([(2024,)], "year int"))
    assert silver_partitions(only_year) == ["year"]


def test_missing_bronze(spark, work):
    lake = Lake(spark, work)
    empty = lake.read_bronze("does_not_exist")
    assert empty.columns == ["id"] and empty.count() == 0
    with pytest.raises(TableNotFound):
        lake.transform_to_silver("does_not_exist", "silver")
    assert not lake.table("silver", "silver").exists()


def test_cache_only_on_request(spark, work):
    lake = Lake(spark, work)
    lake.write_bronze(spark.createDataFrame(ROWS), "t")
    assert not lake.query("bronze", "t", {"region": "NO"}).is_cached
    cached = lake.query("bronze", "t", {"region": "NO"}, cache=True)
    assert cached.is_cached
    cached.unpersist()
