"""Landed raw tables: one Parquet dataset per table under a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe.session import use_utc


def read_landed(spark: SparkSession, landing_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<landing_dir>/<name>.parquet``; timestamps are interpreted in UTC."""
    use_utc(spark)
    df = spark.read.parquet(f"{landing_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def records_source(spark: SparkSession, records: list[dict], schema=None) -> DataFrame:
    """A table from in-memory dictionaries; the schema is inferred unless given."""
    return spark.createDataFrame(records, schema) if schema else spark.createDataFrame(records)
