"""SQL over lake tables: tables are registered as temporary views, values are bound as parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Run ``text`` with each frame of ``tables`` visible under its name and ``args`` bound to ``:name`` markers.

    Binding keeps values out of the SQL text, so Catalyst sees typed literals
    (which reach partition pruning and Parquet filters) and no value is ever
    spliced into the statement.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=args or {})
