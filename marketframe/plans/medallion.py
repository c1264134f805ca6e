"""The bronze, silver and gold layers of the transaction lake, and the batch refresh."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.zorder import cluster_for_write
from marketframe.operators.layers import (BRONZE_PARTITIONS, add_bronze_keys, daily_summary,
                                          lenient_filter, refine_to_silver, silver_cluster_columns,
                                          silver_partitions, strict_filter)
from marketframe.plans.tables import LakeTable, TableNotFound

MISSING_TABLE_SCHEMA = "id string"


class Lake:
    """A lake rooted at ``root``; tables live at ``<root>/<layer>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, layer: str, name: str) -> LakeTable:
        return LakeTable(self.spark, f"{self.root}/{layer}/{name}")

    # ----- bronze ------------------------------------------------------------------
    def write_bronze(self, df: DataFrame, table_name: str, partition_cols: list[str] | None = None,
                     mode: str = "replace", load_date: date | None = None, on_error: str = "null",
                     loaded_at: datetime | None = None, source: str | None = None,
                     writer_options: dict | None = None, max_records_per_file: int | None = None):
        """Add ``date`` and ``region`` and write a bronze load.

        Partition columns default to ``date, region``; requested names the frame
        lacks are dropped, and ``[]`` writes no partition directories.
        """
        keyed = add_bronze_keys(df, load_date=load_date, on_error=on_error)
        wanted = list(BRONZE_PARTITIONS) if partition_cols is None else list(partition_cols)
        present = [c for c in wanted if c in keyed.columns]
        return self.table("bronze", table_name).write(
            keyed, mode=mode, partition_cols=present, loaded_at=loaded_at, source=source,
            writer_options=writer_options, max_records_per_file=max_records_per_file)

    def read_bronze(self, table_name: str, filters: dict | None = None) -> DataFrame:
        """Bronze rows with lenient filters; a table that does not exist reads as empty ``id string``."""
        t = self.table("bronze", table_name)
        try:
            df = t.read()
        except TableNotFound:
            return self.spark.createDataFrame([], MISSING_TABLE_SCHEMA)
        return lenient_filter(df, filters)

    # ----- silver ------------------------------------------------------------------
    def write_silver(self, rows: DataFrame, table_name: str, loaded_at: datetime | None = None,
                     max_records_per_file: int | None = None, num_partitions: int | None = None,
                     row_count: int | None = None):
        """Write silver partitioned by year, month, region (those present), clustered in the same write.

        ``row_count`` (an upper bound is enough) sizes the sample for the
        clustering bounds without a counting pass.
        """
        parts = silver_partitions(rows)
        clustered = cluster_for_write(rows, parts, silver_cluster_columns(rows), num_partitions,
                                      row_count=row_count)
        return self.table("silver", table_name).write(
            clustered, mode="replace", partition_cols=parts, operation="replace_clustered"
            if silver_cluster_columns(rows) else "replace", loaded_at=loaded_at,
            max_records_per_file=max_records_per_file, optimize_write=not silver_cluster_columns(rows))

    def transform_to_silver(self, bronze_table: str, silver_table: str,
                            loaded_at: datetime | None = None, max_records_per_file: int | None = None):
        """Bronze to silver; a missing bronze table is an error and silver is left alone."""
        table = self.table("bronze", bronze_table)
        bronze = table.read()
        return self.write_silver(refine_to_silver(bronze), silver_table, loaded_at=loaded_at,
                                 max_records_per_file=max_records_per_file, row_count=table.row_count())

    # ----- gold --------------------------------------------------------------------
    def create_gold(self, silver_table: str, gold_table: str, loaded_at: datetime | None = None):
        """Silver table to the gold daily summary, replacing gold."""
        return self.write_gold(daily_summary(self.table("silver", silver_table).read()), gold_table, loaded_at)

    def write_gold(self, gold: DataFrame, gold_table: str, loaded_at: datetime | None = None):
        """Write gold summary rows partitioned by whichever of date and region exist."""
        parts = [c for c in BRONZE_PARTITIONS if c in gold.columns]
        return self.table("gold", gold_table).write(gold, mode="replace", partition_cols=parts,
                                                    loaded_at=loaded_at)

    # ----- serving -----------------------------------------------------------------
    def query(self, layer: str, table_name: str, filters: dict | None = None,
              cache: bool = False) -> DataFrame:
        """Strict equality query on the latest version; caching only on request."""
        df = strict_filter(self.table(layer, table_name).read(), filters)
        return df.persist() if cache else df


def medallion_refresh(lake: Lake, raw: DataFrame, names: tuple[str, str, str] = (
        "transactions", "enriched_transactions", "daily_summaries"),
        retention: timedelta = timedelta(days=7), now: datetime | None = None) -> DataFrame:
    """Bronze, silver and gold in order, each written and read back; then silver upkeep.

    Any failure raises and leaves the layers not yet reached as they were.
    Returns the gold table as written.
    """
    from marketframe.plans.upkeep import compact_files, expire_history

    bronze_name, silver_name, gold_name = names
    lake.write_bronze(raw, bronze_name)
    lake.transform_to_silver(bronze_name, silver_name)
    lake.create_gold(silver_name, gold_name)
    silver = lake.table("silver", silver_name)
    compact_files(silver, cluster_cols=silver_cluster_columns(silver.read()))
    expire_history(silver, retention=retention, now=now)
    return lake.table("gold", gold_name).read()
