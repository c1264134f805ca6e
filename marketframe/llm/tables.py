"""Written intermediate tables: results that later steps read many times, kept on shared storage."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from marketframe.session import new_work_dir


def written(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder of the shared working area and read it from there.

    The result has no lineage to recompute, so a lost executor costs only its running tasks.
    """
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path in it."""
    if "://" not in uri:
        uri = uri.replace("file:", "", 1) if uri.startswith("file:") else uri
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)
