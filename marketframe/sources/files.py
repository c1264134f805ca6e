"""Delimited, JSON, Parquet and ORC files read under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_files(spark: SparkSession, path: str, fmt: str, schema: T.StructType,
               options: dict | None = None) -> DataFrame:
    """Read files with ``schema`` declared (never inferred), keeping malformed text records.

    For CSV and JSON, a malformed record keeps its raw text in
    ``_corrupt_record`` with null in the fields that failed; ``source_file``
    records each row's file. Each line is a record, so an open quote spoils its own
    line only and a large file is read by several tasks; pass ``{"multiLine": "true"}``
    in ``options`` for files whose quoted values hold line breaks.
    """
    reader = spark.read.format(fmt)
    if fmt in ("csv", "json"):
        read_schema = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
        reader = (reader.schema(read_schema).option("mode", "PERMISSIVE")
                  .option("columnNameOfCorruptRecord", CORRUPT)
                  .option("timestampFormat", ISO_MICROS))
        if fmt == "csv":
            reader = (reader.option("header", "true").option("escape", '"')
                      .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    else:
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path)
    if CORRUPT not in df.columns:
        df = df.withColumn(CORRUPT, F.lit(None).cast("string"))
    return df.select(*[f.name for f in schema.fields], CORRUPT,
                     F.col("_metadata.file_path").alias("source_file"))
