"""Connected components of a distributed edge list, by alternating star contractions.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.tables import written


# A node's links are first reduced in this many parts, so no task reads all links of a hub.
PARTS = 64


def _with_least(links: DataFrame) -> DataFrame:
    """Add to every link (a, b) the least b that a is linked with."""
    parted = links.select("a", "b", F.pmod(F.xxhash64("b"), F.lit(PARTS)).alias("part"))
    least = parted.groupBy("a", "part").agg(F.min("b").alias("least")).withColumn(
        "least", F.min("least").over(Window.partitionBy("a")))
    return parted.join(least, ["a", "part"]).select("a", "b", "least")


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step: every link moves towards the least id it can see."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = (_with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
              .where("a > b").distinct())
    return (_with_least(larger)
            .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                    F.col("least").alias("b"))
            .where("a > b").distinct())


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Give every id that an edge names the least id of its component.

    edges has two long columns, a and b; repeated edges, self-links and both
    directions are allowed, rows with a null are ignored. Returns (id, component).
    An empty edge list gives no rows. Each step is written to shared storage, and
    the work ends when a step changes nothing.
    """
    named = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        edges["a"].isNotNull() & edges["b"].isNotNull())
    links = written(spark, named.where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = written(spark, _stars(links), "links")
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
