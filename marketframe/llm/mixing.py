"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times with the mean that brings its source
to its target share. The number inverts the Poisson distribution at a uniform value
hashed from the document's id and a seed, so every run and every retried task draws
the same one. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 17
EXPONENT = 0.7
BROADCAST_ROWS = 50_000


def tempered_weights(docs: DataFrame, exponent: float = EXPONENT) -> DataFrame:
    """Target weights (source, weight) that raise small sources: size in documents to a power below one."""
    return docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean repetitions per source that keep the number of documents and give each source its share.

    Returns source, documents, rate. Weights are relative, need not sum to one, and
    are summed where a source repeats; a source without a weight, or with a null, zero
    or negative one, gets rate 0. A null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("documents"))
    wanted = (weights.where("weight > 0").groupBy(F.col("source").alias("_source"))
              .agg(F.sum(F.col("weight").cast("double")).alias("_weight")))
    both = sizes.join(wanted, F.col("source").eqNullSafe(F.col("_source")), "left")
    total = both.agg(F.sum("documents").alias("_all"), F.sum("_weight").alias("_sum"))
    return both.join(F.broadcast(total), F.lit(True)).select(
        "source", "documents",
        F.coalesce(F.col("_weight") / F.col("_sum") * F.col("_all") / F.col("documents"), F.lit(0.0)).alias("rate"))


def poisson_steps() -> Column:
    """The cumulative Poisson distribution with the mean in column rate, at 0, 1, 2, ..., until about 1e-15 is left."""
    return F.when(F.col("rate") > 0, F.expr("""
        aggregate(
            sequence(0, cast(ceil(rate + 10 * sqrt(rate) + 20) as int)),
            named_struct('log', -rate, 'sum', 0D, 'steps', cast(array() as array<double>)),
            (a, k) -> named_struct(
                'log', a.log + ln(rate) - ln(k + 1D),
                'sum', a.sum + exp(a.log),
                'steps', array_append(a.steps, a.sum + exp(a.log))),
            a -> a.steps)""")).otherwise(F.array().cast("array<double>"))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = SEED) -> DataFrame:
    """Repeat documents so that sources reach their target weights, in a random global order.

    Adds the column copy, 1 for the first copy of a document. docs needs doc_id and
    source; weights has source and weight. A document may be left out or repeated, as
    its draw says. Rows that repeat a doc_id are drawn alike. Texts may be null or empty.
    An empty table gives no rows.
    """
    rates = repetition_rates(docs.select("source"), weights).withColumn("_steps", poisson_steps())
    rates = rates.select(F.col("source").alias("_source"), "_steps")
    # One row per source: the copy sent to every task is bounded by the count, and a larger table is joined by shuffle.
    if rates.count() <= BROADCAST_ROWS:
        rates = F.broadcast(rates)
    uniform = (F.xxhash64(F.lit(seed), "doc_id").cast("double") / F.lit(2.0**64)) + 0.5
    drawn = (docs.join(rates, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("_uniform", uniform)
             .withColumn("_copies", F.expr("size(filter(_steps, step -> step <= _uniform))"))
             .where("_copies > 0 and size(_steps) > 0"))
    copies = drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop(
        "_source", "_steps", "_uniform", "_copies")
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    return copies.repartition(place).sortWithinPartitions(place)
