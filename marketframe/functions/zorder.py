"""Z-order (Morton) clustering keys built from sampled range bounds.

Each column is mapped to an order-preserving bucket number in ``[0, 2**bits)``
by counting how many sampled bounds it is at or above, then the bucket bits of
all columns are interleaved. Buckets preserve order, so files written in
Z-key order have narrow per-column min/max ranges. Only the sampled bounds
(at most ``2**bits - 1`` values per column) reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BITS = 8
SAMPLE_ROWS = 20000
ROWS_PER_TASK = 2_000_000


def sample_bounds(df: DataFrame, columns: list[str], n_bounds: int, row_count: int | None = None,
                  seed: int = 7) -> dict[str, list]:
    """Per column, up to ``n_bounds`` ascending distinct split points, from one bounded sample."""
    total = row_count if row_count is not None else df.count()
    if total == 0:
        return {c: [] for c in columns}
    # A random order, so that the limit, which a low row_count could reach, favours no part of the table.
    frac = min(1.0, SAMPLE_ROWS / total)
    sample = df.select(*columns).sample(withReplacement=False, fraction=frac, seed=seed) \
        .orderBy(F.rand(seed)).limit(2 * SAMPLE_ROWS).collect()
    out = {}
    for i, c in enumerate(columns):
        values = sorted({r[i] for r in sample if r[i] is not None})
        if len(values) > n_bounds:
            step = len(values) / (n_bounds + 1)
            values = sorted({values[int(round(step * (k + 1))) - 1] for k in range(n_bounds)})
        out[c] = values
    return out


def bucket(column: str, bounds: list, bits: int) -> Column:
    """Order-preserving bucket of ``column`` spread over ``bits`` bits; null goes first."""
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    rank = F.size(F.filter(arr, lambda b: b <= F.col(column)))
    scale = (2 ** bits - 1) / len(bounds)
    return F.coalesce(F.floor(rank * F.lit(scale)).cast("long"), F.lit(0))


def interleave(buckets: list[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each bucket into one Morton key."""
    k = len(buckets)
    terms = []
    for b in range(bits):
        for i, col in enumerate(buckets):
            bit = F.shiftright(col, b).bitwiseAND(F.lit(1))
            terms.append(F.shiftleft(bit, b * k + (k - 1 - i)))
    return reduce(lambda a, b: a.bitwiseOR(b), terms)


def zorder_key(df: DataFrame, columns: list[str], bits: int = DEFAULT_BITS,
               row_count: int | None = None) -> Column:
    """The Morton key of ``columns`` for ``df`` (bounds are sampled from ``df`` in one job)."""
    bounds = sample_bounds(df, columns, 2 ** bits - 1, row_count)
    if len(columns) == 1:
        return bucket(columns[0], bounds[columns[0]], bits)
    return interleave([bucket(c, bounds[c], bits) for c in columns], bits)


def cluster_for_write(df: DataFrame, partition_cols: list[str], cluster_cols: list[str],
                      num_partitions: int | None = None, bits: int = DEFAULT_BITS,
                      row_count: int | None = None) -> DataFrame:
    """Range-partition and sort rows so that each written file covers a narrow Z range.

    Rows are range-partitioned on the table's partition columns and the Z key,
    so one table partition spreads over several tasks, each holding a
    contiguous key range; inside a task, rows are sorted the same way so the
    writer keeps the order.
    """
    if not cluster_cols:
        return df
    key = zorder_key(df, cluster_cols, bits, row_count)
    keyed = df.withColumn("_zkey", key)
    order = [*partition_cols, "_zkey", *cluster_cols]
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = num_partitions or max(width, (row_count or 0) // ROWS_PER_TASK)
    return (keyed.repartitionByRange(n, *order)
            .sortWithinPartitions(*order)
            .drop("_zkey"))
