"""Keyed tables with upserts, stored merge-on-read.

Each merged batch is one load holding only the rows that change the table
(new keys, or rows that beat the stored row by the table's order). Reading
resolves the latest row per key with a partially aggregated hash
aggregation. A batch applied again changes nothing, and no load is written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.accounts import latest_per_key
from marketframe.plans.tables import LakeTable, Load, WriteConflict, _now

MERGED_LOADS = 32


def merge_down(table: LakeTable, key: list[str], order: list[str], loads: int = MERGED_LOADS) -> None:
    """Once a version is made of many loads, store its latest rows as one, so that reads stay short."""
    latest = table.latest_version()
    if len(table.chain(latest)) < loads:
        return
    try:
        table.write(latest_per_key(table.read(version=latest), key, order), operation="merge_down", after=latest)
    except WriteConflict:
        # Another batch came in meanwhile; a later one merges.
        return


class KeyedTable:
    def __init__(self, table: LakeTable, key: str, order: list[str]):
        self.table = table
        self.key = key
        self.order = order

    def _rank(self, prefix: str = "") -> Column:
        return F.struct(*[F.col(f"{prefix}{c}") for c in self.order])

    def read(self, version: int | None = None) -> DataFrame:
        rows = self.table.read(version=version)
        return latest_per_key(rows, self.key, self.order).select(*rows.columns)

    def changes(self, batch: DataFrame) -> DataFrame:
        """Rows of the batch that would change the table: the batch's winner per key, when it
        beats the stored row (or the key is new)."""
        winners = latest_per_key(batch, self.key, self.order).select(*batch.columns)
        if not self.table.history():
            return winners
        stored = self.read().select(self.key, self._rank().alias("_stored"))
        j = winners.join(stored, self.key, "left")
        return j.where(F.col("_stored").isNull() | (self._rank() > F.col("_stored"))).select(*batch.columns)

    def upsert(self, batch: DataFrame, batch_id: int | None = None,
               loaded_at: datetime | None = None) -> Load | None:
        """Merge one batch; returns the new load, or None when nothing changed."""
        changed = self.changes(batch).persist()
        try:
            if changed.isEmpty():
                return None
            return self.table.write(changed, mode="append", operation="merge", batch_id=batch_id,
                                    loaded_at=loaded_at)
        finally:
            changed.unpersist()

    def upsert_batches(self, batches: DataFrame, batch_col: str,
                       loaded_at: dict[int, datetime] | None = None) -> list[Load]:
        """Merge many batches in ``batch_col`` order in one job, one load per batch.

        Batch numbers are the load ids: consecutive from 0 (a number with no
        rows gives an empty load).

        Per key, each batch's winner is compared with the best row of all
        earlier batches (a running maximum over the key's batches), which is
        exactly what merging them one by one would keep. The window
        partitions by key, and keys are unique identifiers, so no task
        holds more than one key's batches.
        """
        if self.table.history():
            raise ValueError("bulk merge starts from an empty table")
        cols = [c for c in batches.columns if c != batch_col]
        per_batch = latest_per_key(batches, [self.key, batch_col], self.order)
        w = Window.partitionBy(self.key).orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
        staged = per_batch.withColumn("_best_before", F.max(self._rank()).over(w))
        changed = staged.where(F.col("_best_before").isNull() | (self._rank() > F.col("_best_before")))
        last = batches.agg(F.max(batch_col)).first()[0]
        loads = [Load(b, 0, (loaded_at or {}).get(b) or _now(), "merge", 0, "", [],
                      batch_id=b) for b in range(int(last) + 1)]
        out = changed.select(*cols, F.col(batch_col).cast("long").alias("load_id"))
        return self.table.write_many(out, loads)
