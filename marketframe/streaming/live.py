"""Live results kept in tables: alerts and portfolio positions.

Ticks reach these sinks through ``first_copies``, whose state holds the first clean copy
of every tick for good, so a repeated tick changes nothing however late it comes. Every
sink may get a batch again after a failure. With many ticks, keep that state
in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.operators.accounts import latest_per_key
from marketframe.operators.alerts import anomaly_alerts, threshold_alerts
from marketframe.operators.bars import PRICE_COLUMNS, clean_ticks
from marketframe.operators.portfolio import TRADE_COLUMNS, signed_quantity
from marketframe.plans.keyed import KeyedTable, merge_down
from marketframe.plans.tables import LakeTable
from marketframe.session import new_work_dir
from marketframe.streaming.jobs import recorded, stream_id

ARRIVAL = ["received_at", "ts", "tick_id"]


def first_copies(stream: DataFrame, securities: DataFrame) -> DataFrame:
    """The clean copy of each tick that was received first, for streams in update mode.

    A tick comes out in the batch that brings it, and again, unchanged, with later copies.
    """
    return clean_ticks(stream, securities, PRICE_COLUMNS)


def settle(batch: DataFrame) -> DataFrame:
    """Run a batch to its end, which stores the stream's state, and go on from the stored rows.

    Plans made on top of an unfinished batch may skip parts of it, and their state with it.
    """
    path = new_work_dir(batch.sparkSession, "batch")
    batch.write.parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


class ThresholdSink:
    """Append an alert for each tick that breaches a price rule, unless the table holds it."""

    def __init__(self, table: LakeTable, rules: DataFrame):
        self.table = table
        self.rules = rules

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        ticks = settle(ticks)
        if recorded(self.table, ticks, batch_id):
            return
        alerts, key = threshold_alerts(ticks, self.rules), ["rule_id", "tick_id"]
        if self.table.exists():
            alerts = alerts.join(self.table.read().select(*key), key, "left_anti")
        self.table.write(alerts, mode="append", batch_id=batch_id, source=stream_id(ticks), operation="stream_alerts")


class AnomalySink:
    """Judge each tick against the ``n`` prices that arrived before it for its symbol.

    A second table carries every symbol's last ``n`` ticks from batch to batch. Batches must
    come in the order of ``received_at``; ticks not after their symbol's last one are
    copies that were judged before.
    """

    def __init__(self, alerts: LakeTable, recent: LakeTable, n: int = 50, z: float = 4.0):
        self.alerts, self.recent, self.n, self.z = alerts, recent, n, z

    def __call__(self, ticks: DataFrame, batch_id: int) -> None:
        ticks = settle(ticks)
        if recorded(self.recent, ticks, batch_id):
            return
        arrival, window = F.struct(*ARRIVAL), ticks
        if self.recent.exists():
            before = self.recent.read()
            last = before.groupBy("symbol").agg(F.max(arrival).alias("_last"))
            fresh = ticks.join(last, "symbol", "left").where(F.col("_last").isNull() | (arrival > F.col("_last")))
            # At most n ticks a symbol come from earlier batches, so none of them is judged again.
            window = before.unionByName(fresh.select(*before.columns))
        window = window.persist()
        try:
            if not recorded(self.alerts, ticks, batch_id):
                self.alerts.write(anomaly_alerts(window, self.n, self.z, order=ARRIVAL), mode="append", batch_id=batch_id,
                                  source=stream_id(ticks), operation="stream_alerts")
            place = F.row_number().over(Window.partitionBy("symbol").orderBy(*[F.desc(c) for c in ARRIVAL]))
            self.recent.write(window.withColumn("_place", place).where(F.col("_place") <= self.n).drop("_place"),
                              batch_id=batch_id, source=stream_id(ticks), operation="stream_state")
        finally:
            window.unpersist()


class LivePortfolio:
    """Positions of every portfolio and their market value, kept current by a stream of trades and one of ticks.

    Either stream first stores what it brings, then refreshes the positions it touches from
    both stores. Each refreshed row names the versions it was made from, and the row of the
    latest versions counts, so the two streams may run at the same time and at any pace.
    """

    def __init__(self, spark: SparkSession, root: str):
        rest = [c for c in TRADE_COLUMNS if c not in ("trade_id", "booked_at")]
        self.trades = KeyedTable(LakeTable(spark, f"{root}/trades"), "trade_id", ["booked_at", *rest])
        self.prices = KeyedTable(LakeTable(spark, f"{root}/prices"), "symbol", ["ts", "tick_id", "price"])
        self.positions = LakeTable(spark, f"{root}/positions")

    def add_trades(self, trades: DataFrame, batch_id: int | None = None) -> None:
        """Count filled trades; of repeated bookings the latest counts."""
        filled = trades.select(*TRADE_COLUMNS).where(F.col("status") == "FILLED").persist()
        try:
            self.trades.upsert(filled, batch_id)
            if self.trades.table.exists():
                # A later booking may move a trade, so its earlier rows are touched too.
                stored = self.trades.table.read().join(filled.select("trade_id"), "trade_id", "left_semi")
                self._refresh(stored.select("portfolio_id", "symbol").distinct())
        finally:
            filled.unpersist()

    def add_ticks(self, ticks: DataFrame, batch_id: int | None = None) -> None:
        """Take clean ticks; a symbol's price is that of its latest tick by event time."""
        latest = settle(latest_per_key(settle(ticks).select("symbol", "ts", "tick_id", "price"), "symbol", ["ts", "tick_id", "price"]))
        self.prices.upsert(latest, batch_id)
        self._refresh(latest.select("symbol"))

    def _refresh(self, touched: DataFrame) -> None:
        versions = [max((ld.load_id for ld in t.table.history()), default=-1) for t in (self.trades, self.prices)]
        if versions[0] < 0:
            return
        held = self.trades.read(versions[0]).groupBy("portfolio_id", "symbol").agg(
            F.sum(signed_quantity()).cast("long").alias("position")).join(touched, touched.columns, "left_semi")
        if versions[1] < 0:
            priced = held.select("*", F.lit(None).cast("double").alias("last_price"), F.lit(None).cast("timestamp").alias("priced_at"))
        else:
            prices = self.prices.read(versions[1]).select("symbol", F.col("price").alias("last_price"), F.col("ts").alias("priced_at"))
            priced = held.join(prices, "symbol", "left")
        self.positions.write(priced.select(
            "portfolio_id", "symbol", "position", "last_price", "priced_at",
            (F.col("position") * F.col("last_price")).alias("market_value"),
            F.lit(versions[0]).cast("long").alias("trades_version"), F.lit(versions[1]).cast("long").alias("prices_version")),
            mode="append", operation="stream_refresh")
        merge_down(self.positions, ["portfolio_id", "symbol"], ["trades_version", "prices_version"])

    def current(self) -> DataFrame:
        """One row per portfolio and symbol; closed positions stay, with position 0."""
        return latest_per_key(self.positions.read(), ["portfolio_id", "symbol"], ["trades_version", "prices_version"]).drop(
            "trades_version", "prices_version")
