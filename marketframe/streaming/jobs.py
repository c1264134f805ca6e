"""Streaming transformations and idempotent sinks.

Bronze keeps every row; stateful queries bound their state with watermarks
and may leave very late rows to a batch rerun over bronze. Sinks written with
``foreachBatch`` record the stream's id and the batch id with each load, so a
batch delivered again after a failure adds nothing, and several streams can
write to one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketframe.operators import alerts
from marketframe.operators import bars as bars_op
from marketframe.operators.accounts import latest_per_key
from marketframe.operators.layers import add_bronze_keys
from marketframe.operators.research import count_story_words, per_symbol, sentiment_ratio
from marketframe.plans.keyed import merge_down
from marketframe.plans.tables import LakeTable
from marketframe.sources.messages import DECODED_COLUMNS, MESSAGE_KEY, decode_messages


def stream_id(batch: DataFrame) -> str | None:
    """The id of the stream a micro-batch belongs to, which its checkpoint keeps over restarts."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def recorded(table: LakeTable, batch: DataFrame, batch_id: int) -> bool:
    """Whether the table has a load of this batch of this stream."""
    stream = stream_id(batch)
    return any(ld.batch_id == batch_id and ld.source == stream for ld in table.history())


class BatchSink:
    """Append each micro-batch to a table as one load, skipping batches already recorded."""

    def __init__(self, table: LakeTable, transform=None, partition_cols: list[str] | None = None):
        self.table = table
        self.transform = transform
        self.partition_cols = partition_cols

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        if recorded(self.table, df, batch_id):
            return
        out = self.transform(df) if self.transform else df
        self.table.write(out, mode="append", partition_cols=self.partition_cols, batch_id=batch_id,
                         source=stream_id(df), operation="stream_append")


def bronze_stream_sink(table: LakeTable) -> BatchSink:
    """foreachBatch sink landing raw transactions into bronze (date and region added)."""
    return BatchSink(table, transform=lambda df: add_bronze_keys(df), partition_cols=["date", "region"])


def any_of(conditions: list[Column]) -> Column:
    """Whether one of the conditions holds, as a balanced tree that stays shallow for thousands of them."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    half = len(conditions) // 2
    return any_of(conditions[:half]) | any_of(conditions[half:])


def offsets_of(records: DataFrame) -> Column:
    """A filter for stored records within the records' offset range of each topic partition.

    The ranges are one row per topic partition. Offsets grow with time, so the filter
    rules out files of older loads by their statistics.
    """
    spans = records.where("topic is not null and partition is not null and offset is not null").groupBy(
        "topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    return any_of([(F.col("topic") == s["topic"]) & (F.col("partition") == s["partition"])
                   & F.col("offset").between(s["low"], s["high"]) for s in spans])


class TickLandingSink:
    """Decode quote records per micro-batch: valid ticks to bronze, the rest to quarantine.

    A record already landed (by topic, partition, offset) in either table is
    skipped, so redeliveries in later batches or after a restart add nothing. Only
    stored records within the batch's offsets are read for this.
    """

    def __init__(self, ticks: LakeTable, quarantine: LakeTable):
        self.ticks = ticks
        self.quarantine = quarantine

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        if recorded(self.ticks, df, batch_id):
            return
        fresh = df.dropDuplicates(MESSAGE_KEY)
        filled = [t for t in (self.ticks, self.quarantine) if t.exists() and t.history()]
        if filled:
            near = offsets_of(df)
            for t in filled:
                landed = t.read().where(near).select(*MESSAGE_KEY)
                fresh = fresh.join(landed, MESSAGE_KEY, "left_anti")
        decoded = decode_messages(fresh).persist()
        good = decoded.where("valid").select(*[c for c in DECODED_COLUMNS if c != "valid"])
        bad = decoded.where(~F.col("valid")).select(*MESSAGE_KEY, "broker_ts", F.col("value").alias("raw_value"))
        self.quarantine.write(bad, mode="append", batch_id=batch_id, source=stream_id(df),
                              operation="stream_append")
        self.ticks.write(good, mode="append", batch_id=batch_id, source=stream_id(df), operation="stream_append")
        decoded.unpersist()


BUCKETS_PER_PARTITION = 16


def dedup_ticks(stream: DataFrame, delay_minutes: int = 10, buckets: int | None = None) -> DataFrame:
    """Keep the first copy of each tick_id and later copies only after the delay passed.

    The rule: per tick_id, rows in ``received_at`` order; a row is kept when
    it is the first or arrives more than the delay after the last kept row.
    State is keyed by a hash bucket of tick_id and holds, per id seen within
    the delay, its last kept ``received_at``; entries older than the
    event-time watermark are pruned, so state stays bounded by the delay, and
    each micro-batch makes one Python call per bucket rather than per id. The number of
    buckets follows the shuffle width, which a stream keeps from its first start on.
    """
    buckets = buckets or BUCKETS_PER_PARTITION * int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    delay_us = delay_minutes * 60 * 1_000_000
    cols = bars_op.TICK_COLUMNS

    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState):
        wm_us = int(state.getCurrentWatermarkMs()) * 1000
        last = dict(zip(*state.get)) if state.exists else {}
        if not state.hasTimedOut:
            rows = pd.concat(list(pdfs), ignore_index=True)
            if len(rows):
                rows = rows.sort_values(["tick_id", "received_at"], kind="mergesort")
                stamps = rows["received_at"].astype("int64").to_numpy() // 1000
                ids = rows["tick_id"].to_numpy()
                keep = []
                for i, (tid, t) in enumerate(zip(ids.tolist(), stamps.tolist())):
                    prev = last.get(tid)
                    if prev is None or t - prev > delay_us:
                        keep.append(i)
                        last[tid] = t
                if keep:
                    yield rows.iloc[keep][cols]
        last = {k: v for k, v in last.items() if v + delay_us >= wm_us}
        if not last:
            state.remove()
            return
        state.update((list(last.keys()), list(last.values())))
        state.setTimeoutTimestamp(max(min(last.values()) // 1000 + delay_us // 1000 + 1,
                                      int(state.getCurrentWatermarkMs()) + 1))

    schema = ("tick_id bigint, symbol string, ts timestamp, price double, size bigint, venue string, "
              "condition string, received_at timestamp")
    bucket = F.pmod(F.xxhash64("tick_id"), F.lit(buckets))
    return (stream.select(*cols).withColumn("_bucket", bucket)
            .withWatermark("received_at", f"{delay_minutes} minutes")
            .groupBy("_bucket")
            .applyInPandasWithState(step, schema, "ids array<long>, last_us array<long>", "append",
                                    GroupStateTimeout.EventTimeTimeout))


def on_time_clean_ticks(stream: DataFrame, securities: DataFrame, lateness_minutes: int = 10) -> DataFrame:
    """Clean ticks of a stream (known symbol, positive price and size), on time, first copy per tick_id."""
    known = securities.select(F.col("symbol").alias("_known")).distinct()
    t = (stream.select(*bars_op.TICK_COLUMNS)
         .withColumn("symbol", bars_op.normalize_symbol("symbol"))
         .where(F.col("price").isNotNull() & (F.col("price") > 0) & (F.col("size") > 0))
         .where(F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {lateness_minutes} MINUTES")))
    t = t.join(known, t["symbol"] == known["_known"], "left_semi")
    return t.withWatermark("ts", f"{lateness_minutes} minutes").dropDuplicatesWithinWatermark(["tick_id"])


def live_bars(clean: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Tumbling-window OHLCV bars; in append mode each bar is emitted once, when the watermark passes its end."""
    g = clean.groupBy("symbol", F.window("ts", interval).alias("_w")).agg(*bars_op.ohlcv_aggregations())
    return g.select("symbol", F.col("_w.start").alias("bar_ts"), "open", "high", "low", "close", "volume",
                    "vwap", "trade_count")


def live_kpis(clean: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Sliding-window trade count, volume and traded value per symbol."""
    g = clean.groupBy("symbol", F.window("ts", length, slide).alias("_w")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("size").alias("volume"),
        F.sum(F.col("price") * F.col("size")).alias("traded_value"))
    return g.select("symbol", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "trades", "volume", "traded_value")


def stream_threshold_alerts(clean_stream: DataFrame, rules: DataFrame) -> DataFrame:
    """Threshold alerts on a stream of clean ticks: a stream-static join with the rules table."""
    return alerts.threshold_alerts(clean_stream, rules)


def live_summary(stream: DataFrame, allowance_days: int = 2) -> DataFrame:
    """The gold daily summary kept current; rows landing after the allowance are left to batch."""
    on_time = stream.where(F.col("ingested_at") <= F.col("event_ts") + F.expr(f"INTERVAL {allowance_days} DAYS")) \
        .where(F.col("amount") > 0)
    g = (on_time.withWatermark("event_ts", f"{allowance_days} days")
         .groupBy(F.window("event_ts", "1 day").alias("_w"), F.col("country").alias("region"), "transaction_type")
         .agg(F.sum("amount").alias("total_amount"), F.count("customer_id").alias("transaction_count")))
    return g.select(F.to_date(F.col("_w.start")).alias("date"), "region", "transaction_type", "total_amount",
                    "transaction_count")


def live_news_sentiment(stream: DataFrame, lateness_hours: int = 1) -> DataFrame:
    """Hourly sentiment per symbol from a news stream; late or repeated stories are left out."""
    on_time = stream.where(F.col("ingested_at") <= F.col("published_at") + F.expr(f"INTERVAL {lateness_hours} HOURS"))
    first = on_time.withWatermark("published_at", f"{lateness_hours} hours").dropDuplicatesWithinWatermark(["news_id"])
    scored = per_symbol(count_story_words(first))
    g = scored.groupBy("symbol", F.window("published_at", "1 hour").alias("_w")).agg(
        F.count(F.lit(1)).alias("stories"), F.sum("positive").cast("long").alias("positive"),
        F.sum("negative").cast("long").alias("negative"))
    return g.select("symbol", F.col("_w.start").alias("window_start"), "stories", "positive", "negative",
                    sentiment_ratio(F.col("positive"), F.col("negative")).alias("sentiment"))


class UpsertSink:
    """foreachBatch sink for update-mode results: each batch's changed rows are appended as a load,
    and the table read is the latest row per key."""

    def __init__(self, table: LakeTable, key: list[str]):
        self.table = table
        self.key = key

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        if recorded(self.table, df, batch_id):
            return
        # Batch ids start again with each stream; the number of loads does not.
        order = len(self.table.history())
        self.table.write(df.withColumn("_batch", F.lit(order).cast("long")), mode="append",
                         batch_id=batch_id, source=stream_id(df), operation="stream_upsert")
        merge_down(self.table, self.key, ["_batch"])

    def current(self) -> DataFrame:
        rows = self.table.read()
        cols = [c for c in rows.columns if c != "_batch"]
        return latest_per_key(rows, self.key, ["_batch"]).select(*cols)
