"""Message-topic records and market-data API payloads, decoded into ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.bars import normalize_symbol

QUOTE_FIELDS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("size", T.StringType()),
    T.StructField("venue", T.StringType()),
])
MESSAGE_KEY = ["topic", "partition", "offset"]
DECODED_COLUMNS = ["topic", "partition", "offset", "broker_ts", "symbol", "ts", "price", "size", "venue", "valid"]


def parse_instant(c) -> F.Column:
    """ISO-8601 instant text (``...Z`` or with an offset) as a timestamp; malformed gives null."""
    return F.try_to_timestamp(c)


def decode_messages(records: DataFrame) -> DataFrame:
    """Decode ``value`` (UTF-8 JSON) into typed ticks with a ``valid`` flag.

    Numbers and numeric strings both parse (the JSON fields are read as
    text); text that is not a JSON object yields nulls. Works on batch and
    streaming frames alike.
    """
    text = F.col("value").cast("string")
    is_object = F.trim(text).startswith("{") & F.try_parse_json(text).isNotNull()
    obj = F.when(is_object, F.from_json(text, QUOTE_FIELDS))
    staged = records.select(*MESSAGE_KEY, F.col("timestamp").alias("broker_ts"), F.col("value"),
                            obj.alias("_q"))
    decoded = staged.select(
        *MESSAGE_KEY, "broker_ts", "value",
        normalize_symbol(F.col("_q.symbol")).alias("symbol"),
        parse_instant(F.col("_q.ts")).alias("ts"),
        F.col("_q.price").try_cast("double").alias("price"),
        F.col("_q.size").try_cast("double").try_cast("long").alias("size"),
        F.col("_q.venue").alias("venue"))
    valid = (F.col("value").isNotNull() & F.col("symbol").isNotNull() & F.col("ts").isNotNull()
             & F.col("price").isNotNull() & (F.col("price") > 0))
    return decoded.withColumn("valid", F.coalesce(valid, F.lit(False)))


def decode_failure() -> F.Column:
    """Why a decoded record is not valid: no value, no JSON object, or the first field that is missing or wrong."""
    reasons = [(F.col("value").isNull(), "empty"),
               (~F.coalesce(F.trim(F.col("value").cast("string")).startswith("{")
                            & F.try_parse_json(F.col("value").cast("string")).isNotNull(), F.lit(False)), "parse"),
               *[(F.col(c).isNull(), c) for c in ("symbol", "ts")]]
    return F.coalesce(*[F.when(failed, F.lit(name)) for failed, name in reasons], F.lit("price"))


def first_delivery(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset): redelivered copies are identical, keep one."""
    return records.dropDuplicates(MESSAGE_KEY)


# ----- API payloads ---------------------------------------------------------------------

ALPHA_BODY = ("struct<symbol:string, currency:string, "
              "quotes:array<struct<ts:string, price:string, size:string>>>")
BETA_BODY = "struct<meta:struct<ticker:string>, series:map<string, struct<p:string, v:string>>>"


def provider_mappings() -> dict:
    """Per provider: the body schema and how quotes map onto (symbol, ts, price, size)."""
    def alpha(body: F.Column) -> tuple[F.Column, F.Column]:
        quotes = F.transform(body["quotes"], lambda q: F.struct(
            parse_instant(q["ts"]).alias("ts"), q["price"].alias("price"), q["size"].alias("size")))
        return body["symbol"], quotes

    def beta(body: F.Column) -> tuple[F.Column, F.Column]:
        quotes = F.transform(F.map_entries(body["series"]), lambda e: F.struct(
            F.try_to_timestamp(e["key"], F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts"),
            e["value"]["p"].alias("price"), e["value"]["v"].alias("size")))
        return body["meta"]["ticker"], quotes

    return {"feed_alpha": (ALPHA_BODY, alpha), "feed_beta": (BETA_BODY, beta)}


def normalize_quotes(payloads: DataFrame, mappings: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Flatten API payloads into quotes; returns (quotes, rejected payloads with a reason).

    A payload yields quotes only with status 200 and a body that is complete
    JSON under its provider's schema; the others, and those of a provider without a
    mapping, are rejected. A new provider is one more entry of
    body schema and field mapping. Re-fetches overlap: per (provider, symbol,
    ts) the quote of the latest-fetched payload is kept.
    """
    mappings = mappings or provider_mappings()
    unknown = F.coalesce(~F.col("provider").isin(list(mappings)), F.lit(True))
    parts, rejected = [], [payloads.where(unknown).select("fetch_id", "provider", "http_status", F.lit("provider").alias("reason"))]
    for provider, (schema, mapping) in mappings.items():
        p = payloads.where(F.col("provider") == provider)
        body = F.from_json("body", schema)
        parsed = p.select("fetch_id", "provider", "trade_date", "fetched_at", "http_status", "body",
                          body.alias("_b"), F.try_parse_json("body").alias("_v"))
        ok_json = F.col("_v").isNotNull() & F.col("_b").isNotNull()
        good = parsed.where((F.col("http_status") == 200) & ok_json)
        bad = parsed.where(~((F.col("http_status") == 200) & ok_json)).select(
            "fetch_id", "provider", "http_status",
            F.when(F.col("http_status") != 200, F.lit("status")).otherwise(F.lit("parse")).alias("reason"))
        rejected.append(bad)
        symbol, quotes = mapping(F.col("_b"))
        flat = good.select("fetch_id", "provider", "trade_date", "fetched_at", symbol.alias("symbol"),
                           F.explode(quotes).alias("_q"))
        parts.append(flat.select(
            "provider", "symbol", F.col("_q.ts").alias("ts"),
            F.col("_q.price").try_cast("double").alias("price"),
            F.col("_q.size").try_cast("double").try_cast("long").alias("size"),
            "trade_date", "fetch_id", "fetched_at"))
    quotes = parts[0]
    for q in parts[1:]:
        quotes = quotes.unionByName(q)
    from marketframe.operators.accounts import latest_per_key
    latest = latest_per_key(quotes, ["provider", "symbol", "ts"], ["fetched_at", "fetch_id"])
    out = latest.select("provider", "symbol", "ts", "price", "size", "trade_date", "fetch_id")
    bad = rejected[0]
    for r in rejected[1:]:
        bad = bad.unionByName(r)
    return out, bad
