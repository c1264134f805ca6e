"""Sources and user metrics on small made-up inputs."""

import json
import os
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from marketframe.operators import indicators
from marketframe.operators.schema import SchemaMismatch, conform
from marketframe.plans.sql import run_sql
from marketframe.sources.files import read_files
from marketframe.sources.messages import decode_messages
from marketframe.streaming import jobs as S
from marketframe.plans.tables import LakeTable

SCHEMA = "transaction_id string, amount double, event_ts timestamp"


def test_json_lines_keep_malformed_records(spark, work):
    folder = f"{work}/json"
    os.makedirs(folder)
    with open(f"{folder}/a.json", "w") as fh:
        fh.write(json.dumps({"transaction_id": "T1", "amount": 1.5, "event_ts": "2024-01-02T03:04:05.123456Z"}) + "\n")
        fh.write('{"transaction_id": "T2", "amount": "lots"}\n')   # made-up bad amount
        fh.write('{"transaction_id": "T3", "amount": 2\n')          # made-up truncated line
    from pyspark.sql.types import _parse_datatype_string
    df = read_files(spark, folder, "json", _parse_datatype_string(SCHEMA))
    collected = df.collect()
    rows = {r["transaction_id"] if r["transaction_id"] else "?": r for r in collected}
    assert rows["T1"]["_corrupt_record"] is None and rows["T1"]["event_ts"] == datetime(2024, 1, 2, 3, 4, 5, 123456)
    assert rows["T2"]["_corrupt_record"] is not None and rows["T2"]["amount"] is None
    # Spark refuses queries that read only the corrupt-record column, so count the collected rows
    assert sum(r["_corrupt_record"] is not None for r in collected) == 2
    assert all(r["source_file"].endswith("a.json") for r in collected)


def test_conform_rules(spark):
    from pyspark.sql.types import _parse_datatype_string
    target = _parse_datatype_string("id long, amount double, note string")
    ok = conform(spark.createDataFrame([(1, 2)], "AMOUNT int, ID int"), target)
    assert ok.columns == ["id", "amount", "note"] and ok.first()["note"] is None
    for bad in (spark.createDataFrame([(1, "x")], "id long, amount string"),
                spark.createDataFrame([(1, 2.0, "n", 0)], "id long, amount double, note string, extra int")):
        try:
            conform(bad, target)
            raise AssertionError("accepted")
        except SchemaMismatch as e:
            assert "amount" in str(e) or "extra" in str(e)


def test_sql_binds_parameters(spark):
    df = spark.createDataFrame([("US", 1), ("GB", 2)], "region string, n int")
    out = run_sql(spark, "SELECT n FROM t WHERE region = :r", {"t": df}, {"r": "GB"})
    assert [r["n"] for r in out.collect()] == [2]


def test_decode_messages(spark):
    # made-up topic records, one valid, one with a string price, one truncated, one not JSON, one null
    rows = [("t", 0, 1, datetime(2024, 1, 2), b'{"symbol": " abc.xq ", "ts": "2024-01-02T14:30:00Z", "price": 10.5, '
                                               b'"size": 100, "venue": "X"}'),
            ("t", 0, 2, datetime(2024, 1, 2), b'{"symbol": "ABC.XQ", "ts": "2024-01-02T14:30:01Z", "price": "10.6"}'),
            ("t", 0, 3, datetime(2024, 1, 2), b'{"symbol": "ABC.XQ", "ts": "2024-01-02T14:30:02Z", "pri'),
            ("t", 0, 4, datetime(2024, 1, 2), b"not json"),
            ("t", 0, 5, datetime(2024, 1, 2), None)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = {r["offset"]: r for r in decode_messages(df).collect()}
    assert got[1]["valid"] and got[1]["symbol"] == "ABC.XQ" and got[1]["size"] == 100
    assert got[2]["valid"] and got[2]["price"] == 10.6
    assert [got[i]["valid"] for i in (3, 4, 5)] == [False, False, False]
    assert got[3]["symbol"] is None


def test_function_metric(spark):
    bars = spark.createDataFrame([("A", datetime(2024, 1, 2) + timedelta(days=i), float(i + 1)) for i in range(4)],
                                 "symbol string, bar_ts timestamp, close double")

    def doubled(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(twice=pdf["close"] * 2)[["symbol", "bar_ts", "twice"]]

    out = indicators.apply_metric(bars, doubled, schema="symbol string, bar_ts timestamp, twice double")
    assert sorted(r["twice"] for r in out.collect()) == [2.0, 4.0, 6.0, 8.0]


def test_stream_threshold_alerts(spark, work):
    ticks = spark.createDataFrame([(1, "A", datetime(2024, 1, 2), 5.0), (2, "A", datetime(2024, 1, 2), 15.0)],
                                  "tick_id bigint, symbol string, ts timestamp, price double")
    ticks.write.parquet(f"{work}/in")
    rules = spark.createDataFrame([(1, "A", 10.0, None, True)], "rule_id bigint, symbol string, low double, "
                                                                 "high double, active boolean")
    stream = spark.readStream.schema(ticks.schema).parquet(f"{work}/in")
    table = LakeTable(spark, f"{work}/alerts")
    q = (S.stream_threshold_alerts(stream, rules).writeStream.foreachBatch(S.BatchSink(table))
         .option("checkpointLocation", f"{work}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    assert [(r["tick_id"], r["breach"]) for r in table.read().collect()] == [(1, "LOW")]
