"""Streams over small invented deliveries, landed in two legs with a restart between.

After both legs the stream outputs equal the batch operators over all rows.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from realgains.operators.ledger import latest_trade_versions, sell_buckets
from realgains.operators.reports import daily_sell_value
from realgains.plans.segregate import segregate_gains
from realgains.sources.tables import TRADEBOOK_COLUMNS, ddl

D = dt.date


def deliveries(spark):
    """Made-up ledger deliveries: a late trade, a corrected price and an exact repeat."""
    t0 = dt.datetime(2024, 8, 1)
    rows = [
        (1, 1, "AAA", D(2024, 5, 2), "sell", "10", "100", t0),
        (2, 1, "DDD", D(2024, 4, 10), "sell", "1", "100", t0),
        (3, 1, "DDD", D(2024, 6, 14), "sell", "1", "100", t0),
        (4, 1, "EEE", D(2024, 5, 2), "sell", "1", "100", t0),
        (5, 1, "GGG", D(2024, 4, 1), "sell", "1", "330", t0),
        (6, 1, "KKK", D(2024, 5, 2), "sell", "1", "600", t0),
        (7, 1, "EEE", D(2024, 9, 2), "sell", "1", "290", t0 + dt.timedelta(days=40)),
        (7, 1, "EEE", D(2024, 9, 2), "sell", "1", "300", t0 + dt.timedelta(days=41)),
        (8, 1, "DDD", D(2024, 10, 1), "sell", "1", "300", t0 + dt.timedelta(days=70)),
        (8, 1, "DDD", D(2024, 10, 1), "sell", "1", "300", t0 + dt.timedelta(days=70)),
        (9, 1, "AAA", D(2024, 5, 20), "buy", "5", "90", t0 + dt.timedelta(days=80)),
        (10, 1, "BBB", D(2024, 7, 23), "sell", "5", "20", t0 + dt.timedelta(days=120)),
    ]
    typed = [(tid, acc, sym, None, day, "EXA", "EQ", "EQ", side, Decimal(q), Decimal(p), tid, None, rec)
             for tid, acc, sym, day, side, q, p, rec in rows]
    return spark.createDataFrame(typed, ddl(TRADEBOOK_COLUMNS))


def run_two_legs(ledger, landing, start):
    cut = dt.datetime(2024, 9, 1)
    ledger.where(F.col("received_at") < cut).coalesce(1).write.parquet(f"{landing}/part-000")
    start().awaitTermination()
    ledger.where(F.col("received_at") >= cut).coalesce(1).write.parquet(f"{landing}/part-001")
    start().awaitTermination()


def same(a, b):
    assert Counter(map(tuple, a.select(*b.columns).collect())) == Counter(map(tuple, b.collect()))


@pytest.fixture()
def ledger(spark):
    return deliveries(spark)


def test_upload_stream_matches_batch_load(spark, scratch):
    """Made-up uploads in two arrival legs; the second holds a copy of the first."""
    from realgains.plans import ingest
    from realgains.sources.tables import UPLOAD_COLUMNS
    from realgains.streaming import uploads as us

    ts = dt.datetime(2024, 8, 1, 12, 0, 0)
    book = "trade_id,symbol,trade_date,trade_type,quantity,price\n1,AAA,2024-05-02,sell,1,10\n2,BBB,2024-13-02,sell,1,1\n"
    stmt = "Symbol\tQuantity\tBuy Value\tSell Value\tRealized P&L\nAAA\t1\t5\t10\t5\n"
    rows = [
        (10, 1, "tradebook", "b.csv", ts, book),
        (11, 1, "pnl_short_term", "s.csv", ts + dt.timedelta(hours=1), stmt),
        (12, 1, "tradebook", "b-again.csv", dt.datetime(2025, 9, 1), book),
    ]
    uploads = spark.createDataFrame(rows, ddl(UPLOAD_COLUMNS))
    target = f"{scratch}/tables"
    run_two_legs(uploads, f"{scratch}/in", lambda: us.start_ingest(
        spark, us.uploads_stream(spark, f"{scratch}/in/part-*"), target, f"{scratch}/ckpt"))
    batch = ingest.ingest_uploads(spark, uploads, f"{scratch}/batch")
    same(us.ingest_report(spark, target), batch)
    report = {r.file_id: r for r in us.ingest_report(spark, target).collect()}
    assert (report[12].duplicate_of, report[10].loaded_rows, report[10].rejected_rows) == (10, 1, 1)


def test_latest_trades_stay_in_ranges(spark):
    ledger = spark.range(1000).selectExpr("id % 500 trade_id", "timestamp'2024-01-01' received_at", "'A' symbol")
    latest = latest_trade_versions(ledger, in_order=True)
    parts = latest.groupBy(F.spark_partition_id()).agg(F.min("trade_id").alias("a"), F.max("trade_id").alias("z")).orderBy("a").collect()
    assert latest.count() == 500 and all(x.z < y.a for x, y in zip(parts, parts[1:], strict=False))
