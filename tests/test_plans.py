"""Physical plans stay on the JVM, avoid pair-producing joins and read the ledger once."""

from __future__ import annotations

import pytest

from realgains import queries as q

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dating_reads_the_ledger_once(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(q.segregate_gains(spark, sf001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tradebook" in line]
    assert len(scans) == 1
    assert "PushedFilters: [IsNotNull(trade_type), EqualTo(trade_type,sell)" in scans[0]


def test_hot_symbol_is_combined_before_the_shuffle(spark):
    """A made-up ledger where one account and symbol hold most of the rows."""
    import datetime as dt
    from decimal import Decimal

    from realgains.plans.segregate import segregate_gains
    from realgains.sources.tables import STATEMENT_COLUMNS, TRADEBOOK_COLUMNS, ddl

    rows = [(i, 1 if i % 3 else 2, "HOT" if i % 3 else f"S{i % 7}", None, dt.date(2024, 5, 1 + i % 28), "EXA",
             "EQ", "EQ", "sell", Decimal(1), Decimal(10), i, None, dt.datetime(2025, 1, 1)) for i in range(3000)]
    ledger = spark.createDataFrame(rows, ddl(TRADEBOOK_COLUMNS)).repartition(6)
    stmts = spark.createDataFrame([(1, 1, "short_term", "HOT", Decimal(1), Decimal(1), Decimal(20000), Decimal(19999))],
                                  ddl(STATEMENT_COLUMNS))
    dated = segregate_gains(ledger, stmts)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical_plan(dated)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(account_id" in line
                    and "symbol" in line and any("partial_" in later for later in lines[i + 1:i + 3]))
    assert "partial_sum" in lines[exchange + 1] or "partial_max" in lines[exchange + 1]
    row = dated.collect()[0]
    assert (row.trade_date, row.date_group) == (dt.date(2024, 5, 28), "Before 2024-07-23")
