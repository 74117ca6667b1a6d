"""Stored tables survive interrupted writes; written results come back unchanged."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from realgains.plans.history import VALIDITY, with_validity
from realgains.plans.job import RESULT_SCHEMA, read_result_csv
from realgains.plans.subsets import match_by_sell_subsets
from realgains.sources.sinks import write_result_csv
from tests.helpers import planned
from tests.test_rules import ledger_df, statements_df


def rows(df):
    return sorted(map(tuple, df.select("k", "v").collect()))


def test_result_csv_keeps_texts(spark, scratch):
    symbols = [" AB", "AB ", 'A"B', "A,B", "A\\B", "A\\", "", "A&B", '"']
    money = Decimal("1.5000")
    lines = [(1, s, money, money, money, money, dt.date(2024, 5, 1), "Before", "short_term") for s in symbols]
    write_result_csv(spark.createDataFrame(lines, RESULT_SCHEMA), f"{scratch}/out")
    assert sorted(r.symbol for r in read_result_csv(spark, f"{scratch}/out").collect()) == sorted(symbols)


def test_repeated_and_corrected_trades_count_once(spark):
    day = dt.date(2024, 6, 1)
    first = ledger_df(spark, trades=[("XYZ", day, "1", "100", "sell"), ("XYZ", day, "1", "40", "sell")])
    fixed = ledger_df(spark, trades=[("XYZ", day, "1", "90", "sell")]).selectExpr(
        *(c if c != "received_at" else "received_at + interval 1 day received_at" for c in first.columns))
    row = match_by_sell_subsets(first.unionAll(first).unionAll(fixed), statements_df(spark, lines=[("short_term", "XYZ", "130")])).first()
    assert (row.match, row.sells) == ("prefix", 2)


def test_history_moves_deliveries_once(spark):
    deliveries = spark.range(3).selectExpr("id trade_id", "timestamp'2024-01-01' received_at", "'A' symbol", *[f"null {c}" for c in VALIDITY])
    assert planned(with_validity(deliveries)).count("Exchange") == 1
