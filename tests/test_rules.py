"""Hand-made cases pinning each dating rule, worked out by hand.

All symbols, trades and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from realgains.config import INCLUSIVE_RULE
from realgains.plans.segregate import segregate_gains, segregate_gains_stepwise
from realgains.sources.tables import STATEMENT_COLUMNS, TRADEBOOK_COLUMNS, conform, ddl

D = dt.date
BEFORE, AFTER = "Before 2024-07-23", "After 2024-07-23"

# (symbol, trade_date, quantity, price, side)
TRADES = [
    ("AAA", D(2024, 5, 2), "10", "100", "sell"),
    ("BBB", D(2024, 7, 23), "5", "20", "sell"),
    ("CCC-BE", D(2024, 6, 3), "1", "50", "sell"),
    ("CCC", D(2024, 6, 10), "1", "70", "sell"),
    ("CCC", D(2024, 6, 20), "9", "10", "buy"),
    ("DDD", D(2024, 4, 10), "1", "100", "sell"),
    ("DDD", D(2024, 6, 14), "1", "100", "sell"),
    ("DDD", D(2024, 10, 1), "1", "300", "sell"),
    ("EEE", D(2024, 5, 2), "1", "100", "sell"),
    ("EEE", D(2024, 9, 2), "1", "300", "sell"),
    ("GGG", D(2024, 4, 1), "1", "330", "sell"),
    ("HHH", D(2024, 5, 2), "1", "100", "sell"),
    ("HHH", D(2024, 9, 2), "1", "100", "sell"),
    ("III", None, "1", "100", "sell"),
    ("JJJ", D(2024, 5, 2), "1", "5", "sell"),
    ("JJJ", D(2024, 9, 2), "1", "1.005", "sell"),
    ("JJJ", D(2024, 9, 2), "1", "1.005", "sell"),
    ("KKK", D(2024, 5, 2), "1", "600", "sell"),
]

# (term, symbol, sell_value)
LINES = [
    ("short_term", "AAA", "1000"),
    ("short_term", "BBB", "100"),
    ("short_term", "CCC", "120"),
    ("short_term", "DDD", "150"),
    ("long_term", "DDD", "350"),
    ("short_term", "EEE", "100"),
    ("long_term", "EEE", "300"),
    ("short_term", "FFF", "80"),
    ("short_term", "GGG", "246.0039"),
    ("long_term", "GGG", "83.9961"),
    ("short_term", "HHH", "100"),
    ("short_term", "III", "100"),
    ("short_term", "JJJ", "2.02"),
    ("short_term", "KKK", "100"),
    ("short_term", "KKK", "200"),
    ("long_term", "KKK", "300"),
]

# (symbol, type, trade_date, date_group) per output row
EXPECTED = [
    ("AAA", "short_term", D(2024, 5, 2), BEFORE),
    ("BBB", "short_term", D(2024, 7, 23), AFTER),
    ("CCC", "short_term", D(2024, 6, 10), BEFORE),
    ("DDD", "short_term", D(2024, 6, 14), BEFORE),
    ("DDD", "long_term", D(2024, 10, 1), AFTER),
    ("EEE", "short_term", D(2024, 5, 2), BEFORE),
    ("EEE", "long_term", None, AFTER),
    ("FFF", "short_term", None, AFTER),
    ("GGG", "short_term", D(2024, 4, 1), BEFORE),
    ("GGG", "long_term", D(2024, 4, 1), BEFORE),
    ("HHH", "short_term", D(2024, 5, 2), BEFORE),
    ("HHH", "short_term", D(2024, 9, 2), AFTER),
    ("JJJ", "short_term", D(2024, 9, 2), AFTER),
    ("KKK", "short_term", D(2024, 5, 2), BEFORE),
    ("KKK", "short_term", D(2024, 5, 2), BEFORE),
    ("KKK", "long_term", None, AFTER),
]


def ledger_df(spark, account=1, trades=TRADES, shift_days=0):
    rows = []
    for i, (sym, day, qty, price, side) in enumerate(trades):
        day = day + dt.timedelta(days=shift_days) if day else None
        rows.append((1000 * account + i, account, sym, None, day, "EXA", "EQ", "EQ", side,
                     Decimal(qty), Decimal(price), i, None, dt.datetime(2025, 1, 1)))
    return spark.createDataFrame(rows, ddl(TRADEBOOK_COLUMNS))


def statements_df(spark, account=1, lines=LINES):
    rows = []
    for i, (term, sym, sell) in enumerate(lines):
        sell_value = Decimal(sell)
        buy = Decimal("50")
        rows.append((1000 * account + i, account, term, sym, Decimal(1), buy, sell_value, sell_value - buy))
    return spark.createDataFrame(rows, ddl(STATEMENT_COLUMNS))


def outcome(df):
    return Counter((r.symbol, r.type, r.trade_date, r.date_group) for r in df.collect())


@pytest.mark.parametrize("plan", [segregate_gains, segregate_gains_stepwise])
def test_rules_by_hand(spark, plan):
    got = outcome(plan(ledger_df(spark), statements_df(spark)))
    assert got == Counter(EXPECTED)


def test_inclusive_rule_moves_cutoff_day(spark):
    got = outcome(segregate_gains(ledger_df(spark), statements_df(spark), rule=INCLUSIVE_RULE))
    assert ("BBB", "short_term", D(2024, 7, 23), "Before 23-July-2024") in got
    assert ("FFF", "short_term", None, "After 23-July-2024") in got


def test_accounts_are_independent(spark):
    both_ledger = ledger_df(spark, 1).unionByName(ledger_df(spark, 2, shift_days=3))
    both_lines = statements_df(spark, 1).unionByName(statements_df(spark, 2))
    together = segregate_gains(both_ledger, both_lines)
    for account, shift in ((1, 0), (2, 3)):
        alone = segregate_gains(ledger_df(spark, account, shift_days=shift), statements_df(spark, account))
        assert Counter(map(tuple, together.where(f"account_id = {account}").collect())) == Counter(
            map(tuple, alone.collect())
        )


def test_buys_change_nothing(spark):
    extra_buys = [(s, d, q, p, "buy") for s, d, q, p, _ in TRADES] + [("ZZZ", D(2024, 6, 1), "1", "1", "BUY")]
    base = outcome(segregate_gains(ledger_df(spark), statements_df(spark)))
    more = outcome(segregate_gains(ledger_df(spark, trades=TRADES + extra_buys), statements_df(spark)))
    assert base == more


def test_partitioning_does_not_matter(spark):
    ledger, stmts = ledger_df(spark), statements_df(spark)
    base = Counter(map(tuple, segregate_gains(ledger, stmts).collect()))
    shuffled = segregate_gains(ledger.repartition(7), stmts.repartition(3))
    assert Counter(map(tuple, shuffled.collect())) == base


def test_conform_selects_by_name(spark):
    wide = ledger_df(spark).select("price", "symbol", "quantity", "trade_type", "trade_date", "account_id")
    typed = conform(wide, TRADEBOOK_COLUMNS)
    assert typed.columns == [c for c, _ in TRADEBOOK_COLUMNS]
    assert outcome(segregate_gains(typed, statements_df(spark))) == Counter(EXPECTED)


def test_fanout_and_lost_lines_by_hand(spark):
    from realgains.operators.quality import fanout_lines, lost_lines

    ledger, stmts = ledger_df(spark), statements_df(spark)
    fan = {(r.symbol, r.term, r.rows_per_copy) for r in fanout_lines(stmts, ledger).collect()}
    assert fan == {("HHH", "short_term", 2)}
    assert {r.symbol for r in lost_lines(stmts, ledger).collect()} == {"III"}
