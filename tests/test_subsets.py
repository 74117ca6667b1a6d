"""Matching lines to runs of single sells, against a brute-force Python version."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from realgains import queries as q
from realgains.plans.subsets import match_by_sell_subsets
from tests.helpers import planned
from tests.test_rules import ledger_df, statements_df

CUT = dt.date(2024, 7, 23)
FAR = dt.date(9999, 12, 31)


def cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def only_run(sells, amount):
    """The one run with this sum that starts and ends with a sell of some value."""
    runs = []
    for i in range(len(sells)):
        total = before = Decimal(0)
        for k in range(i, len(sells)):
            total += sells[k][2]
            before += sells[k][2] if sells[k][3] else 0
            if total == amount and sells[i][2] and sells[k][2]:
                runs.append(("inner", k - i + 1, before))
    return runs[0] if len(runs) == 1 else None


def brute(trades, lines):
    """{line_id: (match, sells, before_value)} by scanning every prefix and suffix, then every run."""
    runs = defaultdict(list)
    latest = {}
    for t in trades:
        if t["trade_id"] not in latest or t["received_at"] > latest[t["trade_id"]]["received_at"]:
            latest[t["trade_id"]] = t
    for t in latest.values():
        if t["trade_type"] != "sell":
            continue
        value = cents(t["price"] * t["quantity"]) if t["price"] is not None and t["quantity"] is not None else Decimal(0)
        sym = t["symbol"].replace("-BE", "")
        runs[(t["account_id"], sym)].append((t["trade_date"] or FAR, t["trade_id"], value,
                                             t["trade_date"] is not None and t["trade_date"] < CUT))
    out = {}
    for line in lines:
        sells = sorted(runs.get((line["account_id"], line["symbol"]), []))
        found = ("none", None, None)
        for k in range(1, len(sells) + 1):
            part = sells[:k]
            if sum(s[2] for s in part) == line["sell_value"]:
                found = ("prefix", k, sum(s[2] for s in part if s[3]))
                break
        else:
            for k in range(1, len(sells) + 1):
                part = sells[-k:]
                if sum(s[2] for s in part) == line["sell_value"]:
                    found = ("suffix", k, sum(s[2] for s in part if s[3]))
                    break
            else:
                found = only_run(sells, line["sell_value"]) or found
        out[line["line_id"]] = found
    return out


def check(spark, ledger, stmts, trades, lines):
    got = {r.line_id: (r.match, r.sells, r.before_sell_value) for r in match_by_sell_subsets(ledger, stmts).collect()}
    want = brute(trades, lines)
    assert got.keys() == want.keys()
    for line_id, (match, n, before) in want.items():
        g = got[line_id]
        assert g[0] == match and g[1] == n, (line_id, g, want[line_id])
        if before is not None:
            assert g[2] == before


def test_small_cases(spark):
    ledger, stmts = ledger_df(spark), statements_df(spark)
    check(spark, ledger, stmts, [r.asDict() for r in ledger.collect()], [r.asDict() for r in stmts.collect()])
    rows = {r.symbol + r.term: r for r in match_by_sell_subsets(ledger, stmts).collect()}
    # DDD sells 100 (Apr), 100 (Jun), 300 (Oct): the long-term 350 is no run; 150 neither.
    assert rows["DDDshort_term"].match == "none"
    # HHH 100 matches the first sell only, wholly Before.
    assert rows["HHHshort_term"].match == "prefix" and rows["HHHshort_term"].before_sell_value == 100
    assert rows["HHHshort_term"].before_pnl == rows["HHHshort_term"].realized_pnl


def test_straddling_sale_is_split(spark):
    trades = [("XYZ", dt.date(2024, 6, 1), "1", "100", "sell"), ("XYZ", dt.date(2024, 8, 1), "1", "50", "sell")]
    ledger = ledger_df(spark, trades=trades)
    stmts = statements_df(spark, lines=[("short_term", "XYZ", "150")])
    row = match_by_sell_subsets(ledger, stmts).collect()[0]
    assert (row.match, row.sells, row.before_sell_value, row.after_sell_value) == ("prefix", 2, 100, 50)
    assert row.first_date == dt.date(2024, 6, 1) and row.last_date == dt.date(2024, 8, 1)
    assert row.before_pnl + row.after_pnl == row.realized_pnl
    assert row.before_pnl == cents(row.realized_pnl * Decimal(100) / Decimal(150))


def test_run_in_the_middle_must_be_the_only_one(spark):
    days = [dt.date(2024, 5, 1), dt.date(2024, 7, 1), dt.date(2024, 8, 1), dt.date(2024, 9, 1), dt.date(2024, 10, 1)]
    trades = [("XYZ", day, "1", price, "sell") for day, price in zip(days, ["7", "20", "30", "20", "9"], strict=True)]
    ledger = ledger_df(spark, trades=trades)
    stmts = statements_df(spark, lines=[("short_term", "XYZ", "70"), ("long_term", "XYZ", "50"), ("long_term", "XYZ", "30")])
    for parts in (1, 7):
        rows = {int(r.sell_value): r for r in match_by_sell_subsets(ledger.repartition(parts), stmts).collect()}
        assert (rows[70].match, rows[70].sells, rows[70].before_sell_value, rows[70].after_sell_value) == ("inner", 3, 20, 50)
        assert (rows[70].first_date, rows[70].last_date) == (days[1], days[3])
        assert (rows[50].match, rows[50].sells, rows[50].after_pnl) == ("none", None, None)
        assert (rows[30].match, rows[30].sells, rows[30].before_sell_value) == ("inner", 1, 0)


def test_matches_brute_force_on_tables(spark, sf001):
    trades = pq.read_table(f"{sf001}/tradebook.parquet").to_pylist()
    lines = {r["line_id"]: r for r in pq.read_table(f"{sf001}/pnl_statement.parquet").to_pylist()}
    check(spark, q.tradebook(spark, sf001), q.statements(spark, sf001), trades, list(lines.values()))


def test_running_totals_are_computed_once(spark, sf001):
    assert "Window" not in planned(q.match_by_sell_subsets(spark, sf001))
