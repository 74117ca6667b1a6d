"""Securities, single sells, near amounts, set-off and ledger history against plain Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from realgains import queries as q
from realgains.plans import history
from realgains.plans.assignment import deal_runs
from realgains.sources.sinks import new_work_dir

CUTOFF, EVE = dt.date(2024, 7, 23), dt.date(2024, 7, 22)
CENT = Decimal("0.01")
tables = pytest.mark.parametrize("tables", ["sf001", "odd"])


def rows(spark, data_dir: str, name: str) -> list:
    return [r.asDict() for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect()]


def latest_trades(spark, data_dir: str) -> list[dict]:
    latest: dict = {}
    for r in rows(spark, data_dir, "tradebook"):
        if r["trade_id"] not in latest or r["received_at"] > latest[r["trade_id"]]["received_at"]:
            latest[r["trade_id"]] = r
    return list(latest.values())


def cents(x: Decimal) -> Decimal:
    return x.quantize(CENT, ROUND_HALF_UP)


def identities(spark, data_dir: str) -> dict[str, tuple[str, int]]:
    """Union-find over symbols, codes and plain forms."""
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    symbols = set()
    for table in ("tradebook", "opening_lots", "pnl_statement"):
        for r in rows(spark, data_dir, table):
            symbols.add(r["symbol"])
            if (r.get("isin") or "").strip(" ") and r["symbol"].strip(" "):
                parent[find(("symbol", r["symbol"]))] = find(("code", r["isin"]))
    for r in rows(spark, data_dir, "symbol_changes"):
        symbols |= {r["old_symbol"], r["new_symbol"]}
        if r["old_symbol"].strip(" ") and r["new_symbol"].strip(" "):
            parent[find(("symbol", r["old_symbol"]))] = find(("symbol", r["new_symbol"]))
    for s in symbols:
        if s.strip(" "):
            plain = "".join(c.upper() if "a" <= c <= "z" else c for c in s.strip(" ")).removesuffix("-BE")
            parent[find(("symbol", s))] = find(("plain", plain))
    groups = defaultdict(list)
    for s in symbols:
        groups[find(("symbol", s))].append(s)
    return {s: (min(group), len(group)) for group in groups.values() for s in group}


@tables
def test_symbols_of_a_security_share_one_identity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = {r.symbol: (r.security, r.symbols) for r in q.security_identities(spark, data_dir).collect()}
    assert got == identities(spark, data_dir)
    assert any(n > 1 for _, n in got.values())


@tables
def test_no_sell_serves_two_lines(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    names = identities(spark, data_dir)
    sells, lines = defaultdict(list), {}
    for t in latest_trades(spark, data_dir):
        if t["trade_type"] == "sell" and t["price"] is not None and t["quantity"] is not None:
            day = t["trade_date"] or dt.date.max
            sells[t["account_id"], names[t["symbol"]][0]].append((day, t["trade_id"], cents(t["price"] * t["quantity"])))
    for r in rows(spark, data_dir, "pnl_statement"):
        lines[r["line_id"]] = r
    want, taken = {}, defaultdict(set)
    for r in sorted(lines.values(), key=lambda r: (-r["sell_value"], r["line_id"])):
        key = (r["account_id"], names[r["symbol"]][0])
        trades = sorted(sells[key])
        want[r["line_id"]] = (key[1], 0, None, None, None, None)
        runs = ((i, j) for i in range(len(trades)) for j in range(i + 1, len(trades) + 1))
        for i, j in runs:
            if sum(v for *_, v in trades[i:j]) == r["sell_value"] and not taken[key] & set(range(i, j)):
                taken[key] |= set(range(i, j))
                dates = [d for d, *_ in trades[i:j] if d != dt.date.max]
                before = sum((v for d, _, v in trades[i:j] if d < CUTOFF), Decimal(0))
                want[r["line_id"]] = (key[1], j - i, min(dates, default=None), max(dates, default=None), before, r["sell_value"] - before)
                break
    got = {
        r.line_id: (r.security, r.sells, r.first_date, r.last_date, r.before_value, r.after_value)
        for r in q.assign_sells_to_lines(spark, data_dir).collect()
    }
    assert got == want
    assert sum(n > 0 for _, n, *_ in got.values()) > len(got) / 4


def test_lines_choose_in_turn():
    runs = pd.DataFrame(
        [(1, 10, 0, 3), (1, 10, 5, 8), (2, 20, 2, 6), (3, 10, 0, 1), (3, 10, 7, 9)], columns=["line_id", "amount", "first", "last"]
    )
    # The greatest amount takes 2 to 6, which leaves nothing for line 1.
    assert deal_runs(runs).values.tolist() == [[2, 2, 6], [3, 0, 1]]


@tables
def test_near_amounts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    totals: dict = defaultdict(list)
    for t in latest_trades(spark, data_dir):
        if t["trade_type"] == "sell":
            value = None if t["price"] is None or t["quantity"] is None else cents(t["price"] * t["quantity"])
            before = t["trade_date"] is not None and t["trade_date"] < CUTOFF
            for k, name in ((0 if before else 1, f"{'Before' if before else 'After'} 2024-07-23"), (2, "both")):
                totals[t["account_id"], t["symbol"].replace("-BE", ""), k, name].append((value, t["trade_date"]))
    by_account = defaultdict(list)
    for (account, symbol, k, name), parts in totals.items():
        values = [v for v, _ in parts if v is not None]
        if values:
            by_account[account].append((symbol, k, name, sum(values), max((d for _, d in parts if d), default=None)))
    want = {}
    for r in rows(spark, data_dir, "pnl_statement"):
        near = [
            (s != r["symbol"], abs(r["sell_value"] - total), s, k, name, total, r["sell_value"] - total, day)
            for s, k, name, total, day in by_account[r["account_id"]] if abs(r["sell_value"] - total) <= 1
        ]
        if near:
            best = min(near, key=lambda x: x[:4])
            want[r["line_id"]] = (best[2], *best[4:])
    got = {
        r.line_id: (r.ledger_symbol, r.matched_total, r.total, r.gap, r.trade_date) for r in q.near_amount_matches(spark, data_dir).collect()
    }
    assert got == want and want


@tables
def test_history_answers_any_instant_whatever_the_loading_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ledger, target = q.tradebook(spark, data_dir), f"{new_work_dir(spark, 'test')}/history"
    for k in (2, 0, 1):
        history.add_deliveries(spark, ledger.where(f"pmod(unix_micros(received_at) div 1000000, 3) = {k}"), target)
    assert history.trade_versions(spark, target).exceptAll(q.ledger_history(spark, data_dir)).isEmpty()
    deliveries = sorted({tuple(r) for r in ledger.select("received_at", "trade_id", "price").collect()}, key=lambda r: r[:2])
    for at in (len(deliveries) // 3, len(deliveries) - 1):
        instant = deliveries[at][0]
        want = {trade: price for received, trade, price in deliveries if received <= instant}
        known = history.ledger_as_known(spark, target, instant).select("trade_id", "price").collect()
        assert len(known) == len(want) and dict(map(tuple, known)) == want


def test_lines_of_several_securities_choose_apart():
    runs = pd.DataFrame(
        [("B", 1, 10, 0, 3), ("A", 2, 20, 2, 6), ("A", 3, 10, 0, 2), ("B", 4, 5, 3, 4), ("B", 4, 5, 4, 4)],
        columns=["symbol", "line_id", "amount", "first", "last"],
    )
    assert deal_runs(runs, ["symbol"]).values.tolist() == [[2, 2, 6], [1, 0, 3], [4, 4, 4]]
