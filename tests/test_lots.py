"""Gains by purchase lot and the sell-run coverage against plain Python versions."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from realgains import queries as q
from realgains.plans.restated import YEAR_END_RUN
from realgains.plans.segregate_sql import DATED_LINES_CLEAN_LEDGER_SQL
from tests.helpers import duckdb_rows, rows_of


def cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def queue(events):
    """Units per (sell, lot source, lot) and units left per lot, by serving each sell from a queue of lots."""
    used, left = Counter(), {}
    by_symbol = defaultdict(list)
    for e in events:
        by_symbol[e.account_id, e.symbol].append(e)
        if not e.sold:
            left[e.source, e.id] = e.quantity
    for group in by_symbol.values():
        stock = sorted((e.day, e.source, e.id) for e in group if not e.sold and e.day)
        for sell in sorted((e for e in group if e.sold and e.day), key=lambda e: (e.day, e.id)):
            need = sell.quantity
            for day, *lot in stock:
                units = min(need, left[tuple(lot)]) if day <= sell.day else 0
                if units:
                    used[sell.id, *lot] += units
                    left[tuple(lot)] -= units
                    need -= units
            if need:
                used[sell.id, None, None] += need
    return used, {lot: units for lot, units in left.items() if units}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_coverage_equals_trying_every_run(spark, request, tables):
    folder = request.getfixturevalue(tables)
    latest, lines = {}, {}
    for t in q.tradebook(spark, folder).collect():
        if t.trade_id not in latest or t.received_at > latest[t.trade_id].received_at:
            latest[t.trade_id] = t
    for line in q.statements(spark, folder).collect():
        lines[line.line_id] = line
    sells = defaultdict(list)
    for t in latest.values():
        if t.trade_type == "sell" and t.price is not None and t.quantity is not None:
            sells[t.account_id, t.symbol.replace("-BE", "")].append((t.trade_date is None, t.trade_date, t.trade_id, cents(t.price * t.quantity)))
    want = {key: [0, 0, sum(s[3] for s in group), set()] for key, group in sells.items()}
    for line in lines.values():
        key = line.account_id, line.symbol
        values = [s[3] for s in sorted(sells[key], key=lambda s: (s[0], str(s[1]), s[2]))]
        row = want.setdefault(key, [0, 0, 0, set()])
        row[0] += 1
        for first in range(len(values)):
            total, last = Decimal(0), first
            while last < len(values) and (total := total + values[last]) != line.sell_value:
                last += 1
            if last < len(values):
                row[1] += 1
                row[3].update((k, values[k]) for k in range(first, last + 1))
                break
    got = {(r.account_id, r.symbol): (r.lines, r.matched_lines, r.ledger_value, r.covered_value) for r in q.sell_run_coverage(spark, folder).collect()}
    assert got == {k: (n, matched, total, sum(v for _, v in covered)) for k, (n, matched, total, covered) in want.items()}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_restated_lines_are_the_difference_of_two_runs(spark, request, scratch, tables):
    folder = request.getfixturevalue(tables)
    for name in ("tradebook", "pnl_statement", "export_files"):
        table = pq.read_table(f"{folder}/{name}.parquet")
        if name == "tradebook":
            table = table.filter(pc.less(table["received_at"], pa.scalar(YEAR_END_RUN, table["received_at"].type)))
        pq.write_table(table, f"{scratch}/{name}.parquet")
    first, final = (rows_of(duckdb_rows(DATED_LINES_CLEAN_LEDGER_SQL, f)) for f in (scratch, folder))
    want = Counter({(*row, first[row], final[row]): 1 for row in {*first, *final} if first[row] != final[row]})
    assert want and rows_of(q.restated_lines(spark, folder).collect()) == want
