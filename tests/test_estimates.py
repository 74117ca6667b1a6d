"""The sketches stay within their stated error against exact DuckDB answers."""

from __future__ import annotations

import math

from realgains import queries as q
from tests.helpers import duckdb_rows

PERIOD = "CASE WHEN trade_date < DATE '2024-07-23' THEN 'Before 2024-07-23' ELSE 'After 2024-07-23' END"


def test_distinct_symbols_within_error(spark, sf01):
    exact = dict(
        ((a, g), n)
        for a, g, n in duckdb_rows(
            f"SELECT account_id, {PERIOD}, count(DISTINCT replace(symbol, '-BE', '')) FROM tradebook "
            "WHERE trade_type = 'sell' GROUP BY ALL",
            sf01,
        )
    )
    got = {(r.account_id, r.date_group): r.distinct_symbols for r in q.approx_distinct_symbols(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        tolerance = 1 if n < 20 else 0.05 * n
        assert abs(got[key] - n) <= tolerance, (key, got[key], n)


def test_quantiles_rank_within_error(spark, sf01):
    values = duckdb_rows(
        f"SELECT {PERIOD} g, round(price * quantity, 2) v FROM tradebook "
        "WHERE trade_type = 'sell' AND price IS NOT NULL AND quantity IS NOT NULL",
        sf01,
    )
    groups: dict[str, list] = {}
    for g, v in values:
        groups.setdefault(g, []).append(v)
    rows = {r.date_group: r for r in q.approx_sell_value_quantiles(spark, sf01).collect()}
    assert rows.keys() == groups.keys()
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        for name, quant in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = getattr(rows[g], name)
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = math.ceil(quant * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (g, name, v, lo, hi, target)


def test_heavy_symbols_cover_hot_keys(spark, sf01):
    shares = dict(
        duckdb_rows(
            "SELECT replace(symbol, '-BE', ''), count(*) / sum(count(*)) OVER () FROM tradebook "
            "WHERE trade_type = 'sell' GROUP BY 1",
            sf01,
        )
    )
    got = {r.symbol: r.share for r in q.approx_heavy_symbols(spark, sf01).collect()}
    for sym, share in shares.items():
        if share >= 0.01:
            assert sym in got
        if share < 0.005:
            assert sym not in got
    for sym, share in got.items():
        assert abs(share - shares[sym]) <= 0.05 * shares[sym]
    assert "IDXQ50" in got
