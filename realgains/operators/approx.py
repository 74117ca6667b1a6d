"""Cheap estimates over the ledger's sells: distinct symbols, value quantiles, hot symbols.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
Greenwald-Khanna style sketch) are mergeable aggregates, so each map task
builds a small sketch and only sketches are shuffled. Hot-symbol shares are
counted exactly with map-side combine, which is as cheap: a partition sends
one partial count per distinct symbol, and the total is a scalar subquery.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realgains.config import ACCOUNT_KEYS, BE_MARKER, STRICT_RULE, PeriodRule
from realgains.functions.columns import cents, normalized_symbol, period_label, trade_value
from realgains.operators.ledger import sell_trades


def _sells(ledger: DataFrame, rule: PeriodRule, marker: str) -> DataFrame:
    return sell_trades(ledger).select(
        "account_id",
        normalized_symbol("symbol", marker).alias("symbol"),
        period_label("trade_date", rule).alias("date_group"),
        cents(trade_value()).cast("decimal(29,2)").alias("value"),
    )


def approx_distinct_symbols(
    ledger: DataFrame,
    rule: PeriodRule = STRICT_RULE,
    keys: Sequence[str] = ACCOUNT_KEYS,
    marker: str = BE_MARKER,
    relative_error: float = 0.01,
) -> DataFrame:
    """Estimated distinct normalized symbols sold per key and period.

    The sketch keeps few symbols as a list, so an account with few costs little.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_error))))
    return (
        _sells(ledger, rule, marker)
        .groupBy(*keys, "date_group")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("symbol", size)).cast("bigint").alias("distinct_symbols"))
    )


def approx_sell_value_quantiles(
    ledger: DataFrame,
    rule: PeriodRule = STRICT_RULE,
    marker: str = BE_MARKER,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimated quantiles of single sell values (cents) per period; rank error about 1/accuracy."""
    values = _sells(ledger, rule, marker).where(F.col("value").isNotNull())
    q = values.groupBy("date_group").agg(
        F.percentile_approx("value", list(quantiles), accuracy).alias("_q")
    )
    names = [f"p{round(x * 100)}" for x in quantiles]
    return q.select("date_group", *[F.col("_q")[i].cast("decimal(29,2)").alias(n) for i, n in enumerate(names)])


def approx_heavy_symbols(ledger: DataFrame, min_share: float = 0.0075, marker: str = BE_MARKER) -> DataFrame:
    """Symbols whose share of all sell rows is at least ``min_share``."""
    sells = sell_trades(ledger).select(normalized_symbol("symbol", marker).alias("symbol"))
    per_symbol = sells.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    total = sells.select(F.count(F.lit(1))).scalar()
    shares = per_symbol.select("symbol", (F.col("_n") / total).cast("double").alias("share"))
    return shares.where(F.col("share") >= F.lit(min_share))


__all__ = ["approx_distinct_symbols", "approx_heavy_symbols", "approx_sell_value_quantiles"]
