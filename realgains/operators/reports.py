"""Reports over the ledger, the statements and the dated lines.

All are aggregations with map-side partial combine. Rankings use a window
with ``row_number() <= k``, which Spark plans as a per-partition group limit
before the shuffle, so only k candidates per group cross the network.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from realgains.config import ACCOUNT_KEYS, BE_MARKER, STRICT_RULE, PeriodRule
from realgains.functions.columns import (
    AMOUNT_SUM_TYPE,
    BUCKET_VALUE_TYPE,
    cents,
    normalized_symbol,
    period_label,
    trade_value,
)
from realgains.operators.ledger import BUY, SELL, sell_trades


def preview(df: DataFrame, by: Sequence[str], n: int = 100) -> DataFrame:
    """The first ``n`` rows in ascending order of ``by`` (NULLs first)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in by]).limit(n)


def undated_gains(dated: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Per key and term, the lines without a date (taxed at the later rate)."""
    return (
        dated.where(F.col("trade_date").isNull())
        .groupBy(*keys, "type")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sell_value").cast(AMOUNT_SUM_TYPE).alias("total_sell_value"),
            F.sum("realized_pnl").cast(AMOUNT_SUM_TYPE).alias("total_realized_profit_and_loss"),
        )
    )


def gains_by_month(dated: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Realized P&L per key, month of the sale date (NULL when undated) and term."""
    return (
        dated.withColumn("month", F.trunc("trade_date", "month"))
        .groupBy(*keys, "month", "type")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("sell_value").cast(AMOUNT_SUM_TYPE).alias("total_sell_value"),
            F.sum("realized_pnl").cast(AMOUNT_SUM_TYPE).alias("total_realized_profit_and_loss"),
        )
    )


def top_gain_symbols(statements: DataFrame, k: int = 5, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Per key, the ``k`` statement symbols with the largest summed realized P&L."""
    per_symbol = statements.groupBy(*keys, "symbol").agg(
        F.sum("realized_pnl").cast(AMOUNT_SUM_TYPE).alias("realized_pnl")
    )
    w = Window.partitionBy(*keys).orderBy(F.col("realized_pnl").desc_nulls_last(), F.col("symbol").asc())
    ranked = per_symbol.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(*keys, "rank", "symbol", "realized_pnl")


def _sell_values(ledger: DataFrame, marker: str = BE_MARKER) -> DataFrame:
    return sell_trades(ledger).withColumn("symbol", normalized_symbol("symbol", marker)).withColumn(
        "value", cents(trade_value())
    )


def top_sell_symbols(ledger: DataFrame, k: int = 20, marker: str = BE_MARKER) -> DataFrame:
    """The ``k`` symbols with the largest total sell value over all accounts.

    The global top-k is a ``TakeOrderedAndProject``: each partition keeps its
    own k best, and only those reach the final task.
    """
    per_symbol = _sell_values(ledger, marker).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("sells"),
        F.sum("value").cast(BUCKET_VALUE_TYPE).alias("total_sell_value"),
    )
    order = [F.col("total_sell_value").desc_nulls_last(), F.col("symbol").asc()]
    top = per_symbol.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "symbol", "sells", "total_sell_value")


def account_activity(ledger: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS, marker: str = BE_MARKER) -> DataFrame:
    """Per key: rows by side, distinct normalized symbols and the trading-date span."""
    side = F.col("trade_type")
    return (
        ledger.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(side == F.lit(SELL), F.lit(1))).alias("sell_rows"),
            F.count(F.when(side == F.lit(BUY), F.lit(1))).alias("buy_rows"),
            F.count_distinct(normalized_symbol("symbol", marker)).alias("distinct_symbols"),
            F.min("trade_date").alias("first_trade_date"),
            F.max("trade_date").alias("last_trade_date"),
        )
        .withColumn("other_rows", F.col("rows") - F.col("sell_rows") - F.col("buy_rows"))
        .select(*keys, "rows", "sell_rows", "buy_rows", "other_rows", "distinct_symbols",
                "first_trade_date", "last_trade_date")
    )


def daily_sell_value(ledger: DataFrame, rule: PeriodRule = STRICT_RULE) -> DataFrame:
    """Per trading day: period, sells, distinct accounts and rounded sell value."""
    sells = sell_trades(ledger).where(F.col("trade_date").isNotNull()).withColumn("value", cents(trade_value()))
    return (
        sells.groupBy("trade_date")
        .agg(
            F.count(F.lit(1)).alias("sells"),
            F.count_distinct("account_id").alias("accounts"),
            F.sum("value").cast(BUCKET_VALUE_TYPE).alias("total_sell_value"),
        )
        .withColumn("date_group", period_label("trade_date", rule))
        .select("trade_date", "date_group", "sells", "accounts", "total_sell_value")
    )


def cutoff_day_sells(ledger: DataFrame, day: dt.date, keys: Sequence[str] = ACCOUNT_KEYS,
                     marker: str = BE_MARKER) -> DataFrame:
    """Sells dated on ``day`` per key and normalized symbol."""
    sells = _sell_values(ledger.where(F.col("trade_date") == F.lit(day)), marker)
    return sells.groupBy(*keys, "symbol").agg(
        F.count(F.lit(1)).alias("sells"),
        F.sum("value").cast(BUCKET_VALUE_TYPE).alias("total_sell_value"),
    )


def straddling_symbols(buckets: DataFrame, rule: PeriodRule = STRICT_RULE,
                       keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Key and symbol pairs with a dated Before bucket and a dated After bucket."""
    dated = F.col("last_trade_date").isNotNull()
    before = dated & (F.col("date_group") == F.lit(rule.before_label))
    after = dated & (F.col("date_group") == F.lit(rule.after_label))

    def pick(cond, col):
        return F.max(F.when(cond, F.col(col)))

    per_symbol = buckets.groupBy(*keys, "symbol").agg(
        pick(before, "last_trade_date").alias("before_last_date"),
        pick(after, "last_trade_date").alias("after_last_date"),
        pick(before, "total_trade_value").alias("before_value"),
        pick(after, "total_trade_value").alias("after_value"),
        pick(before, "count").alias("before_count"),
        pick(after, "count").alias("after_count"),
    )
    return per_symbol.where(F.col("before_last_date").isNotNull() & F.col("after_last_date").isNotNull())


def dating_method_summary(dated: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Per key, term and match method: lines, sell value and net P&L so dated."""
    return dated.groupBy(*keys, "type", "match_method").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sell_value").cast(AMOUNT_SUM_TYPE).alias("total_sell_value"),
        F.sum("realized_pnl").cast(AMOUNT_SUM_TYPE).alias("total_realized_profit_and_loss"),
    )


__all__ = [
    "account_activity",
    "dating_method_summary",
    "cutoff_day_sells",
    "daily_sell_value",
    "gains_by_month",
    "preview",
    "straddling_symbols",
    "top_gain_symbols",
    "top_sell_symbols",
    "undated_gains",
]
