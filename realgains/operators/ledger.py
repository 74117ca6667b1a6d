"""Ledger operators: sells, periods, trade values and the sell buckets.

A *bucket* is one account's sells of one symbol in one rate period. Buckets
are the totals that statement amounts are matched against. All aggregates are
plain ``groupBy().agg()`` so Spark combines partially on the map side: a hot
symbol collapses to one partial row per input partition before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realgains.config import ACCOUNT_KEYS, BE_MARKER, STRICT_RULE, PeriodRule
from realgains.functions.columns import (
    BUCKET_VALUE_TYPE,
    QUANTITY_SUM_TYPE,
    ROUNDED_VALUE_TYPE,
    cents,
    is_before,
    normalized_symbol,
    period_label,
    trade_value,
)

SELL = "sell"
BUY = "buy"


def normalize_symbols(ledger: DataFrame, marker: str = BE_MARKER) -> DataFrame:
    """Add ``normalized_symbol``: the ledger symbol with every ``marker`` removed."""
    return ledger.withColumn("normalized_symbol", normalized_symbol("symbol", marker))


def sell_trades(ledger: DataFrame) -> DataFrame:
    """Rows whose trade_type is exactly 'sell'; other spellings and NULL are dropped."""
    return ledger.where(F.col("trade_type") == F.lit(SELL))


def with_period(df: DataFrame, date_col: str = "trade_date", rule: PeriodRule = STRICT_RULE,
                name: str = "date_group") -> DataFrame:
    """Add the rate-period label of ``date_col``."""
    return df.withColumn(name, period_label(date_col, rule))


def with_trade_value(ledger: DataFrame) -> DataFrame:
    """Add exact ``trade_value`` and ``trade_value_rounded`` (cents, half-up)."""
    return ledger.withColumn("trade_value", trade_value()).withColumn(
        "trade_value_rounded", cents("trade_value").cast(ROUNDED_VALUE_TYPE)
    )


def _bucket_value(round_trades: bool) -> Column:
    value = trade_value()
    return cents(value) if round_trades else value


def sell_buckets(
    ledger: DataFrame,
    rule: PeriodRule = STRICT_RULE,
    keys: Sequence[str] = ACCOUNT_KEYS,
    marker: str = BE_MARKER,
    round_trades: bool = True,
) -> DataFrame:
    """Per key, normalized symbol and period: count, latest date, quantity and value.

    ``total_trade_value`` sums each trade's value rounded to cents (or the exact
    values when ``round_trades`` is False). NULLs are skipped; an all-NULL
    measure is NULL.
    """
    value_type = BUCKET_VALUE_TYPE if round_trades else "decimal(38,8)"
    sells = sell_trades(ledger).select(
        *keys,
        normalized_symbol("symbol", marker).alias("symbol"),
        period_label("trade_date", rule).alias("date_group"),
        "trade_date",
        "quantity",
        _bucket_value(round_trades).alias("value"),
    )
    return sells.groupBy(*keys, "symbol", "date_group").agg(
        F.count(F.lit(1)).alias("count"),
        F.max("trade_date").alias("last_trade_date"),
        F.sum("quantity").cast(QUANTITY_SUM_TYPE).alias("total_quantity"),
        F.sum("value").cast(value_type).alias("total_trade_value"),
    )


def symbol_totals(buckets: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Whole-year totals per key and symbol from its Before and After buckets.

    ``past_trade_date`` is the smaller bucket date: the last sell of the
    earliest period that has dated sells, not the first sell.
    """
    return buckets.groupBy(*keys, "symbol").agg(
        F.max("last_trade_date").alias("last_trade_date"),
        F.min("last_trade_date").alias("past_trade_date"),
        F.sum("total_quantity").cast(QUANTITY_SUM_TYPE).alias("total_quantity"),
        F.sum("total_trade_value").cast(BUCKET_VALUE_TYPE).alias("total_trade_value"),
    )


def symbol_buckets_wide(
    ledger: DataFrame,
    rule: PeriodRule = STRICT_RULE,
    keys: Sequence[str] = ACCOUNT_KEYS,
    marker: str = BE_MARKER,
) -> DataFrame:
    """Both buckets of a key and symbol side by side, in one aggregation.

    One row per key and normalized symbol with sells: ``before_*`` and
    ``after_*`` hold each bucket's count, latest date, quantity and rounded
    value (count 0 and NULL measures when the bucket is empty), followed by
    the symbol totals. The output is hash-partitioned by key and symbol, so
    statement lines joined on those columns reuse it without a second
    shuffle of the ledger.
    """
    sells = sell_trades(ledger).select(
        *keys,
        normalized_symbol("symbol", marker).alias("symbol"),
        is_before("trade_date", rule).alias("_before"),
        "trade_date",
        "quantity",
        cents(trade_value()).alias("value"),
    )
    before = F.col("_before")
    after = ~F.col("_before")
    wide = sells.groupBy(*keys, "symbol").agg(
        F.count(F.when(before, F.lit(1))).alias("before_count"),
        F.max(F.when(before, F.col("trade_date"))).alias("before_last_date"),
        F.sum(F.when(before, F.col("quantity"))).cast(QUANTITY_SUM_TYPE).alias("before_quantity"),
        F.sum(F.when(before, F.col("value"))).cast(BUCKET_VALUE_TYPE).alias("before_value"),
        F.count(F.when(after, F.lit(1))).alias("after_count"),
        F.max(F.when(after, F.col("trade_date"))).alias("after_last_date"),
        F.sum(F.when(after, F.col("quantity"))).cast(QUANTITY_SUM_TYPE).alias("after_quantity"),
        F.sum(F.when(after, F.col("value"))).cast(BUCKET_VALUE_TYPE).alias("after_value"),
    )
    return wide.select(
        "*",
        F.greatest("before_last_date", "after_last_date").alias("last_trade_date"),
        F.least("before_last_date", "after_last_date").alias("past_trade_date"),
        _null_sum("before_quantity", "after_quantity", QUANTITY_SUM_TYPE).alias("total_quantity"),
        _null_sum("before_value", "after_value", BUCKET_VALUE_TYPE).alias("total_trade_value"),
    )


def wide_from_buckets(
    buckets: DataFrame, rule: PeriodRule = STRICT_RULE, keys: Sequence[str] = ACCOUNT_KEYS
) -> DataFrame:
    """The ``symbol_buckets_wide`` layout rebuilt from long-form sell buckets."""
    before = F.col("date_group") == F.lit(rule.before_label)
    after = ~before

    def pick(cond, col):
        return F.max(F.when(cond, F.col(col)))

    wide = buckets.groupBy(*keys, "symbol").agg(
        F.coalesce(pick(before, "count"), F.lit(0)).cast("bigint").alias("before_count"),
        pick(before, "last_trade_date").alias("before_last_date"),
        pick(before, "total_quantity").cast(QUANTITY_SUM_TYPE).alias("before_quantity"),
        pick(before, "total_trade_value").cast(BUCKET_VALUE_TYPE).alias("before_value"),
        F.coalesce(pick(after, "count"), F.lit(0)).cast("bigint").alias("after_count"),
        pick(after, "last_trade_date").alias("after_last_date"),
        pick(after, "total_quantity").cast(QUANTITY_SUM_TYPE).alias("after_quantity"),
        pick(after, "total_trade_value").cast(BUCKET_VALUE_TYPE).alias("after_value"),
    )
    return wide.select(
        "*",
        F.greatest("before_last_date", "after_last_date").alias("last_trade_date"),
        F.least("before_last_date", "after_last_date").alias("past_trade_date"),
        _null_sum("before_quantity", "after_quantity", QUANTITY_SUM_TYPE).alias("total_quantity"),
        _null_sum("before_value", "after_value", BUCKET_VALUE_TYPE).alias("total_trade_value"),
    )


def _null_sum(a: str, b: str, typ: str) -> Column:
    """a + b skipping NULLs, NULL only when both are NULL (like SUM over two rows)."""
    both_null = F.col(a).isNull() & F.col(b).isNull()
    total = F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))
    return F.when(both_null, F.lit(None)).otherwise(total).cast(typ)


def latest_trade_versions(ledger: DataFrame, in_order: bool = False) -> DataFrame:
    """One row per trade_id: the version with the greatest received_at.

    Rows equal in trade_id and received_at are identical copies, so keeping
    the maximum of the whole row struct ordered by received_at first picks
    the latest delivery and collapses exact repeats. Few trades repeat, so
    rows go to their trade's partition first and are sorted only there. With
    ``in_order`` each partition holds a range of trade numbers.
    """
    cols = [c for c in ledger.columns if c != "trade_id"]
    spread = ledger.repartitionByRange("trade_id") if in_order else ledger.repartition("trade_id")
    latest = spread.groupBy("trade_id").agg(
        F.max(F.struct(F.col("received_at").alias("_r"), *[F.col(c) for c in cols])).alias("_v")
    )
    return latest.select("trade_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def stale_trade_versions(ledger: DataFrame) -> DataFrame:
    """Trades delivered in two or more versions, and whether the price changed."""
    versions = ledger.groupBy("trade_id", "received_at").agg(
        F.first("price", ignorenulls=False).alias("price"),
        F.first("account_id").alias("account_id"),
    )
    per_trade = versions.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by(F.struct("price"), "received_at").alias("_first"),
        F.max_by(F.struct("price", "account_id"), "received_at").alias("_last"),
    )
    return per_trade.where(F.col("versions") >= 2).select(
        "trade_id",
        F.col("_last.account_id").alias("account_id"),
        "versions",
        "first_received_at",
        "last_received_at",
        (~F.col("_first.price").eqNullSafe(F.col("_last.price"))).alias("price_changed"),
    )


__all__ = [
    "BUY",
    "SELL",
    "latest_trade_versions",
    "normalize_symbols",
    "sell_buckets",
    "sell_trades",
    "stale_trade_versions",
    "symbol_buckets_wide",
    "symbol_totals",
    "wide_from_buckets",
    "with_period",
    "with_trade_value",
]
