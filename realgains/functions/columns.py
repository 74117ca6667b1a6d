"""Scalar column expressions.

Each function returns a ``Column`` built only from ``pyspark.sql.functions``, so
it stays inside whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from realgains.config import BE_MARKER, STRICT_RULE, PeriodRule

# Types of exact money arithmetic. A trade value is price(14,4) * quantity(14,4).
TRADE_VALUE_TYPE = "decimal(29,8)"
ROUNDED_VALUE_TYPE = "decimal(29,2)"
BUCKET_VALUE_TYPE = "decimal(38,2)"
QUANTITY_SUM_TYPE = "decimal(24,4)"
AMOUNT_SUM_TYPE = "decimal(28,4)"
TAX_TYPE = "decimal(28,2)"
RATE_TYPE = "decimal(5,4)"
# Common type for comparing a statement amount (18,4) with a bucket total
# (38,2). Spark's own coercion of that pair casts the 4-decimal side down to 2
# decimals, which would make 100.0039 equal 100.00; casting both sides to
# (38,4) keeps the comparison exact.
MATCH_TYPE = "decimal(38,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_symbol(symbol: Column | str = "symbol", marker: str = BE_MARKER) -> Column:
    """Remove every occurrence of ``marker``, left to right without overlap.

    Case and white space are kept, so only the exact marker text goes away.
    """
    return F.replace(_col(symbol), F.lit(marker), F.lit(""))


def period_label(date: Column | str, rule: PeriodRule = STRICT_RULE) -> Column:
    """Before label when the date falls before the cut-off, otherwise After.

    A NULL date fails the comparison and is therefore After.
    """
    d = _col(date)
    cutoff = F.lit(rule.cutoff)
    before = d <= cutoff if rule.inclusive else d < cutoff
    return F.when(before, F.lit(rule.before_label)).otherwise(F.lit(rule.after_label))


def is_before(date: Column | str, rule: PeriodRule = STRICT_RULE) -> Column:
    """True when the date is in the earlier period, False otherwise (NULL too)."""
    d = _col(date)
    cutoff = F.lit(rule.cutoff)
    return F.coalesce(d <= cutoff if rule.inclusive else d < cutoff, F.lit(False))


def trade_value(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Exact price times quantity, eight decimals; NULL when either is NULL."""
    return (_col(price) * _col(quantity)).cast(TRADE_VALUE_TYPE)


def cents(value: Column | str) -> Column:
    """Round half away from zero to two decimals (decimal rounding is HALF_UP)."""
    return F.round(_col(value), 2)


def same_amount(a: Column | str, b: Column | str) -> Column:
    """Exact equality of two decimal amounts of different scales."""
    return _col(a).cast(MATCH_TYPE) == _col(b).cast(MATCH_TYPE)


def rate_label(rate: Column | str) -> Column:
    """Percent text of a rate as a printed double: 0.15 -> '15.0%', 0.125 -> '12.5%'."""
    pct = F.round(_col(rate) * F.lit(100), 2).cast("double").cast("string")
    return F.concat(pct, F.lit("%"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))
