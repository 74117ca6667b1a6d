"""Column expressions shared by the operators; all are built-in Spark functions."""

from realgains.functions.columns import (
    cents,
    normalized_symbol,
    period_label,
    rate_label,
    trade_value,
    utc_day,
)

__all__ = [
    "cents",
    "normalized_symbol",
    "period_label",
    "rate_label",
    "trade_value",
    "utc_day",
]
