"""Step-by-step matching of statement lines against sell buckets.

These operators state each dating rule on its own, as joins of statement lines
with buckets, symbol totals and residuals. ``realgains.plans.segregate``
composes them, and also offers a fused plan with the same result that scans
and shuffles the ledger only once.

Rules kept on purpose, because they define the statement dating:

* a short-term line matches a bucket when its sell value equals the bucket's
  rounded total exactly, so a value with a third or fourth decimal never does;
* a line matching two buckets is emitted twice, and a line matching only a
  bucket without any date is dropped;
* an unmatched short-term line takes the last sell of its symbol's earliest
  dated period, so a sale straddling the cut-off goes wholly to Before;
* only unmatched short-term lines are subtracted from the symbol totals, one
  residual per line, and long-term lines match residuals after rounding both
  sides to cents; a long-term line without a residual stays undated (After).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realgains.config import ACCOUNT_KEYS, LONG_TERM, SHORT_TERM, STRICT_RULE, PeriodRule
from realgains.functions.columns import cents, period_label, same_amount

LINE_COLUMNS = ["line_id", "account_id", "symbol", "quantity", "buy_value", "sell_value", "realized_pnl"]
VALUE_COLUMNS = ["symbol", "quantity", "buy_value", "sell_value", "realized_pnl"]
RESIDUAL_VALUE_TYPE = "decimal(38,4)"


def statement_lines(statements: DataFrame, term: str) -> DataFrame:
    """Statement lines of one holding term, repeats kept."""
    return statements.where(F.col("term") == F.lit(term))


def short_term_lines(statements: DataFrame) -> DataFrame:
    return statement_lines(statements, SHORT_TERM)


def long_term_lines(statements: DataFrame) -> DataFrame:
    return statement_lines(statements, LONG_TERM)


def _line_cols(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c != "term"]


def _exact_condition(lines: DataFrame, buckets: DataFrame, keys: Sequence[str]):
    cond = [lines[k] == buckets[k] for k in keys]
    cond.append(lines["symbol"] == buckets["symbol"])
    cond.append(same_amount(lines["sell_value"], buckets["total_trade_value"]))
    return cond


def match_short_term(st: DataFrame, buckets: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Short-term lines dated by every bucket whose total equals their sell value.

    One row per line and matching bucket that has a date: trade_date is the
    bucket's last sell and date_group its period.
    """
    b = buckets.where(F.col("last_trade_date").isNotNull()).select(
        *keys, "symbol", "total_trade_value", "last_trade_date", "date_group"
    )
    joined = st.join(b, _exact_condition(st, b, keys), "inner")
    return joined.select(
        *[st[c] for c in _line_cols(st)],
        b["last_trade_date"].alias("trade_date"),
        b["date_group"],
    )


def unmatched_short_term(st: DataFrame, buckets: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Short-term lines that equal no bucket total (a dateless bucket still counts)."""
    b = buckets.select(*keys, "symbol", "total_trade_value")
    return st.join(b, _exact_condition(st, b, keys), "left_anti")


def fallback_short_term(
    unmatched: DataFrame,
    totals: DataFrame,
    rule: PeriodRule = STRICT_RULE,
    keys: Sequence[str] = ACCOUNT_KEYS,
) -> DataFrame:
    """Unmatched short-term lines dated by their symbol's ``past_trade_date``.

    A symbol without totals leaves the date NULL, which is labelled After.
    """
    t = totals.select(*keys, "symbol", "past_trade_date")
    joined = unmatched.join(t, [*keys, "symbol"], "left")
    return joined.select(
        *[c for c in _line_cols(unmatched)],
        F.col("past_trade_date").alias("trade_date"),
        period_label("past_trade_date", rule).alias("date_group"),
    )


def residual_totals(totals: DataFrame, unmatched: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Symbol totals less each unmatched short-term line, one residual per line.

    A symbol without unmatched lines keeps one row with its totals unchanged
    (line_id NULL). Matched short-term lines are never subtracted.
    """
    u = unmatched.select(
        *keys,
        "symbol",
        "line_id",
        F.col("quantity").alias("_q"),
        F.col("sell_value").alias("_s"),
    )
    joined = totals.join(u, [*keys, "symbol"], "left")
    return joined.select(
        *keys,
        "symbol",
        "line_id",
        "last_trade_date",
        "past_trade_date",
        F.coalesce(F.col("total_quantity") - F.col("_q"), F.col("total_quantity"))
        .cast("decimal(24,4)")
        .alias("total_quantity"),
        F.coalesce(F.col("total_trade_value") - F.col("_s"), F.col("total_trade_value"))
        .cast(RESIDUAL_VALUE_TYPE)
        .alias("total_trade_value"),
    )


def match_long_term(
    lt: DataFrame,
    residuals: DataFrame,
    rule: PeriodRule = STRICT_RULE,
    keys: Sequence[str] = ACCOUNT_KEYS,
) -> DataFrame:
    """Long-term lines dated by residuals equal to them after rounding both to cents.

    One row per matching residual, dated with the symbol's latest sell; a line
    with no match gives one row with a NULL date, labelled After.
    """
    r = residuals.select(
        *keys,
        "symbol",
        cents("total_trade_value").alias("_rkey"),
        "last_trade_date",
    )
    cond = [lt[k] == r[k] for k in keys]
    cond += [lt["symbol"] == r["symbol"], same_amount(cents(lt["sell_value"]), r["_rkey"])]
    joined = lt.join(r, cond, "left")
    return joined.select(
        *[lt[c] for c in _line_cols(lt)],
        r["last_trade_date"].alias("trade_date"),
        period_label(r["last_trade_date"], rule).alias("date_group"),
    )


def with_term(df: DataFrame, term: str, name: str = "type") -> DataFrame:
    """Tag rows with a constant holding term."""
    return df.withColumn(name, F.lit(term))


def stack_statements(statements: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """All statement lines with their holding term as ``type``: the conservation baseline."""
    return statements.select(*keys, *VALUE_COLUMNS, F.col("term").alias("type"))


__all__ = [
    "LINE_COLUMNS",
    "VALUE_COLUMNS",
    "fallback_short_term",
    "long_term_lines",
    "match_long_term",
    "match_short_term",
    "residual_totals",
    "short_term_lines",
    "stack_statements",
    "statement_lines",
    "unmatched_short_term",
    "with_term",
]
