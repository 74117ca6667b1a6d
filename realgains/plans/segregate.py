"""Segregate realized gains: give every statement line a sale date and period.

Two plans compute the same rows:

``segregate_gains_stepwise``
    The rules one join at a time (exact match, unmatched lines, fallback,
    residuals, long-term match, union). Easy to audit; used as the reference
    for the fused plan in tests.

``segregate_gains`` (default)
    Aggregates the ledger once into one row per account and symbol holding
    both period buckets and the symbol totals, joins short-term lines to it on
    account and symbol, and evaluates the exact match and the fallback as
    array expressions on the joined row. Residuals are then aggregated per
    account, symbol and rounded amount, so a long-term line meets each
    distinct residual amount once, and repeats are restored by exploding a
    count. The ledger, by far the largest input, is read and shuffled once;
    statement lines are shuffled on their join keys only.

Every grouping and join is prefixed by ``keys`` (default ``account_id``), so
one job dates any number of accounts and no rule crosses accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realgains.config import ACCOUNT_KEYS, BE_MARKER, LONG_TERM, SHORT_TERM, STRICT_RULE, PeriodRule
from realgains.functions.columns import cents, period_label, same_amount
from realgains.operators.ledger import sell_buckets, symbol_buckets_wide, symbol_totals
from realgains.operators.matching import (
    VALUE_COLUMNS,
    fallback_short_term,
    long_term_lines,
    match_long_term,
    match_short_term,
    residual_totals,
    short_term_lines,
    unmatched_short_term,
)

RESULT_COLUMNS = [*VALUE_COLUMNS, "trade_date", "date_group", "type"]
RESULT_COLUMNS_WITH_KEYS = ["account_id", *RESULT_COLUMNS]

EXACT = "exact"
FALLBACK = "fallback"
RESIDUAL = "residual"
UNDATED = "undated"


def _result(df: DataFrame, keys: Sequence[str], term: str | None, diagnostics: bool) -> DataFrame:
    cols = [*keys, *VALUE_COLUMNS, "trade_date", "date_group"]
    out = [F.col(c) for c in cols]
    out.append(F.lit(term).alias("type") if term else F.col("type"))
    if diagnostics:
        out.append(F.col("match_method"))
    return df.select(*out)


def segregate_gains_stepwise(
    ledger: DataFrame,
    statements: DataFrame,
    rule: PeriodRule = STRICT_RULE,
    keys: Sequence[str] = ACCOUNT_KEYS,
    marker: str = BE_MARKER,
    diagnostics: bool = False,
) -> DataFrame:
    """Date statement lines by composing the matching operators one by one."""
    buckets = sell_buckets(ledger, rule, keys, marker)
    totals = symbol_totals(buckets, keys)
    st = short_term_lines(statements)
    lt = long_term_lines(statements)

    exact = match_short_term(st, buckets, keys).withColumn("match_method", F.lit(EXACT))
    unmatched = unmatched_short_term(st, buckets, keys)
    fallback = fallback_short_term(unmatched, totals, rule, keys).withColumn(
        "match_method", F.when(F.col("trade_date").isNull(), UNDATED).otherwise(FALLBACK)
    )
    residuals = residual_totals(totals, unmatched, keys)
    dated_lt = match_long_term(lt, residuals, rule, keys).withColumn(
        "match_method", F.when(F.col("trade_date").isNull(), UNDATED).otherwise(RESIDUAL)
    )
    return (
        _result(dated_lt, keys, LONG_TERM, diagnostics)
        .unionByName(_result(exact, keys, SHORT_TERM, diagnostics))
        .unionByName(_result(fallback, keys, SHORT_TERM, diagnostics))
    )


def _candidate(keep: Column, date: Column, group: Column, method: Column) -> Column:
    return F.struct(
        keep.alias("keep"),
        date.alias("trade_date"),
        group.alias("date_group"),
        method.alias("match_method"),
    )


def date_short_term(
    st: DataFrame,
    wide: DataFrame,
    rule: PeriodRule = STRICT_RULE,
    keys: Sequence[str] = ACCOUNT_KEYS,
) -> DataFrame:
    """Short-term lines full-outer-joined to their symbol's buckets, with the dating outcome.

    One row per short-term line (``_line`` true) plus one row per symbol with
    sells but no short-term line. Line rows carry ``_matched`` (some bucket
    total equals the sell value) and ``_dates``: the dated buckets matched, or
    the fallback when none matched. A matched line whose buckets all lack a
    date gets an empty ``_dates`` and is dropped when exploded. Every later
    step reads this one join, so the ledger aggregate behind ``wide`` is
    computed and shuffled once.
    """
    w = wide.select(
        *keys, "symbol", "before_value", "before_last_date", "after_value", "after_last_date",
        "past_trade_date", "total_trade_value", "last_trade_date",
        F.lit(True).alias("_has_totals"),
    )
    j = st.select("*", F.lit(True).alias("_line")).join(w, [*keys, "symbol"], "full_outer")
    hit_before = F.coalesce(same_amount("before_value", "sell_value"), F.lit(False))
    hit_after = F.coalesce(same_amount("after_value", "sell_value"), F.lit(False))
    matched = hit_before | hit_after
    before = _candidate(
        hit_before & F.col("before_last_date").isNotNull(), F.col("before_last_date"),
        F.lit(rule.before_label), F.lit(EXACT),
    )
    after = _candidate(
        hit_after & F.col("after_last_date").isNotNull(), F.col("after_last_date"),
        F.lit(rule.after_label), F.lit(EXACT),
    )
    past = F.col("past_trade_date")
    fallback = _candidate(
        F.lit(True), past, period_label(past, rule),
        F.when(past.isNull(), F.lit(UNDATED)).otherwise(F.lit(FALLBACK)),
    )
    no_line = F.slice(F.array(fallback), 1, 0)
    dates = (
        F.when(F.col("_line").isNull(), no_line)
        .when(matched, F.filter(F.array(before, after), lambda x: x["keep"]))
        .otherwise(F.array(fallback))
    )
    unmatched = F.col("_line").isNotNull() & ~matched & F.col("_has_totals").isNotNull()
    return j.withColumns({"_matched": matched, "_dates": dates, "_unmatched": unmatched})


def short_term_rows(dated_st: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The line rows of ``date_short_term``, one per date found (none for lost lines)."""
    return dated_st.select(*columns, F.explode("_dates").alias("_d")).select(
        *columns,
        F.col("_d.trade_date").alias("trade_date"),
        F.col("_d.date_group").alias("date_group"),
        F.col("_d.match_method").alias("match_method"),
    )


def residual_amounts(dated_st: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Residual sell totals per key, symbol and amount in cents, with multiplicity.

    Each unmatched short-term line of a symbol with totals contributes its
    own residual (total minus its sell value); a symbol with none contributes
    its total once. Equal residuals are counted, not repeated, so the long-term
    join touches each distinct amount once however many lines produced it.
    Both aggregations group by key and symbol first, which the full outer
    join already partitions by, so they add no shuffle of their own. They
    filter only after aggregating, so all readers of the join share one plan
    of it and the ledger aggregate behind it is computed once.
    """
    unmatched = F.col("_unmatched")
    from_lines = dated_st.groupBy(
        *keys, "symbol", F.when(unmatched, cents(F.col("total_trade_value") - F.col("sell_value"))).alias("_rkey")
    ).agg(
        F.count(F.when(unmatched, F.lit(1))).alias("_n"),
        F.max("last_trade_date").alias("_last"),
    ).where(F.col("_n") > 0)
    per_symbol = dated_st.groupBy(*keys, "symbol").agg(
        F.count(F.when(unmatched, F.lit(1))).alias("_lines"),
        F.max("_has_totals").alias("_has_totals"),
        F.max("total_trade_value").alias("_total"),
        F.max("last_trade_date").alias("_last"),
    )
    whole = per_symbol.where(F.col("_has_totals") & (F.col("_lines") == 0)).select(
        *keys, "symbol", cents("_total").alias("_rkey"), F.lit(1).cast("bigint").alias("_n"), "_last"
    )
    return from_lines.unionByName(whole)


def date_long_term(
    lt: DataFrame,
    residuals: DataFrame,
    rule: PeriodRule = STRICT_RULE,
    keys: Sequence[str] = ACCOUNT_KEYS,
) -> DataFrame:
    """Long-term lines dated by matching residual amounts, one row per residual."""
    r = residuals.where(F.col("_rkey").isNotNull())
    cond = [lt[k] == r[k] for k in keys]
    cond += [lt["symbol"] == r["symbol"], same_amount(cents(lt["sell_value"]), r["_rkey"])]
    j = lt.join(r, cond, "left").select(*[lt[c] for c in lt.columns], r["_n"], r["_last"])
    copies = F.explode(F.array_repeat(F.lit(0), F.coalesce(F.col("_n"), F.lit(1)).cast("int")))
    last = F.col("_last")
    return j.select(
        "*",
        copies.alias("_copy"),
    ).select(
        *lt.columns,
        last.alias("trade_date"),
        period_label(last, rule).alias("date_group"),
        F.when(F.col("_n").isNull() | last.isNull(), F.lit(UNDATED)).otherwise(F.lit(RESIDUAL)).alias("match_method"),
    )


def segregate_gains(
    ledger: DataFrame,
    statements: DataFrame,
    rule: PeriodRule = STRICT_RULE,
    keys: Sequence[str] = ACCOUNT_KEYS,
    marker: str = BE_MARKER,
    diagnostics: bool = False,
) -> DataFrame:
    """Date every statement line against the ledger's sell buckets.

    Returns the statement columns, ``trade_date``, ``date_group`` and
    ``type`` (the holding term), plus ``match_method`` when ``diagnostics``.
    """
    wide = symbol_buckets_wide(ledger, rule, keys, marker)
    return segregate_from_wide(wide, statements, rule, keys, diagnostics)


def segregate_from_wide(
    wide: DataFrame,
    statements: DataFrame,
    rule: PeriodRule = STRICT_RULE,
    keys: Sequence[str] = ACCOUNT_KEYS,
    diagnostics: bool = False,
) -> DataFrame:
    """Date statement lines given the per-symbol bucket rows of ``symbol_buckets_wide``."""
    st = short_term_lines(statements)
    lt = long_term_lines(statements)
    dated_st = date_short_term(st, wide, rule, keys)
    st_rows = short_term_rows(dated_st, st.columns)
    lt_rows = date_long_term(lt, residual_amounts(dated_st, keys), rule, keys)
    return _result(lt_rows, keys, LONG_TERM, diagnostics).unionByName(
        _result(st_rows, keys, SHORT_TERM, diagnostics)
    )


__all__ = [
    "EXACT",
    "FALLBACK",
    "RESIDUAL",
    "RESULT_COLUMNS",
    "RESULT_COLUMNS_WITH_KEYS",
    "UNDATED",
    "date_long_term",
    "date_short_term",
    "residual_amounts",
    "segregate_from_wide",
    "segregate_gains",
    "segregate_gains_stepwise",
    "short_term_rows",
]
