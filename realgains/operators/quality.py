"""Data-quality checks on the ledger, the statements and the dating itself.

Row rules are evaluated as one array of rule names per row and exploded, so
every rule costs one pass. Rules over groups (repeated line ids, several lines
for one symbol) are aggregations joined back by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realgains.config import ACCOUNT_KEYS, BE_MARKER, STRICT_RULE, PeriodRule
from realgains.functions.columns import AMOUNT_SUM_TYPE, MATCH_TYPE, TAX_TYPE, cents, normalized_symbol, same_amount, utc_day
from realgains.operators.ledger import BUY, SELL, latest_trade_versions, sell_trades, symbol_buckets_wide
from realgains.operators.matching import long_term_lines, short_term_lines
from realgains.plans.segregate import date_short_term, residual_amounts


def _flag(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition is true (NULL counts as false)."""
    named = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.filter(F.array(*named), lambda x: x.isNotNull())


def validate_trades(ledger: DataFrame) -> DataFrame:
    """One row per distinct trade_id, received_at and broken rule.

    Rules: trade_type not exactly 'buy' or 'sell'; trade_date missing;
    quantity or price missing or not positive; symbol with surrounding white
    space or a lower-case letter; execution instant on another UTC day than
    the trade date.
    """
    side, qty, price, sym = F.col("trade_type"), F.col("quantity"), F.col("price"), F.col("symbol")
    exec_time = F.col("order_execution_time")
    rules = [
        ("trade_type", side.isNull() | ~side.isin(BUY, SELL)),
        ("trade_date", F.col("trade_date").isNull()),
        ("quantity", qty.isNull() | (qty <= 0)),
        ("price", price.isNull() | (price <= 0)),
        ("symbol", sym.rlike(r"^\s|\s$") | sym.rlike(r"\p{Ll}")),
        (
            "execution_day",
            exec_time.isNotNull() & F.col("trade_date").isNotNull() & (utc_day(exec_time) != F.col("trade_date")),
        ),
    ]
    flagged = ledger.select("trade_id", "received_at", "account_id", F.explode(_flag(rules)).alias("rule"))
    return flagged.dropDuplicates(["trade_id", "received_at", "rule"])


def validate_statements(statements: DataFrame) -> DataFrame:
    """One row per distinct line_id and broken rule.

    Rules: realized P&L differs from sell minus buy; quantity missing or not
    positive; sell value not positive; the line id on more than one row; the
    account, term and symbol carried by more than one line id.
    """
    lines = statements.groupBy("line_id").agg(
        F.first("account_id").alias("account_id"),
        F.first("term").alias("term"),
        F.first("symbol").alias("symbol"),
        F.first("quantity").alias("quantity"),
        F.first("buy_value").alias("buy_value"),
        F.first("sell_value").alias("sell_value"),
        F.first("realized_pnl").alias("realized_pnl"),
        F.count(F.lit(1)).alias("_copies"),
    )
    per_symbol = lines.groupBy("account_id", "term", "symbol").agg(F.count(F.lit(1)).alias("_ids"))
    lines = lines.join(per_symbol, ["account_id", "term", "symbol"], "left")
    qty, sell = F.col("quantity"), F.col("sell_value")
    rules = [
        ("pnl_mismatch", ~F.col("realized_pnl").eqNullSafe(sell - F.col("buy_value"))),
        ("quantity", qty.isNull() | (qty <= 0)),
        ("sell_value", ~F.coalesce(sell > 0, F.lit(False))),
        ("repeated_line", F.col("_copies") > 1),
        ("duplicate_symbol", F.col("_ids") > 1),
    ]
    return lines.select("line_id", "account_id", "term", "symbol", F.explode(_flag(rules)).alias("rule"))


def unknown_statement_symbols(
    statements: DataFrame, ledger: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS, marker: str = BE_MARKER
) -> DataFrame:
    """Distinct statement lines whose symbol matches no normalized sell symbol of the account."""
    sold = sell_trades(ledger).select(*keys, normalized_symbol("symbol", marker).alias("symbol")).distinct()
    lines = statements.dropDuplicates(["line_id"])
    return lines.join(sold, [*keys, "symbol"], "left_anti").select(
        "line_id", *keys, "term", "symbol", "sell_value"
    )


def _named_totals(totals: DataFrame, rule: PeriodRule, keys: Sequence[str]) -> DataFrame:
    """The totals of a symbol's earlier period, its later one and both, a row each, in this ``_order``."""
    named = [
        (rule.before_label, "before_value", "before_last_date"),
        (rule.after_label, "after_value", "after_last_date"),
        ("both", "total_trade_value", "last_trade_date"),
    ]
    each = F.array(*[
        F.struct(F.lit(k).alias("_order"), F.lit(name).alias("matched_total"), F.col(value).alias("_total"), F.col(day).alias("trade_date"))
        for k, (name, value, day) in enumerate(named)
    ])
    return totals.select(*keys, F.col("symbol").alias("ledger_symbol"), F.inline(each))


def renamed_symbol_matches(
    statements: DataFrame,
    ledger: DataFrame,
    rule: PeriodRule = STRICT_RULE,
    keys: Sequence[str] = ACCOUNT_KEYS,
    marker: str = BE_MARKER,
) -> DataFrame:
    """Ledger symbols whose sell total equals the amount of a line that names a symbol never sold.

    A total is that of the earlier period, the later one, or both; the first
    equal one in this order counts. Trades count in their latest version.
    Several ``candidates`` make the proposal ambiguous.
    """
    totals = symbol_buckets_wide(latest_trade_versions(ledger), rule, keys, marker)
    amounts = _named_totals(totals, rule, keys)
    lines = statements.dropDuplicates(["line_id"]).join(totals.select(*keys, "symbol"), [*keys, "symbol"], "left_anti")
    cond = [lines[k] == amounts[k] for k in keys] + [same_amount(cents(lines["sell_value"]), amounts["_total"])]
    columns = ["line_id", *keys, "term", "symbol", "sell_value"]
    found = lines.join(amounts, cond).select(
        *[lines[c] for c in columns], "ledger_symbol", F.struct("_order", "matched_total", "trade_date").alias("_match")
    )
    first = found.groupBy(*columns, "ledger_symbol").agg(F.min("_match").alias("_match"))
    return first.select(
        *columns, "ledger_symbol", "_match.matched_total", "_match.trade_date",
        F.count("*").over(Window.partitionBy("line_id")).alias("candidates"),
    )


def near_amount_matches(
    statements: DataFrame,
    ledger: DataFrame,
    most: int = 1,
    rule: PeriodRule = STRICT_RULE,
    keys: Sequence[str] = ACCOUNT_KEYS,
    marker: str = BE_MARKER,
) -> DataFrame:
    """The ledger total that each line meets or misses by at most ``most`` rupees, and the ``gap``.

    Of several totals, one of the line's own symbol goes first, then the
    nearest. Amounts are dealt to cells ``most`` rupees wide, and a line meets
    the totals of its own cell and the two beside it.
    """
    totals = _named_totals(symbol_buckets_wide(latest_trade_versions(ledger), rule, keys, marker), rule, keys)
    amounts = totals.where(F.col("_total").isNotNull()).withColumn("_cell", F.floor(F.col("_total") / most).cast("bigint"))
    cell = F.floor(F.col("sell_value") / most).cast("bigint")
    lines = statements.dropDuplicates(["line_id"]).select(
        "line_id", *keys, "term", "symbol", "sell_value", F.explode(F.sequence(cell - 1, cell + 1)).alias("_cell")
    )
    gap = (F.col("sell_value").cast(MATCH_TYPE) - F.col("_total").cast(MATCH_TYPE)).cast(AMOUNT_SUM_TYPE)
    near = lines.join(amounts, [*keys, "_cell"]).withColumn("gap", gap).where(F.abs("gap") <= most)
    best = F.struct(
        (F.col("ledger_symbol") != F.col("symbol")).alias("other"), F.abs("gap").alias("far"), "ledger_symbol", "_order",
        "matched_total", F.col("_total").cast(TAX_TYPE).alias("total"), "gap", "trade_date",
    )
    line = ["line_id", *keys, "term", "symbol", "sell_value"]
    found = near.groupBy(*line).agg(F.min(best).alias("_best"))
    return found.select(*line, *[f"_best.{c}" for c in ("ledger_symbol", "matched_total", "total", "gap", "trade_date")])


def _dated_short_term(statements: DataFrame, ledger: DataFrame, rule: PeriodRule, keys: Sequence[str]) -> DataFrame:
    wide = symbol_buckets_wide(ledger, rule, keys)
    return date_short_term(short_term_lines(statements), wide, rule, keys)


def fanout_lines(
    statements: DataFrame, ledger: DataFrame, rule: PeriodRule = STRICT_RULE, keys: Sequence[str] = ACCOUNT_KEYS
) -> DataFrame:
    """Distinct lines that dating emits more than once per copy, with the count."""
    dated_st = _dated_short_term(statements, ledger, rule, keys)
    st = dated_st.where(F.col("_line").isNotNull()).select(
        "line_id", *keys, "term", "symbol", F.size("_dates").cast("bigint").alias("rows_per_copy")
    )
    residuals = residual_amounts(dated_st, keys).where(F.col("_rkey").isNotNull())
    lt = long_term_lines(statements)
    cond = [lt[k] == residuals[k] for k in keys]
    cond += [lt["symbol"] == residuals["symbol"], same_amount(cents(lt["sell_value"]), residuals["_rkey"])]
    lt_counts = lt.join(residuals, cond, "left").select(
        lt["line_id"], *[lt[k] for k in keys], lt["term"], lt["symbol"],
        F.coalesce(residuals["_n"], F.lit(1)).cast("bigint").alias("rows_per_copy"),
    )
    both = st.unionByName(lt_counts).where(F.col("rows_per_copy") > 1)
    return both.dropDuplicates(["line_id"])


def lost_lines(
    statements: DataFrame, ledger: DataFrame, rule: PeriodRule = STRICT_RULE, keys: Sequence[str] = ACCOUNT_KEYS
) -> DataFrame:
    """Distinct short-term lines that match only buckets without a date, and so vanish."""
    dated_st = _dated_short_term(statements, ledger, rule, keys)
    lost = dated_st.where(F.col("_line").isNotNull() & F.col("_matched") & (F.size("_dates") == 0))
    return lost.select("line_id", *keys, "symbol", "sell_value").dropDuplicates(["line_id"])


def inner_marker_symbols(ledger: DataFrame, marker: str = BE_MARKER) -> DataFrame:
    """Ledger symbols holding the marker somewhere other than as one final suffix."""
    per_symbol = ledger.groupBy("symbol").agg(F.count(F.lit(1)).alias("trade_rows"))
    suffix_cut = F.when(F.col("symbol").endswith(marker), F.expr(f"substring(symbol, 1, length(symbol) - {len(marker)})"))
    stripped = F.coalesce(suffix_cut, F.col("symbol"))
    return per_symbol.where(stripped.contains(marker)).select(
        "symbol", normalized_symbol("symbol", marker).alias("normalized_symbol"), "trade_rows"
    )


def quantity_reconciliation(
    statements: DataFrame, ledger: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS, marker: str = BE_MARKER
) -> DataFrame:
    """Statement quantity per key and symbol against the quantity the ledger sold."""
    claimed = statements.groupBy(*keys, "symbol").agg(
        F.sum("quantity").cast("decimal(24,4)").alias("statement_quantity")
    )
    sold = (
        sell_trades(ledger)
        .withColumn("symbol", normalized_symbol("symbol", marker))
        .groupBy(*keys, "symbol")
        .agg(F.sum("quantity").cast("decimal(24,4)").alias("ledger_quantity"))
    )
    joined = claimed.join(sold, [*keys, "symbol"], "left")
    return joined.withColumn(
        "difference", (F.col("statement_quantity") - F.col("ledger_quantity")).cast("decimal(25,4)")
    )


def late_trades(ledger: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Distinct deliveries received more than ``max_lag_days`` after the trade date (UTC days)."""
    lag = F.datediff(utc_day("received_at"), F.col("trade_date")).cast("int")
    late = ledger.where(F.col("trade_date").isNotNull()).withColumn("lag_days", lag).where(F.col("lag_days") > max_lag_days)
    return late.select("trade_id", "received_at", "account_id", "trade_date", "lag_days").dropDuplicates(
        ["trade_id", "received_at"]
    )


__all__ = [
    "fanout_lines",
    "inner_marker_symbols",
    "late_trades",
    "lost_lines",
    "near_amount_matches",
    "quantity_reconciliation",
    "renamed_symbol_matches",
    "unknown_statement_symbols",
    "validate_statements",
    "validate_trades",
]
