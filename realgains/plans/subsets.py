"""Date statement lines by the individual sells that make up their amount.

Bucket matching dates a line only when its amount equals a whole period's
total, so a sale spanning the cut-off lands wholly in one period. Here each
line is matched to a run of single sells of its account and symbol in trade
order (date, then trade id): the oldest sells whose rounded values add up
exactly to its sell value (a prefix, as first-in-first-out selling realizes
them), or else the newest ones (a suffix), or else the only run in between
with that sum. The matched run tells how much of the line was sold before the
cut-off, and the line's P&L is split between the periods in proportion to
sell value.

Running totals are computed in two levels so a hot symbol is not funnelled
through one task: a small per-day aggregate gives each trading day its
offset, and running sums within a day add to it. Matching is one equi-join
of line amounts with both running totals of every sell. For a line left over,
each sell of its symbol is a possible start, and a second equi-join looks up
the running total at which such a run must end; pairs of sells are never
enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realgains.config import ACCOUNT_KEYS, BE_MARKER, STRICT_RULE, PeriodRule
from realgains.functions.columns import BUCKET_VALUE_TYPE, MATCH_TYPE, cents, is_before, normalized_symbol, trade_value
from realgains.operators.ledger import latest_trade_versions, sell_trades
from realgains.sources.sinks import save

FAR_DAY = "9999-12-31"
#: Columns of the ledger that running totals use, besides the keys.
SELL_COLUMNS = ["trade_id", "received_at", "symbol", "trade_type", "trade_date", "quantity", "price"]


def running_totals(
    ledger: DataFrame, rule: PeriodRule = STRICT_RULE, keys: Sequence[str] = ACCOUNT_KEYS, marker: str = BE_MARKER
) -> DataFrame:
    """Per sell: running value from the oldest sell (``upto``) and from the newest (``from_end``).

    Also the running before-cut-off value in both directions, the position
    from either end, and the symbol's first and last trade dates. Sells
    without a date sort after all dated sells. A trade delivered more than
    once counts once, in its latest version.
    """
    needed = ledger.select(*keys, *SELL_COLUMNS)  # all columns given are moved to find the latest version
    sells = sell_trades(latest_trade_versions(needed)).select(
        *keys,
        normalized_symbol("symbol", marker).alias("symbol"),
        "trade_id",
        "trade_date",
        F.coalesce("trade_date", F.lit(FAR_DAY).cast("date")).alias("_day"),
        F.coalesce(cents(trade_value()), F.lit(0)).cast(BUCKET_VALUE_TYPE).alias("value"),
        is_before("trade_date", rule).alias("_before"),
    ).withColumn("before_value", F.when(F.col("_before"), F.col("value")).otherwise(F.lit(0)).cast(BUCKET_VALUE_TYPE))
    sym = [*keys, "symbol"]
    days = sells.groupBy(*sym, "_day").agg(
        F.sum("value").alias("_dv"), F.sum("before_value").alias("_db"), F.count(F.lit(1)).alias("_dn")
    )
    by_day = Window.partitionBy(*sym).orderBy("_day")
    whole = Window.partitionBy(*sym)
    days = days.select(
        *sym, "_day",
        (F.sum("_dv").over(by_day) - F.col("_dv")).alias("_off_v"),
        (F.sum("_db").over(by_day) - F.col("_db")).alias("_off_b"),
        (F.sum("_dn").over(by_day) - F.col("_dn")).alias("_off_n"),
        F.sum("_dv").over(whole).alias("_tot_v"),
        F.sum("_db").over(whole).alias("_tot_b"),
        F.sum("_dn").over(whole).alias("_tot_n"),
        F.min("_day").over(whole).alias("first_day"),
        F.max("_day").over(whole).alias("last_day"),
    )
    in_day = Window.partitionBy(*sym, "_day").orderBy("trade_id").rowsBetween(Window.unboundedPreceding, 0)
    local = sells.select(
        *sym, "_day", "trade_id", "value", "before_value",
        F.sum("value").over(in_day).alias("_lv"),
        F.sum("before_value").over(in_day).alias("_lb"),
        F.count(F.lit(1)).over(in_day).alias("_ln"),
    )
    joined = local.join(days, [*sym, "_day"], "inner")
    upto = F.col("_off_v") + F.col("_lv")
    upto_before = F.col("_off_b") + F.col("_lb")
    position = F.col("_off_n") + F.col("_ln")
    return joined.select(
        *sym, "trade_id", "_day", "value", "before_value",
        upto.cast(MATCH_TYPE).alias("upto"),
        upto_before.cast(MATCH_TYPE).alias("upto_before"),
        position.alias("position"),
        (F.col("_tot_v") - upto + F.col("value")).cast(MATCH_TYPE).alias("from_end"),
        (F.col("_tot_b") - upto_before + F.col("before_value")).cast(MATCH_TYPE).alias("from_end_before"),
        (F.col("_tot_n") - position + 1).alias("position_from_end"),
        "first_day", "last_day",
    )


def _end_runs(lines: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per line id: the shortest matching prefix, else the shortest matching suffix.

    Each sell offers two candidate amounts (its running total from the oldest
    sell and from the newest), so one equi-join on key, symbol and amount
    finds both kinds of run.
    """
    sym = [*keys, "symbol"]

    def candidate(rank: int, amount: str, sells: str, before: str, first: str, last: str) -> Column:
        run = F.struct(
            F.lit(rank).alias("rank"), F.col(sells).alias("sells"), F.col(before).alias("before_value"),
            F.col(first).alias("first_day"), F.col(last).alias("last_day"),
        )
        return F.struct(F.col(amount).alias("_amount"), run.alias("_run"))

    candidates = totals.select(*sym, F.inline(F.array(
        candidate(0, "upto", "position", "upto_before", "first_day", "_day"),
        candidate(1, "from_end", "position_from_end", "from_end_before", "_day", "last_day"),
    )))
    return lines.join(candidates, [*sym, "_amount"]).groupBy("line_id").agg(F.min("_run").alias("_run")).select(
        "line_id", F.when(F.col("_run.rank") == 0, "prefix").otherwise("suffix").alias("match"), *_run_columns("_run")
    )


def _inner_runs(lines: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per line id: the run of sells, starting anywhere, that alone has the line's amount.

    Sells without value neither start nor end a run, so they make no second one.
    """
    sym = [*keys, "symbol"]
    edges = totals.where(F.col("value") != 0)
    starts = edges.select(
        *sym, F.col("position").alias("_first"), F.col("_day").alias("first_day"),
        (F.col("upto") - F.col("value")).alias("_from"), (F.col("upto_before") - F.col("before_value")).alias("_from_before"),
    )
    wanted = lines.join(starts, sym).withColumn("_to", (F.col("_from") + F.col("_amount")).cast(MATCH_TYPE))
    ends = edges.select(
        *sym, F.col("upto").alias("_to"), F.col("position").alias("_last"), F.col("_day").alias("last_day"), "upto_before"
    )
    run = F.struct(
        (F.col("_last") - F.col("_first") + 1).alias("sells"), (F.col("upto_before") - F.col("_from_before")).alias("before_value"),
        "first_day", "last_day",
    )
    found = wanted.join(ends, [*sym, "_to"]).where(F.col("_last") >= F.col("_first"))
    only = found.groupBy("line_id").agg(F.count("*").alias("_runs"), F.min(run).alias("_run")).where(F.col("_runs") == 1)
    return only.select("line_id", F.lit("inner").alias("match"), *_run_columns("_run"))


def _run_columns(run: str) -> list[Column]:
    return [
        F.col(f"{run}.sells").cast("bigint").alias("sells"), F.col(f"{run}.before_value").cast("decimal(18,4)").alias("before_sell_value"),
        *[F.nullif(f"{run}.{day}", F.lit(FAR_DAY).cast("date")).alias(name) for day, name in (("first_day", "first_date"), ("last_day", "last_date"))],
    ]


def match_by_sell_subsets(
    ledger: DataFrame,
    statements: DataFrame,
    rule: PeriodRule = STRICT_RULE,
    keys: Sequence[str] = ACCOUNT_KEYS,
    marker: str = BE_MARKER,
) -> DataFrame:
    """Each distinct statement line with the run of sells matching it and its split.

    Columns: the line's id, account, term, symbol, sell value and P&L;
    ``match`` ('prefix', 'suffix', 'inner' or 'none'); ``sells`` in the run;
    the run's ``first_date`` and ``last_date``; ``before_sell_value`` and
    ``after_sell_value``; ``before_pnl`` and ``after_pnl`` (P&L split in
    proportion to sell value, cents, summing to the stated P&L).
    """
    totals = save(running_totals(ledger, rule, keys, marker), "sell-totals")  # read several times below
    lines = statements.dropDuplicates(["line_id"])
    amounts = lines.select("line_id", *keys, "symbol", F.col("sell_value").cast(MATCH_TYPE).alias("_amount"))
    at_ends = _end_runs(amounts, totals, keys)
    inside = _inner_runs(amounts.join(at_ends, "line_id", "left_anti"), totals, keys)
    before_pnl = cents(F.col("realized_pnl") * F.try_divide("before_sell_value", "sell_value")).cast("decimal(18,4)")
    return lines.join(at_ends.unionByName(inside), "line_id", "left").select(
        "line_id", *keys, "term", "symbol", "sell_value", "realized_pnl",
        F.coalesce("match", F.lit("none")).alias("match"), "sells", "first_date", "last_date", "before_sell_value",
        (F.col("sell_value") - F.col("before_sell_value")).cast("decimal(18,4)").alias("after_sell_value"),
        before_pnl.alias("before_pnl"),
        (F.col("realized_pnl") - before_pnl).cast("decimal(18,4)").alias("after_pnl"),
    )


def sell_run_coverage(
    ledger: DataFrame, statements: DataFrame, keys: Sequence[str] = ACCOUNT_KEYS, marker: str = BE_MARKER
) -> DataFrame:
    """Per key and symbol, the share of the ledger's sell value that lies in some line's run of sells.

    A run may start at any sell. A line takes the run that starts earliest,
    and of those the shortest; a sell in several lines' runs counts once.
    Sells without a price or quantity take no part. A run's end is found by
    its running total, one equality join per line and starting sell.
    """
    sym = [*keys, "symbol"]
    latest = latest_trade_versions(ledger.select(*keys, *SELL_COLUMNS))
    valued = latest.where(F.col("price").isNotNull() & F.col("quantity").isNotNull())
    totals = save(running_totals(valued, keys=keys, marker=marker), "sell-totals")  # read several times below
    lines = statements.dropDuplicates(["line_id"]).select("line_id", *sym, F.col("sell_value").cast(MATCH_TYPE).alias("_amount"))
    starts = totals.select(
        *sym, F.col("position").alias("_first"), (F.col("upto") - F.col("value")).cast(MATCH_TYPE).alias("_from")
    )
    wanted = lines.join(starts, sym).withColumn("_to", (F.col("_from") + F.col("_amount")).cast(MATCH_TYPE))
    ends = totals.select(*sym, F.col("position").alias("_last"), F.col("upto").alias("_to"))
    runs = (
        wanted.join(ends, [*sym, "_to"]).where(F.col("_last") >= F.col("_first"))
        .groupBy(*sym, "line_id").agg(F.min(F.struct("_first", "_last", "_from", "_to")).alias("_run"))
        .select(*sym, "_run.*")
    )
    earlier = Window.partitionBy(*sym).orderBy("_first", "_last").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max(F.struct("_last", "_to")).over(earlier)
    new_value = (
        F.when(F.col("_seen._last") >= F.col("_last"), F.lit(0))
        .when(F.col("_seen._last") >= F.col("_first"), F.col("_to") - F.col("_seen._to"))
        .otherwise(F.col("_to") - F.col("_from"))
    )
    covered = runs.withColumn("_seen", seen).groupBy(*sym).agg(
        F.count("*").alias("matched_lines"), F.sum(new_value).alias("covered_value")
    )
    counted = lines.groupBy(*sym).agg(F.count("*").alias("lines"))
    sold = totals.groupBy(*sym).agg(F.sum("value").alias("ledger_value"))
    out = sold.join(counted, sym, "full").join(covered, sym, "left").select(
        *sym,
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "matched_lines")],
        *[F.coalesce(c, F.lit(0)).cast(BUCKET_VALUE_TYPE).alias(c) for c in ("ledger_value", "covered_value")],
    )
    share = F.try_divide(F.col("covered_value").cast("double"), F.col("ledger_value").cast("double"))
    return out.withColumn("coverage", share)


__all__ = ["match_by_sell_subsets", "running_totals", "sell_run_coverage"]
