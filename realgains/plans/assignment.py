"""Give each statement line the single sells that make up its amount, no sell to two lines.

Sells of a security are laid out in trade order with running totals, so a run
of sells with a line's amount is found by one equality join: for each sell that
may start it, the running total at which it must end. Only runs that match are
then dealt out, line by line.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from realgains.config import ACCOUNT_KEYS, STRICT_RULE, PeriodRule
from realgains.functions.columns import MATCH_TYPE, TAX_TYPE
from realgains.operators.ledger import latest_trade_versions
from realgains.operators.securities import with_security
from realgains.plans.subsets import FAR_DAY, SELL_COLUMNS, running_totals
from realgains.sources.sinks import save

#: Lines dealt with in one call; a security has few, and a call for each would take longer than the dealing.
LOT_LINES = 5_000


def deal_runs(runs: pd.DataFrame, security: Sequence[str] = ()) -> pd.DataFrame:
    """Lines choose in turn, the greatest amount first: the earliest and then shortest run of which no sell is taken.

    ``runs`` are matching runs (``line_id``, ``amount``, ``first``, ``last``) of one account's security, or of several
    told apart by the columns ``security``.
    """
    by = list(security)
    order = runs.sort_values([*by, "amount", "line_id", "first", "last"], ascending=[True] * len(by) + [False, True, True, True])
    other = (order[by] != order[by].shift()).any(axis=1)
    starts, ends, chosen = [], [], []  # taken runs in order of their place; they never overlap
    done = None
    for new, line, first, last in zip(other, order["line_id"], order["first"], order["last"], strict=True):
        if new:
            starts, ends, done = [], [], None
        if line == done:
            continue
        at = bisect_left(ends, first)  # the first taken run that does not end before this one starts
        if at == len(ends) or starts[at] > last:
            starts.insert(at, first)
            ends.insert(at, last)
            chosen.append((line, first, last))
            done = line
    return pd.DataFrame(chosen, columns=["line_id", "first", "last"])


def assign_sells_to_lines(
    ledger: DataFrame, statements: DataFrame, identities: DataFrame, rule: PeriodRule = STRICT_RULE, keys: Sequence[str] = ACCOUNT_KEYS
) -> DataFrame:
    """Date every distinct statement line by a run of sells whose values add up to its sell value.

    ``identities`` tells which security a symbol names. Sells without a price
    or quantity take no part. Lines without a run have 0 ``sells`` and no
    dates or values; ``before_value`` and ``after_value`` split the others'
    amounts at the cut-off.
    """
    sym = [*keys, "symbol"]
    latest = latest_trade_versions(ledger.select(*keys, *SELL_COLUMNS))
    valued = latest.where(F.col("price").isNotNull() & F.col("quantity").isNotNull())
    totals = save(running_totals(with_security(valued, identities), rule, keys, marker=""), "sell-totals")  # read several times below
    lines = with_security(statements.dropDuplicates(["line_id"]), identities).withColumn("_amount", F.col("sell_value").cast(MATCH_TYPE))
    starts = totals.select(*sym, F.col("position").alias("first"), (F.col("upto") - F.col("value")).cast(MATCH_TYPE).alias("_from"))
    ends = totals.select(*sym, F.col("position").alias("last"), F.col("upto").alias("_to"))
    wanted = lines.select("line_id", *sym, "_amount").join(starts, sym).withColumn("_to", (F.col("_from") + F.col("_amount")).cast(MATCH_TYPE))
    runs = wanted.join(ends, [*sym, "_to"]).where(F.col("last") >= F.col("first"))
    offered = runs.select(*sym, "line_id", "first", "last", F.col("_amount").alias("amount"))
    schema = T.StructType([lines.schema["line_id"], T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
    lots = 1 + lines.count() // LOT_LINES
    lot = F.pmod(F.xxhash64(*sym), F.lit(lots)).alias("lot")
    chosen = offered.groupBy(lot).applyInPandas(lambda runs: deal_runs(runs, sym), schema)

    day = F.nullif("_day", F.lit(FAR_DAY).cast("date"))
    first = totals.select(*sym, F.col("position").alias("first"), day.alias("first_date"), (F.col("upto_before") - F.col("before_value")).alias("_before"))
    dated = totals.groupBy(*sym).agg(F.max(day).alias("_latest"))  # undated sells come last
    last = totals.select(*sym, F.col("position").alias("last"), day.alias("last_date"), "upto_before")
    found = lines.select("line_id", *sym).join(chosen, "line_id").join(first, [*sym, "first"]).join(last, [*sym, "last"]).join(dated, sym)
    before = (F.col("upto_before") - F.col("_before")).cast(TAX_TYPE)
    values = found.select(
        "line_id", (F.col("last") - F.col("first") + 1).alias("sells"), "first_date",
        F.when(F.col("first_date").isNotNull(), F.coalesce("last_date", "_latest")).alias("last_date"), before.alias("before_value"),
    )
    return lines.join(values, "line_id", "left").select(
        "line_id", *keys, F.col("symbol").alias("security"), "term", "sell_value", F.coalesce("sells", F.lit(0)).cast("bigint").alias("sells"),
        "first_date", "last_date", "before_value", (F.col("sell_value") - F.col("before_value")).cast(TAX_TYPE).alias("after_value"),
    )


__all__ = ["assign_sells_to_lines", "deal_runs"]
