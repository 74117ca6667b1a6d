"""One identity per security, whatever symbols it went by.

Symbols name the same security if the ledger or a lot gives them the same
security code, if a notice of change names both, or if they differ only in
case, outer spaces or a series suffix. Any chain of such links counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realgains.config import BE_MARKER
from realgains.operators.components import connected_components

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_symbol(symbol: Column, marker: str = BE_MARKER) -> Column:
    """A symbol without outer spaces and one final marker, in capitals."""
    capital = F.translate(F.trim(symbol), LOWER, UPPER)
    return F.when(capital.endswith(marker), F.left(capital, F.length(capital) - len(marker))).otherwise(capital)


def security_identities(
    ledger: DataFrame, opening_lots: DataFrame, statements: DataFrame, changes: DataFrame, marker: str = BE_MARKER
) -> DataFrame:
    """The security that each symbol names: ``symbol``, ``security`` (its least symbol) and how many ``symbols`` it has.

    Empty symbols and codes link nothing. Symbols, codes and plain forms are
    the nodes of one graph, so a code with many symbols adds one link for each.
    """
    coded = ledger.select("symbol", "isin").union(opening_lots.select("symbol", "isin")).distinct()
    renamed = changes.select("old_symbol", "new_symbol").distinct()
    named = [coded.select("symbol"), statements.select("symbol"), renamed.select("old_symbol"), renamed.select("new_symbol")]
    symbols = reduce(DataFrame.union, named).where("symbol is not null").distinct()

    def node(kind: str, text: str | Column) -> Column:
        return F.concat(F.lit(kind), text)

    def filled(*columns: str) -> Column:
        return reduce(Column.__and__, [F.trim(c) != "" for c in columns])

    links = [
        coded.where(filled("symbol", "isin")).select(node("symbol ", F.col("symbol")).alias("a"), node("code ", F.col("isin")).alias("b")),
        renamed.where(filled("old_symbol", "new_symbol")).select(node("symbol ", F.col("old_symbol")), node("symbol ", F.col("new_symbol"))),
        symbols.where(filled("symbol")).select(node("symbol ", F.col("symbol")), node("plain ", plain_symbol(F.col("symbol"), marker))),
    ]
    groups = connected_components(reduce(DataFrame.union, links))
    own = node("symbol ", F.col("symbol"))
    grouped = symbols.join(groups, own == groups["node"], "left").select("symbol", F.coalesce("root", own).alias("root"))
    least = grouped.groupBy("root").agg(F.min("symbol").alias("security"), F.count("*").alias("symbols"))
    return grouped.join(least, "root").select("symbol", "security", "symbols")


def with_security(df: DataFrame, identities: DataFrame) -> DataFrame:
    """Replace ``symbol`` by the security it names; an unknown symbol stands for itself."""
    named = identities.select(F.col("symbol").alias("_symbol"), "security")
    joined = df.join(named, df["symbol"] == named["_symbol"], "left").withColumn("symbol", F.coalesce("security", "symbol"))
    return joined.drop("_symbol", "security")


__all__ = ["plain_symbol", "security_identities", "with_security"]
