"""Every version of each trade with the time it was valid.

The stored table keeps all distinct deliveries, since a later load may bring one
that belongs between two others. Deliveries that changed nothing have no
``valid_from``; the others are the versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realgains.streaming.ledger import TRADE_ID_RANGE
from realgains.streaming.tables import BUCKET, merge_into, read_keyed

VALIDITY = ["valid_from", "valid_to"]


def with_validity(deliveries: DataFrame) -> DataFrame:
    """Deliveries, each once, with the validity of those that opened a version."""
    # Ranges of trade numbers serve both steps here and the buckets they are stored in.
    once = deliveries.repartitionByRange("trade_id").dropDuplicates(["trade_id", "received_at"])
    by_trade = Window.partitionBy("trade_id").orderBy("received_at")
    values = F.struct(*[c for c in deliveries.columns if c not in ("trade_id", "received_at", BUCKET, *VALIDITY)])
    opened = F.when(~values.eqNullSafe(F.lag(values).over(by_trade)), F.col("received_at"))
    later = by_trade.rowsBetween(1, Window.unboundedFollowing)
    dated = once.withColumn("valid_from", opened)
    return dated.withColumn("valid_to", F.when(F.col("valid_from").isNotNull(), F.min("valid_from").over(later))).select(*deliveries.columns)


def add_deliveries(spark: SparkSession, ledger: DataFrame, target: str) -> None:
    """Merge ledger rows, in whatever order they come, into the history stored at ``target``."""
    rows = ledger.withColumns({c: F.lit(None).cast("timestamp") for c in VALIDITY})
    merge_into(spark, rows, target, ["trade_id"], combine=with_validity,
               bucket_column=F.floor(F.col("trade_id") / F.lit(TRADE_ID_RANGE)), clustered=True)


def trade_versions(spark: SparkSession, target: str) -> DataFrame:
    """All versions of the trades in a stored history."""
    versions = read_keyed(spark, target).where(F.col("valid_from").isNotNull()).drop("received_at")
    return versions.select("trade_id", *VALIDITY, *[c for c in versions.columns if c not in ("trade_id", *VALIDITY)])


def ledger_as_known(spark: SparkSession, target: str, instant: dt.datetime) -> DataFrame:
    """The ledger as known at an instant: each trade delivered by then, once, with its values of that time."""
    at = F.lit(instant)
    known = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return trade_versions(spark, target).where(known).drop(*VALIDITY)


__all__ = ["add_deliveries", "ledger_as_known", "trade_versions", "with_validity"]
