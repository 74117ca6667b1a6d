"""Keep dated statement lines current while ledger deliveries stream in.

The sell buckets are a streaming aggregation whose state lives in the
checkpoint; each micro-batch merges the changed buckets into a keyed bucket
table and then re-dates only the accounts those buckets belong to, replacing
their rows in the dated-lines table. The statements are copied once into the
store, bucketed by account like the bucket table, so re-dating reads only the
touched accounts' buckets of both and a batch costs what its accounts hold,
not the whole table. Before the first batch every statement line is stored
undated, so accounts without any delivery still appear. A restart resumes
after the last committed batch; replaying a batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from realgains.config import ACCOUNT_KEYS, BE_MARKER, STRICT_RULE, PeriodRule
from realgains.operators.ledger import sell_buckets, wide_from_buckets
from realgains.plans import incremental
from realgains.plans.segregate import segregate_from_wide
from realgains.sources.buckets import is_written
from realgains.streaming.tables import BUCKET, key_bucket, merge_into

BUCKETS = "sell_buckets"
DATED = "dated_lines"
LINES = "statements"


def _touched(accounts: DataFrame, bucket: Column) -> list[int]:
    """Buckets holding ``accounts`` (at most the bucket count, so collecting is bounded)."""
    return [r[0] for r in accounts.select(bucket.alias("b")).distinct().collect()]


def date_accounts(
    spark: SparkSession, store: str, accounts: DataFrame, rule: PeriodRule = STRICT_RULE,
) -> DataFrame:
    """Dated lines of ``accounts`` from the stored buckets and statement lines.

    Both stored tables are partitioned by account bucket, so only the buckets
    of the touched accounts are read.
    """
    bucket_parts = _touched(accounts, key_bucket(["account_id"]))
    line_parts = _touched(accounts, incremental.account_bucket())
    buckets = (
        spark.read.parquet(f"{store}/{BUCKETS}").where(F.col(BUCKET).isin(bucket_parts)).drop(BUCKET)
        .join(accounts, "account_id", "left_semi")
    )
    lines = (
        spark.read.parquet(f"{store}/{LINES}").where(F.col(incremental.BUCKET).isin(line_parts))
        .drop(incremental.BUCKET).join(accounts, "account_id", "left_semi")
    )
    return segregate_from_wide(wide_from_buckets(buckets, rule), lines, rule)


def seed_undated(spark: SparkSession, statements: DataFrame, store: str, rule: PeriodRule = STRICT_RULE) -> None:
    """Copy the statements bucketed by account and store every line undated, once."""
    if is_written(spark, f"{store}/{DATED}"):
        return
    incremental.store_by_account(statements, f"{store}/{LINES}")
    empty = spark.createDataFrame([], "account_id bigint, symbol string, date_group string, count bigint, "
                                  "last_trade_date date, total_quantity decimal(24,4), "
                                  "total_trade_value decimal(38,2)")
    undated = segregate_from_wide(wide_from_buckets(empty, rule), statements, rule)
    incremental.store_by_account(undated, f"{store}/{DATED}")


def start_dated_lines(
    spark: SparkSession,
    stream: DataFrame,
    statements: DataFrame,
    store: str,
    checkpoint: str,
    rule: PeriodRule = STRICT_RULE,
    marker: str = BE_MARKER,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that maintains ``store``/dated_lines; returns the query."""
    seed_undated(spark, statements, store, rule)
    bucket_table = f"{store}/{BUCKETS}"
    key = ["account_id", "symbol", "date_group"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            merge_into(spark, batch, bucket_table, key, bucket_by=["account_id"])
            accounts = batch.select("account_id").distinct()
            dated = date_accounts(spark, store, accounts, rule)
            incremental.replace_accounts(spark, dated, accounts, f"{store}/{DATED}")
        finally:
            batch.unpersist()

    writer = (
        sell_buckets(stream, rule, ACCOUNT_KEYS, marker)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_dated_lines(spark: SparkSession, store: str) -> DataFrame:
    return incremental.stored(spark, store, DATED)


__all__ = ["current_dated_lines", "date_accounts", "seed_undated", "start_dated_lines"]
