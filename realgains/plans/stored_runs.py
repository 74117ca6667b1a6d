"""Comparing stored runs by checksums, reading rows only where they differ.

A run is stored in buckets of accounts, with a checksum of each bucket beside
it. Checksums add up the hashes of rows, so neither the order of rows nor the
files they lie in matter. Buckets with equal checksums are taken as equal: two
sums of 64-bit hashes and the number of rows would all have to agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.operators.compare import diff_rows
from realgains.plans.incremental import BUCKET, DEFAULT_BUCKETS, store_by_account
from realgains.sources.sinks import write_table

SUMS = ["rows", "first_sum", "second_sum"]


def bucket_checksums(table: DataFrame) -> DataFrame:
    """Number of rows and two sums of row hashes per bucket of a table stored by account."""
    columns = sorted(c for c in table.columns if c != BUCKET)

    def total(seed: int) -> Column:
        # Hashing passes over nulls, so which fields are null is hashed too.
        row = F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])
        return F.sum(row.cast("decimal(28,0)"))

    return table.groupBy(BUCKET).agg(F.count("*").alias("rows"), total(1).alias("first_sum"), total(2).alias("second_sum"))


def store_run(df: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Write a table with an ``account_id`` to ``path``, and its checksums beside it."""
    store_by_account(df, path, buckets)
    write_table(bucket_checksums(df.sparkSession.read.parquet(path)), f"{path}-checksums")


def changed_buckets(spark: SparkSession, first: str, second: str) -> list[int]:
    """The buckets in which two stored runs differ, at most as many as they have."""
    sums = [spark.read.parquet(f"{path}-checksums").select(BUCKET, F.struct(*SUMS).alias(name)) for path, name in ((first, "a"), (second, "b"))]
    differ = sums[0].join(sums[1], BUCKET, "full").where(~F.col("a").eqNullSafe(F.col("b")))
    return sorted(row[0] for row in differ.select(BUCKET).collect())


def stored_run_difference(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Rows that occur more or less often in the second stored run than in the first, with both counts.

    Equals ``diff_rows`` of the two tables, which must have the same columns.
    """
    changed = changed_buckets(spark, first, second)
    rows = [spark.read.parquet(path).where(F.col(BUCKET).isin(changed)).drop(BUCKET) for path in (first, second)]
    return diff_rows(*rows).withColumnsRenamed({"expected_count": "first_count", "actual_count": "second_count"})
