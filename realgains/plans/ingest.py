"""Load uploaded files into the ledger, statement and quarantine tables.

An ingestion run takes a batch of uploads and a target folder holding four
tables, each partitioned by ``batch_id``:

``ledger``       trades parsed from tradebook uploads
``statements``   lines parsed from statement uploads
``quarantine``   data lines that could not be loaded, with the reason
``uploads``      one report row per upload seen (the load log)

A run only loads uploads absent from the log of earlier batches, recognises
re-sent copies (same account, kind and body) against everything seen so far,
and writes its four partitions with overwrite. The log is also partitioned by
a bucket of account, kind and body digest; a run semi-joins it with its own
uploads' buckets, so partition pruning keeps the read to those buckets. Re-running a batch after a
failure therefore rewrites the same partitions instead of appending twice, and
re-running the whole job over the same uploads loads nothing more. The parsed
lines are checkpointed once to the shared checkpoint folder and every output
reads them from there, so no body is parsed twice and nothing is cached in
executor memory.

Copies are found by a SHA-256 digest of the body together with its length;
only digests are grouped, and they combine on the map side however many
copies one body has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from realgains.sources import uploads as up
from realgains.sources.sinks import path_exists, shared_root

LOG = "uploads"
LEDGER = "ledger"
STATEMENTS = "statements"
QUARANTINE = "quarantine"

REPORT_COLUMNS = ["file_id", "account_id", "kind", "duplicate_of", "data_lines", "loaded_rows", "rejected_rows"]
DIGEST_BUCKET = "digest_bucket"
DIGEST_BUCKETS = 64
# The load log, read with a fixed schema so an empty batch reads back as empty.
LOG_SCHEMA = (
    "file_id bigint, account_id bigint, kind string, received_at timestamp, body_digest string, "
    "duplicate_of bigint, data_lines bigint, loaded_rows bigint, rejected_rows bigint, "
    "batch_id int, digest_bucket int"
)


def with_digest(uploads: DataFrame) -> DataFrame:
    """Add ``body_digest``: SHA-256 of the body plus its length, the identity of a copy.

    Also ``digest_bucket``, the log partition that holds every upload with
    the same account, kind and digest.
    """
    digest = uploads.withColumn(
        "body_digest", F.concat_ws(":", F.sha2(F.col("body"), 256), F.length("body").cast("string"))
    )
    bucket = F.pmod(F.xxhash64("account_id", "kind", "body_digest"), F.lit(DIGEST_BUCKETS)).cast("int")
    return digest.withColumn(DIGEST_BUCKET, bucket)


def copy_origins(seen: DataFrame) -> DataFrame:
    """Per account, kind and body digest: the earliest upload (received_at, then file_id)."""
    first = seen.groupBy("account_id", "kind", "body_digest").agg(
        F.min(F.struct("received_at", "file_id")).alias("_first")
    )
    return first.select("account_id", "kind", "body_digest", F.col("_first.file_id").alias("original_file_id"))


def duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads repeating an earlier upload of the same account and kind byte for byte."""
    same = Window.partitionBy("account_id", "kind", "body_digest")
    tagged = with_digest(uploads).select("file_id", "account_id", "kind", "received_at", "body_digest")
    first = F.min(F.struct("received_at", "file_id")).over(same)
    return tagged.withColumn("original_file_id", first.file_id).where(F.col("file_id") != F.col("original_file_id")).select(
        "file_id", "account_id", "kind", "original_file_id"
    )


def _line_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("loaded_rows"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected_rows"),
    )


def plan_batch(uploads: DataFrame, earlier_log: DataFrame | None, keep: bool = False) -> tuple[DataFrame, DataFrame]:
    """Report rows and checked data lines of the uploads new to ``earlier_log``.

    Returns ``(report, lines)``: one report row per new upload, and the data
    lines of the new uploads that are not copies, each with its reject reason.

    The copy decision is taken on digests alone. Bodies meet it only through
    one anti-join with the file ids to skip (copies and uploads already
    logged), a set far smaller than the uploads that adaptive execution
    broadcasts while it is small and shuffles beyond that. A copy's line
    count is its original's, taken from this batch or from the log. With
    ``keep`` the lines are checkpointed first, so that counting them does not
    parse the bodies again.
    """
    tagged = with_digest(uploads)
    slim = tagged.select("file_id", "account_id", "kind", "received_at", "body_digest", DIGEST_BUCKET)
    new, seen = slim, slim
    if earlier_log is not None:
        new = slim.join(earlier_log.select("file_id"), "file_id", "left_anti")
        seen = new.unionByName(earlier_log.select(*slim.columns))
    decision = new.join(copy_origins(seen), ["account_id", "kind", "body_digest"], "left").select(
        *slim.columns,
        F.when(F.col("original_file_id") != F.col("file_id"), F.col("original_file_id")).alias("duplicate_of"),
    )
    skip = decision.where(F.col("duplicate_of").isNotNull()).select("file_id")
    if earlier_log is not None:
        skip = skip.unionByName(earlier_log.select("file_id"))
    originals = tagged.join(skip, "file_id", "left_anti")
    lines = up.with_reject_reason(up.upload_lines(originals))
    if keep:
        lines = lines.checkpoint(eager=True)
    counts = _line_counts(lines)
    known = counts.select("file_id", "data_lines")
    if earlier_log is not None:
        known = known.unionByName(earlier_log.select("file_id", "data_lines"))
    known = known.select(F.col("file_id").alias("duplicate_of"), F.col("data_lines").alias("_copy_lines"))
    report = decision.join(counts, "file_id", "left").join(known, "duplicate_of", "left").select(
        "file_id", "account_id", "kind", "received_at", "body_digest", DIGEST_BUCKET, "duplicate_of",
        F.coalesce("data_lines", "_copy_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"),
    )
    return report, lines


def ingest_batch(spark: SparkSession, uploads: DataFrame, target: str, batch_id: int) -> DataFrame:
    """Load one batch of uploads into the tables under ``target``; return its report rows."""
    log_path = f"{target}/{LOG}"
    shared_root(spark)
    earlier = None
    if path_exists(spark, log_path):
        touched = with_digest(uploads).select(DIGEST_BUCKET).distinct()
        earlier = (
            spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("batch_id") < batch_id)
            .join(touched, DIGEST_BUCKET, "left_semi")
        )
    report, lines = plan_batch(uploads, earlier, keep=True)
    part = f"batch_id={batch_id}"
    up.parse_ledger_lines(lines).write.mode("overwrite").parquet(f"{target}/{LEDGER}/{part}")
    up.parse_statement_lines(lines).write.mode("overwrite").parquet(f"{target}/{STATEMENTS}/{part}")
    bad = lines.where(F.col("reason").isNotNull()).select(
        "file_id", "account_id", "kind", "line_number", "line_text", "reason"
    )
    bad.write.mode("overwrite").parquet(f"{target}/{QUARANTINE}/{part}")
    report.write.mode("overwrite").partitionBy(DIGEST_BUCKET).parquet(f"{log_path}/{part}")
    return read_log(spark, target).where(F.col("batch_id") == batch_id).select(*REPORT_COLUMNS)


def next_batch_id(spark: SparkSession, target: str) -> int:
    """One more than the highest batch already logged under ``target``, or 0."""
    log_path = f"{target}/{LOG}"
    if not path_exists(spark, log_path):
        return 0
    top = read_log(spark, target).agg(F.max("batch_id")).first()[0]
    return 0 if top is None else int(top) + 1


def ingest_uploads(spark: SparkSession, uploads: DataFrame, target: str) -> DataFrame:
    """Batch load: ingest ``uploads`` as the next batch; return its per-upload report."""
    return ingest_batch(spark, uploads, target, next_batch_id(spark, target))


def read_log(spark: SparkSession, target: str) -> DataFrame:
    """Every report row of the load log under ``target``."""
    return spark.read.schema(LOG_SCHEMA).parquet(f"{target}/{LOG}")


def read_loaded(spark: SparkSession, target: str, table: str) -> DataFrame:
    """All rows of one of the tables under ``target``, every batch."""
    return spark.read.parquet(f"{target}/{table}")


def merge_trades(ledger: DataFrame, parsed: DataFrame) -> DataFrame:
    """Upsert parsed upload trades into the ledger: latest delivery of each trade wins.

    Among candidates tied on trade_id and received_at that differ, the ledger
    row comes first, then the smallest file_id and line_number. Few trades
    repeat, so rows go to their trade's partition first and are sorted only there.
    """
    cols = list(ledger.columns)
    base = ledger.select(*cols, F.lit(0).alias("_src"), F.lit(None).cast("bigint").alias("_file"),
                         F.lit(None).cast("int").alias("_line"))
    extra = parsed.select(*cols, F.lit(1).alias("_src"), F.col("file_id").alias("_file"),
                          F.col("line_number").alias("_line"))
    rest = [c for c in cols if c != "trade_id"]
    ranked = base.unionByName(extra).repartition("trade_id").groupBy("trade_id").agg(
        F.max(
            F.struct(
                F.col("received_at").alias("_r"),
                (-F.col("_src")).alias("_s"),
                (-F.coalesce("_file", F.lit(0))).alias("_f"),
                (-F.coalesce("_line", F.lit(0))).alias("_l"),
                *[F.col(c) for c in rest],
            )
        ).alias("_v")
    )
    return ranked.select("trade_id", *[F.col(f"_v.{c}").alias(c) for c in rest])


__all__ = [
    "REPORT_COLUMNS",
    "copy_origins",
    "duplicate_uploads",
    "ingest_batch",
    "ingest_uploads",
    "merge_trades",
    "next_batch_id",
    "plan_batch",
    "read_loaded",
    "read_log",
    "with_digest",
]
