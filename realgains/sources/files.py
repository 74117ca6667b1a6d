"""Read clients' tradebook and statement files straight from storage.

Each file is read whole as one row (``wholetext``), so files with different
header layouts can sit in one folder and each is parsed under its own header,
with the same validation as uploads held in the uploads table
(``realgains.sources.uploads``). The file path identifies the upload and the
file's modification time stands for its delivery time. Reading is parallel
over files; no schema is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.sources import uploads as up
from realgains.sources.tables import UPLOAD_COLUMNS, conform


def read_upload_files(spark: SparkSession, path: str, kind: str, account_id: int | None = None) -> DataFrame:
    """Files under ``path`` (a folder or glob) as upload rows of one ``kind``."""
    raw = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )
    rows = raw.select(
        F.xxhash64("file_name").alias("file_id"),
        F.lit(account_id).cast("bigint").alias("account_id"),
        F.lit(kind).alias("kind"),
        "file_name",
        "received_at",
        "body",
    )
    return conform(rows, UPLOAD_COLUMNS)


def read_ledger_csv(spark: SparkSession, path: str, account_id: int | None = None) -> DataFrame:
    """Typed trades from comma-separated tradebook files, columns taken by header name."""
    return up.scan_ledger_csv(read_upload_files(spark, path, up.TRADEBOOK_KIND, account_id))


def read_statement_tsv(spark: SparkSession, path: str, term: str, account_id: int | None = None) -> DataFrame:
    """Typed statement lines from tab-separated P&L files of one holding term."""
    kind = up.SHORT_TERM_KIND if term == "short_term" else up.LONG_TERM_KIND
    return up.scan_statement_tsv(read_upload_files(spark, path, kind, account_id))


def read_delimited(spark: SparkSession, path: str, kind: str = up.TRADEBOOK_KIND) -> DataFrame:
    """Every data cell of the files as text under its header name (no types)."""
    return up.raw_cells(read_upload_files(spark, path, kind))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to their standardized form: trimmed and lower-cased."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def ordered(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Sort ascending by ``by`` (default: every column), NULLs first; for output only."""
    cols = by if by is not None else list(df.columns)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])


__all__ = ["normalize_columns", "ordered", "read_delimited", "read_ledger_csv", "read_statement_tsv",
           "read_upload_files"]
