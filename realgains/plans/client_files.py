"""From a client's three files, a tradebook and two P&L statements, to dated lines and tax reports.

``date_client_files`` runs every client of the uploads table at once and
releases each client's results on its own check. ``date_files`` runs three
files of one client, which carry no account number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.config import DEFAULT_RATES, STRICT_RULE, PeriodRule, RateSchedule
from realgains.operators.compare import conservation_check
from realgains.plans.job import read_result_csv, run_job, write_results
from realgains.plans.segregate import segregate_gains
from realgains.sources.files import read_ledger_csv, read_statement_tsv
from realgains.sources.sinks import shared_root, write_table
from realgains.sources.uploads import TRADEBOOK_KIND, scan_ledger_csv, scan_statement_tsv

FAILED_CLIENTS = "failed_clients"


def current_files(uploads: DataFrame) -> DataFrame:
    """Each account's newest upload of each kind, for accounts that sent a tradebook."""
    newest = uploads.groupBy("account_id", "kind").agg(F.max(F.struct("received_at", "file_id")).alias("_newest"))
    with_ledger = uploads.where(F.col("kind") == TRADEBOOK_KIND).select("account_id").distinct()
    chosen = newest.join(with_ledger, "account_id", "left_semi").select("_newest.file_id")
    return uploads.join(chosen, "file_id", "left_semi")


def date_client_files(
    spark: SparkSession,
    uploads: DataFrame,
    out_dir: str,
    rule: PeriodRule = STRICT_RULE,
    rates: RateSchedule = DEFAULT_RATES,
) -> DataFrame:
    """Date the lines of every client's current files and write those of clients whose lines are all conserved.

    Writes ``dated_lines``, ``tax_by_period`` and ``tax_whole_year`` as CSV
    and the accounts that failed the check as ``failed_clients`` (Parquet),
    replacing earlier output; returns the dated lines written. Lines that the
    upload parser rejects take no part.
    """
    shared_root(spark)
    files = current_files(uploads)
    statements = scan_statement_tsv(files).drop("file_id", "line_number").checkpoint()
    dated = segregate_gains(scan_ledger_csv(files), statements, rule).checkpoint()
    write_table(conservation_check(dated, statements).select("account_id").distinct(), f"{out_dir}/{FAILED_CLIENTS}")
    failed = spark.read.parquet(f"{out_dir}/{FAILED_CLIENTS}")
    write_results(dated.join(failed, "account_id", "left_anti"), out_dir, rule, rates)
    return read_result_csv(spark, f"{out_dir}/dated_lines")


def date_files(
    spark: SparkSession,
    tradebook: str,
    short_term: str,
    long_term: str,
    out_dir: str,
    rule: PeriodRule = STRICT_RULE,
    rates: RateSchedule = DEFAULT_RATES,
    single_file: bool = False,
) -> DataFrame:
    """The gated job on the paths of one client's three files; no column names an account."""
    ledger = read_ledger_csv(spark, tradebook)
    statements = read_statement_tsv(spark, short_term, "short_term").unionByName(
        read_statement_tsv(spark, long_term, "long_term")
    )
    return run_job(spark, ledger, statements, out_dir, rule, rates, single_file, keys=())
