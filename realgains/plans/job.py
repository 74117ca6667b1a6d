"""The gated batch job: date every line, prove conservation, then write.

The dated lines are checkpointed once to the session's shared checkpoint
folder, so the conservation check, the CSV output and both tax reports read
the same materialized rows instead of recomputing the dating four times, and
a lost executor recomputes nothing upstream of the checkpoint. The check runs
over all accounts before anything is written; any difference blocks every
write, and the job then returns no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from realgains.config import ACCOUNT_KEYS, DEFAULT_RATES, STRICT_RULE, PeriodRule, RateSchedule
from realgains.operators.compare import conservation_check
from realgains.operators.tax import tax_by_period, tax_whole_year
from realgains.plans.segregate import segregate_gains
from realgains.sources.sinks import RESULT_CSV, RESULT_HEADER, shared_root, write_result_csv

DATED_LINES = "dated_lines"
PERIOD_REPORT = "tax_by_period"
YEAR_REPORT = "tax_whole_year"

LINE_SCHEMA = (
    "symbol string, quantity decimal(14,4), buy_value decimal(18,4), "
    "sell_value decimal(18,4), realized_pnl decimal(18,4), trade_date date, date_group string, type string"
)
RESULT_SCHEMA = f"account_id bigint, {LINE_SCHEMA}"


def _write_report(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).csv(path)


def read_result_csv(spark: SparkSession, path: str, keys: Sequence[str] = ACCOUNT_KEYS) -> DataFrame:
    """Dated lines written by ``write_result_csv``, typed again."""
    schema = RESULT_SCHEMA if keys else LINE_SCHEMA
    empty = "\u0001"  # tells an empty text from a missing one
    lines = spark.read.options(**RESULT_CSV | {"emptyValue": empty}).schema(schema).csv(path)
    return lines.replace({empty: ""}, subset=["symbol"])


def write_results(
    dated: DataFrame,
    out_dir: str,
    rule: PeriodRule = STRICT_RULE,
    rates: RateSchedule = DEFAULT_RATES,
    single_file: bool = False,
    keys: Sequence[str] = ACCOUNT_KEYS,
) -> None:
    """Write dated lines and both tax reports under ``out_dir``, replacing earlier output."""
    write_result_csv(dated, f"{out_dir}/{DATED_LINES}", single_file=single_file)
    _write_report(tax_by_period(dated, rule, rates, keys), f"{out_dir}/{PERIOD_REPORT}")
    _write_report(tax_whole_year(dated, rule, rates, keys), f"{out_dir}/{YEAR_REPORT}")


def run_job(
    spark: SparkSession,
    ledger: DataFrame,
    statements: DataFrame,
    out_dir: str,
    rule: PeriodRule = STRICT_RULE,
    rates: RateSchedule = DEFAULT_RATES,
    single_file: bool = False,
    keys: Sequence[str] = ACCOUNT_KEYS,
) -> DataFrame:
    """Date, check and write; return the rows written (none when the check fails).

    Writes ``dated_lines`` (CSV with the statement headers), ``tax_by_period``
    and ``tax_whole_year`` under ``out_dir``, replacing earlier output. The
    dated lines are written in parallel, one part file per task, each with
    the header; ``single_file`` writes one file through a single task, which
    only suits small runs. With empty ``keys`` all rows belong to one client
    and the output names no account.
    """
    shared_root(spark)
    dated = segregate_gains(ledger, statements, rule, keys).checkpoint(eager=True)
    failed = conservation_check(dated, statements, keys).limit(1).count() > 0
    if failed:
        return spark.createDataFrame([], RESULT_SCHEMA if keys else LINE_SCHEMA)
    write_results(dated, out_dir, rule, rates, single_file, keys)
    return read_result_csv(spark, f"{out_dir}/{DATED_LINES}", keys)


def result_header() -> list[str]:
    """Header line of the written result file."""
    cols = ["account_id", "symbol", "quantity", "buy_value", "sell_value", "realized_pnl",
            "trade_date", "date_group", "type"]
    return [RESULT_HEADER.get(c, c) for c in cols]


__all__ = ["RESULT_SCHEMA", "read_result_csv", "result_header", "run_job", "write_results"]
