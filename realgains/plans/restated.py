"""What later deliveries changed in a run that was already reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realgains.operators.compare import diff_rows
from realgains.operators.ledger import latest_trade_versions
from realgains.plans.segregate import segregate_gains
from realgains.sources.sinks import write_table

#: The run after the financial year's last day.
YEAR_END_RUN = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def run_as_of(ledger: DataFrame, statements: DataFrame, instant: dt.datetime, path: str) -> DataFrame:
    """Date the lines with the trades delivered before ``instant``, save the result at ``path`` and return it."""
    known = ledger.where(F.col("received_at") < F.lit(instant))
    write_table(segregate_gains(latest_trade_versions(known), statements), path)
    return ledger.sparkSession.read.parquet(path)


def restated_lines(first_run: DataFrame, ledger: DataFrame, statements: DataFrame) -> DataFrame:
    """Dated rows that occur more or less often now than in the saved ``first_run``, with both counts.

    A line that moved to another date or period gives two rows, the old and the new.
    """
    final = segregate_gains(latest_trade_versions(ledger), statements)
    return diff_rows(first_run, final).withColumnsRenamed({"expected_count": "first_count", "actual_count": "final_count"})
