"""Named jobs over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder holding ``tradebook``,
``pnl_statement``, ``export_files`` and ``opening_lots`` (one ``<name>.parquet`` each) and
returns a lazy DataFrame. They are the entry points a scheduler or notebook
calls; the operators they compose live in ``realgains.operators`` and
``realgains.plans``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from realgains.config import INCLUSIVE_RULE, STRICT_RULE
from realgains.functions.columns import utc_day
from realgains.operators import approx, ledger as led, matching, quality, reports, securities
from realgains.plans import assignment, client_files, history, ingest, job, restated, segregate as seg, stored_runs, subsets
from realgains.sources import uploads as up
from realgains.sources.sinks import new_work_dir, save, write_table
from realgains.sources.tables import read_opening_lots, read_statements, read_symbol_changes, read_tradebook, read_uploads, table_path


def tradebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tradebook(spark, table_path(data_dir, "tradebook"))


def statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_statements(spark, table_path(data_dir, "pnl_statement"))


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_uploads(spark, table_path(data_dir, "export_files"))


def opening_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_opening_lots(spark, table_path(data_dir, "opening_lots"))


def security_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The security that each symbol names."""
    changes = read_symbol_changes(spark, table_path(data_dir, "symbol_changes"))
    return securities.security_identities(
        tradebook(spark, data_dir), opening_lots(spark, data_dir), statements(spark, data_dir), changes
    )


# --- statement dating -------------------------------------------------------


def segregate_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement line with a sale date and a Before/After period."""
    return seg.segregate_gains(tradebook(spark, data_dir), statements(spark, data_dir))


def segregate_gains_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dating under the rule where the cut-off day itself is Before."""
    return seg.segregate_gains(tradebook(spark, data_dir), statements(spark, data_dir), rule=INCLUSIVE_RULE)


def segregate_gains_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated lines with how each date was found: exact, fallback, residual or undated."""
    return seg.segregate_gains(tradebook(spark, data_dir), statements(spark, data_dir), diagnostics=True)


def segregate_clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dating against the upserted ledger (latest version of each trade)."""
    clean = led.latest_trade_versions(tradebook(spark, data_dir))
    return seg.segregate_gains(clean, statements(spark, data_dir))


def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return segregate_gains(spark, data_dir)


# --- ledger steps -------------------------------------------------------------


def normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger symbols next to their statement form without the BE-series marker."""
    return led.normalize_symbols(tradebook(spark, data_dir)).select(
        "trade_id", "received_at", "symbol", "normalized_symbol"
    )


def sell_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger's sell trades."""
    return led.sell_trades(tradebook(spark, data_dir)).select(
        "trade_id", "account_id", "symbol", "trade_date", "quantity", "price", "received_at"
    )


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade labelled Before or After the cut-off (cut-off day is After)."""
    return led.with_period(tradebook(spark, data_dir)).select("trade_id", "received_at", "trade_date", "date_group")


def period_label_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade labelled under the rule where the cut-off day is Before."""
    return led.with_period(tradebook(spark, data_dir), rule=INCLUSIVE_RULE).select(
        "trade_id", "received_at", "trade_date", "date_group"
    )


def trade_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and cent-rounded value of every trade."""
    return led.with_trade_value(tradebook(spark, data_dir)).select(
        "trade_id", "received_at", "price", "quantity", "trade_value", "trade_value_rounded"
    )


def sell_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell totals per account, symbol and period."""
    return led.sell_buckets(tradebook(spark, data_dir))


def sell_buckets_unrounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell totals summing exact trade values, without rounding each trade."""
    return led.sell_buckets(tradebook(spark, data_dir), round_trades=False)


def symbol_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-year sell totals per account and symbol."""
    return led.symbol_totals(led.sell_buckets(tradebook(spark, data_dir)))


def preview_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """First hundred sell buckets by account, symbol and period."""
    return reports.preview(led.sell_buckets(tradebook(spark, data_dir)), ["account_id", "symbol", "date_group"])


def stale_trade_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades delivered more than once, and whether the price changed."""
    return led.stale_trade_versions(tradebook(spark, data_dir))


# --- matching steps -----------------------------------------------------------


def _buckets_and_lines(spark: SparkSession, data_dir: str):
    buckets = led.sell_buckets(tradebook(spark, data_dir))
    stmts = statements(spark, data_dir)
    return buckets, matching.short_term_lines(stmts), matching.long_term_lines(stmts)


def _line_select(df: DataFrame, dated: bool) -> DataFrame:
    cols = list(matching.LINE_COLUMNS) + (["trade_date", "date_group"] if dated else [])
    return df.select(*cols)


def match_short_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-term lines whose sell value equals a dated bucket total."""
    buckets, st, _ = _buckets_and_lines(spark, data_dir)
    return _line_select(matching.match_short_term(st, buckets), True)


def unmatched_short_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-term lines equal to no bucket total."""
    buckets, st, _ = _buckets_and_lines(spark, data_dir)
    return _line_select(matching.unmatched_short_term(st, buckets), False)


def fallback_short_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched short-term lines dated by their symbol's earliest-period last sell."""
    buckets, st, _ = _buckets_and_lines(spark, data_dir)
    unmatched = matching.unmatched_short_term(st, buckets)
    return _line_select(matching.fallback_short_term(unmatched, led.symbol_totals(buckets)), True)


def residual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol totals less each unmatched short-term line."""
    buckets, st, _ = _buckets_and_lines(spark, data_dir)
    unmatched = matching.unmatched_short_term(st, buckets)
    return matching.residual_totals(led.symbol_totals(buckets), unmatched)


def match_long_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-term lines dated against the residual totals."""
    buckets, st, lt = _buckets_and_lines(spark, data_dir)
    unmatched = matching.unmatched_short_term(st, buckets)
    residuals = matching.residual_totals(led.symbol_totals(buckets), unmatched)
    return _line_select(matching.match_long_term(lt, residuals), True)


def stack_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """All statement lines tagged with their holding term."""
    return matching.stack_statements(statements(spark, data_dir))


def preview_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """First hundred dated lines in a canonical order over every column."""
    return reports.preview(_dated(spark, data_dir), seg.RESULT_COLUMNS_WITH_KEYS)


# --- checks ------------------------------------------------------------------------


# --- reports --------------------------------------------------------------------------


def dating_method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and term, how much was dated exactly, by fallback, by residual or not at all."""
    return reports.dating_method_summary(segregate_gains_diagnostics(spark, data_dir))


def undated_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and term, lines left without a date."""
    return reports.undated_gains(_dated(spark, data_dir))


def gains_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized P&L per account, sale month and term."""
    return reports.gains_by_month(_dated(spark, data_dir))


def top_gain_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the five statement symbols with the largest realized gain."""
    return reports.top_gain_symbols(statements(spark, data_dir))


def top_sell_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty symbols with the largest total sell value."""
    return reports.top_sell_symbols(tradebook(spark, data_dir))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account ledger profile."""
    return reports.account_activity(tradebook(spark, data_dir))


def daily_sell_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sell count and value per trading day."""
    return reports.daily_sell_value(tradebook(spark, data_dir))


def cutoff_day_sells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sells on the cut-off day, per account and symbol."""
    return reports.cutoff_day_sells(tradebook(spark, data_dir), STRICT_RULE.cutoff)


def straddling_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account symbols with dated sells on both sides of the cut-off."""
    return reports.straddling_symbols(led.sell_buckets(tradebook(spark, data_dir)))



# --- data quality ------------------------------------------------------------------


def validate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows breaking a basic rule, one row per rule, written to a quarantine table."""
    path = f"{new_work_dir(spark, 'quarantine')}/trades"
    write_table(quality.validate_trades(tradebook(spark, data_dir)), path)
    return spark.read.parquet(path)


def validate_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines breaking a basic rule, one row per rule."""
    return quality.validate_statements(statements(spark, data_dir))


def unknown_statement_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines whose symbol the account never sold."""
    return quality.unknown_statement_symbols(statements(spark, data_dir), tradebook(spark, data_dir))


def fanout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines that dating emits more than once."""
    return quality.fanout_lines(statements(spark, data_dir), tradebook(spark, data_dir))


def lost_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short-term lines that dating drops."""
    return quality.lost_lines(statements(spark, data_dir), tradebook(spark, data_dir))


def inner_marker_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger symbols with the series marker inside the name."""
    return quality.inner_marker_symbols(tradebook(spark, data_dir))


def quantity_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement quantity per symbol against the quantity the ledger sold."""
    return quality.quantity_reconciliation(statements(spark, data_dir), tradebook(spark, data_dir))


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries received more than three days after the trade date."""
    return quality.late_trades(tradebook(spark, data_dir))


# --- estimates -----------------------------------------------------------------------


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct symbols sold per account and period."""
    return approx.approx_distinct_symbols(tradebook(spark, data_dir))


def approx_sell_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 of single sell values per period."""
    return approx.approx_sell_value_quantiles(tradebook(spark, data_dir))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols holding a large share of all sell rows."""
    return approx.approx_heavy_symbols(tradebook(spark, data_dir))


# --- uploaded files -----------------------------------------------------------------


def scan_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades parsed from uploaded tradebook files."""
    return up.scan_ledger_csv(uploads(spark, data_dir))


def scan_statement_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed statement lines parsed from uploaded statement files."""
    return up.scan_statement_tsv(uploads(spark, data_dir))


def scan_raw_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded data cell as text under its header name."""
    return up.raw_cells(uploads(spark, data_dir))


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header columns of every upload with their standardized names."""
    return up.header_columns(uploads(spark, data_dir))


def parse_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-date text of uploaded tradebook lines and the date it names, if valid."""
    return up.trade_date_texts(uploads(spark, data_dir))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded data lines that cannot be loaded, written to a quarantine table."""
    path = f"{new_work_dir(spark, 'quarantine')}/lines"
    write_table(up.bad_lines(uploads(spark, data_dir)), path)
    return spark.read.parquet(path)


def duplicate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads that repeat an earlier upload byte for byte."""
    return ingest.duplicate_uploads(uploads(spark, data_dir))


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads into fresh ledger, statement and quarantine tables; per-upload report."""
    return ingest.ingest_uploads(spark, uploads(spark, data_dir), new_work_dir(spark, "ingest"))


def merge_export_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with trades parsed from uploads upserted by trade_id, written and read back."""
    merged = ingest.merge_trades(tradebook(spark, data_dir), up.scan_ledger_csv(uploads(spark, data_dir)))
    path = f"{new_work_dir(spark, 'ledger')}/tradebook"
    write_table(merged, path)
    return spark.read.parquet(path)


# --- jobs -------------------------------------------------------------------------------


def batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, check conservation and write lines and reports; the rows written."""
    return job.run_job(spark, tradebook(spark, data_dir), statements(spark, data_dir), new_work_dir(spark, "batch-job"))


def recently_delivered_accounts(ledger: DataFrame, days: int = 30) -> DataFrame:
    """Accounts with ledger rows delivered within ``days`` of the latest delivery."""
    latest = ledger.select(F.max(utc_day("received_at"))).scalar()
    recent = ledger.where(utc_day("received_at") > F.date_sub(latest, days))
    return recent.select("account_id").distinct()


def match_by_sell_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines matched to runs of single sells, split at the cut-off."""
    return subsets.match_by_sell_subsets(tradebook(spark, data_dir), statements(spark, data_dir))


def sell_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each symbol's sell value that lies in some statement line's run of sells."""
    return subsets.sell_run_coverage(tradebook(spark, data_dir), statements(spark, data_dir))


def renamed_symbol_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger symbols proposed for statement lines whose own symbol was never sold."""
    return quality.renamed_symbol_matches(statements(spark, data_dir), tradebook(spark, data_dir))


def date_client_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date every client's current uploads and write those clients whose lines are all conserved."""
    return client_files.date_client_files(spark, uploads(spark, data_dir), new_work_dir(spark, "client-files"))


def restated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated lines that changed after the year-end run because of late or corrected trades."""
    ledger, stmts = tradebook(spark, data_dir), statements(spark, data_dir)
    first = restated.run_as_of(ledger, stmts, restated.YEAR_END_RUN, f"{new_work_dir(spark, 'year-end')}/dated_lines")
    return restated.restated_lines(first, ledger, stmts)


def stored_run_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """What differs between the stored year-end run and today's, reading only buckets of accounts that differ."""
    ledger, stmts = tradebook(spark, data_dir), statements(spark, data_dir)
    store = new_work_dir(spark, "runs")
    known_then = ledger.where(F.col("received_at") < F.lit(restated.YEAR_END_RUN))
    for name, trades in (("year_end", known_then), ("today", ledger)):
        stored_runs.store_run(seg.segregate_gains(led.latest_trade_versions(trades), stmts), f"{store}/{name}")
    return stored_runs.stored_run_difference(spark, f"{store}/year_end", f"{store}/today")


# --- purchase lots ------------------------------------------------------------------------


# --- single sells and near amounts ----------------------------------------------------------


def assign_sells_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement lines dated by the single sells that make up their amounts, no sell serving two."""
    identities = save(security_identities(spark, data_dir), "securities")
    return assignment.assign_sells_to_lines(tradebook(spark, data_dir), statements(spark, data_dir), identities)


def near_amount_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger total that each statement line meets or misses by at most one rupee."""
    return quality.near_amount_matches(statements(spark, data_dir), tradebook(spark, data_dir))


def ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of each trade, stored with the deliveries up to the year-end run and then the later ones."""
    ledger, target = tradebook(spark, data_dir), f"{new_work_dir(spark, 'ledger')}/history"
    year_end = F.lit(restated.YEAR_END_RUN)
    for part in (ledger.where(F.col("received_at") < year_end), ledger.where(F.col("received_at") >= year_end)):
        history.add_deliveries(spark, part, target)
    return history.trade_versions(spark, target)
