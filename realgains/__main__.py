"""Command line: run the gated batch job, or any named job, over a folder of tables.

    spark-submit --py-files realgains.zip realgains/__main__.py job DATA_DIR OUT_DIR
    python -m realgains files TRADEBOOK.csv SHORT_TERM.tsv LONG_TERM.tsv OUT_DIR
    python -m realgains query tax_by_period DATA_DIR OUT_DIR

``DATA_DIR`` holds ``tradebook.parquet``, ``pnl_statement.parquet``,
``export_files.parquet`` and ``opening_lots.parquet``. ``files`` runs the gated
job on one client's own files. A named job's result is written as Parquet to
``OUT_DIR``. Session settings are sized from the input first.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from realgains import queries
from realgains.plans.client_files import date_files
from realgains.plans.job import run_job
from realgains.session import apply_scale_settings
from realgains.sources.tables import table_path

INPUTS = ("tradebook", "pnl_statement", "export_files")


def job_names() -> list[str]:
    """Names of the jobs in ``realgains.queries``."""
    helpers = {"tradebook", "statements", "uploads", "opening_lots", "recently_delivered_accounts"}
    return sorted(
        name for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and name not in helpers
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="realgains", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="date, check conservation, then write lines and both tax reports")
    job.add_argument("data_dir")
    job.add_argument("out_dir")
    job.add_argument("--single-file", action="store_true", help="write the dated lines as one file")
    files = sub.add_parser("files", help="the gated job on one client's tradebook and two statement files")
    for name in ("tradebook", "short_term", "long_term", "out_dir"):
        files.add_argument(name)
    files.add_argument("--single-file", action="store_true", help="write the dated lines as one file")
    one = sub.add_parser("query", help="run one named job and write its result as Parquet")
    one.add_argument("name", choices=job_names())
    one.add_argument("data_dir")
    one.add_argument("out_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"realgains-{args.command}").getOrCreate()
    inputs = (
        [args.tradebook, args.short_term, args.long_term] if args.command == "files"
        else [table_path(args.data_dir, t) for t in INPUTS[:2]]
    )
    apply_scale_settings(spark, inputs)
    if args.command != "query":
        if args.command == "files":
            written = date_files(spark, *inputs, args.out_dir, single_file=args.single_file)
        else:
            written = run_job(spark, queries.tradebook(spark, args.data_dir), queries.statements(spark, args.data_dir),
                              args.out_dir, single_file=args.single_file)
        rows = written.count()
        print(f"wrote {rows} dated lines" if rows else "conservation check failed: nothing written")
        return 0 if rows else 1
    getattr(queries, args.name)(spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
