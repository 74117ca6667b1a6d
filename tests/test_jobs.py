"""The gated batch job and the per-account rerun."""

from __future__ import annotations

import glob
import os

from realgains import queries as q
from realgains.plans import job
from realgains.plans.segregate import segregate_gains
from tests.test_rules import ledger_df, statements_df


def test_failed_check_writes_nothing(spark, scratch):
    out = f"{scratch}/out"
    written = job.run_job(spark, ledger_df(spark), statements_df(spark), out)
    assert written.count() == 0
    assert not os.path.exists(out)


def test_single_file_output(spark, sf001, scratch):
    out = f"{scratch}/one"
    written = job.run_job(spark, q.tradebook(spark, sf001), q.statements(spark, sf001), out, single_file=True)
    parts = glob.glob(f"{out}/dated_lines/part-*.csv")
    assert len(parts) == 1
    with open(parts[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0].split(",") == job.result_header()
    assert len(lines) - 1 == written.count()
