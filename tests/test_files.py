"""Reading clients' files from storage equals parsing the same bodies as upload rows."""

from __future__ import annotations

import os
from collections import Counter
from realgains.sources import files
from tests.test_uploads import ODD_STATEMENT, ODD_TRADEBOOK

# Made-up second layout: fewer columns, another order.
OTHER_LAYOUT = "symbol,trade_date,trade_type,quantity,price,trade_id\nQQQ,2024-08-01,sell,2,10.5,99\n"


def write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_ledger_files_with_two_layouts(spark, scratch):
    folder = os.path.join(scratch, "tradebooks")
    os.makedirs(folder)
    write(os.path.join(folder, "a.csv"), ODD_TRADEBOOK)
    write(os.path.join(folder, "b.csv"), OTHER_LAYOUT)
    trades = files.read_ledger_csv(spark, folder, account_id=5).collect()
    got = Counter((t.trade_id, t.symbol, str(t.price)) for t in trades)
    assert got == Counter({(11, "A,B", "100.5000"): 1, (17, None, "7.0000"): 1, (99, "QQQ", "10.5000"): 1})
    assert {t.account_id for t in trades} == {5}
    cells = files.read_delimited(spark, folder)
    assert cells.where("column_name = 'price' AND value = '10.5'").count() == 1


def test_statement_files(spark, scratch):
    folder = os.path.join(scratch, "st")
    os.makedirs(folder)
    write(os.path.join(folder, "short.csv"), ODD_STATEMENT)
    lines = files.read_statement_tsv(spark, folder, "short_term").collect()
    assert [(r.symbol, str(r.sell_value), r.term) for r in lines] == [("AAA", "3.0039", "short_term")]


def test_upload_rows_from_files_are_stable(spark, scratch):
    folder = os.path.join(scratch, "up")
    os.makedirs(folder)
    write(os.path.join(folder, "a.csv"), OTHER_LAYOUT)
    write(os.path.join(folder, "b.csv"), ODD_TRADEBOOK)
    first = {r.file_name: r for r in files.read_upload_files(spark, folder, "tradebook", 3).collect()}
    again = {r.file_name: r.file_id for r in files.read_upload_files(spark, folder, "tradebook", 3).collect()}
    assert len(first) == 2 and {k: v.file_id for k, v in first.items()} == again
    assert all(r.received_at is not None and r.kind == "tradebook" for r in first.values())
    assert [r.body for r in first.values() if r.file_name.endswith("a.csv")] == [OTHER_LAYOUT]
