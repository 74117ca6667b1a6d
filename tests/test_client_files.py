"""Clients' own files: dated, checked and released per client. All files are made up for the test."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from realgains.__main__ import main
from realgains.plans.client_files import date_client_files
from realgains.plans.ingest import merge_trades
from realgains.sources.exports import load_ledger_export
from realgains.sources.tables import TRADEBOOK_COLUMNS, UPLOAD_COLUMNS, conform, ddl
from realgains.sources.uploads import trade_date_texts

HEAD = "symbol,trade_date,trade_type,quantity,price,trade_id\n"
TRADES = HEAD + "AA-BE,2024-05-02,sell,10,5,1\nBB,2024-09-03,sell,1,30,2\nBB,2024-08-01,buy,1,20,3\n"
STATEMENT = "Symbol\tQuantity\tBuy Value\tSell Value\tRealized P&L\n"
SHORT, LONG = STATEMENT + "AA\t10\t40\t50\t10\n", STATEMENT + "BB\t1\t20\t30\t10\n"
# Two buckets of one amount emit a short-term line twice, so the check fails.
TWICE = HEAD + "AA,2024-05-02,sell,10,5,1\nAA,2024-09-02,sell,10,5,2\n"


def uploads(spark, rows):
    day = dt.datetime(2025, 4, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(k, account, kind, "f", day + dt.timedelta(hours=hour), body) for k, (account, kind, hour, body) in enumerate(rows)],
        ddl(UPLOAD_COLUMNS),
    )


def test_only_conserved_clients_are_released(spark, scratch):
    files = [
        (1, "tradebook", 0, HEAD), (1, "tradebook", 1, TRADES), (1, "pnl_short_term", 0, SHORT), (1, "pnl_long_term", 0, LONG),
        (2, "tradebook", 0, TWICE), (2, "pnl_short_term", 0, SHORT),
        (3, "pnl_short_term", 0, SHORT),
    ]
    out = f"{scratch}/out"
    want = {
        (1, "AA", dt.date(2024, 5, 2), "Before 2024-07-23", "short_term"),
        (1, "BB", dt.date(2024, 9, 3), "After 2024-07-23", "long_term"),
    }
    for sent in (files, [*files, (1, "tradebook", 2, TRADES)]):
        rows = date_client_files(spark, uploads(spark, sent), out).collect()
        assert Counter((r.account_id, r.symbol, r.trade_date, r.date_group, r.type) for r in rows) == Counter(want)
    assert [r.account_id for r in spark.read.parquet(f"{out}/failed_clients").collect()] == [2]
    report = spark.read.option("header", True).csv(f"{out}/tax_by_period").collect()
    assert {(r.account_id, r.type, r.tax_calculated) for r in report} == {("1", "short_term", "1.50"), ("1", "long_term", "1.25")}
    assert spark.read.option("header", True).csv(f"{out}/tax_whole_year").count() == 2


def run_files(scratch, trades):
    paths = []
    for name, text in (("trades.csv", trades), ("short.tsv", SHORT), ("long.tsv", LONG)):
        paths.append(f"{scratch}/{name}")
        with open(paths[-1], "w") as file:
            file.write(text)
    return main(["files", *paths, f"{scratch}/out", "--single-file"])


def test_three_files_of_one_client(spark, scratch):
    assert run_files(scratch, TRADES) == 0
    lines = spark.read.option("header", True).csv(f"{scratch}/out/dated_lines").collect()
    assert {(r.Symbol, r["Sell Value"], r.trade_date) for r in lines} == {("AA", "50.0000", "2024-05-02"), ("BB", "30.0000", "2024-09-03")}
    report = spark.read.option("header", True).csv(f"{scratch}/out/tax_by_period")
    assert "account_id" not in report.columns
    assert {(r.type, r.tax_calculated) for r in report.collect()} == {("short_term", "1.50"), ("long_term", "1.25")}


def test_a_failed_check_writes_no_files(spark, scratch):
    assert run_files(scratch, TWICE) == 1
    assert not os.path.exists(f"{scratch}/out")


def test_exports_keep_texts_and_set_bad_records_aside(spark, scratch):
    names = [name for name, _ in TRADEBOOK_COLUMNS]
    odd = {"trade_id": "1", "account_id": "5", "symbol": '" a,""b\\ "', "isin": '""', "quantity": "1.5", "received_at": "2025-01-02T03:04:05.000006Z"}
    plain = {"trade_id": "2", "symbol": "ü", "trade_date": "2024-05-06", "price": "2"}
    bad = [{"trade_id": "3", "quantity": "N/A"}, {"trade_id": "4", "price": "1.00001"}]
    os.mkdir(f"{scratch}/in")
    for file, order, records in (("a.csv", names, [odd, *bad]), ("b.csv", names[::-1], [plain])):
        with open(f"{scratch}/in/{file}", "w", encoding="utf-8") as out:
            out.write("\n".join([",".join(order), *[",".join(r.get(n, "") for n in order) for r in records], ""]))
    with open(f"{scratch}/in/a.csv", "a") as out:
        out.write("7,too,few\n")
    rows = {r.trade_id: r for r in load_ledger_export(spark, f"{scratch}/in", f"{scratch}/bad").collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].symbol, rows[1].isin, rows[1].series, rows[1].quantity) == (' a,"b\\ ', "", None, Decimal("1.5"))
    assert rows[1].received_at.microsecond == 6
    assert (rows[2].symbol, rows[2].isin, rows[2].trade_date) == ("ü", None, dt.date(2024, 5, 6))
    assert spark.read.parquet(f"{scratch}/bad").count() == 3


def test_merged_trades_keep_the_latest_delivery(spark):
    def trades(*rows):
        made = spark.createDataFrame(list(rows), "trade_id long, price string, received_at string, file_id long, line_number int")
        return conform(made, TRADEBOOK_COLUMNS + [("file_id", "bigint"), ("line_number", "int")])

    ledger = trades((1, "1", "2025-01-02", 0, 0), (2, "1", "2025-01-02", 0, 0), (3, "1", "2025-01-02", 0, 0)).drop("file_id", "line_number")
    parsed = trades(
        (1, "2", "2025-01-03", 9, 2), (2, "2", "2025-01-01", 9, 3), (3, "2", "2025-01-02", 9, 4),
        (4, "5", "2025-01-02", 8, 3), (4, "6", "2025-01-02", 8, 2), (4, "7", "2025-01-02", 9, 1),
    )
    once = merge_trades(ledger, parsed)
    for merged in (once, merge_trades(once, parsed)):
        assert {r.trade_id: int(r.price) for r in merged.collect()} == {1: 2, 2: 1, 3: 1, 4: 6}


def test_trade_date_texts(spark):
    texts = ["2024-02-29", "2023-02-29", "2024-13-01", "03/13/2024", "2024-2-9", ""]
    body = "trade_date,symbol\n" + "".join(f"{text},A\n" for text in texts)
    rows = trade_date_texts(uploads(spark, [(1, "tradebook", 0, body)])).collect()
    assert [(r.date_text, r.trade_date) for r in sorted(rows, key=lambda r: r.line_number)] == [
        ("2024-02-29", dt.date(2024, 2, 29)), *[(text, None) for text in texts[1:]]
    ]
