"""Upload parsing against a brute-force Python reader built on the csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F
import pytest

from realgains import queries as q
from realgains.plans import ingest
from realgains.sources import uploads as up
from realgains.sources.tables import UPLOAD_COLUMNS, conform
from tests.helpers import planned, rows_of

DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
INTEGER = re.compile(r"^[+-]?[0-9]+$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
LEDGER = ["trade_id", "symbol", "isin", "trade_date", "exchange", "segment", "series", "trade_type",
          "quantity", "price", "order_id", "order_execution_time"]
STATEMENT = ["symbol", "quantity", "buy value", "sell value", "realized p&l"]


def split(line: str, kind: str) -> list[str]:
    if kind == "tradebook":
        return next(csv.reader([line])) if line else [""]
    return line.split("\t")


def to_decimal(text, digits):
    if text is None:
        return None, True
    if not DECIMAL.match(text):
        return None, False
    value = Decimal(text).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    if abs(value) >= Decimal(10) ** digits:
        return None, False
    return value, True


def to_int(text):
    if text is None:
        return None, True
    if not INTEGER.match(text) or abs(int(text)) >= 2**63:
        return None, False
    return int(text), True


def to_date(text):
    if text is None:
        return None, True
    if not ISO.match(text):
        return None, False
    try:
        return dt.date.fromisoformat(text), True
    except ValueError:
        return None, False


def to_time(text):
    if text is None:
        return None, True
    for fmt in ("%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text, fmt) - dt.timedelta(hours=5, minutes=30), True
        except ValueError:
            pass
    return None, False


def brute_force(uploads):
    """(trades, statement lines, rejected lines) as the loading rules state them."""
    trades, stmts, bad = [], [], []
    for u in uploads:
        body = u["body"]
        if body.startswith("﻿"):
            body = body[1:]
        lines = body.replace("\r\n", "\n").split("\n")
        header = split(lines[0], u["kind"])
        names = [h.strip().lower() for h in header]
        for i, text in enumerate(lines[1:], start=2):
            if text.strip() == "":
                continue
            fields = split(text, u["kind"])

            def get(name):
                if name not in names:
                    return None
                pos = names.index(name)
                value = fields[pos] if pos < len(fields) else None
                return None if value == "" else value

            reason = None
            if len(fields) != len(header):
                reason = "field_count"
            elif u["kind"] == "tradebook":
                date, date_ok = to_date(get("trade_date"))
                qty, q_ok = to_decimal(get("quantity"), 10)
                price, p_ok = to_decimal(get("price"), 10)
                tid, t_ok = to_int(get("trade_id"))
                oid, o_ok = to_int(get("order_id"))
                ts, ts_ok = to_time(get("order_execution_time"))
                if not date_ok:
                    reason = "bad_date"
                elif not (q_ok and p_ok and t_ok and o_ok):
                    reason = "bad_number"
                elif not ts_ok:
                    reason = "bad_time"
                else:
                    trades.append((u["file_id"], i, tid, u["account_id"], get("symbol"), get("isin"), date,
                                   get("exchange"), get("segment"), get("series"), get("trade_type"), qty, price,
                                   oid, ts, u["received_at"]))
            else:
                values = [to_decimal(get(n), 14 if n != "quantity" else 10) for n in STATEMENT[1:]]
                if not all(ok for _, ok in values):
                    reason = "bad_number"
                else:
                    term = "short_term" if u["kind"] == "pnl_short_term" else "long_term"
                    stmts.append((u["file_id"], i, u["account_id"], term, get("symbol"), *[v for v, _ in values]))
            if reason:
                bad.append((u["file_id"], u["account_id"], u["kind"], i, text, reason))
    return trades, stmts, bad


def read_uploads_py(data_dir):
    rows = pq.read_table(f"{data_dir}/export_files.parquet").to_pylist()
    for r in rows:
        r["received_at"] = r["received_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_scans_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trades, stmts, bad = brute_force(read_uploads_py(data_dir))
    assert rows_of(q.scan_ledger_csv(spark, data_dir).collect()) == rows_of(trades)
    assert rows_of(q.scan_statement_tsv(spark, data_dir).collect()) == rows_of(stmts)
    assert rows_of(q.quarantine_bad_lines(spark, data_dir).collect()) == rows_of(bad)


def _uploads_df(spark, rows):
    return conform(spark.createDataFrame(rows, "file_id long, account_id long, kind string, file_name string, "
                                               "received_at timestamp, body string"), UPLOAD_COLUMNS)


# Made-up upload bodies for the test, with the dirt clients send: a byte-order
# mark, CR LF ends, blank lines, a quoted symbol with a comma, N/A quantity,
# an impossible date, a missing field, a thousands separator, a subset header.
ODD_TRADEBOOK = (
    "﻿trade_id,symbol,trade_date,trade_type,quantity,price,order_execution_time\r\n"
    "11,\"A,B\",2024-05-02,sell,10,100.5,2024-05-02T10:00:00\r\n"
    "\r\n"
    "12,CCC,2024-02-30,sell,1,1,2024-02-01T10:00:00\r\n"
    "13,DDD,2024-05-03,buy,N/A,5,2024-05-03T10:00:00\r\n"
    "14,EEE,2024-05-03,sell,1\r\n"
    "15,\"FFF\",2024-05-03,sell,2,\"1,234.5\",2024-05-03T10:00:00\r\n"
    "16,GGG,2024-05-04,sell,3,7,not a time\r\n"
    "17,,2024-05-04,,3,7,\r\n\r\n"
)
ODD_STATEMENT = "Symbol\tQuantity\tBuy Value\tSell Value\tRealized P&L\nAAA\t1\t2\t3.0039\t1.0039\nBBB\tx\t1\t1\t0"


def test_odd_bodies(spark):
    ts = dt.datetime(2025, 4, 1, 12, 0, 0)
    rows = [
        (1, 7, "tradebook", "a.csv", ts, ODD_TRADEBOOK),
        (2, 7, "pnl_short_term", "s.csv", ts, ODD_STATEMENT),
        (3, 7, "tradebook", "a-again.csv", ts + dt.timedelta(days=1), ODD_TRADEBOOK),
    ]
    df = _uploads_df(spark, rows)
    py_rows = [dict(zip(["file_id", "account_id", "kind", "file_name", "received_at", "body"], r)) for r in rows]
    trades, stmts, bad = brute_force(py_rows)
    assert rows_of(up.scan_ledger_csv(df).collect()) == rows_of(trades)
    assert rows_of(up.scan_statement_tsv(df).collect()) == rows_of(stmts)
    assert rows_of(up.bad_lines(df).collect()) == rows_of(bad)
    reasons = Counter(r.reason for r in up.bad_lines(df).where("file_id = 1").collect())
    assert reasons == {"bad_date": 1, "bad_number": 2, "field_count": 1, "bad_time": 1}
    symbols = {r.symbol for r in up.scan_ledger_csv(df).where("file_id = 1").collect()}
    assert symbols == {"A,B", None}
    dups = ingest.duplicate_uploads(df).collect()
    assert [(r.file_id, r.original_file_id) for r in dups] == [(3, 1)]


def test_header_columns_and_raw_cells(spark, sf01):
    uploads = read_uploads_py(sf01)
    want_headers, want_cells = [], []
    for u in uploads:
        body = u["body"][1:] if u["body"].startswith("﻿") else u["body"]
        lines = body.replace("\r\n", "\n").split("\n")
        header = split(lines[0], u["kind"])
        for pos, h in enumerate(header, start=1):
            want_headers.append((u["file_id"], u["kind"], pos, h, h.strip().lower()))
        for i, text in enumerate(lines[1:], start=2):
            if text.strip() == "":
                continue
            fields = split(text, u["kind"])
            for pos, h in enumerate(header, start=1):
                want_cells.append((u["file_id"], i, pos, h, fields[pos - 1] if pos <= len(fields) else None))
    assert rows_of(q.normalize_columns(spark, sf01).collect()) == rows_of(want_headers)
    assert rows_of(q.scan_raw_strings(spark, sf01).collect()) == rows_of(want_cells)


def test_ingest_reports_and_reruns(spark, sf01, scratch):
    uploads = q.uploads(spark, sf01)
    target = f"{scratch}/tables"
    report = {r.file_id: r for r in ingest.ingest_uploads(spark, uploads, target).collect()}
    trades, stmts, bad = brute_force(read_uploads_py(sf01))
    dups = {r.file_id: r.original_file_id for r in ingest.duplicate_uploads(uploads).collect()}
    assert len(report) == uploads.count()
    for fid, r in report.items():
        assert r.duplicate_of == dups.get(fid)
        if r.duplicate_of is not None:
            assert r.loaded_rows == 0 and r.rejected_rows == 0
        else:
            loaded = sum(1 for t in trades if t[0] == fid) + sum(1 for s in stmts if s[0] == fid)
            assert r.loaded_rows == loaded
            assert r.rejected_rows == sum(1 for b in bad if b[0] == fid)
            assert r.loaded_rows + r.rejected_rows == r.data_lines
    loaded_trades = ingest.read_loaded(spark, target, "ledger").drop("batch_id")
    want = [t for t in trades if t[0] not in dups]
    assert rows_of(loaded_trades.collect()) == rows_of(want)
    again = ingest.ingest_uploads(spark, uploads, target)
    assert again.count() == 0
    assert ingest.read_loaded(spark, target, "ledger").count() == len(want)


def test_field_split_matches_csv_module(spark):
    """Generated lines with quoted commas, doubled quotes and empty fields."""
    import io
    import random

    rnd = random.Random(3)
    alphabet = ["a", "B", "7", ",", '"', " ", "&", "-", "."]
    rows = []
    for _ in range(300):
        fields = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(rnd.randint(1, 8))]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        rows.append((buf.getvalue(), fields))
    df = spark.createDataFrame([(line,) for line, _ in rows], "line string")
    got = [r[0] for r in df.select(up.split_fields(F.col("line"), F.lit("tradebook"))).collect()]
    assert got == [next(csv.reader([line])) if line else [""] for line, _ in rows]


def test_copies_across_batches_and_replays(spark, scratch):
    """Made-up uploads: a later copy of an earlier upload, and the same upload delivered twice."""
    ts = dt.datetime(2025, 4, 1, 12, 0, 0)
    body = "Symbol\tQuantity\tBuy Value\tSell Value\tRealized P&L\nAAA\t1\t2\t3\t1\nBBB\tx\t1\t1\t0\n"
    other = "Symbol\tQuantity\tBuy Value\tSell Value\tRealized P&L\nCCC\t1\t1\t2\t1\n"
    first = _uploads_df(spark, [(1, 7, "pnl_short_term", "s.csv", ts, body)])
    second = _uploads_df(spark, [
        (2, 7, "pnl_short_term", "s-again.csv", ts + dt.timedelta(days=1), body),
        (3, 7, "pnl_short_term", "t.csv", ts + dt.timedelta(days=2), other),
        (1, 7, "pnl_short_term", "s.csv", ts, body),
    ])
    target = f"{scratch}/tables"
    r0 = {r.file_id: r for r in ingest.ingest_batch(spark, first, target, 0).collect()}
    r1 = {r.file_id: r for r in ingest.ingest_batch(spark, second, target, 1).collect()}
    assert (r0[1].duplicate_of, r0[1].data_lines, r0[1].loaded_rows, r0[1].rejected_rows) == (None, 2, 1, 1)
    assert set(r1) == {2, 3}
    assert (r1[2].duplicate_of, r1[2].data_lines, r1[2].loaded_rows, r1[2].rejected_rows) == (1, 2, 0, 0)
    assert (r1[3].duplicate_of, r1[3].loaded_rows) == (None, 1)
    loaded = ingest.read_loaded(spark, target, "statements").collect()
    assert sorted(r.symbol for r in loaded) == ["AAA", "CCC"]
    assert [r.line_text for r in ingest.read_loaded(spark, target, "quarantine").collect()] == ["BBB\tx\t1\t1\t0"]
    # Replaying batch 1 rewrites its own partitions and loads nothing twice.
    ingest.ingest_batch(spark, second, target, 1)
    assert ingest.read_loaded(spark, target, "statements").count() == 2


def test_merged_trades_are_sorted_only_after_they_moved(spark):
    ledger = spark.range(3).selectExpr("id trade_id", "timestamp'2024-01-01' received_at", "'A' symbol")
    parsed = ledger.selectExpr("*", "1L file_id", "1 line_number")
    plan = planned(ingest.merge_trades(ledger, parsed))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
