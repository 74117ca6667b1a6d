"""Parse uploaded tradebook and statement files held as text in the uploads table.

Each upload row carries a whole file body. Bodies are split into numbered
lines and fields with built-in string functions (a byte-order mark is
dropped, CR LF read as LF, blank lines skipped), so parsing runs in parallel
over uploads inside the JVM. Fields are addressed by header name, never by
position, because clients export several column layouts.

Tradebook files are comma-separated; a double-quoted field may hold commas
and loses its quotes. Statement files are tab-separated without quoting.
Every value is validated before it is cast: a line loads only when its field
count equals the header's and every field parses; otherwise it is set aside
with the first failing reason, in the order ``field_count``, ``bad_date``,
``bad_number``, ``bad_time``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from realgains.config import LONG_TERM, SHORT_TERM

TRADEBOOK_KIND = "tradebook"
SHORT_TERM_KIND = "pnl_short_term"
LONG_TERM_KIND = "pnl_long_term"
STATEMENT_KINDS = {SHORT_TERM_KIND: SHORT_TERM, LONG_TERM_KIND: LONG_TERM}

# Split on commas outside double quotes: a comma followed by an even number of quotes.
CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Exchange time of order execution, written without a zone.
EXCHANGE_OFFSET = "+05:30"

# Tradebook fields: header name, output type, kind of check.
LEDGER_FIELDS: list[tuple[str, str, str]] = [
    ("trade_id", "bigint", "integer"),
    ("symbol", "string", "text"),
    ("isin", "string", "text"),
    ("trade_date", "date", "date"),
    ("exchange", "string", "text"),
    ("segment", "string", "text"),
    ("series", "string", "text"),
    ("trade_type", "string", "text"),
    ("quantity", "decimal(14,4)", "decimal"),
    ("price", "decimal(14,4)", "decimal"),
    ("order_id", "bigint", "integer"),
    ("order_execution_time", "timestamp", "time"),
]

# Statement fields: header as written, output name, output type.
STATEMENT_FIELDS: list[tuple[str, str, str]] = [
    ("Symbol", "symbol", "string"),
    ("Quantity", "quantity", "decimal(14,4)"),
    ("Buy Value", "buy_value", "decimal(18,4)"),
    ("Sell Value", "sell_value", "decimal(18,4)"),
    ("Realized P&L", "realized_pnl", "decimal(18,4)"),
]


def _unquote(field: Column) -> Column:
    """Strip one pair of surrounding double quotes and undo doubled inner quotes."""
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.rlike(r'^".*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column, kind: Column) -> Column:
    """Fields of a line: quote-aware comma split for tradebooks, tab split otherwise."""
    csv = F.transform(F.split(line, CSV_SPLIT, -1), _unquote)
    tsv = F.split(line, "\t", -1)
    return F.when(kind == F.lit(TRADEBOOK_KIND), csv).otherwise(tsv)


def _clean_body(body: Column) -> Column:
    no_bom = F.regexp_replace(body, "^\ufeff", "")
    return F.replace(no_bom, F.lit("\r\n"), F.lit("\n"))


def header_name(raw: Column) -> Column:
    """Standardized column name: surrounding white space removed, letters lower-cased."""
    return F.lower(F.regexp_replace(raw, r"^\s+|\s+$", ""))


def upload_lines(uploads: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-blank data line of every upload.

    Columns: the upload's ``file_id``, ``account_id``, ``kind``,
    ``received_at`` and any ``carry`` columns, its raw ``header`` fields and
    standardized ``names``, then ``line_number`` (the header is line 1),
    ``line_text`` and ``fields``.
    """
    keep = ["file_id", "account_id", "kind", "received_at", *carry]
    lines = uploads.select(*keep, F.split(_clean_body(F.col("body")), "\n", -1).alias("_lines"))
    with_header = lines.select(
        "*", split_fields(F.col("_lines")[0], F.col("kind")).alias("header"),
    ).withColumn("names", F.transform("header", header_name))
    exploded = with_header.select(
        *keep, "header", "names", F.posexplode("_lines").alias("_pos", "line_text"),
    )
    data = exploded.where((F.col("_pos") > 0) & ~F.col("line_text").rlike(r"^\s*$"))
    return data.select(
        *keep, "header", "names",
        (F.col("_pos") + 1).cast("int").alias("line_number"),
        "line_text",
        split_fields(F.col("line_text"), F.col("kind")).alias("fields"),
    )


def field(name: str) -> Column:
    """Text of the field under header ``name`` (standardized), NULL when absent."""
    return F.get(F.col("fields"), F.array_position(F.col("names"), F.lit(name.lower())).cast("int") - 1)


def _empty_to_null(text: Column) -> Column:
    return F.when(text == F.lit(""), F.lit(None)).otherwise(text)


def _number_ok(text: Column, pattern: str, typ: str) -> Column:
    value = _empty_to_null(text)
    return value.isNull() | (value.rlike(pattern) & value.try_cast(typ).isNotNull())


def _date_value(text: Column) -> Column:
    value = _empty_to_null(text)
    return F.when(value.rlike(ISO_DATE), F.try_to_date(value, "yyyy-MM-dd"))


def _time_value(text: Column) -> Column:
    value = _empty_to_null(text)
    pattern = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
    spaced = "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"
    with_zone = F.concat(value, F.lit(EXCHANGE_OFFSET))
    return F.coalesce(F.try_to_timestamp(with_zone, F.lit(pattern)), F.try_to_timestamp(with_zone, F.lit(spaced)))


def _ledger_checks() -> tuple[Column, Column, Column]:
    date_text = _empty_to_null(field("trade_date"))
    date_ok = date_text.isNull() | _date_value(date_text).isNotNull()
    number_ok = F.lit(True)
    for name, typ, check in LEDGER_FIELDS:
        if check == "integer":
            number_ok = number_ok & _number_ok(field(name), PLAIN_INTEGER, typ)
        elif check == "decimal":
            number_ok = number_ok & _number_ok(field(name), PLAIN_DECIMAL, typ)
    time_text = _empty_to_null(field("order_execution_time"))
    time_ok = time_text.isNull() | _time_value(time_text).isNotNull()
    return date_ok, number_ok, time_ok


def _statement_number_ok() -> Column:
    ok = F.lit(True)
    for header, _, typ in STATEMENT_FIELDS[1:]:
        ok = ok & _number_ok(field(header), PLAIN_DECIMAL, typ)
    return ok


def with_reject_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason``: the first test a line fails, or NULL when it loads."""
    count_ok = F.size("fields") == F.size("header")
    date_ok, ledger_numbers_ok, time_ok = _ledger_checks()
    is_ledger = F.col("kind") == F.lit(TRADEBOOK_KIND)
    reason = (
        F.when(~count_ok, F.lit("field_count"))
        .when(is_ledger & ~date_ok, F.lit("bad_date"))
        .when(is_ledger & ~ledger_numbers_ok, F.lit("bad_number"))
        .when(~is_ledger & ~_statement_number_ok(), F.lit("bad_number"))
        .when(is_ledger & ~time_ok, F.lit("bad_time"))
    )
    return lines.withColumn("reason", reason)


def _typed(name: str, typ: str, check: str) -> Column:
    text = _empty_to_null(field(name))
    if check == "date":
        return _date_value(text).alias(name)
    if check == "time":
        return _time_value(text).alias(name)
    if check in ("integer", "decimal"):
        return text.try_cast(typ).alias(name)
    return text.alias(name)


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Typed trades from accepted tradebook lines (reason NULL), fixed schema."""
    ok = lines.where((F.col("kind") == F.lit(TRADEBOOK_KIND)) & F.col("reason").isNull())
    typed = {name: _typed(name, typ, check) for name, typ, check in LEDGER_FIELDS}
    return ok.select(
        "file_id", "line_number", typed["trade_id"], "account_id", typed["symbol"], typed["isin"],
        typed["trade_date"], typed["exchange"], typed["segment"], typed["series"], typed["trade_type"],
        typed["quantity"], typed["price"], typed["order_id"], typed["order_execution_time"], "received_at",
    )


def parse_statement_lines(lines: DataFrame) -> DataFrame:
    """Typed statement lines from accepted statement lines (reason NULL), fixed schema."""
    term = F.when(F.col("kind") == F.lit(SHORT_TERM_KIND), F.lit(SHORT_TERM)).otherwise(F.lit(LONG_TERM))
    ok = lines.where(F.col("kind").isin(*STATEMENT_KINDS) & F.col("reason").isNull())
    cols = [_empty_to_null(field(STATEMENT_FIELDS[0][0])).alias("symbol")]
    for header, name, typ in STATEMENT_FIELDS[1:]:
        cols.append(_empty_to_null(field(header)).try_cast(typ).alias(name))
    return ok.select("file_id", "line_number", "account_id", term.alias("term"), *cols)


def scan_ledger_csv(uploads: DataFrame) -> DataFrame:
    """Trades parsed from every tradebook upload, re-sent ones included."""
    lines = upload_lines(uploads.where(F.col("kind") == F.lit(TRADEBOOK_KIND)))
    return parse_ledger_lines(with_reject_reason(lines))


def scan_statement_tsv(uploads: DataFrame) -> DataFrame:
    """Statement lines parsed from every short- and long-term statement upload."""
    lines = upload_lines(uploads.where(F.col("kind").isin(*STATEMENT_KINDS)))
    return parse_statement_lines(with_reject_reason(lines))


def bad_lines(uploads: DataFrame) -> DataFrame:
    """Data lines of any upload that cannot be loaded, with the first failing reason."""
    lines = with_reject_reason(upload_lines(uploads)).where(F.col("reason").isNotNull())
    return lines.select("file_id", "account_id", "kind", "line_number", "line_text", "reason")


def raw_cells(uploads: DataFrame) -> DataFrame:
    """Every data line's fields as text under the header names, one row per position."""
    lines = upload_lines(uploads)
    cells = lines.select(
        "file_id", "line_number", "fields", F.posexplode("header").alias("_pos", "column_name")
    )
    return cells.select(
        "file_id",
        "line_number",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "column_name",
        F.get(F.col("fields"), F.col("_pos")).alias("value"),
    )


def header_columns(uploads: DataFrame) -> DataFrame:
    """Each upload's header fields with their standardized names, by position from 1."""
    first = F.regexp_replace(F.split(_clean_body(F.col("body")), "\n", 2)[0], "\r$", "")
    headers = uploads.select("file_id", "kind", split_fields(first, F.col("kind")).alias("_h"))
    cols = headers.select("file_id", "kind", F.posexplode("_h").alias("_pos", "raw_header"))
    return cols.select(
        "file_id", "kind", (F.col("_pos") + 1).cast("int").alias("position"), "raw_header",
        header_name(F.col("raw_header")).alias("column_name"),
    )


def trade_date_texts(uploads: DataFrame) -> DataFrame:
    """The trade-date text of every tradebook data line that has one, and its date if valid."""
    lines = upload_lines(uploads.where(F.col("kind") == F.lit(TRADEBOOK_KIND)))
    text = field("trade_date")
    return lines.where(text.isNotNull()).select(
        "file_id", "line_number", text.alias("date_text"), _date_value(text).alias("trade_date")
    )


__all__ = [
    "LEDGER_FIELDS",
    "STATEMENT_FIELDS",
    "bad_lines",
    "header_columns",
    "parse_ledger_lines",
    "parse_statement_lines",
    "raw_cells",
    "scan_ledger_csv",
    "scan_statement_tsv",
    "split_fields",
    "trade_date_texts",
    "upload_lines",
    "with_reject_reason",
]
