"""Typed readers for the ledger, statement and upload tables.

Columns are selected by name and cast to fixed types, so a wider or reordered
source never shifts a column, and no schema inference pass is run. Parquet
sources keep predicate pushdown and column pruning, because the casts are
no-ops when the stored types already match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ledger: one delivered row per executed trade.
TRADEBOOK_COLUMNS: list[tuple[str, str]] = [
    ("trade_id", "bigint"),
    ("account_id", "bigint"),
    ("symbol", "string"),
    ("isin", "string"),
    ("trade_date", "date"),
    ("exchange", "string"),
    ("segment", "string"),
    ("series", "string"),
    ("trade_type", "string"),
    ("quantity", "decimal(14,4)"),
    ("price", "decimal(14,4)"),
    ("order_id", "bigint"),
    ("order_execution_time", "timestamp"),
    ("received_at", "timestamp"),
]

# Realized P&L statement lines, both holding terms in one table.
STATEMENT_COLUMNS: list[tuple[str, str]] = [
    ("line_id", "bigint"),
    ("account_id", "bigint"),
    ("term", "string"),
    ("symbol", "string"),
    ("quantity", "decimal(14,4)"),
    ("buy_value", "decimal(18,4)"),
    ("sell_value", "decimal(18,4)"),
    ("realized_pnl", "decimal(18,4)"),
]

# Raw files uploaded by clients.
UPLOAD_COLUMNS: list[tuple[str, str]] = [
    ("file_id", "bigint"),
    ("account_id", "bigint"),
    ("kind", "string"),
    ("file_name", "string"),
    ("received_at", "timestamp"),
    ("body", "string"),
]

# Purchase lots held when the financial year began.
OPENING_LOT_COLUMNS: list[tuple[str, str]] = [
    ("lot_id", "bigint"),
    ("account_id", "bigint"),
    ("symbol", "string"),
    ("isin", "string"),
    ("buy_date", "date"),
    ("quantity", "decimal(14,4)"),
    ("price", "decimal(14,4)"),
]

# Notices that a security goes by another symbol.
SYMBOL_CHANGE_COLUMNS: list[tuple[str, str]] = [
    ("change_id", "bigint"),
    ("account_id", "bigint"),
    ("exchange", "string"),
    ("old_symbol", "string"),
    ("new_symbol", "string"),
    ("effective_date", "date"),
]


def ddl(columns: list[tuple[str, str]]) -> str:
    """DDL schema string for a column list."""
    return ", ".join(f"`{name}` {typ}" for name, typ in columns)


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` by name, cast to their types; missing ones become NULL."""
    present = {c.lower(): c for c in df.columns}
    exprs = []
    for name, typ in columns:
        src = present.get(name.lower())
        value = F.col(f"`{src}`") if src is not None else F.lit(None)
        exprs.append(value.cast(typ).alias(name))
    return df.select(*exprs)


def read_parquet(spark: SparkSession, path: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Parquet at ``path`` read with the declared schema.

    Parquet resolves columns by name, so other columns are never read and a
    missing column reads as NULL; no footer is opened to infer a schema.
    """
    return conform(spark.read.schema(ddl(columns)).parquet(path), columns)


def read_tradebook(spark: SparkSession, path: str) -> DataFrame:
    """The trade ledger stored as Parquet."""
    return read_parquet(spark, path, TRADEBOOK_COLUMNS)


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Realized P&L statement lines stored as Parquet."""
    return read_parquet(spark, path, STATEMENT_COLUMNS)


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded raw files stored as Parquet."""
    return read_parquet(spark, path, UPLOAD_COLUMNS)


def read_opening_lots(spark: SparkSession, path: str) -> DataFrame:
    """Opening purchase lots stored as Parquet."""
    return read_parquet(spark, path, OPENING_LOT_COLUMNS)


def read_symbol_changes(spark: SparkSession, path: str) -> DataFrame:
    """Notices of changed symbols stored as Parquet."""
    return read_parquet(spark, path, SYMBOL_CHANGE_COLUMNS)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
