"""Reference SQL (DuckDB dialect) for the ledger operators, over the view ``tradebook``."""

# The ledger with its instants as zone-less UTC timestamps, as Spark returns them.
UTC_LEDGER = (
    "tradebook_utc AS (SELECT * REPLACE (timezone('UTC', received_at) AS received_at, "
    "timezone('UTC', order_execution_time) AS order_execution_time) FROM tradebook)"
)


def with_utc_ledger(sql: str) -> str:
    """Read the ledger through ``tradebook_utc`` so output timestamps carry no zone."""
    body = sql.replace("FROM tradebook", "FROM tradebook_utc").lstrip()
    if body.upper().startswith("WITH "):
        return "WITH " + UTC_LEDGER + ",\n" + body[5:]
    return "WITH " + UTC_LEDGER + "\n" + body


_PERIOD = "CASE WHEN trade_date < DATE '2024-07-23' THEN 'Before 2024-07-23' ELSE 'After 2024-07-23' END"

NORMALIZED_SYMBOLS_SQL = """
SELECT trade_id, received_at, symbol, replace(symbol, '-BE', '') AS normalized_symbol FROM tradebook
"""

SELL_TRADES_SQL = """
SELECT trade_id, account_id, symbol, trade_date, quantity, price, received_at
FROM tradebook WHERE trade_type = 'sell'
"""

PERIOD_LABELS_SQL = f"""
SELECT trade_id, received_at, trade_date, {_PERIOD} AS date_group FROM tradebook
"""

PERIOD_LABELS_INCLUSIVE_SQL = """
SELECT trade_id, received_at, trade_date,
       CASE WHEN trade_date <= DATE '2024-07-23' THEN 'Before 23-July-2024' ELSE 'After 23-July-2024' END
         AS date_group
FROM tradebook
"""

TRADE_VALUES_SQL = """
SELECT trade_id, received_at, price, quantity,
       CAST(price * quantity AS DECIMAL(29,8)) AS trade_value,
       CAST(round(price * quantity, 2) AS DECIMAL(29,2)) AS trade_value_rounded
FROM tradebook
"""


def sell_buckets_sql(rounded: bool = True) -> str:
    value = "round(price * quantity, 2)" if rounded else "price * quantity"
    typ = "DECIMAL(38,2)" if rounded else "DECIMAL(38,8)"
    return f"""
SELECT account_id, replace(symbol, '-BE', '') AS symbol, {_PERIOD} AS date_group,
       count(*) AS count, max(trade_date) AS last_trade_date,
       CAST(sum(quantity) AS DECIMAL(24,4)) AS total_quantity,
       CAST(sum({value}) AS {typ}) AS total_trade_value
FROM tradebook WHERE trade_type = 'sell'
GROUP BY ALL
"""


SELL_BUCKETS_SQL = sell_buckets_sql(True)
SELL_BUCKETS_UNROUNDED_SQL = sell_buckets_sql(False)

SYMBOL_TOTALS_SQL = f"""
WITH b AS ({SELL_BUCKETS_SQL})
SELECT account_id, symbol, max(last_trade_date) AS last_trade_date,
       min(last_trade_date) AS past_trade_date,
       CAST(sum(total_quantity) AS DECIMAL(24,4)) AS total_quantity,
       CAST(sum(total_trade_value) AS DECIMAL(38,2)) AS total_trade_value
FROM b GROUP BY account_id, symbol
"""

FIRST_BUCKETS_SQL = f"""
WITH b AS ({SELL_BUCKETS_SQL})
SELECT * FROM b ORDER BY account_id, symbol, date_group LIMIT 100
"""

LATEST_TRADE_VERSIONS_SQL = """
SELECT * FROM tradebook
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at DESC) = 1
"""

STALE_TRADE_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT trade_id, received_at, price, account_id FROM tradebook),
r AS (
  SELECT *,
         row_number() OVER (PARTITION BY trade_id ORDER BY received_at) AS rn_first,
         row_number() OVER (PARTITION BY trade_id ORDER BY received_at DESC) AS rn_last,
         count(*) OVER (PARTITION BY trade_id) AS versions
  FROM v
)
SELECT f.trade_id, l.account_id, f.versions, f.received_at AS first_received_at,
       l.received_at AS last_received_at, f.price IS DISTINCT FROM l.price AS price_changed
FROM r f JOIN r l ON f.trade_id = l.trade_id AND f.rn_first = 1 AND l.rn_last = 1
WHERE f.versions >= 2
"""

NORMALIZED_SYMBOLS_SQL = with_utc_ledger(NORMALIZED_SYMBOLS_SQL)
SELL_TRADES_SQL = with_utc_ledger(SELL_TRADES_SQL)
PERIOD_LABELS_SQL = with_utc_ledger(PERIOD_LABELS_SQL)
PERIOD_LABELS_INCLUSIVE_SQL = with_utc_ledger(PERIOD_LABELS_INCLUSIVE_SQL)
TRADE_VALUES_SQL = with_utc_ledger(TRADE_VALUES_SQL)
LATEST_TRADE_VERSIONS_SQL = with_utc_ledger(LATEST_TRADE_VERSIONS_SQL)
STALE_TRADE_VERSIONS_SQL = with_utc_ledger(STALE_TRADE_VERSIONS_SQL)
