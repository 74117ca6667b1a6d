"""Reference SQL (DuckDB dialect) for statement dating and what is built on it.

Each constant states the rules as plain joins over the views ``tradebook``
and ``pnl_statement``; tests compare the Spark plans with them. The CTE chain
below ends in ``dated``: the dated statement lines.
"""

from __future__ import annotations


def segregation_ctes(
    before: str = "Before 2024-07-23",
    after: str = "After 2024-07-23",
    cmp: str = "<",
    ledger: str = "tradebook",
) -> str:
    """CTEs from sells to ``dated`` under one period rule (``cmp`` is < or <=)."""
    label = "CASE WHEN {d} " + cmp + " DATE '2024-07-23' THEN '" + before + "' ELSE '" + after + "' END"
    return f"""
sells AS (
  SELECT account_id, replace(symbol, '-BE', '') AS symbol,
         {label.format(d='trade_date')} AS date_group,
         trade_date, quantity, round(price * quantity, 2) AS value
  FROM {ledger} WHERE trade_type = 'sell'
),
buckets AS (
  SELECT account_id, symbol, date_group, count(*) AS count,
         max(trade_date) AS last_trade_date,
         CAST(sum(quantity) AS DECIMAL(24,4)) AS total_quantity,
         CAST(sum(value) AS DECIMAL(38,2)) AS total_trade_value
  FROM sells GROUP BY account_id, symbol, date_group
),
totals AS (
  SELECT account_id, symbol, max(last_trade_date) AS last_trade_date,
         min(last_trade_date) AS past_trade_date,
         CAST(sum(total_quantity) AS DECIMAL(24,4)) AS total_quantity,
         CAST(sum(total_trade_value) AS DECIMAL(38,2)) AS total_trade_value
  FROM buckets GROUP BY account_id, symbol
),
st AS (SELECT * FROM pnl_statement WHERE term = 'short_term'),
lt AS (SELECT * FROM pnl_statement WHERE term = 'long_term'),
exact AS (
  SELECT st.line_id, st.account_id, st.symbol, st.quantity, st.buy_value, st.sell_value,
         st.realized_pnl, b.last_trade_date AS trade_date, b.date_group
  FROM st JOIN buckets b
    ON st.account_id = b.account_id AND st.symbol = b.symbol
   AND st.sell_value = b.total_trade_value
  WHERE b.last_trade_date IS NOT NULL
),
unmatched AS (
  SELECT st.line_id, st.account_id, st.symbol, st.quantity, st.buy_value, st.sell_value, st.realized_pnl
  FROM st
  WHERE NOT EXISTS (
    SELECT 1 FROM buckets b
    WHERE b.account_id = st.account_id AND b.symbol = st.symbol
      AND b.total_trade_value = st.sell_value)
),
fallback AS (
  SELECT u.*, t.past_trade_date AS trade_date,
         {label.format(d='t.past_trade_date')} AS date_group
  FROM unmatched u LEFT JOIN totals t
    ON u.account_id = t.account_id AND u.symbol = t.symbol
),
residuals AS (
  SELECT t.account_id, t.symbol, u.line_id, t.last_trade_date, t.past_trade_date,
         CAST(coalesce(t.total_quantity - u.quantity, t.total_quantity) AS DECIMAL(24,4)) AS total_quantity,
         CAST(coalesce(t.total_trade_value - u.sell_value, t.total_trade_value) AS DECIMAL(38,4)) AS total_trade_value
  FROM totals t LEFT JOIN unmatched u
    ON u.account_id = t.account_id AND u.symbol = t.symbol
),
dated_lt AS (
  SELECT lt.line_id, lt.account_id, lt.symbol, lt.quantity, lt.buy_value, lt.sell_value,
         lt.realized_pnl, coalesce(r.last_trade_date, r.past_trade_date) AS trade_date,
         {label.format(d='r.last_trade_date')} AS date_group,
         CASE WHEN r.symbol IS NULL OR r.last_trade_date IS NULL THEN 'undated' ELSE 'residual' END AS match_method
  FROM lt LEFT JOIN residuals r
    ON lt.account_id = r.account_id AND lt.symbol = r.symbol
   AND round(lt.sell_value, 2) = round(r.total_trade_value, 2)
),
dated_all AS (
  SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, trade_date, date_group,
         'long_term' AS type, match_method FROM dated_lt
  UNION ALL
  SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, trade_date, date_group,
         'short_term' AS type, 'exact' AS match_method FROM exact
  UNION ALL
  SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, trade_date, date_group,
         'short_term' AS type,
         CASE WHEN trade_date IS NULL THEN 'undated' ELSE 'fallback' END AS match_method FROM fallback
),
dated AS (
  SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, trade_date, date_group, type
  FROM dated_all
)"""


SEGREGATION_CTES = segregation_ctes()

DATED_LINES_SQL = "WITH " + SEGREGATION_CTES + "\nSELECT * FROM dated"

DATED_LINES_INCLUSIVE_SQL = (
    "WITH " + segregation_ctes("Before 23-July-2024", "After 23-July-2024", "<=") + "\nSELECT * FROM dated"
)

DATED_LINES_WITH_METHOD_SQL = "WITH " + SEGREGATION_CTES + "\nSELECT * FROM dated_all"

# Dating against the upserted ledger: latest received_at per trade_id.
DATED_LINES_CLEAN_LEDGER_SQL = (
    "WITH latest AS (SELECT * FROM tradebook QUALIFY row_number() OVER "
    "(PARTITION BY trade_id ORDER BY received_at DESC) = 1),"
    + segregation_ctes(ledger="latest")
    + "\nSELECT * FROM dated"
)
