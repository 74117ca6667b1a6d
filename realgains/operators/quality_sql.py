"""Reference SQL (DuckDB dialect) for the data-quality checks."""

from realgains.operators.ledger_sql import with_utc_ledger
from realgains.plans.segregate_sql import SEGREGATION_CTES

TRADE_RULE_VIOLATIONS_SQL = r"""
WITH r AS (
  SELECT trade_id, received_at, account_id, 'trade_type' AS rule FROM tradebook
   WHERE trade_type IS NULL OR trade_type NOT IN ('buy', 'sell')
  UNION ALL SELECT trade_id, received_at, account_id, 'trade_date' FROM tradebook WHERE trade_date IS NULL
  UNION ALL SELECT trade_id, received_at, account_id, 'quantity' FROM tradebook WHERE quantity IS NULL OR quantity <= 0
  UNION ALL SELECT trade_id, received_at, account_id, 'price' FROM tradebook WHERE price IS NULL OR price <= 0
  UNION ALL SELECT trade_id, received_at, account_id, 'symbol' FROM tradebook
   WHERE regexp_matches(symbol, '^\s|\s$') OR regexp_matches(symbol, '\p{Ll}')
  UNION ALL SELECT trade_id, received_at, account_id, 'execution_day' FROM tradebook
   WHERE order_execution_time IS NOT NULL AND trade_date IS NOT NULL
     AND CAST(order_execution_time AS DATE) <> trade_date
)
SELECT DISTINCT trade_id, received_at, account_id, rule FROM r
"""

STATEMENT_RULE_VIOLATIONS_SQL = """
WITH l AS (SELECT DISTINCT * FROM pnl_statement),
c AS (SELECT line_id, count(*) AS copies FROM pnl_statement GROUP BY line_id),
s AS (SELECT account_id, term, symbol, count(DISTINCT line_id) AS ids FROM pnl_statement GROUP BY ALL),
r AS (
  SELECT line_id, account_id, term, symbol, 'pnl_mismatch' AS rule FROM l
   WHERE realized_pnl IS DISTINCT FROM sell_value - buy_value
  UNION ALL SELECT line_id, account_id, term, symbol, 'quantity' FROM l WHERE quantity IS NULL OR quantity <= 0
  UNION ALL SELECT line_id, account_id, term, symbol, 'sell_value' FROM l WHERE NOT coalesce(sell_value > 0, false)
  UNION ALL SELECT l.line_id, account_id, term, symbol, 'repeated_line' FROM l JOIN c USING (line_id)
   WHERE c.copies > 1
  UNION ALL SELECT l.line_id, l.account_id, l.term, l.symbol, 'duplicate_symbol' FROM l
   JOIN s ON l.account_id = s.account_id AND l.term = s.term AND l.symbol = s.symbol WHERE s.ids > 1
)
SELECT DISTINCT * FROM r
"""

UNKNOWN_STATEMENT_SYMBOLS_SQL = """
WITH sold AS (SELECT DISTINCT account_id, replace(symbol, '-BE', '') AS symbol FROM tradebook
              WHERE trade_type = 'sell')
SELECT DISTINCT line_id, account_id, term, symbol, sell_value FROM pnl_statement p
WHERE NOT EXISTS (SELECT 1 FROM sold s WHERE s.account_id = p.account_id AND s.symbol = p.symbol)
"""

FANOUT_LINES_SQL = "WITH " + SEGREGATION_CTES + """,
st_n AS (
  SELECT DISTINCT st.line_id, st.account_id, st.term, st.symbol,
    CASE WHEN EXISTS (SELECT 1 FROM buckets b WHERE b.account_id = st.account_id AND b.symbol = st.symbol
                        AND b.total_trade_value = st.sell_value)
         THEN (SELECT count(*) FROM buckets b WHERE b.account_id = st.account_id AND b.symbol = st.symbol
                 AND b.total_trade_value = st.sell_value AND b.last_trade_date IS NOT NULL)
         ELSE 1 END AS rows_per_copy
  FROM st),
lt_n AS (
  SELECT DISTINCT lt.line_id, lt.account_id, lt.term, lt.symbol,
    greatest(1, (SELECT count(*) FROM residuals r WHERE r.account_id = lt.account_id AND r.symbol = lt.symbol
                   AND round(r.total_trade_value, 2) = round(lt.sell_value, 2))) AS rows_per_copy
  FROM lt)
SELECT line_id, account_id, term, symbol, CAST(rows_per_copy AS BIGINT) AS rows_per_copy
FROM (SELECT * FROM st_n UNION ALL SELECT * FROM lt_n) WHERE rows_per_copy > 1
"""

LOST_LINES_SQL = "WITH " + SEGREGATION_CTES + """
SELECT DISTINCT st.line_id, st.account_id, st.symbol, st.sell_value FROM st
WHERE EXISTS (SELECT 1 FROM buckets b WHERE b.account_id = st.account_id AND b.symbol = st.symbol
                AND b.total_trade_value = st.sell_value)
  AND NOT EXISTS (SELECT 1 FROM buckets b WHERE b.account_id = st.account_id AND b.symbol = st.symbol
                AND b.total_trade_value = st.sell_value AND b.last_trade_date IS NOT NULL)
"""

INNER_MARKER_SYMBOLS_SQL = """
SELECT symbol, replace(symbol, '-BE', '') AS normalized_symbol, count(*) AS trade_rows
FROM tradebook
WHERE contains(CASE WHEN suffix(symbol, '-BE') THEN left(symbol, length(symbol) - 3) ELSE symbol END, '-BE')
GROUP BY symbol
"""

QUANTITY_RECONCILIATION_SQL = """
WITH c AS (SELECT account_id, symbol, CAST(sum(quantity) AS DECIMAL(24,4)) AS statement_quantity
           FROM pnl_statement GROUP BY ALL),
s AS (SELECT account_id, replace(symbol, '-BE', '') AS symbol,
             CAST(sum(quantity) AS DECIMAL(24,4)) AS ledger_quantity
      FROM tradebook WHERE trade_type = 'sell' GROUP BY ALL)
SELECT c.account_id, c.symbol, statement_quantity, ledger_quantity,
       CAST(statement_quantity - ledger_quantity AS DECIMAL(25,4)) AS difference
FROM c LEFT JOIN s ON c.account_id = s.account_id AND c.symbol = s.symbol
"""

LATE_TRADES_SQL = """
SELECT DISTINCT trade_id, received_at, account_id, trade_date,
       CAST(CAST(received_at AS DATE) - trade_date AS INTEGER) AS lag_days
FROM tradebook
WHERE trade_date IS NOT NULL AND CAST(received_at AS DATE) - trade_date > 3
"""

TRADE_RULE_VIOLATIONS_SQL = with_utc_ledger(TRADE_RULE_VIOLATIONS_SQL)
LATE_TRADES_SQL = with_utc_ledger(LATE_TRADES_SQL)

RENAMED_SYMBOL_MATCHES_SQL = """
WITH latest AS (
  SELECT DISTINCT ON (trade_id) * FROM tradebook ORDER BY trade_id, received_at DESC
), sells AS (
  SELECT account_id, replace(symbol, '-BE', '') AS ledger_symbol, trade_date,
         round(CAST(price AS DECIMAL(18,4)) * quantity, 2) AS value,
         coalesce(trade_date < DATE '2024-07-23', false) AS early
  FROM latest WHERE trade_type = 'sell'
), totals AS (
  SELECT account_id, ledger_symbol, CASE WHEN early THEN 1 ELSE 2 END AS k, sum(value) AS total, max(trade_date) AS trade_date
  FROM sells GROUP BY ALL
  UNION ALL
  SELECT account_id, ledger_symbol, 3, sum(value), max(trade_date) FROM sells GROUP BY ALL
), lines AS (
  SELECT DISTINCT ON (line_id) * FROM pnl_statement p
  WHERE NOT EXISTS (SELECT 1 FROM sells s WHERE s.account_id = p.account_id AND s.ledger_symbol = p.symbol)
), found AS (
  SELECT DISTINCT ON (l.line_id, t.ledger_symbol) l.*, t.ledger_symbol, t.k, t.trade_date
  FROM lines l JOIN totals t ON t.account_id = l.account_id AND t.total = round(l.sell_value, 2)
  ORDER BY l.line_id, t.ledger_symbol, t.k
)
SELECT line_id, account_id, term, symbol, sell_value, ledger_symbol,
       CASE k WHEN 1 THEN 'Before 2024-07-23' WHEN 2 THEN 'After 2024-07-23' ELSE 'both' END AS matched_total,
       trade_date, count(*) OVER (PARTITION BY line_id) AS candidates
FROM found
"""
