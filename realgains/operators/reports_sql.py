"""Reference SQL (DuckDB dialect) for the ledger and statement reports."""

_PERIOD = "CASE WHEN trade_date < DATE '2024-07-23' THEN 'Before 2024-07-23' ELSE 'After 2024-07-23' END"

TOP_GAIN_SYMBOLS_SQL = """
WITH s AS (SELECT account_id, symbol, CAST(sum(realized_pnl) AS DECIMAL(28,4)) AS realized_pnl
           FROM pnl_statement GROUP BY account_id, symbol),
r AS (SELECT account_id,
             CAST(row_number() OVER (PARTITION BY account_id ORDER BY realized_pnl DESC NULLS LAST, symbol) AS INTEGER)
               AS rank,
             symbol, realized_pnl FROM s)
SELECT * FROM r WHERE rank <= 5
"""

TOP_SELL_SYMBOLS_SQL = """
WITH s AS (SELECT replace(symbol, '-BE', '') AS symbol, count(*) AS sells,
                  CAST(sum(round(price * quantity, 2)) AS DECIMAL(38,2)) AS total_sell_value
           FROM tradebook WHERE trade_type = 'sell' GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_sell_value DESC NULLS LAST, symbol) AS INTEGER) AS rank,
             symbol, sells, total_sell_value FROM s)
SELECT * FROM r WHERE rank <= 20
"""

ACCOUNT_ACTIVITY_SQL = """
SELECT account_id, count(*) AS rows,
       count(*) FILTER (WHERE trade_type = 'sell') AS sell_rows,
       count(*) FILTER (WHERE trade_type = 'buy') AS buy_rows,
       count(*) FILTER (WHERE trade_type IS NULL OR trade_type NOT IN ('sell', 'buy')) AS other_rows,
       count(DISTINCT replace(symbol, '-BE', '')) AS distinct_symbols,
       min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date
FROM tradebook GROUP BY account_id
"""

DAILY_SELL_VALUE_SQL = f"""
SELECT trade_date, {_PERIOD} AS date_group, count(*) AS sells, count(DISTINCT account_id) AS accounts,
       CAST(sum(round(price * quantity, 2)) AS DECIMAL(38,2)) AS total_sell_value
FROM tradebook WHERE trade_type = 'sell' AND trade_date IS NOT NULL
GROUP BY trade_date
"""

CUTOFF_DAY_SELLS_SQL = """
SELECT account_id, replace(symbol, '-BE', '') AS symbol, count(*) AS sells,
       CAST(sum(round(price * quantity, 2)) AS DECIMAL(38,2)) AS total_sell_value
FROM tradebook WHERE trade_type = 'sell' AND trade_date = DATE '2024-07-23'
GROUP BY 1, 2
"""

STRADDLING_SYMBOLS_SQL = f"""
WITH b AS (
  SELECT account_id, replace(symbol, '-BE', '') AS symbol, {_PERIOD} AS date_group,
         count(*) AS count, max(trade_date) AS last_trade_date,
         CAST(sum(round(price * quantity, 2)) AS DECIMAL(38,2)) AS total_trade_value
  FROM tradebook WHERE trade_type = 'sell' GROUP BY ALL)
SELECT x.account_id, x.symbol, x.last_trade_date AS before_last_date, y.last_trade_date AS after_last_date,
       x.total_trade_value AS before_value, y.total_trade_value AS after_value,
       x.count AS before_count, y.count AS after_count
FROM b x JOIN b y ON x.account_id = y.account_id AND x.symbol = y.symbol
WHERE x.date_group = 'Before 2024-07-23' AND y.date_group = 'After 2024-07-23'
  AND x.last_trade_date IS NOT NULL AND y.last_trade_date IS NOT NULL
"""
