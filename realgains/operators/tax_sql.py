"""Reference SQL (DuckDB dialect) for the P&L and tax reports over the dated lines."""

from realgains.plans.segregate_sql import SEGREGATION_CTES, segregation_ctes

_W = "WITH " + SEGREGATION_CTES + ",\n"

_MEASURES = """
  count(*) AS trade_count,
  CAST(sum(sell_value) AS DECIMAL(28,4)) AS total_sell_value,
  CAST(sum(realized_pnl) AS DECIMAL(28,4)) AS total_realized_profit_and_loss,
  CAST(sum(CASE WHEN realized_pnl > 0 THEN realized_pnl ELSE 0 END) AS DECIMAL(28,4)) AS total_profit,
  CAST(sum(CASE WHEN realized_pnl < 0 THEN realized_pnl ELSE 0 END) AS DECIMAL(28,4)) AS total_loss
"""

# Rates by period and term.
_RATES = """
rates(date_group, type, rate, rate_percent) AS (VALUES
  ('Before 2024-07-23', 'short_term', 0.15::DECIMAL(5,4), '15.0%'),
  ('After 2024-07-23', 'short_term', 0.20::DECIMAL(5,4), '20.0%'),
  ('Before 2024-07-23', 'long_term', 0.10::DECIMAL(5,4), '10.0%'),
  ('After 2024-07-23', 'long_term', 0.125::DECIMAL(5,4), '12.5%'))
"""

PNL_BY_PERIOD_SQL = _W + f"""
p AS (SELECT account_id, date_group, type, {_MEASURES} FROM dated GROUP BY account_id, date_group, type)
SELECT * FROM p
"""

PNL_BY_TERM_SQL = _W + f"""
p AS (SELECT account_id, type, {_MEASURES} FROM dated GROUP BY account_id, type)
SELECT * FROM p
"""

_PERIOD_TAX_CTE = f"""
{_RATES},
p AS (SELECT account_id, date_group, type, {_MEASURES} FROM dated GROUP BY account_id, date_group, type),
period_tax AS (
  SELECT p.*, r.rate_percent,
         CAST(CASE WHEN p.total_realized_profit_and_loss > 0
                   THEN round(p.total_realized_profit_and_loss * r.rate, 2) ELSE 0 END AS DECIMAL(28,2))
           AS tax_calculated
  FROM p LEFT JOIN rates r ON p.date_group = r.date_group AND p.type = r.type
)
"""

_YEAR_TAX_CTE = f"""
y AS (SELECT account_id, type, {_MEASURES} FROM dated GROUP BY account_id, type),
year_tax AS (
  SELECT y.*, r.rate_percent,
         CAST(CASE WHEN y.total_realized_profit_and_loss > 0
                   THEN round(y.total_realized_profit_and_loss * r.rate, 2) ELSE 0 END AS DECIMAL(28,2))
           AS tax_calculated
  FROM y LEFT JOIN rates r ON r.date_group = 'Before 2024-07-23' AND y.type = r.type
)
"""

TAX_BY_PERIOD_SQL = _W + _PERIOD_TAX_CTE + "SELECT * FROM period_tax"

TAX_WHOLE_YEAR_SQL = _W + _RATES + "," + _YEAR_TAX_CTE + "SELECT * FROM year_tax"

FIRM_TAX_SUMMARY_SQL = _W + _PERIOD_TAX_CTE + """
SELECT date_group, type, count(*) AS accounts, CAST(sum(trade_count) AS BIGINT) AS trade_count,
       CAST(sum(total_sell_value) AS DECIMAL(38,4)) AS total_sell_value,
       CAST(sum(total_realized_profit_and_loss) AS DECIMAL(38,4)) AS total_realized_profit_and_loss,
       CAST(sum(total_profit) AS DECIMAL(38,4)) AS total_profit,
       CAST(sum(total_loss) AS DECIMAL(38,4)) AS total_loss,
       CAST(sum(tax_calculated) AS DECIMAL(38,2)) AS tax_calculated
FROM period_tax GROUP BY date_group, type
"""

CUTOFF_TAX_IMPACT_SQL = _W + _PERIOD_TAX_CTE + "," + _YEAR_TAX_CTE + """,
s AS (SELECT account_id, sum(tax_calculated) AS split_tax FROM period_tax GROUP BY account_id),
w AS (SELECT account_id, sum(tax_calculated) AS whole_year_tax FROM year_tax GROUP BY account_id)
SELECT s.account_id, CAST(split_tax AS DECIMAL(38,2)) AS split_tax,
       CAST(whole_year_tax AS DECIMAL(38,2)) AS whole_year_tax,
       CAST(split_tax - whole_year_tax AS DECIMAL(38,2)) AS difference
FROM s JOIN w ON s.account_id = w.account_id
"""

UNDATED_GAINS_SQL = _W + """
u AS (SELECT account_id, type, count(*) AS lines,
             CAST(sum(sell_value) AS DECIMAL(28,4)) AS total_sell_value,
             CAST(sum(realized_pnl) AS DECIMAL(28,4)) AS total_realized_profit_and_loss
      FROM dated WHERE trade_date IS NULL GROUP BY account_id, type)
SELECT * FROM u
"""

GAINS_BY_MONTH_SQL = _W + """
m AS (SELECT account_id, CAST(date_trunc('month', trade_date) AS DATE) AS month, type, count(*) AS lines,
             CAST(sum(sell_value) AS DECIMAL(28,4)) AS total_sell_value,
             CAST(sum(realized_pnl) AS DECIMAL(28,4)) AS total_realized_profit_and_loss
      FROM dated GROUP BY ALL)
SELECT * FROM m
"""

CONSERVATION_DIFF_SQL = _W + """
e AS (SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, term AS type FROM pnl_statement),
a AS (SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, type FROM dated),
t AS (SELECT *, 1 AS ex, 0 AS ac FROM e UNION ALL SELECT *, 0, 1 FROM a),
g AS (SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, type,
             CAST(sum(ex) AS BIGINT) AS expected_count, CAST(sum(ac) AS BIGINT) AS actual_count
      FROM t GROUP BY ALL)
SELECT * FROM g WHERE expected_count <> actual_count
"""

FRAME_SUMMARY_SQL = _W + """
e AS (SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, term AS type FROM pnl_statement),
a AS (SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, type FROM dated),
t AS (SELECT *, 1 AS ex, 0 AS ac FROM e UNION ALL SELECT *, 0, 1 FROM a),
g AS (SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, type,
             CAST(sum(ex) AS BIGINT) AS ec, CAST(sum(ac) AS BIGINT) AS acn FROM t GROUP BY ALL)
SELECT CAST([] AS VARCHAR[]) AS missing_columns, ['date_group', 'trade_date'] AS extra_columns,
       CAST(sum(ec) AS BIGINT) AS expected_rows, CAST(sum(acn) AS BIGINT) AS actual_rows,
       count(*) FILTER (WHERE ec <> acn) = 0 AS rows_equal
FROM g
"""

_INCLUSIVE_RATES = _RATES.replace("Before 2024-07-23", "Before 23-July-2024").replace("After 2024-07-23", "After 23-July-2024")

def _period_tax_total(ctes: str, rates: str) -> str:
    body = _PERIOD_TAX_CTE.replace(_RATES, rates)
    return "WITH " + ctes + ",\n" + body + "\nSELECT account_id, sum(tax_calculated) AS t FROM period_tax GROUP BY account_id"


RULE_TAX_DIFFERENCE_SQL = f"""
WITH strict AS ({_period_tax_total(SEGREGATION_CTES, _RATES)}),
inclusive AS ({_period_tax_total(segregation_ctes("Before 23-July-2024", "After 23-July-2024", "<="), _INCLUSIVE_RATES)}),
u AS (SELECT account_id, t AS s, 0 AS i FROM strict UNION ALL SELECT account_id, 0, t FROM inclusive)
SELECT account_id, CAST(sum(s) AS DECIMAL(38,2)) AS tax_cutoff_day_after,
       CAST(sum(i) AS DECIMAL(38,2)) AS tax_cutoff_day_before,
       CAST(sum(i) - sum(s) AS DECIMAL(38,2)) AS difference
FROM u GROUP BY account_id
"""

DATING_METHOD_SUMMARY_SQL = "WITH " + SEGREGATION_CTES + """
SELECT account_id, type, match_method, count(*) AS lines,
       CAST(sum(sell_value) AS DECIMAL(28,4)) AS total_sell_value,
       CAST(sum(realized_pnl) AS DECIMAL(28,4)) AS total_realized_profit_and_loss
FROM dated_all GROUP BY ALL
"""
