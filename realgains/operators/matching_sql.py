"""Reference SQL (DuckDB dialect) for the single matching steps.

Each query reuses the CTE chain of the statement dating and selects one stage.
"""

from realgains.plans.segregate_sql import SEGREGATION_CTES

_W = "WITH " + SEGREGATION_CTES + "\n"

EXACT_SHORT_TERM_SQL = _W + "SELECT * FROM exact"

UNMATCHED_SHORT_TERM_SQL = _W + "SELECT * FROM unmatched"

FALLBACK_SHORT_TERM_SQL = _W + "SELECT * FROM fallback"

RESIDUAL_TOTALS_SQL = _W + "SELECT * FROM residuals"

LONG_TERM_DATED_SQL = _W + (
    "SELECT line_id, account_id, symbol, quantity, buy_value, sell_value, realized_pnl, trade_date, date_group "
    "FROM dated_lt"
)

STACKED_STATEMENTS_SQL = """
SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, term AS type FROM pnl_statement
"""

FIRST_DATED_LINES_SQL = _W + """
SELECT * FROM dated
ORDER BY account_id NULLS FIRST, symbol NULLS FIRST, quantity NULLS FIRST, buy_value NULLS FIRST,
         sell_value NULLS FIRST, realized_pnl NULLS FIRST, trade_date NULLS FIRST,
         date_group NULLS FIRST, type NULLS FIRST
LIMIT 100
"""
