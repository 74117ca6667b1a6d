"""Reference SQL (DuckDB dialect) for the rerun of recently delivered accounts."""

from realgains.plans.segregate_sql import SEGREGATION_CTES

RECENT_ACCOUNTS_DATED_SQL = "WITH " + SEGREGATION_CTES + """,
days AS (SELECT account_id, CAST(timezone('UTC', received_at) AS DATE) AS day FROM tradebook),
recent AS (SELECT DISTINCT account_id FROM days
           WHERE day > (SELECT max(day) FROM days) - INTERVAL 30 DAY)
SELECT * FROM dated WHERE account_id IN (SELECT account_id FROM recent)
"""
