"""Reference SQL (DuckDB dialect) for finding re-sent uploads, over the view ``export_files``."""

RESENT_UPLOADS_SQL = """
WITH o AS (
  SELECT file_id, account_id, kind,
         first_value(file_id) OVER (PARTITION BY account_id, kind, body ORDER BY received_at, file_id)
           AS original_file_id
  FROM export_files)
SELECT file_id, account_id, kind, original_file_id FROM o WHERE file_id <> original_file_id
"""
