"""DuckDB SQL equivalents of the queries in :mod:`homestand.queries.runs` that have exact results."""

from homestand.queries.shared_sql import SCHEDULE_ENTRIES

DAILY_RUN = f"""
WITH {SCHEDULE_ENTRIES},
schedule AS (
    SELECT * FROM entries WHERE target_date = '2019-08-16'
    QUALIFY rank() OVER (PARTITION BY league ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT 1 AS step, 'ingest' AS mode, 'ok' AS status, count(*) AS rows_stored FROM pitches WHERE game_date = '2019-08-14'
UNION ALL SELECT 2, 'schedule', 'ok', count(*) FROM schedule
UNION ALL SELECT 3, 'features', 'ok', count(*) FROM game_info WHERE date = 20190814
UNION ALL SELECT 4, 'predict', 'ok', count(DISTINCT game_id) FROM schedule JOIN game_info USING (game_id)
          WHERE game_datetime::DATE = '2019-08-16'
UNION ALL SELECT 5, 'purge', 'invalid', 0
"""
