"""DuckDB SQL equivalents of :mod:`homestand.queries.backfills`, which expand date ranges to one row per day."""

from homestand.queries.shared_sql import PITCH_DAYS

_REQUESTED_DAYS = """
requested_days AS (
    SELECT request_id, league, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
    FROM backfill_requests WHERE start_date <= end_date
)"""

MONTH_CHUNKS = f"""
WITH {_REQUESTED_DAYS}
SELECT request_id, league, (row_number() OVER (PARTITION BY request_id ORDER BY min(day)))::INT AS chunk_no,
       min(day) AS chunk_start, max(day) AS chunk_end
FROM requested_days GROUP BY request_id, league, year(day), month(day)
"""

BACKFILL_RANGE_UNION = f"""
WITH {_REQUESTED_DAYS}
SELECT league, min(day) AS start_date, max(day) AS end_date, count(DISTINCT day)::INT AS days,
       count(DISTINCT request_id) AS requests
FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY league ORDER BY day))::INT AS stretch FROM requested_days)
GROUP BY league, stretch
"""

PITCH_RANGE_COUNTS = f"""
WITH {PITCH_DAYS}
SELECT request_id, count(day) AS pitch_rows, count(DISTINCT day) AS game_days, min(day) AS first_day,
       max(day) AS last_day
FROM backfill_requests r LEFT JOIN pitch_days p ON p.league = r.league AND day BETWEEN start_date AND end_date
GROUP BY request_id
"""

PITCH_COVERAGE_GAPS = """
WITH game_days AS (
    SELECT league, date, count(DISTINCT game_id) AS games,
           row_number() OVER (PARTITION BY league ORDER BY date) AS number
    FROM game_logs WHERE date IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL GROUP BY league, date
),
missing AS (
    SELECT *, number - row_number() OVER (PARTITION BY league ORDER BY date) AS stretch
    FROM game_days g
    WHERE NOT EXISTS (SELECT 1 FROM pitches p WHERE p.league = g.league AND p.game_date = g.date::VARCHAR)
)
SELECT league, min(date) AS start_date, max(date) AS end_date, count(*) AS game_days, sum(games)::BIGINT AS games
FROM missing GROUP BY league, year(date), stretch
"""

BACKFILL_FETCH_PLAN = f"""
WITH {_REQUESTED_DAYS},
wanted AS (
    SELECT league, day FROM requested_days
    UNION SELECT league, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE
          FROM ({PITCH_COVERAGE_GAPS})
)
SELECT league, min(day) AS chunk_start, max(day) AS chunk_end
FROM (SELECT *, day - (row_number() OVER (PARTITION BY league ORDER BY day))::INT AS stretch FROM wanted)
GROUP BY league, stretch, year(day), month(day)
"""
