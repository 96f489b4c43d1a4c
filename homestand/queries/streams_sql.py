"""DuckDB SQL batch equivalents of the final tables in :mod:`homestand.queries.streams`, over the full input."""

from homestand.queries.shared_sql import (
    CURRENT_PITCHES,
    FILE_PITCHES,
    LOGGED_GAMES,
    MATCHUPS,
    PITCH_DAYS,
    SCHEDULE_ENTRIES,
    GAMES_WITH_PARK_FACTORS,
    TEAM_RATINGS,
    not_nan,
    rated,
)

STREAM_PITCH_INGEST = f"""
WITH {FILE_PITCHES}
SELECT * EXCLUDE (landed_at, line_no, league, spin_rate, des) FROM file_pitches
"""

STREAM_PITCH_UPSERT = f"""
WITH {CURRENT_PITCHES}
SELECT game_pk, at_bat_number, pitch_number, game_date, batting_team, {not_nan("launch_speed")},
       {not_nan("estimated_woba_using_speedangle")}, landed_at, first_landed_at
FROM current_pitches
"""

STREAM_LOAD_COUNTS = f"""
WITH {PITCH_DAYS}
SELECT league, landed_at::DATE AS load_date, count(*) AS pitch_rows, count(*) - count(day) AS undated_rows,
       count(*) FILTER (landed_at::DATE - day > 1) AS late_rows
FROM pitch_days GROUP BY league, load_date
"""

STREAM_GAME_FEATURES = f"""
WITH {MATCHUPS}, {GAMES_WITH_PARK_FACTORS}
SELECT game_id, label, pitch_rows, avg_launch_speed, avg_launch_angle, avg_xwoba, park_factor
FROM sited_games JOIN matchups USING (game_date, home_team, away_team)
"""

STREAM_ELO_RATINGS = f"""
WITH RECURSIVE {LOGGED_GAMES}, {rated()}, {TEAM_RATINGS}
SELECT * EXCLUDE (peak_rating) FROM team_ratings
"""

STREAM_HOME_FORM = f"""
WITH {LOGGED_GAMES}
SELECT league, season, home_team, game_id AS last_game_id,
       (run_diff + lag(run_diff, 1) OVER home_games + lag(run_diff, 2) OVER home_games) / 3 AS run_diff_last3
FROM games
WINDOW home_games AS (PARTITION BY league, season, home_team ORDER BY date NULLS LAST, game_id)
QUALIFY lead(game_id) OVER home_games IS NULL
"""

STREAM_SCHEDULE_SNAPSHOT = f"""
WITH {SCHEDULE_ENTRIES}
SELECT league, fetch_id, game_id, game_datetime, home_team, away_team
FROM entries QUALIFY rank() OVER (PARTITION BY league ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

STREAM_SCHEDULE_RESULTS = f"""
WITH {SCHEDULE_ENTRIES}
SELECT DISTINCT e.game_id, game_datetime, landed_at AS result_at, (home_score > away_score)::INT AS label
FROM entries e LEFT JOIN game_logs l
  ON l.game_id = e.game_id AND home_score IS NOT NULL AND away_score IS NOT NULL
 AND landed_at BETWEEN game_datetime AND game_datetime + INTERVAL 48 HOURS
"""
