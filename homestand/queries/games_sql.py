"""DuckDB SQL equivalents of :mod:`homestand.queries.games`."""

from homestand.queries.shared_sql import (
    FILE_PITCHES,
    LOGGED_GAMES,
    day,
    not_nan,
    stripped,
)

CLEAN_GAME_LOG = f"WITH {LOGGED_GAMES} SELECT * FROM cleaned"

SEASON_TEAMS = f"""
WITH {LOGGED_GAMES}
SELECT league, season, team, count(*) FILTER (at_home) AS home_games, count(*) FILTER (NOT at_home) AS away_games,
       1500::DOUBLE AS start_rating
FROM (SELECT league, season, home_team AS team, true AS at_home FROM games
      UNION ALL SELECT league, season, away_team, false FROM games)
GROUP BY league, season, team
"""

GAMES_IN_DATE_ORDER = """
SELECT game_id, game_date, year(game_date)::INT AS season,
       row_number() OVER (ORDER BY game_date NULLS LAST, game_id) AS position,
       row_number() OVER (PARTITION BY year(game_date) ORDER BY game_date, game_id) AS season_position
FROM game_info
"""

SEASON_CLEAN_MERGE = f"""
WITH {LOGGED_GAMES}
SELECT g.* EXCLUDE (label, run_diff), game_pk, at_bat_number, pitch_number, batting_team, {not_nan("launch_speed")},
       {not_nan("launch_angle")}, {not_nan("estimated_woba_using_speedangle")}
FROM cleaned g LEFT JOIN pitches p
  ON p.league = g.league AND p.game_date = g.date::VARCHAR AND p.batting_team IS NOT DISTINCT FROM g.home_team
"""

UNIFIED_GAMES = f"""
WITH {LOGGED_GAMES},
united AS (
    SELECT coalesce(l.game_id, i.game_id) AS game_id,
           CASE WHEN l.game_id = i.game_id THEN 'both' WHEN i.game_id IS NULL THEN 'logs' ELSE 'info' END AS source,
           coalesce(l.league, i.league) AS league, coalesce(l.date, i.game_date) AS game_date,
           coalesce(l.season, year(i.game_date))::INT AS season,
           coalesce(nullif(l.home_team, ''), nullif(upper({stripped("i.home_team")}), '')) AS home_team,
           coalesce(nullif(l.away_team, ''), nullif(upper({stripped("i.away_team")}), '')) AS away_team,
           site, home_score, away_score, nullif(upper({stripped("wteam")}), '') AS wteam
    FROM cleaned l FULL JOIN game_info i ON l.game_id = i.game_id
)
SELECT *, coalesce((home_score > away_score) <> (wteam = home_team), false) AS result_conflict FROM united
"""

SEASON_FOLDER_MERGE = f"""
WITH {FILE_PITCHES},
landed AS (
    SELECT DISTINCT game_id, nullif(league, '') AS league, season, date,
           nullif(home_team, '') AS home_team, nullif(away_team, '') AS away_team
    FROM game_logs
),
games AS (
    SELECT game_id, league, season, date,
           upper({stripped("home_team")}) AS home_team, upper({stripped("away_team")}) AS away_team
    FROM landed
)
SELECT g.*, game_pk, at_bat_number, pitch_number, launch_speed, spin_rate, des
FROM games g LEFT JOIN (SELECT *, {day("game_date")} AS day FROM file_pitches) p
    ON year(day) = season AND day = date AND p.league IS NOT DISTINCT FROM g.league
    AND batting_team IS NOT DISTINCT FROM g.home_team
"""
