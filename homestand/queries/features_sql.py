"""DuckDB SQL equivalents of :mod:`homestand.queries.features`."""

from homestand.queries.shared_sql import (
    PARSED_COMPACT_DATE,
    CONTACT_MEANS,
    CURRENT_PITCHES,
    FILE_PITCHES,
    LOGGED_GAMES,
    MATCHUPS,
    PITCH_DAYS,
    GAMES_WITH_PARK_FACTORS,
    day,
    mean,
    rated,
)

_FEATURES = f"""
WITH {MATCHUPS}, {GAMES_WITH_PARK_FACTORS}
SELECT g.* EXCLUDE (park_factor), avg_launch_speed, avg_launch_angle, avg_xwoba, park_factor
FROM sited_games g LEFT JOIN matchups USING (game_date, home_team, away_team)
"""

GAME_FEATURES = f"{_FEATURES} WHERE {PARSED_COMPACT_DATE} IS NOT NULL"

DAILY_GAME_FEATURES = f"{_FEATURES} WHERE date = 20190814"

LATE_FEATURE_REPAIR = f"""
WITH {PITCH_DAYS}
SELECT game_id, g.game_date, count(*) FILTER (landed_at::DATE - day > 1) AS late_rows,
       {mean("launch_speed", "landed_at::DATE - day <= 1")} AS old_avg_launch_speed, {CONTACT_MEANS}
FROM game_info g JOIN pitch_days p ON day = g.game_date AND p.home_team = g.home_team AND p.away_team = g.away_team
GROUP BY game_id, g.game_date HAVING late_rows > 0
"""

_HOME_GAMES = "home_games AS (PARTITION BY league, season, home_team ORDER BY step)"

SEASON_FEATURES = f"""
WITH RECURSIVE {LOGGED_GAMES}, {rated()}
SELECT game_id, league, season, date, home_team, away_team, elo_home, elo_away, run_diff,
       (run_diff + lag(run_diff, 1) OVER home_games + lag(run_diff, 2) OVER home_games) / 3 AS run_diff_last3
FROM rated WINDOW {_HOME_GAMES}
"""


def _prior_speed(team_column: str) -> str:
    predicate = (
        f"batting_team = g.{team_column} AND year(day) = year(g.date) AND day < g.date"
    )
    return f"(SELECT {mean('launch_speed')} FROM pitch_days WHERE {predicate})"


PREGAME_FEATURES = f"""
WITH RECURSIVE {LOGGED_GAMES}, {rated()}, {PITCH_DAYS},
formed AS (
    SELECT *, (lag(run_diff, 1) OVER home_games + lag(run_diff, 2) OVER home_games + lag(run_diff, 3) OVER home_games)
              / 3 AS prior_run_diff
    FROM rated WINDOW {_HOME_GAMES}
)
SELECT game_id, label, elo_home, elo_away, prior_run_diff,
       {_prior_speed("home_team")} AS home_prior_speed, {_prior_speed("away_team")} AS away_prior_speed,
       (SELECT any_value(basic_pf) FROM game_info i JOIN park_factors ON park_id = i.site
        WHERE i.game_id = g.game_id AND year = year(g.date)) AS park_factor
FROM formed g WHERE date IS NOT NULL
"""

PITCH_AVERAGES = f"WITH {MATCHUPS} SELECT * FROM matchups"

GAME_SIDE_CONTACT = f"""
WITH {CURRENT_PITCHES}
SELECT game_id, count(*) FILTER (batting_team = g.home_team) AS home_pitches,
       count(*) FILTER (batting_team = g.away_team) AS away_pitches,
       {mean("launch_speed", "batting_team = g.home_team")} AS home_launch_speed,
       {mean("launch_speed", "batting_team = g.away_team")} AS away_launch_speed,
       {mean("estimated_woba_using_speedangle", "batting_team = g.home_team")} AS home_xwoba,
       {mean("estimated_woba_using_speedangle", "batting_team = g.away_team")} AS away_xwoba
FROM game_info g LEFT JOIN current_pitches ON game_pk = game_id GROUP BY game_id
"""

TEAM_CONTACT_FORM = f"""
WITH {CURRENT_PITCHES},
team_days AS (SELECT DISTINCT batting_team, day FROM current_pitches WHERE batting_team IS NOT NULL AND day IS NOT NULL)
SELECT t.batting_team, t.day AS game_date, count(game_pk) AS prior_pitches, {CONTACT_MEANS}
FROM team_days t
LEFT JOIN current_pitches p ON p.batting_team = t.batting_team AND year(p.day) = year(t.day) AND p.day < t.day
GROUP BY t.batting_team, t.day
"""

TEAM_STREAK_REST = f"""
WITH {LOGGED_GAMES},
played AS (SELECT * FROM games WHERE date IS NOT NULL AND run_diff IS NOT NULL AND home_team <> away_team),
sides AS (
    SELECT game_id, 'home' AS side, home_team AS team, season, date, sign(run_diff) AS outcome FROM played
    UNION ALL SELECT game_id, 'away', away_team, season, date, -sign(run_diff) FROM played
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY team, season ORDER BY date, game_id)
              - row_number() OVER (PARTITION BY team, season, outcome ORDER BY date, game_id) AS run
    FROM sides
),
streaks AS (
    SELECT *, outcome * row_number() OVER (PARTITION BY team, season, outcome, run ORDER BY date, game_id) AS after
    FROM runs
)
SELECT game_id, side, team, season, (lag(after, 1, 0) OVER earlier)::INT AS streak,
       (date - lag(date) OVER earlier)::INT AS rest_days
FROM streaks WINDOW earlier AS (PARTITION BY team, season ORDER BY date, game_id)
"""

SHARED_FEATURE_TABLE = f"""
WITH {FILE_PITCHES}, {GAMES_WITH_PARK_FACTORS},
winners AS (
    SELECT *, {day("game_date")} AS day FROM (FROM pitches UNION ALL BY NAME FROM file_pitches)
    WHERE game_pk IS NOT NULL AND at_bat_number IS NOT NULL AND pitch_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY game_pk, at_bat_number, pitch_number
        ORDER BY landed_at DESC, file_name DESC NULLS LAST, line_no DESC
    ) = 1
)
SELECT game_id, label, count(game_pk) AS pitch_count, count(file_name) AS backfilled, {CONTACT_MEANS}, park_factor
FROM sited_games g
LEFT JOIN winners p ON day = g.game_date AND p.home_team = g.home_team AND p.away_team = g.away_team
GROUP BY game_id, label, park_factor
"""
