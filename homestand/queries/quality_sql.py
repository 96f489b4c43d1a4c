"""DuckDB SQL equivalents of the queries in :mod:`homestand.queries.quality` that have exact results."""

from homestand.queries.shared_sql import (
    PARSED_COMPACT_DATE,
    MATCHUPS,
    PITCH_DAYS,
    GAMES_WITH_PARK_FACTORS,
)

GAME_INFO_VALIDATION = f"""
WITH {GAMES_WITH_PARK_FACTORS},
checked AS (SELECT *, {PARSED_COMPACT_DATE} AS day FROM sited_games)
SELECT game_id, 'bad_date' AS problem FROM checked WHERE day IS NULL
UNION ALL SELECT game_id, 'date_mismatch' FROM checked WHERE day IS NOT NULL AND day IS DISTINCT FROM game_date
UNION ALL SELECT game_id, 'missing_team' FROM checked WHERE hometeam IS NULL OR home_team IS NULL OR away_team IS NULL
UNION ALL SELECT game_id, 'home_mismatch' FROM checked WHERE hometeam <> home_team
UNION ALL SELECT game_id, 'no_result' FROM checked WHERE wteam IS NULL
UNION ALL SELECT game_id, 'no_park_factor' FROM checked WHERE park_factor IS NULL
"""

FEATURE_COVERAGE = f"""
WITH {MATCHUPS}, {GAMES_WITH_PARK_FACTORS}
SELECT league, year(game_date)::INT AS season, count(*) AS games, count(wteam) AS with_result,
       count(pitch_rows) AS with_pitches, count(avg_launch_speed) AS with_launch_speed,
       count(*) FILTER (isfinite(park_factor)) AS with_park_factor
FROM sited_games LEFT JOIN matchups USING (game_date, home_team, away_team)
WHERE game_date IS NOT NULL GROUP BY league, season
"""

ORPHAN_PITCH_GROUPS = f"""
WITH {PITCH_DAYS}
SELECT game_pk,
       CASE WHEN day IS NULL THEN 'bad_date'
            WHEN own.game_id IS NULL THEN 'unknown_game'
            WHEN own.game_date IS DISTINCT FROM day THEN 'date_mismatch'
            ELSE 'team_mismatch' END AS reason,
       count(*) AS pitch_rows
FROM pitch_days p LEFT JOIN game_info own ON own.game_id = game_pk
WHERE NOT EXISTS (
    SELECT 1 FROM game_info g WHERE g.game_date = day AND g.home_team = p.home_team AND g.away_team = p.away_team
)
GROUP BY game_pk, reason
"""

LATE_PITCH_AUDIT = f"""
WITH {PITCH_DAYS},
first_deliveries AS (
    SELECT league, day, landed_at::DATE - day AS delay, count(*) OVER pitch AS copies,
           count(DISTINCT landed_at) OVER pitch AS deliveries
    FROM pitch_days
    WINDOW pitch AS (PARTITION BY game_pk, at_bat_number, pitch_number)
    QUALIFY row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY landed_at) = 1
)
SELECT league, day AS game_date, count(*) AS pitch_count, count(*) FILTER (delay > 1) AS late_pitches,
       max(delay)::INT AS max_delay_days, count(*) FILTER (deliveries > 1) AS resent_pitches,
       sum(copies - 1)::BIGINT AS extra_rows
FROM first_deliveries WHERE day IS NOT NULL GROUP BY league, day
"""
