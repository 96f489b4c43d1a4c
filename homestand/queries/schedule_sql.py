"""DuckDB SQL equivalents of the queries in :mod:`homestand.queries.schedule`."""

from homestand.queries.shared_sql import SCHEDULE_ENTRIES, GAMES_WITH_PARK_FACTORS

SCHEDULE_FLATTEN = f"""
WITH {SCHEDULE_ENTRIES}
SELECT fetch_id, entry_no, league, target_date, game_id, game_datetime, home_team, away_team FROM entries
"""

SCHEDULE_REJECTIONS = f"""
WITH {SCHEDULE_ENTRIES},
faults AS (
    SELECT fetch_id,
           CASE WHEN bool_or(game_id IS NULL) THEN 'bad_game_id'
                WHEN bool_or(game_datetime IS NULL) THEN 'bad_game_datetime'
                WHEN bool_or(home_team IS NULL) THEN 'bad_home_team'
                WHEN bool_or(away_team IS NULL) THEN 'bad_away_team' END AS fault
    FROM all_entries GROUP BY fetch_id
)
SELECT fetch_id, league, target_date, fetched_at,
       CASE WHEN json_type(document) = 'OBJECT' THEN fault ELSE 'bad_json' END AS rejection
FROM documents LEFT JOIN faults USING (fetch_id) WHERE rejection IS NOT NULL
"""

SCHEDULE_INGEST = f"""
WITH {SCHEDULE_ENTRIES}
SELECT league, game_id, game_datetime, home_team, away_team
FROM entries WHERE target_date <= '2019-08-16'
QUALIFY rank() OVER (PARTITION BY league ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

SCHEDULE_CHANGES = f"""
WITH {SCHEDULE_ENTRIES},
listings AS (SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY fetch_id, game_id ORDER BY entry_no) = 1),
changes AS (
    SELECT * FROM listings
    QUALIFY game_datetime IS DISTINCT FROM lag(game_datetime) OVER (PARTITION BY game_id ORDER BY fetched_at, fetch_id)
)
SELECT game_id, (row_number() OVER game)::INT AS version, game_datetime, fetched_at AS known_from,
       lead(fetched_at) OVER game AS known_until
FROM changes WINDOW game AS (PARTITION BY game_id ORDER BY fetched_at, fetch_id)
"""

SCHEDULE_FEATURE_ROWS = f"""
WITH {SCHEDULE_ENTRIES}, {GAMES_WITH_PARK_FACTORS}
SELECT target_date, game_id, game_date, g.home_team, g.away_team, site, park_factor
FROM entries JOIN sited_games g USING (game_id) WHERE game_datetime::DATE = target_date
"""
