"""DuckDB SQL equivalents of the queries in :mod:`homestand.queries.training_data` that have exact results."""

from homestand.queries.shared_sql import GAMES_WITH_PARK_FACTORS, number

SQL_FEATURE_SOURCE = f"""
WITH {GAMES_WITH_PARK_FACTORS}
SELECT game_id, game_date, home_team, away_team, site, park_factor, label FROM sited_games WHERE year(game_date) < 2019
"""

SEASON_SPLIT_SIZES = f"""
WITH {GAMES_WITH_PARK_FACTORS},
splits AS (SELECT range::INT AS season, unnest(['train', 'test']) AS split FROM range(2016, 2020))
SELECT season, split, count(game_id) AS games, coalesce(sum(label), 0)::BIGINT AS home_wins,
       min(game_date) AS first_date, max(game_date) AS last_date
FROM splits LEFT JOIN labelled ON if(split = 'train', year(game_date) < season, year(game_date) = season)
GROUP BY season, split
"""

_CODES = f"""{GAMES_WITH_PARK_FACTORS},
codes AS (
    SELECT column_name, category, (rank() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
           count(*) AS games
    FROM (SELECT unnest(['hometeam', 'site', 'daynight', 'sky']) AS column_name,
                 unnest([hometeam, site, daynight, sky]) AS category
          FROM labelled WHERE game_date < '2019-01-01')
    WHERE category IS NOT NULL GROUP BY column_name, category
)"""

CATEGORY_CODES = f"WITH {_CODES} SELECT * FROM codes"


def _code(name: str) -> str:
    return f"coalesce((SELECT code FROM codes WHERE column_name = '{name}' AND category = {name}), -1) AS {name}_code"


FEATURE_MATRIX = f"""
WITH {_CODES}
SELECT game_id, game_date < '2019-01-01' AS is_train,
       {_code("hometeam")}, {_code("site")}, {_code("daynight")}, {_code("sky")},
       {number("temp")} AS temp, {number("windspeed")} AS windspeed, {number("attendance")} AS attendance,
       park_factor, label
FROM labelled
"""

STRATIFIED_FOLDS = f"""
WITH {GAMES_WITH_PARK_FACTORS}
SELECT game_id, game_date, label, (ntile(3) OVER (PARTITION BY label ORDER BY game_date, game_id) - 1)::INT AS fold
FROM labelled
"""
