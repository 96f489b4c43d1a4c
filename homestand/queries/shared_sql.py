"""DuckDB SQL expressions and CTEs shared by several queries."""

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def stripped(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({stripped(expr)}, '{DECIMAL_PATTERN}') THEN TRY_CAST({stripped(expr)} AS DOUBLE) END"


def day(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd string as a date, or yields null if it is invalid."""
    is_well_formed = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({expr} AS DATE) END"


def not_nan(name: str) -> str:
    """Return SQL that replaces NaN with null, keeping the column name."""
    return f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"


def mean(expr: str, condition: str = "true") -> str:
    """Return SQL that averages the finite values that meet a condition."""
    return f"avg(CASE WHEN isfinite({expr}) AND {condition} THEN {expr} END)"


def csv_field(name: str) -> str:
    """Return SQL that looks up a CSV field by column name, or yields null if it is missing or empty."""
    return f"nullif(fields[list_position(header, '{name}')], '')"


PARSED_COMPACT_DATE = "CASE WHEN date BETWEEN 10000000 AND 99999999 THEN try_strptime(date::VARCHAR, '%Y%m%d')::DATE END"

CONTACT_MEANS = f"""
{mean("launch_speed")} AS avg_launch_speed, {mean("launch_angle")} AS avg_launch_angle,
{mean("estimated_woba_using_speedangle")} AS avg_xwoba"""

PITCH_DAYS = f"pitch_days AS (SELECT *, {day('game_date')} AS day FROM pitches)"

CURRENT_PITCHES = f"""
current_pitches AS (
    SELECT *, {day("game_date")} AS day, min(landed_at) OVER pitch AS first_landed_at
    FROM pitches
    WINDOW pitch AS (PARTITION BY game_pk, at_bat_number, pitch_number)
    QUALIFY row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY landed_at DESC) = 1
)"""

MATCHUPS = f"""{PITCH_DAYS},
matchups AS (
    SELECT day AS game_date, home_team, away_team, count(*) AS pitch_rows, {CONTACT_MEANS}
    FROM pitch_days WHERE day IS NOT NULL GROUP BY day, home_team, away_team
)"""

GAMES_WITH_PARK_FACTORS = """
sited_games AS (
    SELECT g.*, coalesce(wteam = hometeam, false)::INT AS label,
           (SELECT any_value(basic_pf) FROM park_factors WHERE park_id = g.site AND year = year(g.game_date))
               AS park_factor
    FROM game_info g
),
labelled AS (SELECT * FROM sited_games WHERE game_date IS NOT NULL AND wteam IS NOT NULL)"""

LOGGED_GAMES = f"""
cleaned AS (
    SELECT DISTINCT game_id, league, season, date,
           upper({stripped("home_team")}) AS home_team, upper({stripped("away_team")}) AS away_team,
           home_score, away_score, coalesce(home_score > away_score, false)::INT AS label,
           home_score - away_score AS run_diff
    FROM game_logs
),
games AS (SELECT * FROM cleaned WHERE home_team <> '' AND away_team <> '')"""


def rated(
    name: str = "rated",
    games: str = "(SELECT *, 25 AS k, 100 AS hfa FROM games)",
    pool: str = "league, season",
    order: str = "date NULLS LAST, game_id",
) -> str:
    """Return recursive CTEs that compute Elo game by game in each pool, with a list of team ratings as state."""
    expected = (
        "1 / (1 + pow(10, (r.ratings[g.away] - r.ratings[g.home] + g.hfa) / 400))"
    )
    return f"""
{name}_teams AS (
    SELECT {pool}, row_number() OVER (ORDER BY {pool}) AS pool,
           list_sort(list_distinct(list(home_team) || list(away_team))) AS teams
    FROM {games} GROUP BY {pool}
),
{name}_steps AS MATERIALIZED (
    SELECT * EXCLUDE (teams), row_number() OVER (PARTITION BY pool ORDER BY {order}) AS step,
           list_position(teams, home_team) AS home, list_position(teams, away_team) AS away
    FROM {games} JOIN {name}_teams USING ({pool})
),
{name}_states(pool, step, ratings) AS (
    SELECT pool, 0::BIGINT, list_transform(teams, lambda team: 1500::DOUBLE) FROM {name}_teams
    UNION ALL
    SELECT g.pool, g.step, list_transform(
        r.ratings, lambda rating, i: rating + ((i = g.home)::INT - (i = g.away)::INT) * g.k * (g.label - {expected})
    )
    FROM {name}_states r JOIN {name}_steps g ON g.pool = r.pool AND g.step = r.step + 1
),
{name} AS (
    SELECT g.*, r.ratings[g.home] AS elo_home, r.ratings[g.away] AS elo_away, {expected} AS expected,
           (g.home <> g.away)::INT * g.k * (g.label - {expected}) AS gain
    FROM {name}_states r JOIN {name}_steps g ON g.pool = r.pool AND g.step = r.step + 1
)"""


TEAM_RATINGS = """
team_ratings AS (
    SELECT league, season, team, count(*) AS games, arg_max(after, step) AS rating,
           greatest(1500, max(after)) AS peak_rating
    FROM (SELECT league, season, step, home_team AS team, elo_home + gain AS after FROM rated
          UNION ALL SELECT league, season, step, away_team, elo_away - gain FROM rated)
    GROUP BY league, season, team
)"""

CSV_LINES = r"""
csv_lines AS (
    SELECT file_name, landed_at, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
    FROM (SELECT *, list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '') AS lines FROM pitch_files)
),
csv_fields AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
    FROM csv_lines
),
csv_headers AS (SELECT file_name, fields AS header FROM csv_fields WHERE line_no = 0),
csv_records AS (
    SELECT *, len(fields) = len(header) AS well_formed FROM csv_fields JOIN csv_headers USING (file_name)
    WHERE line_no > 0
)"""

FILE_PITCHES = f"""{CSV_LINES},
file_pitches AS (
    SELECT file_name, landed_at, line_no,
           TRY_CAST({csv_field("game_pk")} AS BIGINT) AS game_pk,
           TRY_CAST({csv_field("at_bat_number")} AS INT) AS at_bat_number,
           TRY_CAST({csv_field("pitch_number")} AS INT) AS pitch_number,
           {csv_field("league")} AS league, {csv_field("game_date")} AS game_date,
           {csv_field("home_team")} AS home_team, {csv_field("away_team")} AS away_team,
           {csv_field("batting_team")} AS batting_team,
           {number(csv_field("launch_speed"))} AS launch_speed, {number(csv_field("launch_angle"))} AS launch_angle,
           {number(csv_field("estimated_woba_using_speedangle"))} AS estimated_woba_using_speedangle,
           {number(csv_field("spin_rate"))} AS spin_rate, {csv_field("des")} AS des
    FROM csv_records WHERE well_formed
)"""

SCHEDULE_ENTRIES = """
documents AS (
    SELECT * EXCLUDE (payload), CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM schedule_fetches
),
listed AS (
    SELECT fetch_id, league, target_date, fetched_at, generate_subscripts(games, 1)::INT AS entry_no,
           unnest(games) AS game
    FROM (SELECT *, json_extract(document, '$.dates[*].games[*]') AS games FROM documents)
),
all_entries AS (
    SELECT * EXCLUDE (game),
           CASE WHEN json_type(game, '$.gamePk') LIKE '%INT' THEN TRY_CAST(game ->> '$.gamePk' AS BIGINT) END
               AS game_id,
           try_strptime(game ->> '$.gameDate', '%Y-%m-%dT%H:%M:%SZ') AS game_datetime,
           CASE WHEN json_type(game, '$.teams.home.team.abbreviation') = 'VARCHAR'
                THEN game ->> '$.teams.home.team.abbreviation' END AS home_team,
           CASE WHEN json_type(game, '$.teams.away.team.abbreviation') = 'VARCHAR'
                THEN game ->> '$.teams.away.team.abbreviation' END AS away_team
    FROM listed
),
entries AS (
    SELECT * FROM all_entries
    WHERE fetch_id NOT IN (
        SELECT fetch_id FROM all_entries
        WHERE game_id IS NULL OR game_datetime IS NULL OR home_team IS NULL OR away_team IS NULL
    )
)"""
