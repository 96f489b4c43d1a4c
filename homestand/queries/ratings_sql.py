"""DuckDB SQL equivalents of the queries in :mod:`homestand.queries.ratings`."""

from homestand.queries.shared_sql import LOGGED_GAMES, TEAM_RATINGS, rated

_RATED = f"WITH RECURSIVE {LOGGED_GAMES}, {rated()}"

ELO_RATINGS = f"{_RATED} SELECT game_id, league, season, elo_home, elo_away FROM rated"

ELO_CARRYOVER = f"""
WITH RECURSIVE {LOGGED_GAMES}, {rated(pool="league", order="season, date NULLS LAST, game_id")}
SELECT game_id, league, season, elo_home, elo_away FROM rated
"""

ELO_SHARED_POOL = f"""
WITH RECURSIVE {LOGGED_GAMES}, {rated(pool="season")}
SELECT game_id, season, elo_home, elo_away FROM rated
"""

ELO_STANDINGS = f"""
{_RATED}, {TEAM_RATINGS}
SELECT *, (row_number() OVER (PARTITION BY league, season ORDER BY round(rating, 6) DESC, team))::INT AS place
FROM team_ratings
"""

_KNOWN_GAMES = """(
    SELECT *, 25 AS k, 100 AS hfa FROM games
    WHERE game_id IN (SELECT game_id FROM game_logs WHERE landed_at < '2019-08-15')
)"""

ELO_RESUME = f"""
{_RATED}, {rated("first_run", _KNOWN_GAMES)}
SELECT game_id, r.league, r.season, f.elo_home AS first_elo_home, r.elo_home, r.elo_away
FROM rated r LEFT JOIN first_run f USING (game_id)
"""

_GAMES_PER_RULE = "(SELECT *, unnest([-100, 0, 100]) AS hfa FROM (SELECT *, unnest([10, 25, 40]) AS k FROM games))"

ELO_PARAMETER_SEARCH = f"""
WITH RECURSIVE {LOGGED_GAMES}, {rated(games=_GAMES_PER_RULE, pool="league, season, k, hfa")},
seasons AS (
    SELECT k, hfa, count(*) AS games, avg(((round(expected, 9) > 0.5)::INT = label)::INT) AS accuracy
    FROM rated WHERE run_diff IS NOT NULL GROUP BY k, hfa, season
)
SELECT k, hfa, sum(games)::BIGINT AS games, avg(accuracy) AS mean_accuracy,
       row_number() OVER (ORDER BY round(avg(accuracy), 9) DESC, k, hfa) = 1 AS is_best
FROM seasons GROUP BY k, hfa
"""

ELO_CALIBRATION = f"""
{_RATED}
SELECT season, least(floor(10 * expected), 9)::INT AS band, count(*) AS games, avg(expected) AS mean_expected,
       avg(label) AS home_win_rate, avg(pow(expected - label, 2)) AS brier
FROM rated WHERE run_diff IS NOT NULL GROUP BY season, band
"""

BACKTEST_REPORT = f"""
{_RATED}
SELECT season, count(*) AS games, count(*) FILTER ((expected > 0.5)::INT = label) AS correct,
       correct / count(*) AS accuracy
FROM rated WHERE run_diff IS NOT NULL GROUP BY season
"""

PREDICTION_EXPORT = f"""
{_RATED}
SELECT date AS prediction_date, game_id, home_team, away_team, expected AS win_prob FROM rated WHERE date IS NOT NULL
"""

# Covers only the season projection columns that can be computed exactly.
EXPECTED_WINS = f"""
WITH RECURSIVE {LOGGED_GAMES},
counted AS (
    SELECT *, 25 AS k, 100 AS hfa, date < make_date(season, 8, 15) AS played
    FROM games WHERE date IS NOT NULL AND home_team <> away_team
),
{rated(games="(FROM counted WHERE played)")}, {TEAM_RATINGS},
outlook AS (
    SELECT g.*, 1 / (1 + pow(10, (coalesce(a.rating, 1500) - coalesce(h.rating, 1500) + 100) / 400)) AS chance
    FROM counted g
    LEFT JOIN team_ratings h ON (h.league, h.season, h.team) = (g.league, g.season, home_team)
    LEFT JOIN team_ratings a ON (a.league, a.season, a.team) = (g.league, g.season, away_team)
)
SELECT league, season, team, count(*) FILTER (played AND margin > 0) AS wins,
       count(*) FILTER (NOT played) AS games_left, wins + coalesce(sum(chance) FILTER (NOT played), 0) AS expected_wins
FROM (SELECT league, season, played, home_team AS team, run_diff AS margin, chance FROM outlook
      UNION ALL SELECT league, season, played, away_team, -run_diff, 1 - chance FROM outlook)
GROUP BY league, season, team
"""
