"""Project the rest of a season from Elo ratings frozen at a cutoff date."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    make_date,
    sequence,
    xxhash64,
)

from homestand.functions.outcomes import elo_expected_score
from homestand.operators.elo import TEAM_SEASON_KEYS, EloRule, rate_games, team_ratings
from homestand.operators.elo_pass import INITIAL_RATING
from homestand.operators.games import LEAGUE_SEASON_KEYS, SIDES, explode_by_side
from homestand.operators.joins import lookup_join
from homestand.workspace import materialize

DEFAULT_CUTOFF = (8, 15)
# Enough for a standard error of at most 0.005 in a team's first-place probability.
DEFAULT_NUM_SIMULATIONS = 10_000

_SIMULATIONS_PER_TASK = 2_500
_DRAWS_PER_BATCH = 1 << 20


def project_seasons(
    games: DataFrame,
    cutoff: tuple[int, int] = DEFAULT_CUTOFF,
    rule: EloRule = EloRule(),
    num_simulations: int = DEFAULT_NUM_SIMULATIONS,
    seed: int = 42,
) -> DataFrame:
    """Return each team's ``wins`` before the (month, day) cutoff and its end-of-season projection.

    ``games`` must have one row per game; undated games and those with the same home and away team are excluded.
    ``expected_wins`` is exact. ``first_place_prob`` is estimated by Monte Carlo simulation of the ``games_left``,
    with tied leaders sharing first place.
    """
    games = materialize(
        games.where(col("date").isNotNull() & (col("home_team") != col("away_team")))
    )
    before_cutoff = col("date") < make_date("season", *map(lit, cutoff))
    ratings = materialize(
        team_ratings(rate_games(games.where(before_cutoff), rule)).select(
            *TEAM_SEASON_KEYS, "rating"
        )
    )

    matchups = (
        games.where(~before_cutoff)
        .groupBy(*LEAGUE_SEASON_KEYS, "home_team", "away_team")
        .agg(count("*").alias("games"))
    )
    for side in SIDES:
        join_keys = {"league": "league", "season": "season", "team": f"{side}_team"}
        matchups = lookup_join(
            matchups, ratings.withColumnRenamed("rating", f"elo_{side}"), join_keys
        )
    matchups = matchups.fillna(INITIAL_RATING, ["elo_home", "elo_away"]).withColumn(
        "chance", elo_expected_score(rule.hfa)
    )
    matchups = materialize(matchups)

    run_diff = col("run_diff")
    home_win_prob = col("chance")
    completed = explode_by_side(
        games.where(before_cutoff), won=(run_diff > 0, run_diff < 0)
    ).select(*TEAM_SEASON_KEYS, "won")
    remaining = explode_by_side(
        matchups, share=(home_win_prob, 1 - home_win_prob)
    ).select(*TEAM_SEASON_KEYS, "games", "share")
    standings = materialize(
        completed.unionByName(remaining, allowMissingColumns=True)
        .fillna(0, ["games", "share"])
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            count_if("won").alias("wins"),
            F.sum("games").alias("games_left"),
            (count_if("won") + F.sum(col("games") * col("share"))).alias(
                "expected_wins"
            ),
        )
    )
    return standings.join(
        _simulate_first_place_finishes(standings, matchups, num_simulations, seed),
        list(TEAM_SEASON_KEYS),
    )


def _simulate_first_place_finishes(
    standings: DataFrame, matchups: DataFrame, num_simulations: int, seed: int
) -> DataFrame:
    """Simulate each league's season across several tasks. Each task gets one row per team and per matchup, not per game."""
    num_tasks = -(-num_simulations // _SIMULATIONS_PER_TASK)

    def simulate_season(table: pa.Table) -> pa.Table:
        table = table.sort_by([("home_team", "ascending"), ("away_team", "ascending")])
        game_counts, home_win_prob, home, away = (
            table[name].to_numpy()
            for name in ("games", "chance", "home_team", "away_team")
        )
        teams, team_indices = np.unique(
            np.concatenate([home, away]), return_inverse=True
        )
        rng = np.random.default_rng(abs(table["seed"][0].as_py()))
        first_places = np.zeros(len(teams))
        batch_size = max(1, _DRAWS_PER_BATCH // len(table))
        for remaining in range(_SIMULATIONS_PER_TASK, 0, -batch_size):
            home_wins = rng.binomial(
                game_counts, home_win_prob, (min(remaining, batch_size), len(table))
            )
            bin_indices = np.arange(len(home_wins))[:, None] * len(teams) + team_indices
            wins = np.bincount(
                bin_indices.ravel(),
                np.hstack([home_wins, game_counts - home_wins]).ravel(),
            ).reshape(-1, len(teams))
            is_leader = wins == wins.max(axis=1, keepdims=True)
            first_places += (is_leader / is_leader.sum(axis=1, keepdims=True)).sum(
                axis=0
            )
        keys = table.select(LEAGUE_SEASON_KEYS).take(np.zeros(len(teams), int))
        return keys.append_column("team", pa.array(teams)).append_column(
            "share", pa.array(first_places / _SIMULATIONS_PER_TASK)
        )

    # Encode existing wins as games of a team against itself, so they count as wins in every simulation.
    existing_wins = standings.select(
        *LEAGUE_SEASON_KEYS, "team", "team", "wins", lit(1.0)
    )
    inputs = matchups.select(
        *LEAGUE_SEASON_KEYS, "home_team", "away_team", "games", "chance"
    ).union(existing_wins)
    task_inputs = inputs.withColumn("task", explode(sequence(lit(1), lit(num_tasks))))
    seeded_inputs = task_inputs.withColumn(
        "seed", xxhash64(lit(seed), *LEAGUE_SEASON_KEYS, "task")
    )
    schema = "league string, season int, team string, share double"
    task_results = seeded_inputs.groupBy(*LEAGUE_SEASON_KEYS, "task").applyInArrow(
        simulate_season, schema
    )
    return task_results.groupBy(*TEAM_SEASON_KEYS).agg(
        avg("share").alias("first_place_prob")
    )
