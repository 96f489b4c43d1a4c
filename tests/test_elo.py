"""Test Elo ratings against precomputed values and a sequential reference implementation."""

import logging
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from homestand.operators.elo import (
    EloRule,
    rate_games,
    recompute_affected_ratings,
    team_ratings,
)
from homestand.operators.features import rated_features
from homestand.operators.games import GAME_ORDER, rateable_logs
from homestand.plans.ratings import open_rated_game_table, store_ratings, update_ratings
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.rows import day, make_game_log, table

EXAMPLE_GAMES = [
    make_game_log(1, "2023-04-01", "AAA", "BBB", (5, 3)),
    make_game_log(2, "2023-04-02", "AAA", "BBB", (1, 2)),
    make_game_log(3, "2023-04-02", "AAA", "BBB", (7, 2)),
    make_game_log(4, "2023-04-05", "BBB", "CCC", (4, 4)),
    make_game_log(5, "2023-04-06", "AAA", "CCC", (0, 1)),
    make_game_log(6, "2024-04-01", "AAA", "BBB", (3, 2)),
]


def make_random_games(count: int, leagues: list[str], seed: int = 7) -> list[dict]:
    """Generate two seasons of games with IDs out of date order. TOUR is the away team in about a third of them."""
    rng, games = random.Random(seed), []
    for game_id in rng.sample(range(10 * count), count):
        league, season = rng.choice(leagues), rng.choice([2018, 2019])
        home, away = (f"{league}-{team}" for team in rng.sample(range(4), 2))
        date_str = (
            day(f"{season}-04-01") + timedelta(days=rng.randrange(60))
        ).isoformat()
        score = rng.choice([None, *range(9)]), rng.randrange(8)
        away = "TOUR" if rng.random() < 1 / 3 else away
        games.append(
            make_game_log(
                game_id, date_str if rng.random() < 0.97 else None, home, away, score
            )
        )
        games[-1] |= {"league": league, "season": season}
    return games


def compute_reference_ratings(
    games: list[dict], pool=("league", "season"), rule=EloRule()
) -> list[tuple]:
    ratings = defaultdict(lambda: 1500.0)
    pregame_ratings = []
    for game in sorted(
        games, key=lambda g: (g["season"], g["date"] is None, g["date"], g["game_id"])
    ):
        home, away = (
            (*(game[name] for name in pool), game[side])
            for side in ("home_team", "away_team")
        )
        pregame_ratings.append((game["game_id"], ratings[home], ratings[away]))
        home_strength = 10 ** ((ratings[home] - rule.hfa) / 400)
        away_strength = 10 ** (ratings[away] / 400)
        home_won = (
            game["home_score"] is not None and game["home_score"] > game["away_score"]
        )
        delta = rule.k * (home_won - home_strength / (home_strength + away_strength))
        ratings[home], ratings[away] = ratings[home] + delta, ratings[away] - delta
    return pregame_ratings


def logs(spark, games):
    return rateable_logs(table(spark, "game_logs", games))


def select_pregame_ratings(rated_df):
    return rated_df.select("game_id", "elo_home", "elo_away")


def test_rated_features_match_precomputed_values(spark):
    features_df = rated_features(logs(spark, EXAMPLE_GAMES))
    rating_cols = F.round("elo_home", 6), F.round("elo_away", 6)
    assert_rows_equal(
        features_df.select("game_id", *rating_cols, "run_diff_last3", "prior_run_diff"),
        [
            (1, 1500.0, 1500.0, None, None),
            (2, 1516.001625, 1483.998375, None, None),
            (3, 1505.917242, 1494.082758, 2.0, None),
            (4, 1478.477126, 1500.0, None, None),
            (5, 1521.522874, 1508.297845, 1.0, 2.0),
            (6, 1500.0, 1500.0, None, None),
        ],
    )


@pytest.mark.parametrize("pool", [("league", "season"), ("league",), ("season",)])
def test_ratings_carry_across_arrow_batches_and_ignore_duplicates(
    spark, configure, pool
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    games = make_random_games(300, ["L1", "L2", "L3"])
    rule = EloRule(k=32, hfa=-60)
    rated_df = rate_games(
        logs(spark, games + games[:50]), rule, pool, ["season", *GAME_ORDER]
    )
    assert_rows_equal(
        select_pregame_ratings(rated_df), compute_reference_ratings(games, pool, rule)
    )


def test_ratings_average_1500(spark):
    teams_df = team_ratings(
        rate_games(logs(spark, make_random_games(200, ["L1", "L2"])))
    )
    assert_rows_equal(
        teams_df.groupBy("league", "season")
        .agg(avg("rating"))
        .drop("league", "season"),
        [(1500.0,)] * 4,
    )


def test_ratings_match_reference_when_skewed_league_is_split_into_blocks(
    spark, limit_groups
):
    games = make_random_games(400, ["HOT"] * 6 + ["L2", "L3"])
    limit_groups(40)
    assert_rows_equal(
        select_pregame_ratings(rate_games(logs(spark, games))),
        compute_reference_ratings(games),
    )


def test_shared_pool_converges_in_far_fewer_iterations_than_blocks(
    spark, limit_groups, caplog
):
    games = make_random_games(4000, [f"L{number}" for number in range(40)])
    limit_groups(20)
    with caplog.at_level(logging.INFO, "homestand.operators.elo_blocks"):
        rated_df = rate_games(logs(spark, games), pool=["season"])
    assert_rows_equal(
        select_pregame_ratings(rated_df), compute_reference_ratings(games, ["season"])
    )
    assert 1 < len(caplog.records) < 25
    assert caplog.records[-1].args[1] < caplog.records[0].args[1] / 2


def test_handles_pool_exceeding_group_limit_only_due_to_duplicates(spark, limit_groups):
    limit_groups(10)
    assert_rows_equal(
        select_pregame_ratings(rate_games(logs(spark, EXAMPLE_GAMES * 20))),
        compute_reference_ratings(EXAMPLE_GAMES),
    )


def test_late_game_recomputes_only_its_pool_from_that_game_onward(spark):
    late_game = EXAMPLE_GAMES[2]
    stored_df = rate_games(
        logs(spark, [game for game in EXAMPLE_GAMES if game is not late_game])
    )
    recomputed_df = recompute_affected_ratings(
        stored_df,
        logs(spark, [late_game, late_game, EXAMPLE_GAMES[0], EXAMPLE_GAMES[5]]),
    )
    assert_rows_equal(
        select_pregame_ratings(recomputed_df),
        compute_reference_ratings(EXAMPLE_GAMES)[2:5],
    )


def test_out_of_order_updates_match_full_run_and_are_idempotent(spark, folder):
    games = make_random_games(120, ["L1", "L2"])
    ratings_table = open_rated_game_table(spark, folder)
    for batch in (games[80:], games[:50], games[40:80]):
        update_ratings(ratings_table, table(spark, "game_logs", batch))
    assert_rows_equal(
        select_pregame_ratings(ratings_table.read()), compute_reference_ratings(games)
    )
    rows_before = collect_sorted_rows(ratings_table.read())
    update_ratings(ratings_table, table(spark, "game_logs", games))
    assert collect_sorted_rows(ratings_table.read()) == rows_before


def test_rerun_overwrites_only_seasons_in_input(spark, folder):
    store_ratings(table(spark, "game_logs", EXAMPLE_GAMES), folder)
    stored_df = store_ratings(
        table(spark, "game_logs", EXAMPLE_GAMES[:2]), folder, EloRule(k=10, hfa=0)
    )
    assert_rows_equal(
        select_pregame_ratings(stored_df),
        [(1, 1500.0, 1500.0), (2, 1505.0, 1495.0), (6, 1500.0, 1500.0)],
    )
