"""Tests for the season projection against reference SQL and exhaustive enumeration of a small league's outcomes."""

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from homestand.operators.elo import EloRule
from homestand.operators.games import rateable_games
from homestand.operators.projection import project_seasons
from homestand.queries.ratings import season_projection
from homestand.queries.ratings_sql import EXPECTED_WINS
from homestand.workspace import materialize
from tests.comparison import assert_matches_sql
from tests.rows import make_game_log, table


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_expected_wins_match_sql_and_probabilities_sum_to_one_per_league_season(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    projections = materialize(season_projection(spark, data_dir))
    assert_matches_sql(projections.drop("first_place_prob"), data_dir, EXPECTED_WINS)
    totals = projections.groupBy("league", "season").agg(
        F.sum("first_place_prob").alias("total")
    )
    assert all(row.total == pytest.approx(1) for row in totals.collect())


def test_first_place_probabilities_match_exhaustive_enumeration(spark):
    remaining_games = [
        ("AAA", "BBB"),
        ("AAA", "BBB"),
        ("BBB", "CCC"),
        ("CCC", "AAA"),
        ("CCC", "BBB"),
    ]
    logs = [
        make_game_log(0, "2019-05-31"),
        *(
            make_game_log(game_id, "2019-06-01", *teams)
            for game_id, teams in enumerate(remaining_games, 1)
        ),
    ]
    home_win_prob = 1 / (1 + 10 ** (100 / 400))
    expected = Counter()
    for home_wins in product((True, False), repeat=len(remaining_games)):
        wins = Counter(
            [
                "AAA",
                *(
                    home if won else away
                    for (home, away), won in zip(remaining_games, home_wins)
                ),
            ]
        )
        leaders = [team for team, count in wins.items() if count == max(wins.values())]
        outcome_prob = math.prod(
            home_win_prob if won else 1 - home_win_prob for won in home_wins
        )
        expected.update({team: outcome_prob / len(leaders) for team in leaders})
    projections = project_seasons(
        rateable_games(table(spark, "game_logs", logs)), (6, 1), EloRule(k=0)
    )
    assert dict(
        projections.select("team", "first_place_prob").collect()
    ) == pytest.approx(dict(expected), abs=0.02)
