"""Elo ratings and the standings and predictions derived from them.

Teams start at 1500 in each rating pool. Given the pre-game ratings, the home team's expected score is
``E = 1 / (1 + 10 ** ((away - home + hfa) / 400))``. It gains ``k * (label - E)`` and the away team loses the same amount.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    greatest,
    inline,
    lit,
    max_by,
    struct,
)

from homestand.frames import create_small_dataframe
from homestand.functions.outcomes import (
    elo_expected_score,
    has_both_scores,
    predicted_label,
)
from homestand.operators.elo_blocks import rate_in_blocks
from homestand.operators.elo_pass import (
    RATING_COLUMNS,
    rate_in_order,
    with_initial_ratings,
)
from homestand.operators.games import GAME_ORDER, LEAGUE_SEASON_KEYS, explode_by_side
from homestand.operators.joins import top_n_per_key, lookup_join
from homestand.operators.metrics import accuracy_by
from homestand.operators.ordering import OrderedGroups, descending, get_max_group_rows
from homestand.workspace import materialize

TEAM_SEASON_KEYS = (*LEAGUE_SEASON_KEYS, "team")


@dataclass(frozen=True)
class EloRule:
    """Elo parameters. ``k`` is the maximum rating change per game. ``hfa`` penalises the home team: the default gives
    it an expected score of 0.36 against an equal opponent, and -100 gives the conventional home-field advantage.
    """

    k: float = 25
    hfa: float = 100


def rate_games(
    games: DataFrame,
    rule: EloRule = EloRule(),
    pool: Sequence[str] = LEAGUE_SEASON_KEYS,
    order: Sequence[str] = GAME_ORDER,
    openings: DataFrame | None = None,
) -> DataFrame:
    """Add the pre-game ratings ``elo_home`` and ``elo_away``, and the post-game ratings with an ``_after`` suffix.

    Duplicate rows are dropped. Ratings are tracked per team within each ``pool``, whose columns must not be null.
    ``openings``, with the pool columns, ``team`` and ``rating``, overrides the initial ratings of the listed teams.
    """
    return rate_games_per_rule(games, [rule], pool, order, openings).drop("k", "hfa")


def rate_games_per_rule(
    games: DataFrame,
    rules: Sequence[EloRule],
    pool: Sequence[str] = LEAGUE_SEASON_KEYS,
    order: Sequence[str] = GAME_ORDER,
    openings: DataFrame | None = None,
) -> DataFrame:
    """Rate every game once per rule, identified by ``k`` and ``hfa``. Rows are exploded by rule after the shuffle.

    Pool sizes are checked first: regular pools are rated in a single pass, and oversized pools in parallel blocks.
    """
    rule_structs = [
        struct(lit(float(rule.k)).alias("k"), lit(float(rule.hfa)).alias("hfa"))
        for rule in rules
    ]
    group_keys = [*pool, "k", "hfa"]

    def explode_by_rule(df: DataFrame) -> DataFrame:
        return df.select("*", inline(array(*rule_structs)))

    def rate_in_single_pass(df: DataFrame) -> DataFrame:
        return rate_in_order(
            explode_by_rule(
                with_initial_ratings(df, openings).repartition(*pool).distinct()
            ),
            group_keys,
            order,
        )

    max_rows = get_max_group_rows(games.sparkSession)
    pool_sizes = games.groupBy(*pool).count()
    if (pool_sizes.agg(F.max("count")).first()[0] or 0) <= max_rows:
        return rate_in_single_pass(games)

    # Safe to broadcast: each row represents more than `max_rows` input rows, so there are few of them.
    oversized_pools = broadcast(
        materialize(pool_sizes.where(col("count") > max_rows).drop("count"))
    )
    regular_games, oversized_games = (
        games.join(oversized_pools, list(pool), how).select(*games.columns)
        for how in ("anti", "semi")
    )
    initial_ratings = None if openings is None else explode_by_rule(openings)
    return rate_in_single_pass(regular_games).unionByName(
        rate_in_blocks(
            explode_by_rule(oversized_games.distinct()),
            group_keys,
            order,
            max_rows,
            initial_ratings,
        )
    )


def recompute_affected_ratings(
    rated: DataFrame, incoming_games: DataFrame, rule: EloRule = EloRule()
) -> DataFrame:
    """Return the rows to insert or update when ``incoming_games`` are added to the ``rated`` games.

    These are the new games and every game after the earliest new one in the same league and season.
    The computation resumes from the stored ratings at that point; earlier games are not recomputed.
    """
    sort_key = struct(col("date").isNull().alias("undated"), *GAME_ORDER)
    existing_games = materialize(
        lookup_join(
            rated,
            incoming_games.select(*LEAGUE_SEASON_KEYS).distinct(),
            LEAGUE_SEASON_KEYS,
            "semi",
        )
    )
    new_games = materialize(
        incoming_games.join(existing_games.select("game_id"), "game_id", "anti")
    )
    restart_points = new_games.groupBy(*LEAGUE_SEASON_KEYS).agg(
        F.min(sort_key).alias("_restart")
    )
    affected_pool_games = lookup_join(
        existing_games, restart_points, LEAGUE_SEASON_KEYS, "inner"
    )
    is_before_restart = sort_key < col("_restart")
    initial_ratings = _last_appearances(
        affected_pool_games.where(is_before_restart)
    ).select(*TEAM_SEASON_KEYS, "rating")
    games_to_rate = (
        affected_pool_games.where(~is_before_restart)
        .drop("_restart", *RATING_COLUMNS)
        .unionByName(new_games)
    )
    return rate_games(games_to_rate, rule, openings=initial_ratings)


def _appearances(rated: DataFrame) -> DataFrame:
    return explode_by_side(
        rated,
        before=("elo_home", "elo_away"),
        rating=("elo_home_after", "elo_away_after"),
    )


def _last_appearances(rated: DataFrame) -> DataFrame:
    return top_n_per_key(_appearances(rated), TEAM_SEASON_KEYS, descending(GAME_ORDER))


def team_ratings(rated: DataFrame) -> DataFrame:
    """Return the number of ``games``, latest ``rating`` and ``peak_rating`` per league, season and team."""
    return (
        _appearances(rated)
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            count("*").alias("games"),
            max_by("rating", struct(col("date").isNull(), *GAME_ORDER)).alias("rating"),
            F.max(greatest("before", "rating")).alias("peak_rating"),
        )
    )


def standings(rated: DataFrame) -> DataFrame:
    """Rank teams by rating within each league and season, as ``place``. Ties at six decimals are broken by team code."""
    teams = materialize(
        team_ratings(rated).withColumn("_deficit", -F.round("rating", 6))
    )
    ranked = (
        OrderedGroups.of(teams, LEAGUE_SEASON_KEYS, ["_deficit", "team"])
        .with_number("place")
        .to_frame()
    )
    return ranked.withColumn("place", col("place").cast("int")).drop("_deficit")


def with_win_probability(rated: DataFrame, rule: EloRule = EloRule()) -> DataFrame:
    """Add ``win_prob``, the home team's Elo expected score, as the predicted probability of a home win."""
    return rated.withColumn("win_prob", elo_expected_score(rule.hfa))


def _round_for_comparison(value: Column) -> Column:
    return F.round(value, 9)


def compare_rules(games: DataFrame, rules: Sequence[EloRule]) -> DataFrame:
    """Score each rule by the unweighted mean of its per-season accuracies, and flag the best one.

    Ties are broken by the lowest ``k``, then the lowest ``hfa``.
    """
    predictions = (
        rate_games_per_rule(games, rules)
        .where(has_both_scores())
        .withColumn(
            "prediction",
            predicted_label(_round_for_comparison(elo_expected_score(col("hfa")))),
        )
    )
    rule_metrics = (
        accuracy_by(predictions, "k", "hfa", "season")
        .groupBy("k", "hfa")
        .agg(F.sum("games").alias("games"), avg("accuracy").alias("mean_accuracy"))
    )
    scores = {
        rule: {"k": rule.k, "hfa": rule.hfa, "games": 0, "mean_accuracy": None}
        for rule in rules
    }
    scores |= {EloRule(row.k, row.hfa): row.asDict() for row in rule_metrics.collect()}
    best_rule = min(
        rules,
        key=lambda rule: (
            -round(scores[rule]["mean_accuracy"] or 0, 9),
            rule.k,
            rule.hfa,
        ),
    )
    return create_small_dataframe(
        games.sparkSession,
        [{**score, "is_best": rule == best_rule} for rule, score in scores.items()],
        "k double, hfa double, games bigint, mean_accuracy double, is_best boolean",
    )
