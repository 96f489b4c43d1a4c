"""Build feature tables from the game table, the season logs, or both."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from homestand.functions.dates import compact_day
from homestand.functions.outcomes import home_win_by_winner
from homestand.operators.contact import (
    daily_contact,
    with_contact_averages,
    with_prior_speeds,
)
from homestand.operators.elo import EloRule, rate_games
from homestand.operators.form import with_home_form
from homestand.operators.parks import with_park_factor
from homestand.workspace import materialize


def has_valid_date() -> Column:
    """Check whether a game-table row's numeric ``date`` is a valid calendar date."""
    return compact_day(col("date")).isNotNull()


def labelled_features(
    game_info: DataFrame, pitches: DataFrame, park_factors: DataFrame
) -> DataFrame:
    """Add the home-win label, matchup contact averages and park factor to each game."""
    labelled = game_info.withColumn("label", home_win_by_winner())
    return with_park_factor(with_contact_averages(labelled, pitches), park_factors)


def rated_features(games: DataFrame, rule: EloRule = EloRule()) -> DataFrame:
    """Add pre-game ratings and home team form, both including and excluding the current game, to each logged game."""
    return with_home_form(
        materialize(rate_games(games, rule).drop("elo_home_after", "elo_away_after"))
    )


def with_pregame_form(
    games: DataFrame, pitches: DataFrame, rule: EloRule = EloRule()
) -> DataFrame:
    """Add the features known before each logged game: ratings, home form and both teams' prior contact speeds."""
    return with_prior_speeds(
        rated_features(games, rule).drop("run_diff_last3"), daily_contact(pitches)
    )


def leak_free_features(
    games: DataFrame,
    pitches: DataFrame,
    game_info: DataFrame,
    park_factors: DataFrame,
    rule: EloRule = EloRule(),
) -> DataFrame:
    """Join each dated game's pre-game features with the park factor for its site in the game table."""
    dated_games = with_pregame_form(games, pitches, rule).where(col("date").isNotNull())
    games_with_site = dated_games.join(
        game_info.select("game_id", "site"), "game_id", "left"
    )
    return with_park_factor(games_with_site, park_factors, day="date").select(
        "game_id",
        "season",
        "label",
        "elo_home",
        "elo_away",
        "prior_run_diff",
        "home_prior_speed",
        "away_prior_speed",
        "park_factor",
    )
