"""Recent team form: rolling home run differentials, streaks and rest days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    datediff,
    get,
    lit,
    signum,
    sort_array,
    struct,
    when,
)

from homestand.functions.outcomes import has_both_scores
from homestand.operators.games import GAME_ORDER, LEAGUE_SEASON_KEYS, explode_by_side
from homestand.operators.joins import top_n_per_key
from homestand.operators.ordering import OrderedGroups, descending

FORM_GAMES = 3
HOME_TEAM_SEASON_KEYS = (*LEAGUE_SEASON_KEYS, "home_team")


def _mean_if_complete(run_diffs: Column) -> Column:
    """Average the first ``FORM_GAMES`` run differentials, returning null if any is missing or null."""
    return (
        sum(get(run_diffs, index).cast("bigint") for index in range(FORM_GAMES))
        / FORM_GAMES
    )


def with_home_form(games: DataFrame) -> DataFrame:
    """Add the home team's rolling mean run differential over three home games in the same league and season.

    ``run_diff_last3`` includes the current game, so it leaks the label. Train on ``prior_run_diff``, whose
    window ends at the previous home game.
    """
    home_groups = OrderedGroups.of(
        games, HOME_TEAM_SEASON_KEYS, GAME_ORDER
    ).with_previous("_recent", ["run_diff"], FORM_GAMES)
    prior_diffs = col("_recent.run_diff")
    form = {
        "run_diff_last3": _mean_if_complete(concat(array("run_diff"), prior_diffs)),
        "prior_run_diff": _mean_if_complete(prior_diffs),
    }
    return home_groups.to_frame().withColumns(form).drop("_recent")


def current_home_form(games: DataFrame) -> DataFrame:
    """Return each team's last three home games (``recent_games``, newest first) and their mean run differential."""
    latest_games = top_n_per_key(
        games, HOME_TEAM_SEASON_KEYS, descending(GAME_ORDER), FORM_GAMES
    )
    game = struct(col("date").isNull().alias("undated"), *GAME_ORDER, "run_diff")
    recent = latest_games.groupBy(*HOME_TEAM_SEASON_KEYS).agg(
        sort_array(collect_list(game), asc=False).alias("recent_games")
    )
    return recent.withColumns(
        {
            "last_game_id": col("recent_games")[0]["game_id"],
            "run_diff_last3": _mean_if_complete(col("recent_games.run_diff")),
        }
    )


def streaks_and_rest(games: DataFrame) -> DataFrame:
    """Compute both teams' pre-game streak and rest days for each completed game, across leagues.

    ``streak`` is n after n wins in a row, -n after n losses, and 0 after a tie or before a season's first game.
    Duplicate rows are counted once.
    """
    completed = games.where(
        has_both_scores()
        & col("date").isNotNull()
        & (col("home_team") != col("away_team"))
    )
    outcome = signum("run_diff").cast("int")
    team_games = explode_by_side(completed, outcome=(outcome, -outcome)).select(
        "game_id", "side", "team", "season", "date", "outcome"
    )
    previous_game = get("previous", 0)
    is_streak_start = ~previous_game["outcome"].eqNullSafe(col("outcome"))
    team_seasons = (
        OrderedGroups.of(team_games, ["team", "season"], GAME_ORDER, distinct=True)
        .with_number("number")
        .with_previous("previous", ["outcome", "date"])
        .with_earlier_max("run_start", when(is_streak_start, col("number")))
    )
    streak = previous_game["outcome"] * (col("number") - col("run_start"))
    return team_seasons.to_frame().select(
        "game_id",
        "side",
        "team",
        "season",
        coalesce(streak, lit(0)).cast("int").alias("streak"),
        datediff("date", previous_game["date"]).alias("rest_days"),
    )
