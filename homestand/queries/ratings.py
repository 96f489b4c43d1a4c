"""Elo ratings over different rating pools, and Elo-based forecasts."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from homestand.functions.outcomes import has_both_scores
from homestand.operators.elo import (
    EloRule,
    compare_rules,
    rate_games,
    standings,
    with_win_probability,
)
from homestand.operators.games import GAME_ORDER, rateable_games, rateable_logs
from homestand.operators.metrics import calibration_by
from homestand.operators.projection import DEFAULT_CUTOFF, project_seasons
from homestand.plans.backtests import REPORT_NAME
from homestand.plans.predictions import (
    to_json_records,
    publish_predictions,
    read_predictions,
)
from homestand.plans.ratings import (
    open_rated_game_table,
    report_baseline_accuracy,
    store_ratings,
    update_ratings,
)
from homestand.queries.defaults import RUN_DATE
from homestand.sources.tables import read_table
from homestand.workspace import make_unique_folder_path


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return rateable_logs(read_table(spark, data_dir, "game_logs"))


def elo_ratings(
    spark: SparkSession, data_dir: str, rule: EloRule = EloRule()
) -> DataFrame:
    """Compute Elo ratings per league and season, and store both teams' pregame ratings for every game."""
    return store_ratings(
        read_table(spark, data_dir, "game_logs"),
        make_unique_folder_path(spark, "ratings"),
        rule,
    )


def elo_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each league over its whole history, without resetting ratings between seasons."""
    rated_games = rate_games(
        _games(spark, data_dir), pool=["league"], order=["season", *GAME_ORDER]
    )
    return rated_games.select("game_id", "league", "season", "elo_home", "elo_away")


def elo_shared_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all leagues in one pool per season, so a team playing in several leagues has one rating that links them."""
    return rate_games(_games(spark, data_dir), pool=["season"]).select(
        "game_id", "season", "elo_home", "elo_away"
    )


def elo_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams of every league and season by their final rating."""
    return standings(rate_games(_games(spark, data_dir)))


def season_projection(
    spark: SparkSession,
    data_dir: str,
    cutoff: tuple[int, int] = DEFAULT_CUTOFF,
    rule: EloRule = EloRule(),
) -> DataFrame:
    """Project each team's expected wins and first-place probability from its rating at the (month, day) cutoff."""
    return project_seasons(
        rateable_games(read_table(spark, data_dir, "game_logs")), cutoff, rule
    )


def elo_resume(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rate the games landed before the run date, then add the rest to show how late arrivals restate ratings."""
    logs = read_table(spark, data_dir, "game_logs")
    table = open_rated_game_table(spark, make_unique_folder_path(spark, "rated-games"))
    landed_before_run = col("landed_at") < run_date
    update_ratings(table, logs.where(landed_before_run))
    first_run = table.read().select("game_id", col("elo_home").alias("first_elo_home"))
    update_ratings(table, logs.where(~landed_before_run))
    both_runs = table.read().join(first_run, "game_id", "left")
    return both_runs.select(
        "game_id", "league", "season", "first_elo_home", "elo_home", "elo_away"
    )


def elo_parameter_search(
    spark: SparkSession,
    data_dir: str,
    k_grid: Sequence[int] = (10, 25, 40),
    hfa_grid: Sequence[int] = (-100, 0, 100),
) -> DataFrame:
    """Grid search ``k`` and the home-field advantage term for the highest prediction accuracy."""
    scores = compare_rules(
        _games(spark, data_dir),
        [EloRule(k, hfa) for k, hfa in product(k_grid, hfa_grid)],
    )
    return scores.withColumns({name: col(name).cast("int") for name in ("k", "hfa")})


def elo_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual home win rates by season and probability bin."""
    return calibration_by(
        with_win_probability(rate_games(_games(spark, data_dir))).where(
            has_both_scores()
        ),
        "season",
    )


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-season accuracy of Elo-only predictions as a baseline for models."""
    report_dir = make_unique_folder_path(spark, "baseline")
    return report_baseline_accuracy(
        read_table(spark, data_dir, "game_logs"), f"{report_dir}/{REPORT_NAME}"
    )


def prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the Elo win probability of every dated game as daily prediction files, and return the CSV rows."""
    output_dir = make_unique_folder_path(spark, "predictions")
    publish_predictions(_build_dated_forecasts(spark, data_dir), output_dir)
    return read_predictions(spark, output_dir)


def prediction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the Elo forecast of every dated game as a JSON payload for a queue or an API."""
    return to_json_records(_build_dated_forecasts(spark, data_dir))


def _build_dated_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = with_win_probability(rate_games(_games(spark, data_dir)))
    return forecasts.dropna(subset="date").withColumnRenamed("date", "prediction_date")
