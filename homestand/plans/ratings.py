"""Store Elo ratings, update them incrementally and evaluate them as a baseline model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from homestand.functions.outcomes import has_both_scores, predicted_label
from homestand.operators.elo import (
    EloRule,
    rate_games,
    recompute_affected_ratings,
    with_win_probability,
)
from homestand.operators.games import LEAGUE_SEASON_KEYS, rateable_logs
from homestand.operators.metrics import accuracy_by
from homestand.plans.seasons import overwrite_season_partitions
from homestand.sinks.keyed_table import KeyedTable
from homestand.sinks.reports import read_accuracy_report, write_accuracy_report
from homestand.workspace import materialize


def store_ratings(
    game_logs: DataFrame, folder: str, rule: EloRule = EloRule()
) -> DataFrame:
    """Write both teams' pre-game ratings, overwriting the season partitions in the logs, and return the table."""
    rated = rate_games(rateable_logs(game_logs), rule)
    return overwrite_season_partitions(
        rated.select("game_id", "league", "season", "elo_home", "elo_away"), folder
    )


def open_rated_game_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table of pre-game and post-game ratings from which incremental updates resume."""
    return KeyedTable(
        spark, folder, [*LEAGUE_SEASON_KEYS, "game_id"], partition_by=LEAGUE_SEASON_KEYS
    )


def update_ratings(
    table: KeyedTable, game_logs: DataFrame, rule: EloRule = EloRule()
) -> None:
    """Add new games to the table. Late-arriving games are rated in date order, and later ratings are recomputed."""
    games = rateable_logs(game_logs)
    if table.exists():
        table.upsert(
            recompute_affected_ratings(
                table.rows_for(games, LEAGUE_SEASON_KEYS), games, rule
            )
        )
    else:
        table.upsert(rate_games(games, rule))


def report_baseline_accuracy(
    game_logs: DataFrame, report_path: str, rule: EloRule = EloRule()
) -> DataFrame:
    """Write the Elo baseline's per-season accuracy on played games as JSON, and return it with counts."""
    predictions = with_win_probability(
        rate_games(rateable_logs(game_logs), rule), rule
    ).where(has_both_scores())
    metrics = materialize(
        accuracy_by(
            predictions.withColumn("prediction", predicted_label(col("win_prob"))),
            "season",
        )
    )
    write_accuracy_report(metrics, report_path)
    return metrics.drop("accuracy").join(
        read_accuracy_report(game_logs.sparkSession, report_path), "season"
    )
