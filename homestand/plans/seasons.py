"""Tables partitioned by season: exported logs, games joined to pitches, unified games and season features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from homestand.frames import as_schema, run_concurrently
from homestand.operators.elo import EloRule
from homestand.operators.features import leak_free_features, rated_features
from homestand.operators.games import (
    LOG_COLUMNS,
    clean_games,
    join_home_pitches,
    rateable_logs,
    unify_games,
    normalise_team_codes,
)
from homestand.plans.pitch_backfill import (
    read_backfilled_pitches,
    list_yearly_pitch_files,
)
from homestand.sinks.datasets import write_csv, write_parquet_by
from homestand.sinks.reports import write_report
from homestand.sources.datasets import read_parquet
from homestand.sources.listing import SEASON_LOG_MARKER
from homestand.sources.season_logs import LOG_FILE_SCHEMA, read_season_logs_by_name
from homestand.workspace import materialize


def overwrite_season_partitions(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the season partitions present in ``df`` and return the full table."""
    write_parquet_by(df, folder, "season")
    return read_parquet(df.sparkSession, folder, df.schema)


def export_season_logs(game_logs: DataFrame, folder: str) -> dict[int, str]:
    """Export the logs as one CSV dataset per season and return a mapping of season to dataset name."""
    seasons = sorted(
        season for (season,) in game_logs.select("season").distinct().collect()
    )
    names = {season: f"{SEASON_LOG_MARKER}{season}.csv" for season in seasons}
    columns = as_schema(LOG_FILE_SCHEMA).names

    def write_season(season: int) -> None:
        write_csv(
            game_logs.where(col("season") == season).select(*columns),
            folder,
            names[season],
        )

    run_concurrently(game_logs.sparkSession, write_season, seasons)
    return names


def merge_seasons(
    game_logs: DataFrame, pitches: DataFrame, folder: str, report_dir: str
) -> DataFrame:
    """Write cleaned games joined to the pitches their home team faced, and the ``rows_per_season`` report."""
    merged = overwrite_season_partitions(
        join_home_pitches(clean_games(game_logs).select(*LOG_COLUMNS), pitches), folder
    )
    _report_rows_per_season(merged, game_logs, report_dir)
    return merged


def merge_season_folders(
    spark: SparkSession, log_dir: str, pitch_dir: str, folder: str, report_dir: str
) -> DataFrame:
    """Join season logs to the yearly pitch files for the same seasons, keeping all columns from both.

    Seasons are parsed from file names. Writes the ``rows_per_season`` and ``seasons_without_pitches`` reports.
    """
    games = materialize(
        normalise_team_codes(read_season_logs_by_name(spark, log_dir).distinct())
    )
    pitches = read_backfilled_pitches(spark, pitch_dir).withColumn(
        "season", col("year")
    )
    has_pitch_file = coalesce(
        col("season").isin(list(list_yearly_pitch_files(spark, pitch_dir))), lit(False)
    )
    write_report(
        games.where(~has_pitch_file).select("season").distinct(),
        report_dir,
        "seasons_without_pitches",
    )
    merged = overwrite_season_partitions(
        join_home_pitches(games, pitches, within=["league", "season"], sift=False),
        folder,
    )
    _report_rows_per_season(merged, games, report_dir)
    return merged


def _report_rows_per_season(
    merged: DataFrame, games: DataFrame, report_dir: str
) -> None:
    counts = merged.groupBy("season").agg(count("*").alias("rows"))
    write_report(
        counts.join(games.select("season").distinct(), "season", "semi"),
        report_dir,
        "rows_per_season",
    )


def store_unified_games(
    game_logs: DataFrame, game_info: DataFrame, folder: str
) -> DataFrame:
    """Write one row per game found in either source."""
    return overwrite_season_partitions(unify_games(game_logs, game_info), folder)


def store_season_features(
    game_logs: DataFrame, folder: str, rule: EloRule = EloRule()
) -> DataFrame:
    """Write each game with its pre-game ratings, run differential and home team form."""
    features = rated_features(rateable_logs(game_logs), rule)
    game_columns = ["game_id", "league", "season", "date", "home_team", "away_team"]
    return overwrite_season_partitions(
        features.select(
            *game_columns, "elo_home", "elo_away", "run_diff", "run_diff_last3"
        ),
        folder,
    )


def store_pregame_features(
    game_logs: DataFrame,
    pitches: DataFrame,
    game_info: DataFrame,
    park_factors: DataFrame,
    folder: str,
) -> DataFrame:
    """Write the point-in-time feature table, whose features use only data available before each game."""
    return overwrite_season_partitions(
        leak_free_features(rateable_logs(game_logs), pitches, game_info, park_factors),
        folder,
    )
