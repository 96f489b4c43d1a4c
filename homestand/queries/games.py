"""Queries that clean, order and merge the two game sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from homestand.operators.contact import CONTACT_MEASURES
from homestand.operators.elo_pass import INITIAL_RATING
from homestand.operators.games import (
    LOG_COLUMNS,
    clean_games,
    number_by_date,
    rateable_games,
    team_appearances,
)
from homestand.plans.pitch_backfill import export_yearly_pitches
from homestand.plans.seasons import (
    export_season_logs,
    merge_season_folders,
    merge_seasons,
    store_unified_games,
)
from homestand.sources.tables import PITCH_KEY, read_table, read_tables
from homestand.workspace import make_unique_folder_path


def clean_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw logs by game, normalise team codes and add the home-win label and run differential."""
    return clean_games(read_table(spark, data_dir, "game_logs"))


def season_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the teams in each league and season with their home and away game counts and initial rating."""
    teams = team_appearances(rateable_games(read_table(spark, data_dir, "game_logs")))
    return teams.withColumn("start_rating", lit(INITIAL_RATING))


def games_in_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic row numbers to games in date order, both overall and within each year."""
    return number_by_date(read_table(spark, data_dir, "game_info"))


def season_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned games to the pitches their home team faced that day and write them partitioned by season."""
    root = make_unique_folder_path(spark, "merged-seasons")
    merged = merge_seasons(
        *read_tables(spark, data_dir, "game_logs", "pitches"),
        f"{root}/merged",
        f"{root}/reports",
    )
    return merged.select(
        *LOG_COLUMNS, *PITCH_KEY, "batting_team", *CONTACT_MEASURES.values()
    )


def season_folder_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the season logs and the backfill's yearly pitch files, then join the two exports by season."""
    root = make_unique_folder_path(spark, "season-folders")
    export_season_logs(read_table(spark, data_dir, "game_logs"), f"{root}/logs")
    export_yearly_pitches(read_table(spark, data_dir, "pitch_files"), f"{root}/pitches")
    merged = merge_season_folders(
        spark, f"{root}/logs", f"{root}/pitches", f"{root}/merged", f"{root}/reports"
    )
    game_columns = ["game_id", "league", "season", "date", "home_team", "away_team"]
    return merged.select(*game_columns, *PITCH_KEY, "launch_speed", "spin_rate", "des")


def unified_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``game_logs`` and ``game_info`` into one stored games table, flagging conflicting results."""
    return store_unified_games(
        *read_tables(spark, data_dir, "game_logs", "game_info"),
        make_unique_folder_path(spark, "games"),
    )
