"""Queries that build game and team features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from homestand.operators.contact import (
    CONTACT_MEASURES,
    contact_by_side,
    contact_to_date,
    daily_contact,
    matchup_averages,
    with_contact_averages,
)
from homestand.operators.form import streaks_and_rest
from homestand.operators.games import rateable_logs
from homestand.operators.pitches import current_pitches, is_late
from homestand.plans.feature_upkeep import IncrementalFeatureUpdater
from homestand.plans.game_features import (
    add_yesterdays_features,
    build_feature_table,
    read_feature_table,
    repair_contact_averages,
    upsert_games,
)
from homestand.plans.seasons import store_pregame_features, store_season_features
from homestand.queries.defaults import RUN_DATE
from homestand.sources.tables import read_table, read_tables
from homestand.workspace import make_unique_folder_path


def game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled feature table: every game with its label, contact averages and park factor."""
    root = make_unique_folder_path(spark, "game-features")
    inputs = read_tables(spark, data_dir, "game_info", "pitches", "park_factors")
    return build_feature_table(*inputs, f"{root}/table", f"{root}/reports")


def daily_game_features(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Add yesterday's games to the feature table, retry the job, and return the day's stored rows."""
    inputs = read_tables(spark, data_dir, "game_info", "pitches", "park_factors")
    table_dir = make_unique_folder_path(spark, "game-features")
    add_yesterdays_features(*inputs, table_dir, run_date)
    return add_yesterdays_features(*inputs, table_dir, run_date)


def late_feature_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contact averages from on-time pitches, apply late-arriving pitches and return the updated games."""
    games, pitches = read_tables(spark, data_dir, "game_info", "pitches")
    table_dir = make_unique_folder_path(spark, "game-features")
    upsert_games(with_contact_averages(games, pitches.where(~is_late())), table_dir)
    repaired = repair_contact_averages(table_dir, pitches, pitches.where(is_late()))
    return repaired.select(
        "game_id", "game_date", "late_rows", "old_avg_launch_speed", *CONTACT_MEASURES
    )


def shared_feature_table(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the feature table from the feed before ``run_date``, then apply backfill files and the remaining feed."""
    feed, files = read_tables(spark, data_dir, "pitches", "pitch_files")
    updater = IncrementalFeatureUpdater(
        *read_tables(spark, data_dir, "game_info", "park_factors"),
        make_unique_folder_path(spark, "features"),
    )
    updater.add_feed(feed.where(col("landed_at") < run_date))
    updater.add_files(files)
    updater.add_feed(feed.where(col("landed_at") >= run_date))
    return read_feature_table(spark, updater.table_dir, with_counts=True).select(
        "game_id",
        "label",
        col("pitch_rows").alias("pitch_count"),
        "backfilled",
        *CONTACT_MEASURES,
        "park_factor",
    )


def season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each season's games with pre-game ratings, run differential and rolling three-game home form."""
    return store_season_features(
        read_table(spark, data_dir, "game_logs"),
        make_unique_folder_path(spark, "season-features"),
    )


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the features available before each game: ratings, form, prior contact quality and park factor."""
    inputs = read_tables(
        spark, data_dir, "game_logs", "pitches", "game_info", "park_factors"
    )
    return store_pregame_features(
        *inputs, make_unique_folder_path(spark, "pregame-features")
    ).drop("season")


def pitch_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average contact metrics by game date and matchup."""
    return matchup_averages(read_table(spark, data_dir, "pitches"))


def game_side_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average contact metrics by game ID and side, keeping the two teams and doubleheader games separate."""
    return contact_by_side(*read_tables(spark, data_dir, "game_info", "pitches"))


def team_contact_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batting team's year-to-date contact quality before each of its game days."""
    return contact_to_date(
        daily_contact(current_pitches(read_table(spark, data_dir, "pitches")))
    )


def team_streak_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' streaks and rest days before each game."""
    return streaks_and_rest(rateable_logs(read_table(spark, data_dir, "game_logs")))
