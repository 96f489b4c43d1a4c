"""Queries over the archived schedule responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from homestand.operators.parks import with_park_factor
from homestand.operators.schedule import (
    filter_entries_on_target_date,
    build_start_time_history,
)
from homestand.plans.schedule import (
    flatten_archive,
    ingest_schedule,
    open_schedule_table,
    get_scheduled_game_features,
)
from homestand.queries.defaults import RUN_DATE
from homestand.sources.schedule_feed import (
    ENTRY_COLUMNS,
    parse_responses,
    rejected_responses,
    schedule_entries,
)
from homestand.sources.tables import read_table
from homestand.workspace import make_unique_folder_path


def schedule_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every valid response into one typed row per listed game."""
    entries = flatten_archive(
        read_table(spark, data_dir, "schedule_fetches"),
        make_unique_folder_path(spark, "reports"),
    )
    return entries.select(
        "fetch_id", "entry_no", "league", "target_date", *ENTRY_COLUMNS
    )


def schedule_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid responses with their rejection reasons, so that they can be fetched again."""
    return rejected_responses(
        parse_responses(read_table(spark, data_dir, "schedule_fetches"))
    )


def schedule_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store and return each league's schedule as of the run date; empty or invalid responses don't overwrite it."""
    root = make_unique_folder_path(spark, "schedule")
    table = open_schedule_table(spark, f"{root}/schedule")
    ingest_schedule(
        read_table(spark, data_dir, "schedule_fetches"),
        table,
        f"{root}/reports",
        run_date,
    )
    return table.read().select("league", *ENTRY_COLUMNS)


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's start time history, with a validity interval per version (SCD Type 2)."""
    return build_start_time_history(
        schedule_entries(
            parse_responses(read_table(spark, data_dir, "schedule_fetches"))
        )
    )


def schedule_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows that would have been scored for every scheduled day."""
    entries = filter_entries_on_target_date(
        schedule_entries(
            parse_responses(read_table(spark, data_dir, "schedule_fetches"))
        )
    )
    games = read_table(spark, data_dir, "game_info").select(
        "game_id", "game_date", "home_team", "away_team", "site"
    )
    features = with_park_factor(games, read_table(spark, data_dir, "park_factors"))
    return get_scheduled_game_features(
        entries, features, make_unique_folder_path(spark, "reports")
    )
