"""Derive the current schedule, its history and the games to score from parsed schedule responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, convert_timezone, get, lit, min_by, size

from homestand.operators.joins import get_latest_rows
from homestand.operators.ordering import OrderedGroups
from homestand.sources.schedule_feed import schedule_entries
from homestand.workspace import materialize

FETCH_ORDER = ("fetched_at", "fetch_id")


def get_current_schedule(responses: DataFrame) -> DataFrame:
    """Return the entries of each league's latest accepted, non-empty response."""
    return schedule_entries(
        get_latest_rows(responses.where(size("entries") > 0), ["league"], FETCH_ORDER)
    )


def local_start_date(time_zone: str = "UTC") -> Column:
    """Return the game's start date in the given time zone."""
    return convert_timezone(lit("UTC"), lit(time_zone), "game_datetime").cast("date")


def filter_entries_on_target_date(
    entries: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Keep the entries whose local start date equals the requested ``target_date``."""
    return entries.where(local_start_date(time_zone) == col("target_date"))


def find_entries_without_features(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Return the scheduled games that cannot be scored because no feature row matches their ``game_id``."""
    scheduled_games = entries.select("game_id", "league", "target_date").distinct()
    return scheduled_games.join(features.select("game_id"), "game_id", "anti")


def build_start_time_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each game's start time, with version numbers and validity intervals."""
    first_listed_start = min_by("game_datetime", "entry_no").alias("game_datetime")
    start_times = entries.groupBy("game_id", *FETCH_ORDER).agg(first_listed_start)
    versions = (
        OrderedGroups.of(materialize(start_times), ["game_id"], FETCH_ORDER)
        .with_previous("previous", ["game_datetime"])
        .where(~get("previous.game_datetime", 0).eqNullSafe(col("game_datetime")))
        .with_number("version")
        .with_following("following", ["fetched_at"])
    )
    return versions.to_frame().select(
        "game_id",
        col("version").cast("int"),
        "game_datetime",
        col("fetched_at").alias("known_from"),
        get("following.fetched_at", 0).alias("known_until"),
    )
