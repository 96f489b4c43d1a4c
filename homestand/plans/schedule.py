"""Load schedule responses, either as the full archive or as each league's current schedule."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from homestand.functions.dates import tomorrow
from homestand.operators.joins import lookup_join
from homestand.operators.schedule import (
    FETCH_ORDER,
    get_current_schedule,
    find_entries_without_features,
)
from homestand.sinks.keyed_table import KeyedTable
from homestand.sinks.reports import write_report
from homestand.sources.schedule_feed import (
    parse_responses,
    rejected_responses,
    schedule_entries,
)
from homestand.workspace import materialize


def open_schedule_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the current schedule table. It is keyed by league, so a league's rows are always replaced together."""
    return KeyedTable(spark, folder, ["league"])


def validate_responses(fetches: DataFrame, report_dir: str) -> DataFrame:
    """Parse each fetch once and write the rejected ones to the ``rejected_fetches`` report."""
    responses = materialize(parse_responses(fetches))
    write_report(rejected_responses(responses), report_dir, "rejected_fetches")
    return responses


def flatten_archive(fetches: DataFrame, report_dir: str) -> DataFrame:
    """Return one typed row per game listed in any accepted fetch, and report the rejected fetches."""
    return schedule_entries(validate_responses(fetches, report_dir))


def replace_schedules(table: KeyedTable, responses: DataFrame) -> None:
    """Replace the schedule of each league that has a valid, non-empty response newer than its stored one."""
    entries = get_current_schedule(responses)
    if table.exists():
        latest_stored = (
            table.rows_for(responses)
            .groupBy("league")
            .agg(F.max(struct(*FETCH_ORDER)).alias("stored"))
        )
        is_newer = col("stored").isNull() | (struct(*FETCH_ORDER) > col("stored"))
        entries = (
            lookup_join(entries, latest_stored, {"league": "league"})
            .where(is_newer)
            .drop("stored")
        )
    table.upsert(entries)


def ingest_schedule(
    fetches: DataFrame,
    table: KeyedTable,
    report_dir: str,
    run_date: date,
    catch_up: bool = True,
) -> None:
    """Update the stored schedules from the fetches for the day after ``run_date``.

    With ``catch_up``, fetches for earlier dates are also included to cover any missed daily runs.
    """
    target_date = col("target_date")
    next_day = tomorrow(run_date)
    due_fetches = fetches.where(
        target_date <= next_day if catch_up else target_date == next_day
    )
    replace_schedules(table, validate_responses(due_fetches, report_dir))


def get_scheduled_game_features(
    entries: DataFrame, features: DataFrame, report_dir: str
) -> DataFrame:
    """Return each entry's ``target_date`` and features, and report unmatched entries in ``games_without_features``."""
    scheduled_games = materialize(entries.select("game_id", "league", "target_date"))
    write_report(
        find_entries_without_features(scheduled_games, features),
        report_dir,
        "games_without_features",
    )
    return (
        scheduled_games.drop("league")
        .join(features, "game_id")
        .select("target_date", *features.columns)
    )
