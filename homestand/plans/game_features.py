"""The labelled feature table: full builds, daily loads and incremental updates as pitches arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from homestand import filesystem
from homestand.functions.dates import to_date_key, yesterday
from homestand.functions.outcomes import home_win_by_winner
from homestand.operators.contact import (
    CONTACT_MEASURES,
    MATCHUP_KEYS,
    join_matchups,
    matchup_averages,
    with_contact_averages,
)
from homestand.operators.features import has_valid_date, labelled_features
from homestand.operators.joins import lookup_join, filter_to_matching_game_dates
from homestand.operators.parks import with_park_factor
from homestand.sinks.datasets import gathered_by, write_parquet_by
from homestand.sinks.reports import write_report
from homestand.sources.datasets import read_parquet
from homestand.sources.tables import SCHEMAS
from homestand.workspace import materialize

FEATURE_SCHEMA = ", ".join(
    [
        SCHEMAS["game_info"],
        "label int",
        *(f"{name} double" for name in CONTACT_MEASURES),
        "park_factor double",
    ]
)
# Pitch counts behind the averages. Only jobs that maintain running totals populate them; they are not model inputs.
PITCH_COUNT_COLUMNS = ("pitch_rows", "backfilled")


def read_feature_table(
    spark: SparkSession, table_dir: str, with_counts: bool = False
) -> DataFrame:
    """Read the feature table, which is partitioned by ``date``."""
    count_fields = (
        [f"{name} bigint" for name in PITCH_COUNT_COLUMNS] if with_counts else []
    )
    return read_parquet(spark, table_dir, ", ".join([FEATURE_SCHEMA, *count_fields]))


def build_feature_table(
    game_info: DataFrame,
    pitches: DataFrame,
    park_factors: DataFrame,
    table_dir: str,
    report_dir: str,
) -> DataFrame:
    """Write features for all games and return the table. Games with an invalid ``date`` go to ``rejected_games``."""
    write_report(
        game_info.where(~has_valid_date()).select("game_id", "league", "date"),
        report_dir,
        "rejected_games",
    )
    _overwrite_date_partitions(
        labelled_features(game_info.where(has_valid_date()), pitches, park_factors),
        table_dir,
    )
    return read_feature_table(game_info.sparkSession, table_dir)


def add_yesterdays_features(
    game_info: DataFrame,
    pitches: DataFrame,
    park_factors: DataFrame,
    table_dir: str,
    run_date: date,
) -> DataFrame:
    """Write and return the features for the day before ``run_date``. A rerun overwrites only that partition."""
    is_yesterday = col("date") == to_date_key(yesterday(run_date))
    games = game_info.where(is_yesterday)
    _overwrite_date_partitions(
        labelled_features(
            games, filter_to_matching_game_dates(pitches, games), park_factors
        ),
        table_dir,
    )
    return read_feature_table(game_info.sparkSession, table_dir).where(is_yesterday)


def update_matchups(
    game_info: DataFrame,
    matchups: DataFrame,
    park_factors: DataFrame,
    table_dir: str,
    all_games: bool = False,
) -> None:
    """Upsert the games of the given matchups with their averages and ``pitch_rows`` and ``backfilled`` counts.

    If ``all_games`` is true, unmatched games are also upserted, with zero pitch counts.
    """
    matchups = materialize(
        matchups.select(*MATCHUP_KEYS, *CONTACT_MEASURES, *PITCH_COUNT_COLUMNS)
    )
    if all_games:
        games = join_matchups(game_info, matchups).fillna(0, list(PITCH_COUNT_COLUMNS))
    else:
        games = join_matchups(
            filter_to_matching_game_dates(game_info, matchups), matchups, "inner"
        )
    upsert_games(
        with_park_factor(games.withColumn("label", home_win_by_winner()), park_factors),
        table_dir,
    )


def upsert_games(games: DataFrame, table_dir: str) -> None:
    """Upsert games by ``date`` and ``game_id``. Only the affected partitions are read and rewritten."""
    if filesystem.exists(games.sparkSession, table_dir):
        games = materialize(games)
        existing = read_feature_table(games.sparkSession, table_dir, with_counts=True)
        # Valid dates are few enough for an IN list. Invalid-date partitions are all read, then filtered by a semi join.
        date_keys = ", ".join(
            str(key)
            for (key,) in games.where(has_valid_date())
            .select("date")
            .distinct()
            .collect()
        )
        candidates = existing.where(
            expr(f"date IN ({date_keys or 'NULL'})") | ~has_valid_date()
        )
        partition_rows = lookup_join(
            candidates,
            games.select(struct("date").alias("day")),
            {"day": struct("date")},
            "semi",
        )
        games = materialize(
            partition_rows.join(games, "game_id", "anti").unionByName(
                games, allowMissingColumns=True
            )
        )
    _overwrite_date_partitions(games, table_dir)


def repair_contact_averages(
    table_dir: str, pitches: DataFrame, late_pitches: DataFrame
) -> DataFrame:
    """Recompute contact averages from all ``pitches`` for the existing games affected by ``late_pitches``.

    Returns the updated games with their ``late_rows`` count and each previous average as ``old_<name>``.
    """
    existing = read_feature_table(pitches.sparkSession, table_dir)
    late_counts = materialize(
        matchup_averages(late_pitches).select(
            *MATCHUP_KEYS, col("pitch_rows").alias("late_rows")
        )
    )
    renames = {name: f"old_{name}" for name in CONTACT_MEASURES}
    stale = materialize(
        join_matchups(
            filter_to_matching_game_dates(existing, late_counts), late_counts, "inner"
        ).withColumnsRenamed(renames)
    )
    upsert_games(
        with_contact_averages(
            stale, filter_to_matching_game_dates(pitches, stale)
        ).select(*existing.columns),
        table_dir,
    )
    repaired = filter_to_matching_game_dates(
        read_feature_table(pitches.sparkSession, table_dir), stale
    )
    return repaired.join(
        stale.select("game_id", "late_rows", *renames.values()), "game_id"
    )


def _overwrite_date_partitions(features: DataFrame, table_dir: str) -> None:
    with gathered_by(features, "date") as partitioned:
        write_parquet_by(partitioned, table_dir, "date")
