"""Data quality audits and profiles of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from homestand.models.inputs import NUMERIC_STRING_COLUMNS
from homestand.operators import quality
from homestand.sources.tables import read_table, read_tables


def game_info_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that would break or silently corrupt the feature build, with one row per failed rule."""
    return quality.validate_games(
        *read_tables(spark, data_dir, "game_info", "park_factors")
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per league and season, the games that have a result, pitch data and a park factor."""
    return quality.compute_coverage_by_season(
        *read_tables(spark, data_dir, "game_info", "pitches", "park_factors")
    )


def orphan_pitch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pitches that do not join to any game in the feature build, by ``game_pk`` and reason."""
    return quality.count_orphan_pitches(
        *read_tables(spark, data_dir, "pitches", "game_info")
    )


def late_pitch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per league and day, the late and resent pitches that loading only yesterday would miss or duplicate."""
    return quality.audit_pitch_deliveries(read_table(spark, data_dir, "pitches"))


def season_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly row counts with approximate distinct pitch, game and player counts to detect duplicate loads."""
    return quality.estimate_distinct_counts_by_season(
        read_table(spark, data_dir, "pitches")
    )


def contact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate launch speed quantiles per batting team and season."""
    return quality.estimate_launch_speed_quantiles(
        read_table(spark, data_dir, "pitches")
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the game condition columns by season to show numeric parse failures and drift."""
    return quality.profile_numeric_strings(
        read_table(spark, data_dir, "game_info"), NUMERIC_STRING_COLUMNS
    )
