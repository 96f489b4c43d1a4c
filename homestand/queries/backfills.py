"""Queries that plan date ranges for pitch backfills."""

from pyspark.sql import DataFrame, SparkSession

from homestand.operators.ranges import (
    count_pitches_in_ranges,
    merge_ranges,
    find_missing_pitch_ranges,
    split_by_month,
)
from homestand.sources.tables import read_table, read_tables


def month_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each backfill request into calendar-month chunks for fetching."""
    chunks = split_by_month(read_table(spark, data_dir, "backfill_requests"))
    return chunks.select("request_id", "league", "chunk_no", "chunk_start", "chunk_end")


def backfill_range_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each league's overlapping and adjacent requests, so that no day is fetched twice."""
    return merge_ranges(read_table(spark, data_dir, "backfill_requests"))


def pitch_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pitch rows and game days already stored in each request's date range."""
    return count_pitches_in_ranges(
        *read_tables(spark, data_dir, "backfill_requests", "pitches")
    )


def pitch_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's consecutive game days without pitch data as date ranges to backfill."""
    return find_missing_pitch_ranges(
        *read_tables(spark, data_dir, "game_logs", "pitches")
    )


def backfill_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-overlapping date ranges that cover all requests and coverage gaps, split at month boundaries."""
    requested = read_table(spark, data_dir, "backfill_requests")
    missing = pitch_coverage_gaps(spark, data_dir)
    merged_ranges = merge_ranges(
        requested.unionByName(missing, allowMissingColumns=True)
    )
    return split_by_month(merged_ranges).select("league", "chunk_start", "chunk_end")
