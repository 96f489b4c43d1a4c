"""Date parsing, late-arrival detection and deduplication for pitch records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, lit

from homestand.frames import with_column_once
from homestand.functions.dates import iso_day
from homestand.functions.numbers import nan_to_null
from homestand.operators.joins import get_latest_rows
from homestand.sources.tables import PITCH_KEY

# The daily load reads the previous day's games, so it misses rows that land later than this.
MAX_LANDING_DELAY_DAYS = 1


def parse_pitch_date() -> Column:
    """Parse a pitch's ``game_date`` string, returning null if it is not a valid date."""
    return iso_day(col("game_date"))


def is_late() -> Column:
    """Check whether a row landed too late for the daily load. Rows without a valid date are not considered late."""
    return coalesce(
        datediff(col("landed_at").cast("date"), parse_pitch_date())
        > MAX_LANDING_DELAY_DAYS,
        lit(False),
    )


def filter_dated_pitches(pitches: DataFrame) -> DataFrame:
    """Parse ``game_date`` as a date, dropping rows where it is missing or invalid.

    Each date has only one valid string form, so callers can group by the string first to parse it once per group.
    """
    dated_pitches = with_column_once(pitches, "_day", parse_pitch_date()).where(
        col("_day").isNotNull()
    )
    return dated_pitches.withColumn("game_date", col("_day")).drop("_day")


def filter_pitches_by_date_range(
    pitches: DataFrame, start: date, end: date
) -> DataFrame:
    """Filter pitches to an inclusive date range, leaving their columns unchanged.

    ISO date strings sort chronologically, so the filter compares the raw strings, which allows predicate pushdown.
    """
    return pitches.where(
        col("game_date").between(start.isoformat(), end.isoformat())
        & parse_pitch_date().isNotNull()
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def current_pitches(pitches: DataFrame) -> DataFrame:
    """Deduplicate pitches, keeping the latest version of each by ``landed_at``."""
    return get_latest_rows(pitches, PITCH_KEY, ["landed_at"])
