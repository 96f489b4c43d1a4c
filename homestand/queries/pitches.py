"""Pitch ingestion from the daily feed and from backfill files."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, length, lit

from homestand.functions.dates import yesterday
from homestand.functions.numbers import finite
from homestand.operators.contact import CONTACT_MEASURES, MATCHUP_KEYS
from homestand.plans.current_pitches import (
    open_current_pitch_table,
    merge_feed,
    merge_files,
)
from homestand.plans.daily_pitches import (
    ingest_yesterday,
    read_pitch_table,
    overwrite_pitch_partitions,
)
from homestand.plans.growing_pitches import SchemaEvolvingPitchTable
from homestand.plans.history import HISTORY_START
from homestand.plans.pitch_backfill import (
    audit_pitch_files,
    backfill_pitches,
    read_backfilled_pitches,
)
from homestand.queries.defaults import RUN_DATE
from homestand.sources.pitch_files import (
    validate_lines,
    infer_column_types,
    parse_records_with_inferred_types,
    get_invalid_records,
)
from homestand.sources.tables import PITCH_KEY, read_table
from homestand.workspace import make_unique_folder_path


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a single schema for all landed pitch files by scanning every value."""
    return infer_column_types(read_table(spark, data_dir, "pitch_files"))


def inferred_pitch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all columns of the landed files using an inferred schema."""
    return parse_records_with_inferred_types(read_table(spark, data_dir, "pitch_files"))


def pitch_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each year's landed files with schema evolution, and profile the stored columns per file."""
    files = read_table(spark, data_dir, "pitch_files")
    table = SchemaEvolvingPitchTable(spark, make_unique_folder_path(spark, "pitches"))
    for (year,) in sorted(files.select(F.year("landed_at")).distinct().collect()):
        table.append(str(year), files.where(F.year("landed_at") == year))
    return table.describe()


def pitch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a backfill would drop, with their file name, line number, reason and raw text."""
    return get_invalid_records(
        validate_lines(read_table(spark, data_dir, "pitch_files"))
    )


def pitch_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landed pitch file for missing columns, and quarantine its malformed and undated records."""
    return audit_pitch_files(
        read_table(spark, data_dir, "pitch_files"),
        make_unique_folder_path(spark, "reports"),
    )


def pitch_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = RUN_DATE,
) -> DataFrame:
    """Backfill the landed files into one CSV dataset per year, and return the stored records."""
    output_dir = make_unique_folder_path(spark, "yearly-pitches")
    backfill_pitches(
        read_table(spark, data_dir, "pitch_files"),
        output_dir,
        make_unique_folder_path(spark, "reports"),
        start,
        end,
    )
    return read_backfilled_pitches(spark, output_dir).select(
        *PITCH_KEY,
        "league",
        *MATCHUP_KEYS,
        "batting_team",
        *CONTACT_MEASURES.values(),
        "spin_rate",
        "des",
        "year",
    )


def daily_pitch_ingest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load the history, ingest yesterday's pitches twice to simulate a retry, and aggregate by league and day."""
    feed = read_table(spark, data_dir, "pitches")
    root = make_unique_folder_path(spark, "daily-pitches")
    table_dir = f"{root}/pitches"
    overwrite_pitch_partitions(
        feed, table_dir, date.min, yesterday(run_date) - timedelta(days=1)
    )
    for _ in range(2):
        ingest_yesterday(feed, f"{root}/landed", table_dir, run_date)
    return (
        read_pitch_table(spark, table_dir)
        .groupBy("league", col("game_date").cast("date").alias("game_date"))
        .agg(
            count("*").alias("pitch_rows"),
            avg(finite(col("launch_speed"))).alias("avg_launch_speed"),
            F.sum(coalesce(length("des"), lit(0))).alias("des_chars"),
        )
    )


def pitch_upsert(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the current pitch table from prior years, then upsert the rows landed this year, latest batch first."""
    feed = read_table(spark, data_dir, "pitches")
    table = open_current_pitch_table(
        spark, make_unique_folder_path(spark, "current-pitches")
    )
    is_prior_year = col("landed_at") < date(run_date.year, 1, 1)
    is_latest_batch = col("landed_at") >= run_date
    for batch_filter in (
        is_prior_year,
        is_latest_batch,
        ~is_prior_year & ~is_latest_batch,
    ):
        merge_feed(table, feed.where(batch_filter))
    return table.read().select(
        *PITCH_KEY,
        "league",
        "game_date",
        "batting_team",
        *CONTACT_MEASURES.values(),
        "landed_at",
    )


def backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and then the backfill files into the current pitch table; return each pitch with its source."""
    table = open_current_pitch_table(
        spark, make_unique_folder_path(spark, "current-pitches")
    )
    merge_feed(table, read_table(spark, data_dir, "pitches"))
    merge_files(table, read_table(spark, data_dir, "pitch_files"))
    return table.read().select(
        *PITCH_KEY,
        "source",
        "landed_at",
        "game_date",
        "launch_speed",
        "estimated_woba_using_speedangle",
    )
