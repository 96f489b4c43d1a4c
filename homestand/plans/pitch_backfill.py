"""Validate landed backfill files and load them into yearly CSV datasets."""

import logging
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from homestand import filesystem
from homestand.frames import run_concurrently, create_small_dataframe
from homestand.operators.joins import lookup_join
from homestand.operators.pitches import (
    filter_dated_pitches,
    filter_pitches_by_date_range,
)
from homestand.sinks.datasets import write_csv, write_csv_by
from homestand.sinks.reports import write_report
from homestand.sources.datasets import read_csv_by_name
from homestand.sources.listing import PITCH_FILE_STEM
from homestand.sources.pitch_files import (
    validate_lines,
    parse_file_records,
    summarise_files,
    truncate_to_first_line,
    has_header,
    get_header_names,
    sanitize_column_names,
    get_invalid_records,
)
from homestand.sources.tables import PITCH_COLUMNS, PITCH_KEY
from homestand.workspace import materialize

log = logging.getLogger(__name__)

# Columns with known types. Any other columns in the files are kept as strings.
_FILE_COLUMNS = {**PITCH_COLUMNS, "spin_rate": "double"}
_STORED_COLUMNS = {**_FILE_COLUMNS, "game_date": "date", "year": "int"}
# Matches the name of a yearly dataset: either an export or a backfill partition.
_YEARLY_NAME_PATTERN = re.compile(
    rf"{PITCH_FILE_STEM}([0-9]{{1,4}})\.csv|by_year=([0-9]{{1,4}})"
)


def audit_pitch_files(files: DataFrame, report_dir: str) -> DataFrame:
    """Summarise each file and write its malformed and undated records to the ``quarantine`` report."""
    validated_lines = materialize(validate_lines(files))
    write_report(get_invalid_records(validated_lines), report_dir, "quarantine")
    return summarise_files(validated_lines)


def backfill_pitches(
    files: DataFrame, folder: str, report_dir: str, start: date, end: date
) -> dict[int, int]:
    """Upsert records from ``start`` to ``end`` into yearly CSV datasets and return the row count per year written.

    Only years with incoming records are rewritten. Existing rows are replaced only when the pitch key, league and
    game date match, and are then saved to the ``replaced_pitches`` report. Files without a header are listed in the
    ``headerless_files`` report and do not prevent the other files from loading.
    """
    first_lines = materialize(truncate_to_first_line(files))
    write_report(
        first_lines.where(~has_header()).drop("content"), report_dir, "headerless_files"
    )
    pitches = _materialize_dated_records(files, first_lines, start, end)
    counts, replaced = _count_rows_per_year(pitches), pitches.limit(0)

    years_to_rewrite = [
        year
        for year in list_yearly_pitch_files(files.sparkSession, folder)
        if year in counts
    ]
    if years_to_rewrite:
        join_key = struct("league", "game_date", *PITCH_KEY).alias("_pitch")
        existing = read_backfilled_pitches(
            files.sparkSession, folder, years_to_rewrite
        ).select("*", join_key)
        existing = materialize(
            lookup_join(
                existing,
                pitches.select(join_key, lit(True).alias("_resent")).distinct(),
                ["_pitch"],
            )
        )
        replaced = existing.where("_resent").drop("_pitch", "_resent")
        pitches = pitches.unionByName(
            existing.where("_resent IS NULL").drop("_pitch", "_resent"),
            allowMissingColumns=True,
        )
        counts = _count_rows_per_year(pitches)
    write_report(replaced, report_dir, "replaced_pitches")
    if counts:
        write_csv_by(pitches, folder, "year")
    log.info("Pitch rows written per year: %s", counts)
    return counts


def export_yearly_pitches(files: DataFrame, folder: str) -> None:
    """Export all dated records in the files as one CSV dataset per year, with the year in its name."""
    pitches = _materialize_dated_records(
        files, truncate_to_first_line(files), date.min, date.max
    )

    def write_year(year: int) -> None:
        write_csv(
            pitches.where(col("year") == year), folder, f"{PITCH_FILE_STEM}{year}.csv"
        )

    run_concurrently(files.sparkSession, write_year, _count_rows_per_year(pitches))


def list_yearly_pitch_files(spark: SparkSession, folder: str) -> dict[int, str]:
    """Map each year to its dataset name in ``folder``, covering both exports and backfill partitions."""
    matches = filter(
        None, map(_YEARLY_NAME_PATTERN.fullmatch, filesystem.list_names(spark, folder))
    )
    return {int(match[match.lastindex]): match[0] for match in matches}


def read_backfilled_pitches(
    spark: SparkSession, folder: str, years: Sequence[int] | None = None
) -> DataFrame:
    """Union some or all yearly datasets by column name into a typed DataFrame, taking ``year`` from dataset names."""
    names = list_yearly_pitch_files(spark, folder)

    def read_year(year: int) -> DataFrame:
        # Files written by the backfill have no multiline fields, so they can be split across tasks.
        df = read_csv_by_name(
            spark,
            f"{folder}/{names[year]}",
            _STORED_COLUMNS,
            names[year].endswith(".csv"),
        )
        return df.withColumn("year", lit(year))

    combined = create_small_dataframe(
        spark,
        [],
        ", ".join(f"{name} {dtype}" for name, dtype in _STORED_COLUMNS.items()),
    )
    for df in run_concurrently(
        spark, read_year, [year for year in names if years is None or year in years]
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def _materialize_dated_records(
    files: DataFrame, first_lines: DataFrame, start: date, end: date
) -> DataFrame:
    extra_columns = {
        name: "string"
        for name in get_header_names(first_lines.where(has_header()))
        if name not in _STORED_COLUMNS
    }
    extra_names = sanitize_column_names(
        extra_columns, taken=["by_year", *_STORED_COLUMNS]
    )
    records = parse_file_records(files, _FILE_COLUMNS | extra_columns).toDF(
        *_FILE_COLUMNS, *extra_names
    )
    return materialize(
        filter_dated_pitches(
            filter_pitches_by_date_range(records, start, end)
        ).withColumn("year", F.year("game_date"))
    )


def _count_rows_per_year(df: DataFrame) -> dict[int, int]:
    return dict(sorted(df.groupBy("year").count().collect()))
