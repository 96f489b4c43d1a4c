"""The raw pitch table, partitioned by game date, and its daily incremental load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from homestand import filesystem
from homestand.functions.dates import yesterday
from homestand.operators.pitches import filter_pitches_by_date_range
from homestand.sinks.datasets import gathered_by, write_csv, write_parquet_by
from homestand.sinks.versions import get_latest_version, new_version
from homestand.sources.datasets import read_csv, read_parquet
from homestand.sources.listing import PITCH_FILE_STEM
from homestand.sources.tables import SCHEMAS


def overwrite_pitch_partitions(
    pitches: DataFrame, table_dir: str, start: date, end: date
) -> None:
    """Write the pitches in an inclusive date range, overwriting the matching ``game_date`` partitions.

    New columns are added to the table schema; existing columns keep their original type.
    """
    spark = pitches.sparkSession
    existing_schema = _read_table_schema(spark, table_dir)
    schema = StructType(
        [
            *existing_schema,
            *(
                field
                for field in pitches.schema
                if field.name not in existing_schema.names
            ),
        ]
    )
    if schema != existing_schema:
        with new_version(spark, f"{table_dir}/_schema") as path:
            filesystem.write_text(spark, f"{path}/columns", schema.toNullable().toDDL())
    with gathered_by(
        filter_pitches_by_date_range(pitches, start, end).to(schema.toNullable()),
        "game_date",
    ) as partitioned:
        write_parquet_by(partitioned, table_dir, "game_date")


def read_pitch_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the table with the feed columns and any added since. Filters on ``game_date`` prune partitions."""
    return read_parquet(spark, table_dir, _read_table_schema(spark, table_dir))


def _read_table_schema(spark: SparkSession, table_dir: str) -> StructType:
    path = get_latest_version(spark, f"{table_dir}/_schema")
    return StructType.fromDDL(
        SCHEMAS["pitches"]
        if path is None
        else filesystem.read_text(spark, f"{path}/columns")
    )


def ingest_pitches(
    feed: DataFrame, landing_prefix: str, table_dir: str, start: date, end: date
) -> str:
    """Land a date range as a CSV dataset named after the range, load it into the table, and return the CSV path.

    Partitions are overwritten rather than appended to, so retries are idempotent.
    """
    csv_path = write_csv(
        filter_pitches_by_date_range(feed, start, end),
        landing_prefix,
        f"{PITCH_FILE_STEM}{start}_{end}.csv",
    )
    overwrite_pitch_partitions(
        read_csv(feed.sparkSession, csv_path, feed.schema), table_dir, start, end
    )
    return csv_path


def ingest_yesterday(
    feed: DataFrame, landing_prefix: str, table_dir: str, run_date: date
) -> str:
    """Ingest pitches for the day before ``run_date``."""
    return ingest_pitches(
        feed, landing_prefix, table_dir, yesterday(run_date), yesterday(run_date)
    )
