"""Schemas and readers for the input tables. All timestamps are in UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The overall park factor, followed by the factors for each play type; 100 is neutral.
PARK_FACTOR_NAMES = (
    "basic_pf",
    "pf_1b",
    "pf_2b",
    "pf_3b",
    "pf_hr",
    "pf_so",
    "pf_bb",
    "pf_gb",
    "pf_fb",
    "pf_ld",
    "pf_iffb",
    "pf_fip",
)

PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")

# Pitch columns and types shared by the feed and the backfill files.
PITCH_COLUMNS = {
    "game_pk": "bigint",
    "at_bat_number": "int",
    "pitch_number": "int",
    "league": "string",
    "game_date": "string",
    "home_team": "string",
    "away_team": "string",
    "batting_team": "string",
    "batter": "bigint",
    "pitcher": "bigint",
    "pitch_type": "string",
    "release_speed": "double",
    "launch_speed": "double",
    "launch_angle": "double",
    "estimated_woba_using_speedangle": "double",
    "des": "string",
}

SCHEMAS = {
    "pitches": ", ".join(f"{name} {dtype}" for name, dtype in PITCH_COLUMNS.items())
    + ", landed_at timestamp_ntz",
    "pitch_files": "file_name string, landed_at timestamp_ntz, content string",
    "game_logs": (
        "game_id bigint, league string, season int, date date, home_team string, away_team string, "
        "home_score int, away_score int, landed_at timestamp_ntz"
    ),
    "game_info": (
        "game_id bigint, league string, date bigint, game_date date, hometeam string, home_team string, "
        "away_team string, wteam string, site string, daynight string, sky string, temp string, "
        "windspeed string, attendance string"
    ),
    "parks": "park_id string, league string, park_name string",
    "park_factors": "year bigint, park_id string, "
    + ", ".join(f"{name} double" for name in PARK_FACTOR_NAMES),
    "park_pages": (
        "page_id bigint, league string, year int, attempt int, status int, fetched_at timestamp_ntz, html string"
    ),
    "schedule_fetches": "fetch_id bigint, league string, target_date date, fetched_at timestamp_ntz, payload string",
    "bucket_objects": "bucket string, name string, size_bytes bigint, updated_at timestamp_ntz",
    "backfill_requests": (
        "request_id bigint, league string, start_date date, end_date date, requested_at timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, using the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_with_extra_columns(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table's declared columns, followed by any extra columns found by merging its files' schemas."""
    path = f"{data_dir}/{name}.parquet"
    declared_schema = StructType.fromDDL(SCHEMAS[name])
    merged_schema = spark.read.option("mergeSchema", True).parquet(path).schema
    extra_fields = [
        field
        for field in merged_schema
        if field.name.lower() not in declared_schema.names
    ]
    return spark.read.schema(StructType([*declared_schema, *extra_fields])).parquet(
        path
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]
