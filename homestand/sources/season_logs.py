"""Readers for game logs stored as one CSV file or dataset per season. The season is derived from the path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from homestand import filesystem
from homestand.frames import run_concurrently, create_small_dataframe
from homestand.functions.dates import parse_year
from homestand.sources.datasets import build_csv_reader, read_csv_by_name
from homestand.sources.listing import SEASON_LOG_MARKER, season_text

LOG_FILE_SCHEMA = "game_id bigint, league string, date date, home_team string, away_team string, home_score int, away_score int"


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read log files in one scan, adding each row's source file as ``path``."""
    if not paths:
        return create_small_dataframe(spark, [], f"{LOG_FILE_SCHEMA}, path string")
    logs = (
        build_csv_reader(spark, keep_empty_text=False)
        .schema(LOG_FILE_SCHEMA)
        .csv(paths)
    )
    return logs.withColumn("path", col("_metadata.file_path"))


def _select_log_columns(logs: DataFrame) -> DataFrame:
    return logs.select(
        "game_id",
        "league",
        "season",
        "date",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
    )


def _list_log_names(spark: SparkSession, path: str) -> list[str]:
    return [
        name
        for name in filesystem.list_names(spark, path)
        if SEASON_LOG_MARKER in name and name.endswith(".csv")
    ]


def read_season_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read logs named like ``retrosheet_<season>.csv`` (case-sensitive) in ``log_dir`` into one typed DataFrame."""
    log_name = regexp_extract(
        "path", rf".*/([^/]*{SEASON_LOG_MARKER}[^/]*\.csv)(?:/|\z)", 1
    )
    logs = _read(
        spark, [f"{log_dir}/{name}" for name in _list_log_names(spark, log_dir)]
    )
    return _select_log_columns(
        logs.withColumn("season", parse_year(season_text(log_name)))
    )


def read_season_logs_by_name(spark: SparkSession, log_dir: str) -> DataFrame:
    """Union season logs with differing schemas by column name, keeping extra columns. Invalid values become null."""
    logs = create_small_dataframe(spark, [], LOG_FILE_SCHEMA)
    column_types = dict(logs.dtypes)

    def read_log(name: str) -> DataFrame:
        df = read_csv_by_name(spark, f"{log_dir}/{name}", column_types)
        return df.withColumn("season", parse_year(season_text(lit(name))))

    logs = logs.withColumn("season", lit(0))
    for season_df in run_concurrently(spark, read_log, _list_log_names(spark, log_dir)):
        logs = logs.unionByName(season_df, allowMissingColumns=True)
    return logs


def read_routed_logs(spark: SparkSession, zone_dir: str, file_name: str) -> DataFrame:
    """Read the logs routed to ``<zone_dir>/<season>/<file_name>`` into one typed DataFrame."""
    candidate_paths = [
        f"{zone_dir}/{name}/{file_name}"
        for name in filesystem.list_names(spark, zone_dir)
    ]
    logs = _read(
        spark, [path for path in candidate_paths if filesystem.exists(spark, path)]
    )
    return _select_log_columns(
        logs.withColumn(
            "season", parse_year(regexp_extract("path", ".*/([0-9]{4})/", 1))
        )
    )
