"""List, filter and route files in the landing buckets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    regexp_replace,
    split_part,
    substr,
    substring_index,
    timestamp_add,
    translate,
    unix_micros,
    when,
)

from homestand import filesystem
from homestand.functions.dates import parse_year
from homestand.operators.joins import lookup_join

# Landing bucket naming conventions: the two zones, the season log name marker and the pitch file name prefix.
SEASON_ZONE = "retrosheet"
EXTERNAL_ZONE = "external"
SEASON_LOG_MARKER = "retrosheet_"
PITCH_FILE_STEM = "statcast_"


def list_files(
    spark: SparkSession, path: str, pattern: str = "*", with_content: bool = False
) -> DataFrame:
    """Recursively list files as ``bucket`` (the root path), ``name``, ``size_bytes`` and ``updated_at``.

    Spark skips empty files and names that start with a dot or an underscore.
    """
    root = filesystem.qualify_path(spark, path).rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(path)
    )
    epoch_micros = unix_micros("modificationTime")
    return files.select(
        lit(root).alias("bucket"),
        substr("path", lit(len(root) + 2)).alias("name"),
        col("length").alias("size_bytes"),
        timestamp_add(
            "MICROSECOND", epoch_micros, lit("1970-01-01").cast("timestamp_ntz")
        ).alias("updated_at"),
        *(["content"] if with_content else []),
    )


def _name_after_prefix(prefix: str) -> Column:
    return substr("name", lit(len(prefix) + 1))


def route_csv_files(objects: DataFrame, prefix: str) -> DataFrame:
    """Assign a ``target_path`` to each CSV file under a prefix, and flag target path collisions.

    Files in a year directory keep their relative path in the season zone; the rest are flattened into the
    external zone.
    """
    relative_path = regexp_replace(_name_after_prefix(prefix), r"\A/+", "")
    has_season = col("season").isNotNull()
    path_in_zone = when(has_season, relative_path).otherwise(
        translate(relative_path, "/", "_")
    )
    routed_df = (
        objects.where(
            col("name").startswith(prefix) & col("name").rlike(r"(?i)\.csv\z")
        )
        .withColumn("season", parse_year(substring_index(relative_path, "/", 1)))
        .withColumn("zone", when(has_season, SEASON_ZONE).otherwise(EXTERNAL_ZONE))
        .withColumn("target_path", concat_ws("/", "zone", path_in_zone))
        .select("bucket", "name", "size_bytes", "zone", "season", "target_path")
    )
    collisions = (
        routed_df.groupBy("bucket", "target_path")
        .agg((count("*") > 1).alias("collides"))
        .where("collides")
    )
    return lookup_join(routed_df, collisions, ["bucket", "target_path"]).fillna(
        False, "collides"
    )


def season_text(file_name: Column) -> Column:
    """Extract the season from a log file name: the second underscore-separated token, up to its first dot."""
    return substring_index(split_part(file_name, lit("_"), lit(2)), ".", 1)


def pair_season_files(objects: DataFrame, log_dir: str, pitch_dir: str) -> DataFrame:
    """Join each season log directly under ``log_dir`` to that season's pitch file in the same bucket, if any."""
    log_prefix = f"{log_dir}/"
    pitch_prefix = f"{pitch_dir}/{PITCH_FILE_STEM}"
    base_name = _name_after_prefix(log_prefix)
    is_log = (
        ~base_name.contains("/")
        & base_name.contains(SEASON_LOG_MARKER)
        & base_name.endswith(".csv")
    )
    logs = objects.where(col("name").startswith(log_prefix) & is_log)
    pitch_files = objects.where(col("name").startswith(pitch_prefix)).select(
        "bucket",
        "name",
        col("name").alias("pitch_file"),
        col("size_bytes").alias("pitch_bytes"),
    )
    expected_pitch_file = concat(lit(pitch_prefix), season_text(base_name), lit(".csv"))
    return lookup_join(
        logs, pitch_files, {"bucket": "bucket", "name": expected_pitch_file}
    ).select(
        "bucket",
        col("name").alias("log_file"),
        parse_year(season_text(base_name)).alias("season"),
        "pitch_file",
        (col("size_bytes") + coalesce("pitch_bytes", lit(0))).alias("total_bytes"),
    )
