"""Queries that route and pair the files in the landing buckets."""

from pyspark.sql import DataFrame, SparkSession

from homestand.sources.listing import pair_season_files, route_csv_files
from homestand.sources.tables import read_table


def bucket_file_routing(
    spark: SparkSession, data_dir: str, prefix: str = "raw/"
) -> DataFrame:
    """Map each uploaded CSV file to a target path in a season folder or the external folder."""
    return route_csv_files(read_table(spark, data_dir, "bucket_objects"), prefix)


def season_file_pairs(
    spark: SparkSession,
    data_dir: str,
    log_folder: str = "data/retrosheet",
    pitch_folder: str = "data",
) -> DataFrame:
    """Pair each season's game log with that season's pitch file, showing which seasons can be merged."""
    return pair_season_files(
        read_table(spark, data_dir, "bucket_objects"), log_folder, pitch_folder
    )
