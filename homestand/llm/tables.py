"""Helpers for reading corpus tables and deduplicating them by ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def utf8_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``content_column`` value for each key.

    Checks the key column for duplicates first, to avoid shuffling full rows when the keys are already unique.
    """
    valid_df = df.where(col(key).isNotNull())
    if valid_df.groupBy(key).count().where(col("count") > 1).isEmpty():
        return valid_df
    return (
        valid_df.groupBy(key)
        .agg(max_by(struct("*"), struct(content_column)).alias("row"))
        .select("row.*")
    )
