"""Staging tables in shared storage. They truncate lineage, survive executor loss and give the planner size stats."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from homestand.session import tuned
from homestand.workspace import make_unique_folder_path

Stage = Callable[[DataFrame], DataFrame]

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to a new table that is retained, so the caller can read results that lazily depend on it."""
    return _materialise_to_parquet(
        df, make_unique_folder_path(df.sparkSession, "corpus")
    )


@contextmanager
def scratch(like: DataFrame) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame to a temporary table and reads it back. Tables are deleted on exit.

    Adaptive query execution splits a skewed join key only if neither side comes directly from an aggregation on
    that key, so such aggregates are staged before they are joined.
    """
    spark = like.sparkSession
    scratch_dir = make_unique_folder_path(spark, "scratch")
    table_ids = count()
    try:
        yield lambda df: _materialise_to_parquet(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return a deterministic sample of up to ``limit`` rows, selecting those with the lowest key hashes."""
    row_count = df.count()
    if row_count <= limit:
        return df
    hash_fraction = xxhash64(key) / 2.0**64 + 0.5
    return (
        df.where(hash_fraction <= (2 * limit + 100) / row_count)
        .orderBy(hash_fraction, key)
        .limit(limit)
    )


def _materialise_to_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with tuned(spark, _RELEASE_SHUFFLES, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
