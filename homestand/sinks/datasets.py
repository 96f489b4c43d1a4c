"""Writers for Parquet, CSV and JSON datasets. A rerun overwrites only the partitions that it writes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col

from homestand.session import tuned

# Use standard quoting and disable trimming so that strings round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _dynamic_overwrite_writer(rows: DataFrame, column: str) -> DataFrameWriter:
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
    )


def _dynamic_overwrite_writer_keeping_column(
    rows: DataFrame, column: str
) -> DataFrameWriter:
    """Partition by a copy of the column, so that the original column is still written to the data files."""
    return _dynamic_overwrite_writer(
        rows.withColumn(f"by_{column}", col(column)), f"by_{column}"
    )


@contextmanager
def gathered_by(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Rebalance rows by ``column`` for a write with many output partitions, such as one per day.

    Otherwise every task writes a small file to every output partition. Spark still splits skewed partitions.
    The cost of such a write depends on file count rather than size, so the minimum AQE partition size is lowered
    inside the block to keep coalescing from leaving cores idle.
    """
    with tuned(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "1b",
    ):
        yield rows.hint("rebalance", column)


def write_parquet_by(rows: DataFrame, folder: str, column: str) -> None:
    """Write Parquet partitioned into ``<column>=<value>`` directories."""
    _dynamic_overwrite_writer(rows, column).parquet(folder)


def write_csv_by(rows: DataFrame, folder: str, column: str) -> None:
    """Write CSV with headers, partitioned into ``by_<column>=<value>`` directories."""
    _dynamic_overwrite_writer_keeping_column(rows, column).options(**CSV_OPTIONS).csv(
        folder
    )


def write_json_by(rows: DataFrame, folder: str, column: str) -> None:
    """Write JSON Lines, including null fields, partitioned into ``by_<column>=<value>`` directories."""
    _dynamic_overwrite_writer_keeping_column(rows, column).option(
        "ignoreNullFields", False
    ).json(folder)


def write_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Write a CSV dataset with headers to ``<folder>/<name>`` and return its path."""
    path = f"{folder}/{name}"
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def write_json(rows: DataFrame, folder: str, name: str) -> None:
    """Write a JSON Lines dataset, including null fields, to ``<folder>/<name>``."""
    rows.write.mode("overwrite").option("ignoreNullFields", False).json(
        f"{folder}/{name}"
    )
