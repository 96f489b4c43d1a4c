"""DataFrame utilities shared by all layers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")


def require_columns(rows: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ValueError listing any required columns that are missing."""
    missing = [name for name in columns if name not in rows.columns]
    if missing:
        raise ValueError(
            f"{table_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(rows.columns)}."
        )


def with_column_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, but never inlines a generator.
    """
    return rows.select("*", explode(array(expr)).alias(name))


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def as_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a StructType, or return an existing StructType unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few summary records without starting Python workers. Missing fields are null."""
    struct_type = as_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run Spark jobs for independent items concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
