"""Readers for the Parquet and CSV datasets that the jobs write."""

import json
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from homestand import filesystem
from homestand.frames import as_schema, quoted, create_small_dataframe
from homestand.functions.csv_text import typed_field
from homestand.session import tuned

# Maps type names in a JSON schema declaration to Spark types. Numeric types are 64-bit.
DECLARED_TYPES = {
    "INTEGER": "bigint",
    "INT64": "bigint",
    "FLOAT": "double",
    "FLOAT64": "double",
    "STRING": "string",
    "DATE": "date",
    "DATETIME": "timestamp_ntz",
}

# A Unicode noncharacter. Using it as the null token lets the reader distinguish "" from an empty field.
_UNUSED_NULL_TOKEN = chr(0xFFFF)


def parse_declared_schema(schema_json: str) -> StructType:
    """Build a schema from a JSON list of ``{"name": ..., "type": ...}`` objects."""
    fields = json.loads(schema_json)
    unknown_types = sorted({field["type"] for field in fields} - DECLARED_TYPES.keys())
    if unknown_types:
        raise ValueError(
            f"Unknown type(s) {', '.join(unknown_types)}; use one of {', '.join(DECLARED_TYPES)}."
        )
    return StructType.fromDDL(
        ", ".join(
            f"`{field['name']}` {DECLARED_TYPES[field['type']]}" for field in fields
        )
    )


def build_csv_reader(
    spark: SparkSession, keep_empty_text: bool = True, line_breaks: bool = True
) -> DataFrameReader:
    """Build a strict reader for CSV with headers: a header or value that doesn't match the schema fails the job.

    Files are splittable only when ``line_breaks`` is False, in which case every LF ends a record.
    """
    return spark.read.options(
        header=True,
        escape='"',
        **({"multiLine": True} if line_breaks else {"lineSep": "\n"}),
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
        nullValue=_UNUSED_NULL_TOKEN if keep_empty_text else "",
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Recursively read CSV files with headers using ``schema``. Return an empty DataFrame if the path is missing."""
    if not filesystem.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    with _limit_listing_parallelism(spark):
        return build_csv_reader(spark).schema(schema).csv(path)


def read_csv_by_name(
    spark: SparkSession, path: str, columns: Mapping[str, str], line_breaks: bool = True
) -> DataFrame:
    """Read CSV by column name, returning the typed ``columns`` followed by any extra columns as strings.

    All files must share one header. Missing columns, empty fields and unparseable values become null.
    """
    raw_df = build_csv_reader(
        spark, keep_empty_text=False, line_breaks=line_breaks
    ).csv(path)
    fields = {name: col(quoted(name)) for name in raw_df.columns}
    null_string = lit(None).cast("string")
    typed_columns = [
        typed_field(fields.pop(name, null_string), dtype).alias(name)
        for name, dtype in columns.items()
    ]
    extra_columns = [
        field.alias(f"{name}_" if name.lower() in columns else name)
        for name, field in fields.items()
    ]
    return raw_df.select(*typed_columns, *extra_columns)


def read_parquet_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more unpartitioned Parquet directories or individual files using ``schema``."""
    if not paths:
        return create_small_dataframe(spark, [], schema)
    with _limit_listing_parallelism(spark):
        return spark.read.schema(schema).parquet(*paths)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a partitioned table with columns in schema order. Return an empty DataFrame if the path is missing."""
    declared_schema = as_schema(schema)
    if not filesystem.exists(spark, path):
        return create_small_dataframe(spark, [], declared_schema)
    with _limit_listing_parallelism(spark):
        return (
            spark.read.schema(declared_schema)
            .parquet(path)
            .select(*declared_schema.names)
        )


def _limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap partition discovery parallelism, as Spark would otherwise launch a listing task per daily partition."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return tuned(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )
