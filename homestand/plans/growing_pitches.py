"""A pitch table with an inferred, evolving schema: appended loads can add columns and widen types."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from homestand import filesystem
from homestand.frames import quoted, create_small_dataframe
from homestand.sinks.versions import get_latest_version, new_version, get_version_name
from homestand.sources.datasets import read_parquet_folders
from homestand.sources.pitch_files import (
    NULL_TOKENS,
    collect_inferred_types,
    parse_file_records,
    sanitize_column_names,
)

_NUMERIC_TYPES = {"bigint", "double"}
_CATALOG_FILE = "_catalogue.json"


@dataclass(frozen=True)
class SchemaEvolvingPitchTable:
    """Writes each load once with its own inferred schema and widens types on read.

    A mix of bigint and double widens to double, and any other mix to string. All-null columns are read as strings.
    """

    spark: SparkSession
    folder: str

    def append(self, load_name: str, files: DataFrame) -> None:
        """Append the files' well-formed records with their ``file_name``. No-op if ``load_name`` already exists."""
        loads, headers = self._catalogue()
        if load_name in loads:
            return
        inferred_types = collect_inferred_types(files)
        headers = list(dict.fromkeys([*headers, *inferred_types]))
        column_names = _map_column_names(headers)
        load_types = {
            header: dtype for header, dtype in inferred_types.items() if dtype
        }
        records = parse_file_records(
            files, load_types, keep=["file_name"], missing=NULL_TOKENS
        )
        with new_version(self.spark, self.folder) as path:
            records.toDF("file_name", *map(column_names.get, load_types)).write.parquet(
                path
            )
            catalog = (
                loads
                | {load_name: {"version": get_version_name(path), "types": load_types}},
                headers,
            )
            filesystem.write_text(
                self.spark, f"{path}/{_CATALOG_FILE}", json.dumps(catalog)
            )

    def types(self) -> dict[str, str]:
        """Map every header seen so far to its current data type, in table column order."""
        loads, headers = self._catalogue()
        return {
            header: _widest_type(
                {load["types"].get(header) for load in loads.values()} - {None}
            )
            for header in headers
        }

    def read(self) -> DataFrame:
        """Read all loads with a merged schema. Loads written with the same schema are read in one scan."""
        types, paths_by_schema = self.types(), {}
        column_names = _map_column_names(list(types))
        for load in self._catalogue()[0].values():
            paths_by_schema.setdefault(tuple(load["types"].items()), []).append(
                f"{self.folder}/{load['version']}"
            )

        def build_ddl(dtypes: dict[str, str]) -> str:
            return ", ".join(
                [
                    "file_name string",
                    *(
                        f"{quoted(column_names[header])} {dtype}"
                        for header, dtype in dtypes.items()
                    ),
                ]
            )

        merged_df = create_small_dataframe(self.spark, [], build_ddl(types))
        for load_types, paths in paths_by_schema.items():
            widened = [
                col(quoted(column_names[header]))
                .cast(types[header])
                .alias(column_names[header])
                for header, _ in load_types
            ]
            df = read_parquet_folders(
                self.spark, paths, build_ddl(dict(load_types))
            ).select("file_name", *widened)
            merged_df = merged_df.unionByName(df, allowMissingColumns=True)
        return merged_df

    def describe(self) -> DataFrame:
        """Return the data type, row count, non-null count and mean (if numeric) for each file and column."""
        df, types = self.read(), self.types()

        def summarize_column(header: str, column: Column) -> Column:
            mean = (
                avg(column)
                if types[header] in _NUMERIC_TYPES
                else lit(None).cast("double")
            )
            return struct(
                lit(header), lit(types[header]), count("*"), count(column), mean
            )

        fields = "column_name: string, column_type: string, stored_rows: bigint, filled: bigint, mean_value: double"
        column_stats = array(
            *(
                summarize_column(header, col(quoted(name)))
                for header, name in zip(types, df.columns[1:])
            )
        )
        file_stats = df.groupBy("file_name").agg(
            column_stats.cast(f"array<struct<{fields}>>").alias("columns")
        )
        return file_stats.select("file_name", inline("columns"))

    def _catalogue(self) -> tuple[dict[str, dict], list[str]]:
        path = get_latest_version(self.spark, self.folder)
        return (
            ({}, [])
            if path is None
            else json.loads(filesystem.read_text(self.spark, f"{path}/{_CATALOG_FILE}"))
        )


def _map_column_names(headers: list[str]) -> dict[str, str]:
    return dict(zip(headers, sanitize_column_names(headers, taken=["file_name"])))


def _widest_type(dtypes: set[str]) -> str:
    if dtypes == _NUMERIC_TYPES:
        return "double"
    return dtypes.pop() if len(dtypes) == 1 else "string"
