"""Parse and validate raw pitch CSV files, stored one file per row. Column order and count vary between files."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    sequence,
    size,
    when,
)

from homestand.frames import with_column_once
from homestand.functions.csv_text import csv_fields, csv_lines, field_named, typed_field
from homestand.functions.dates import iso_day
from homestand.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from homestand.sources.listing import list_files
from homestand.sources.tables import PITCH_COLUMNS

# Columns required to build features.
REQUIRED_COLUMNS = (
    "game_date",
    "home_team",
    "away_team",
    "batting_team",
    "launch_speed",
    "launch_angle",
    "estimated_woba_using_speedangle",
)
# Strings that represent null in the source files.
NULL_TOKENS = ("", "NA", "NaN")
# Wider tables are rejected because Spark could not plan queries over them.
MAX_COLUMNS = 2000
# Lines per block. Files are split into blocks, which are rebalanced across tasks before parsing.
BLOCK_LINES = 5_000


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read CSV files into a DataFrame of ``file_name``, ``landed_at`` and ``content``."""
    files = list_files(spark, path, pattern="*.[cC][sS][vV]", with_content=True)
    return files.select(
        col("name").alias("file_name"),
        col("updated_at").alias("landed_at"),
        col("content").cast("string"),
    )


def truncate_to_first_line(files: DataFrame) -> DataFrame:
    """Truncate each file's ``content`` to its first line, which is enough for header checks."""
    return files.withColumn("content", _first_line())


def _first_line() -> Column:
    return regexp_extract("content", r"\A(?:\r?\n)*+([^\n]*+\n?)", 1)


def _header() -> Column:
    return csv_fields(get(csv_lines(_first_line()), 0))


def has_header() -> Column:
    """Check whether a file's first line contains a pitch column name, to avoid treating a data row as the header."""
    return coalesce(arrays_overlap(_header(), lit(list(PITCH_COLUMNS))), lit(False))


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` in one scan into a row per line, with ``header``, ``line_no``, ``line`` and ``fields``.

    The header is line 0 and records start at 1. A null or empty file produces one row with nulls in these columns.
    """
    lines = col("lines")
    split_df = with_column_once(files, "lines", csv_lines("content")).drop("content")
    block_offsets = sequence(
        lit(0), greatest(size(lines) - 1, lit(0)), lit(BLOCK_LINES)
    )
    blocks_df = (
        with_column_once(split_df, "header", csv_fields(get(lines, 0)))
        .withColumn("first", explode(block_offsets))
        .withColumn("lines", F.slice(lines, col("first") + 1, BLOCK_LINES))
        .hint("rebalance")
    )
    lines_df = blocks_df.select("*", posexplode_outer(lines).alias("line_no", "line"))
    lines_df = lines_df.withColumn("line_no", col("first") + col("line_no")).drop(
        "lines", "first"
    )
    return with_column_once(lines_df, "fields", csv_fields(col("line")))


def _is_record() -> Column:
    return col("line_no") > 0


def _matches_header_length() -> Column:
    return size("fields") == size("header")


def parse_file_records(
    files: DataFrame,
    columns: Mapping[str, str],
    keep: Sequence[str] = (),
    missing: Sequence[str] = ("",),
) -> DataFrame:
    """Parse well-formed records into the ``keep`` columns followed by ``columns``, a mapping of name to type.

    Absent columns, values listed in ``missing`` and unparseable numbers become null.
    """
    fields = [
        typed_field(field_named("header", "fields", n), dtype, missing).alias(n)
        for n, dtype in columns.items()
    ]
    return (
        explode_file_lines(files)
        .where(_is_record() & _matches_header_length())
        .select(*keep, *fields)
    )


def get_header_names(files: DataFrame) -> list[str]:
    """Return the sorted, distinct column names from all file headers."""
    return [
        name
        for (name,) in _collect_headers(files.select(explode(_header())).distinct())
    ]


def _collect_headers(headers_df: DataFrame) -> list[Row]:
    rows = headers_df.take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(f"The files have more than {MAX_COLUMNS} different headings.")
    return sorted(rows)


def sanitize_column_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Append underscores to empty or duplicate column names, comparing case-insensitively as Spark does."""
    used_names, sanitized_names = {"", *taken}, []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        sanitized_names.append(name)
    return sanitized_names


def validate_lines(files: DataFrame) -> DataFrame:
    """Flag invalid lines with a ``reason``, 'malformed' or 'undated', and keep the raw text of those lines only."""
    is_undated = iso_day(field_named("header", "fields", "game_date")).isNull()
    reason = when(
        _is_record(),
        when(~_matches_header_length(), "malformed").when(is_undated, "undated"),
    )
    missing_columns = array_except(
        lit(list(REQUIRED_COLUMNS)), coalesce("header", array())
    )
    return (
        explode_file_lines(files)
        .withColumn("reason", reason)
        .select(
            "file_name",
            "line_no",
            "reason",
            when(col("reason").isNotNull(), col("line")).alias("line"),
            when(_is_record(), None)
            .otherwise(array_join(missing_columns, ","))
            .alias("missing_columns"),
        )
    )


def get_invalid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their file name, line number, rejection reason and raw text."""
    return validated_df.where(col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line"
    )


def summarise_files(validated_df: DataFrame) -> DataFrame:
    """Count total and invalid records per file, and list any missing required columns."""
    conditions = {
        "records": _is_record(),
        "malformed": col("reason") == "malformed",
        "undated": col("reason") == "undated",
    }
    return validated_df.groupBy("file_name").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        F.max("missing_columns").alias("missing_columns"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column across all files, with its file count and non-null value count."""
    lines = explode_file_lines(files).where(_matches_header_length())
    cells = lines.select(
        "line_no", "header", posexplode("fields").alias("index", "value")
    )
    name = get("header", col("index"))
    value = col("value")
    cell_type = (
        when(~_is_record(), "heading")
        .when(value.isin(*NULL_TOKENS), "missing")
        .when(
            when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint")).isNotNull(),
            "bigint",
        )
        .when(value.rlike(DECIMAL_PATTERN), "double")
        .when(iso_day(value).isNotNull(), "date")
        .otherwise("string")
    )
    is_first_occurrence = array_position("header", name) == col("index") + 1
    cell_types_df = cells.where(is_first_occurrence).select(
        name.alias("column_name"), cell_type.alias("kind")
    )

    def count_cells(*type_names: str) -> Column:
        return count_if(col("kind").isin(*type_names))

    non_null_count = count_cells("bigint", "double", "date", "string")
    inferred_type = (
        when(non_null_count == 0, "string")
        .when(count_cells("bigint") == non_null_count, "bigint")
        .when(count_cells("bigint", "double") == non_null_count, "double")
        .when(count_cells("date") == non_null_count, "date")
        .otherwise("string")
    )
    return cell_types_df.groupBy("column_name").agg(
        count_cells("heading").alias("files"),
        non_null_count.alias("filled"),
        inferred_type.alias("inferred_type"),
    )


def collect_inferred_types(files: DataFrame) -> dict[str, str | None]:
    """Map each column name, in sorted order, to its inferred type, or to None if it has no non-null values."""
    dtype = when(col("filled") > 0, col("inferred_type"))
    return dict(
        _collect_headers(infer_column_types(files).select("column_name", dtype))
    )


def parse_records_with_inferred_types(files: DataFrame) -> DataFrame:
    """Parse well-formed records using the inferred schema, skipping files without a header."""
    files_with_header = files.where(has_header())
    column_types = {
        name: dtype or "string"
        for name, dtype in collect_inferred_types(files_with_header).items()
    }
    return parse_file_records(files_with_header, column_types).toDF(
        *sanitize_column_names(column_types)
    )
