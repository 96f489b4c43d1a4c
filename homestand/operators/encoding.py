"""Encode strings and other column types as numeric model features.

Category codes are stored in a table and applied with joins. The number of teams and parks grows with the
data, so their mappings are never collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, unix_date

from homestand.functions.numbers import plain_number
from homestand.operators.joins import lookup_join
from homestand.operators.ordering import with_group_positions

UNKNOWN_CODE = -1
CODES_SCHEMA = "column_name string, category string, code int, games bigint"
MAX_BROADCAST_BYTES = 16 << 20

_BYTES_PER_CODE = 64


def fit_category_codes(games: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each string column's distinct values in code point order, and count games per value."""
    categories = games.unpivot([], list(columns), "column_name", "category").where(
        col("category").isNotNull()
    )
    category_counts = categories.groupBy("column_name", "category").agg(
        count("*").alias("games")
    )
    return with_group_positions(category_counts, ["column_name"], ["category"]).select(
        "column_name",
        "category",
        (col("group_position") - 1).cast("int").alias("code"),
        "games",
    )


def with_category_codes(
    games: DataFrame, codes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_code`` for each string column; null and unseen values get -1.

    Shuffling on a low-cardinality column would use only a few tasks, so small lookup tables are broadcast.
    """
    lookup_sizes = dict(
        codes.groupBy("column_name")
        .agg(F.sum(octet_length("category") + _BYTES_PER_CODE))
        .collect()
    )
    for column in columns:
        lookup = codes.where(col("column_name") == column).select(
            "category", col("code").alias(f"{column}_code")
        )
        lookup = (
            broadcast(lookup)
            if lookup_sizes.get(column, 0) <= MAX_BROADCAST_BYTES
            else lookup
        )
        games = lookup_join(games, lookup, {"category": column}).fillna(
            UNKNOWN_CODE, f"{column}_code"
        )
    return games


def _cast_to_double(name: str, dtype: str) -> Column:
    if dtype == "string":
        return plain_number(name)
    if dtype == "date" or dtype.startswith("timestamp"):
        return unix_date(col(name).cast("date")).cast("double")
    return col(name).cast("double")


def cast_to_doubles(games: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Build a cast to double per column. Strings that aren't plain numbers become null; dates become days since 1970."""
    dtypes = dict(games.dtypes)
    return {name: _cast_to_double(name, dtypes[name]) for name in columns}
