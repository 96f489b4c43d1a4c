"""Lookup joins and per-key row selection that tolerate data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, xxhash64

from homestand.frames import as_column

_LOOKUP_KEY = "_lookup_key"
_WANTED = "_wanted_key"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | Mapping[str, Column | str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, adding its non-key columns. Null keys never match.

    ``on`` lists the join key columns of ``lookup``, or maps each one to a column or expression in ``df``.

    Spark broadcasts the lookup table only if its measured size is small. Otherwise, skew join optimisation applies
    only when both sides are shuffled for the join itself, which isn't the case for a table just aggregated on the
    same columns. Joining on the hash of a struct key forces that shuffle.
    """
    dtypes = dict(lookup.dtypes)
    key_mapping = on if isinstance(on, Mapping) else {name: name for name in on}
    join_key = struct(
        *(
            as_column(value).cast(dtypes[name]).alias(name)
            for name, value in key_mapping.items()
        )
    )
    keyed_lookup = (
        lookup.dropna(subset=list(on)).withColumn(_LOOKUP_KEY, struct(*on)).drop(*on)
    )
    join_condition = null_safe_key_condition(col(_WANTED), col(_LOOKUP_KEY))
    return (
        df.withColumn(_WANTED, join_key)
        .join(keyed_lookup, join_condition, how)
        .drop(_WANTED, _LOOKUP_KEY)
    )


def filter_to_matching_game_dates(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``game_date``, a date or date string, also appears in ``reference_df``.

    The distinct dates are few enough to collect into an IN list, which is pushed down so the scan can skip other dates.
    """
    days = (
        reference_df.select(col("game_date").cast("date").cast("string"))
        .dropna()
        .distinct()
        .collect()
    )
    dtype = dict(df.dtypes)["game_date"]
    date_literals = ", ".join(f"{dtype}('{day}')" for (day,) in days)
    return df.where(f"game_date IN ({date_literals or 'NULL'})")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") <= n).drop("_place")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the ``order_by`` columns."""
    return top_n_per_key(df, keys, [desc(name) for name in order_by])


def null_safe_key_condition(left: Column, right: Column) -> Column:
    """Build an equality join condition for two structs of the same type, treating null fields as equal.

    Spark can radix sort a single numeric key, but structs need a comparison sort. The join therefore uses a hash,
    and the exact equality check is written as a range predicate to keep the structs out of the sort key.
    """
    return (xxhash64(left) == xxhash64(right)) & left.between(right, right)
