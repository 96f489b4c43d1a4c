"""A size-bounded Bloom filter, built as a DataFrame, for pruning non-matching rows before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

# Broadcast size of one filter cell: its index, its 64-bit mask and the per-row overhead.
_CELL_BYTES = 48
_BITS_SET_PER_KEY = 4
_MAX_BLOOM_FILTER_BYTES = 32 << 20


def with_admission(
    probe_df: DataFrame, build_df: DataFrame, hash_column: str, max_bytes: int
) -> DataFrame:
    """Add ``admitted``, which is true if the row's 64-bit ``hash_column`` might occur in ``build_df``.

    Each hash maps to one cell and a few bits within it. The broadcast filter fits in ``max_bytes`` regardless of
    the number of keys; more keys only raise the false positive rate. There are no false negatives.
    """
    key_hash = col(hash_column)
    num_cells = max(1, max_bytes // _CELL_BYTES)
    cell_index = pmod(shiftright(key_hash, 6 * _BITS_SET_PER_KEY), lit(num_cells))
    mask = reduce(
        Column.bitwiseOR,
        (_bit_mask(shiftright(key_hash, 6 * i)) for i in range(_BITS_SET_PER_KEY)),
    )
    bloom_filter = build_df.groupBy(cell_index.alias("_cell")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = probe_df.join(broadcast(bloom_filter), cell_index == col("_cell"), "left")
    return joined.withColumn("admitted", might_contain).drop("_cell", "_bits")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that might match ``keys_df`` and rows that definitely don't."""
    column_types = dict(df.dtypes)
    key_hash = xxhash64(
        *(col(name).try_cast(column_types[name]) for name in keys_df.columns)
    ).alias("hash")
    hashed_df = df.select(struct("*").alias("row"), key_hash)
    flagged_df = with_admission(
        hashed_df, keys_df.select(key_hash), "hash", _MAX_BLOOM_FILTER_BYTES
    )
    return flagged_df.where("admitted").select("row.*"), flagged_df.where(
        "NOT admitted"
    ).select("row.*")


def _bit_mask(value: Column) -> Column:
    """Return a mask with one bit set, at the position given by the lowest six bits of ``value``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
