"""Pairwise comparison within buckets of any size, using bounded tiles instead of materialising a row per pair."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from homestand.llm.arrays import (
    mark_run_starts,
    columns_to_numpy,
    parent_indices,
    slice_by_weight,
    ranges,
    run_bounds,
    split_batches_by_bytes,
    align_batches_to_groups,
)

BLOCK_ROWS = 512

_PAIRS_PER_BATCH = 1 << 14
_TILE_KEYS = ("bucket", "_low", "_high")

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def compare_in_tiles(
    members_df: DataFrame,
    compare: Callable[[pa.RecordBatch, Pairs], Iterator[pa.RecordBatch]],
    schema: str,
    block_rows: int = BLOCK_ROWS,
    text_column: str | None = None,
) -> DataFrame:
    """Pass each pair of rows in a bucket to ``compare`` once, skipping pairs where both rows are ``settled``.

    ``members_df`` must have ``bucket``, ``id``, ``settled`` and the per-bucket counts ``n_open`` and ``n_settled``.
    Open and settled rows are hash-partitioned separately into blocks of about ``block_rows`` rows. Each block pair to
    compare forms a tile that any task can process. ``compare`` receives a record batch and chunks of row index pairs
    into that batch. If ``text_column`` is given, batches are split by that column's size in bytes.
    """
    is_settled = col("settled")
    block = col("_block")
    partner = col("_partner")
    open_blocks, settled_blocks = (
        ceil(col(count) / block_rows) for count in ("n_open", "n_settled")
    )
    id_hash = xxhash64("id")
    block_id = when(is_settled, open_blocks + pmod(id_hash, settled_blocks)).otherwise(
        pmod(id_hash, open_blocks)
    )
    partner_count = when(is_settled, open_blocks).otherwise(
        open_blocks + settled_blocks
    )
    tiled_df = (
        members_df.where(col("n_open") > 0)
        .withColumn("_block", block_id)
        .withColumn("_partner", explode(sequence(lit(0), partner_count - 1)))
        .withColumns({"_low": least(block, partner), "_high": greatest(block, partner)})
        .drop("_partner", "settled", "n_open", "n_settled")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(
            split_batches_by_bytes(batches, text_column) if text_column else batches,
            _TILE_KEYS,
        ):
            yield from compare(batch, _generate_pairs(batch))

    return (
        tiled_df.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "_block")
        .mapInArrow(compare_tiles, schema)
    )


def _generate_pairs(batch: pa.RecordBatch) -> Pairs:
    """Yield chunks of row index pairs: within the block for diagonal tiles, and across the two blocks otherwise."""
    bucket, low, high, block = columns_to_numpy(batch, *_TILE_KEYS, "_block")
    tile_ends = _run_end_per_row(bucket, low, high)
    block_ends = _run_end_per_row(bucket, low, high, block)
    partner_starts = np.where(low == high, np.arange(1, len(batch) + 1), block_ends)
    pair_counts = tile_ends - partner_starts
    for rows in slice_by_weight(pair_counts, _PAIRS_PER_BATCH):
        yield rows.start + parent_indices(pair_counts[rows]), ranges(
            partner_starts[rows], pair_counts[rows]
        )


def _run_end_per_row(*columns: np.ndarray) -> np.ndarray:
    starts, ends = run_bounds(mark_run_starts(*columns))
    return np.repeat(ends, ends - starts)
