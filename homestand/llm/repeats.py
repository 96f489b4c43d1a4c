"""Exact detection of duplicate windows in a corpus, shuffling little more than the duplicated passages.

1. Assign each window a content-defined *anchor*, so identical windows have identical anchors. Adjacent windows
   usually share an anchor, and each such run is stored as a single row.
2. Discard windows whose anchor occurs once, since they are unique. Every other anchor uses one of its locations as
   its *shard* key. All anchors of a duplicated passage choose the same location, which keeps the passage contiguous.
3. Extract the candidate runs as *fragments*. Identical fragments are deduplicated and counted, which avoids skew
   from passages with millions of copies.
4. Search the fragments in each shard and eliminate the false-positive windows.

A short, very frequent passage produces a skewed shard with many distinct fragments. Such a shard is salted, and the
duplicates within each salt bucket are resolved locally. The remaining windows go through a second pass with each
window as its own anchor, which spreads the load while keeping identical windows colocated.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from homestand.llm.arrays import (
    mark_run_starts,
    columns_to_numpy,
    counts_to_offsets,
    parent_indices,
    slice_by_weight,
    ranges,
    run_bounds,
    split_batches_by_bytes,
    align_batches_to_groups,
)
from homestand.llm.spans import merge_spans, spans_from_bounds, span
from homestand.llm.staging import Stage, scratch, stored
from homestand.llm.tables import utf8_bytes
from homestand.llm.texts import Texts

MAX_SHARD_BYTES = 1 << 21

# Small shards are searched together, in batches of about this many bytes.
_SEARCH_BYTES = 1 << 19
_WINDOWS_PER_BATCH = 1 << 16
_MAX_FRAGMENT_WINDOWS = 1 << 14
# A location is a block of this many windows in one text: large on the first pass, small when splitting skewed shards.
_WIDE_PLACE, _NARROW_PLACE = 1 << 13, 1 << 5


class WindowSearch(Protocol):
    """Strategy for comparing windows of ``window`` units (e.g. bytes or words). ``keeps_first`` retains first occurrences."""

    window: int
    keeps_first: bool

    def units(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated units of all texts and each text's offset into them."""

    def anchors(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's 64-bit anchor ID and a number that distinguishes occurrences of that anchor."""

    def fingerprints(self, units: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each full window."""

    def cut(
        self, texts: Texts, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.BinaryArray:
        """Extract unit ranges from the texts at the given row indices."""

    def number_windows(self, fragments: Texts, window_counts: np.ndarray) -> np.ndarray:
        """Assign small integer IDs to the windows of all fragments. Windows share an ID if and only if they are equal."""


def repeated_spans(
    docs: DataFrame, search: WindowSearch, max_shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the merged ``spans`` of units in duplicate windows. Documents with none may be omitted.

    ``docs`` must have one row per ``doc_id``. ``max_shard_bytes`` bounds per-task memory and does not affect the result.
    """
    if search.window < 1:
        raise ValueError("A window must hold at least one unit.")
    texts = docs.select(
        col("doc_id").cast("long"),
        lit(0).cast("long").alias("offset"),
        lit(1).cast("long").alias("copies"),
        utf8_bytes(col("text")).alias("data"),
    )

    def to_unit_spans(window_spans: Column) -> Column:
        non_empty = F.filter(window_spans, lambda run: run["start"] < run["end"])
        return transform(
            non_empty, lambda run: span(run["start"], run["end"] + search.window - 1)
        )

    with scratch(docs) as stage:
        boundaries = _SearchPass(search, stage, max_shard_bytes, splitting=False).marks(
            texts
        )
        window_spans = spans_from_bounds(collect_list("opens"), collect_list("closes"))
        return stored(
            boundaries.groupBy("doc_id").agg(
                merge_spans(to_unit_spans(window_spans)).alias("spans")
            )
        )


@dataclass(frozen=True)
class _SearchPass:
    """One pass of the four steps. Each input row holds ``data`` seen ``copies`` times, first at ``offset`` in ``doc_id``."""

    search: WindowSearch
    stage: Stage
    max_shard_bytes: int
    splitting: bool

    def marks(self, texts: DataFrame) -> DataFrame:
        """Return the boundaries of duplicate window runs. Excluded runs have their bounds swapped to cancel them out."""
        start = col("offset")
        end = col("offset") + col("windows")
        candidate_cols = ["doc_id", start.alias("opens"), end.alias("closes")]
        exclusion_cols = ["doc_id", end.alias("opens"), start.alias("closes")]

        fragments = self.stage(self._fragments(texts, self._suspects(texts)))
        deduped = self.stage(
            fragments.groupBy("shard", "windows", "data")
            .agg(
                F.sum("copies").alias("copies"),
                F.min(struct("doc_id", "offset")).alias("first"),
            )
            .select("shard", "windows", "data", "copies", "first.*")
        )
        shard_sizes = deduped.groupBy("shard").agg(F.sum(length("data")).alias("size"))
        skewed_shards = (
            None
            if self.splitting
            else self.stage(shard_sizes.where(col("size") > self.max_shard_bytes))
        )
        if skewed_shards is None or skewed_shards.isEmpty():
            exclusions = self._searched(deduped.withColumn("salted", lit(False)))
            return fragments.select(candidate_cols).union(
                exclusions.select(exclusion_cols)
            )

        salt = pmod(
            xxhash64("data"),
            ceil(col("size") / min(self.max_shard_bytes, _SEARCH_BYTES // 4)),
        )
        salt_cols = {"shard": xxhash64("shard", salt), "salted": salt.isNotNull()}
        exclusions = self.stage(
            self._searched(
                deduped.join(skewed_shards, "shard", "left").withColumns(salt_cols)
            )
        )
        unresolved = exclusions.where("salted").select(texts.columns)
        second_pass = replace(self, splitting=True).marks(unresolved)
        return (
            fragments.select(candidate_cols)
            .union(exclusions.select(exclusion_cols))
            .union(second_pass)
        )

    def _suspects(self, texts: DataFrame) -> DataFrame:
        """Collect each text's candidate runs (windows whose anchor occurs more than once) with their shard keys."""
        anchor_runs = self.stage(self._anchor_runs(texts))
        block = floor(col("start") / (_NARROW_PLACE if self.splitting else _WIDE_PLACE))
        location = xxhash64("doc_id", "offset").bitwiseXOR(block)
        anchor_counts = anchor_runs.groupBy("anchor").agg(
            F.sum("occurrences").alias("total"), F.min(location).alias("shard")
        )
        repeated_anchors = self.stage(
            anchor_counts.where(col("total") > 1).drop("total")
        )
        sorted_runs = sort_array(collect_list(struct("start", "windows", "shard")))
        return self.stage(
            anchor_runs.join(repeated_anchors, "anchor")
            .groupBy("doc_id", "offset")
            .agg(sorted_runs.alias("suspects"))
        )

    def _anchor_runs(self, texts: DataFrame) -> DataFrame:
        search, splitting = self.search, self.splitting

        def compute_anchor_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "data"):
                run_batches = list(_runs_of_equal_anchors(batch, search, splitting))
                if run_batches:
                    yield pa.concat_batches(run_batches)

        schema = "doc_id long, offset long, anchor long, start int, windows int, occurrences int"
        return texts.mapInArrow(compute_anchor_runs, schema)

    def _fragments(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        search = self.search
        return texts.join(
            candidates.hint("shuffle_hash"), ["doc_id", "offset"]
        ).mapInArrow(
            lambda batches: (
                _build_fragments(batch, search)
                for batch in split_batches_by_bytes(batches, "data")
            ),
            "doc_id long, offset long, copies long, shard long, windows long, data binary",
        )

    def _searched(self, deduped: DataFrame) -> DataFrame:
        """Return the window runs that are not duplicates within their shard. Runs from salted shards include their text."""
        search = self.search

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in align_batches_to_groups(
                split_batches_by_bytes(batches, "data", 8 * _SEARCH_BYTES), ["shard"]
            ):
                starts, ends = run_bounds(
                    mark_run_starts(*columns_to_numpy(batch, "shard"))
                )
                shard_sizes = np.add.reduceat(
                    pc.binary_length(batch["data"]).to_numpy(), starts
                )
                for shard_slice in slice_by_weight(shard_sizes, _SEARCH_BYTES):
                    yield _original_runs(
                        batch[starts[shard_slice][0] : ends[shard_slice][-1]], search
                    )

        schema = "doc_id long, offset long, windows long, salted boolean, copies long, data binary"
        by_shard = deduped.repartition("shard").sortWithinPartitions("shard")
        return by_shard.mapInArrow(search_shards, schema)


def _runs_of_equal_anchors(
    batch: pa.RecordBatch, search: WindowSearch, splitting: bool
) -> Iterator[pa.RecordBatch]:
    """Compute anchor runs over the concatenated texts, dropping windows that cross a text boundary."""
    units, offsets = search.units(Texts.of(batch["data"]))
    doc_ids, doc_offsets, copies = columns_to_numpy(batch, "doc_id", "offset", "copies")
    window_ends = offsets[1:] - search.window + 1
    bounds = np.concatenate([offsets, window_ends])
    for chunk_start in range(0, len(units) - search.window + 1, _WINDOWS_PER_BATCH):
        chunk = units[
            chunk_start : chunk_start + _WINDOWS_PER_BATCH + search.window - 1
        ]
        anchor_ids, positions = (
            (search.fingerprints(chunk), np.arange(len(chunk)))
            if splitting
            else search.anchors(chunk)
        )
        is_run_start = mark_run_starts(anchor_ids)
        is_run_start[
            bounds[(bounds >= chunk_start) & (bounds < chunk_start + len(anchor_ids))]
            - chunk_start
        ] = True
        starts, ends = run_bounds(is_run_start)
        rows = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        in_bounds = chunk_start + starts < window_ends[rows]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        rows = rows[in_bounds]
        is_repeated = (positions[starts] != positions[ends - 1]) | (copies[rows] > 1)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[rows],
                "offset": doc_offsets[rows],
                "anchor": anchor_ids[starts].view(np.int64),
                "start": (chunk_start + starts - offsets[rows]).astype(np.int32),
                "windows": (ends - starts).astype(np.int32),
                "occurrences": 1 + is_repeated.astype(np.int32),
            }
        )


def _build_fragments(batch: pa.RecordBatch, search: WindowSearch) -> pa.RecordBatch:
    """Merge adjacent candidate runs in the same shard, then split them into fragments of bounded length."""
    rows = parent_indices(pc.list_value_length(batch["suspects"]).to_numpy())
    starts, counts, shards = (
        field.to_numpy() for field in batch["suspects"].flatten().flatten()
    )
    is_run_start = mark_run_starts(rows, shards)
    is_run_start[1:] |= starts[1:] != (starts + counts)[:-1]
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.add.reduceat(counts, run_starts)

    n_fragments = -(-run_lengths // _MAX_FRAGMENT_WINDOWS)
    run_ids = parent_indices(n_fragments)
    offsets = ranges(np.zeros_like(n_fragments), n_fragments) * _MAX_FRAGMENT_WINDOWS
    rows = rows[run_starts][run_ids]
    starts = starts[run_starts][run_ids] + offsets
    shards = shards[run_starts][run_ids]
    window_counts = np.minimum(run_lengths[run_ids] - offsets, _MAX_FRAGMENT_WINDOWS)
    doc_ids, doc_offsets, copies = columns_to_numpy(batch, "doc_id", "offset", "copies")
    return pa.record_batch(
        {
            "doc_id": doc_ids[rows],
            "offset": doc_offsets[rows] + starts,
            "copies": copies[rows],
            "shard": shards,
            "windows": window_counts,
            "data": search.cut(
                Texts.of(batch["data"]),
                rows,
                starts,
                starts + window_counts + search.window - 1,
            ),
        }
    )


def _original_runs(fragments: pa.RecordBatch, search: WindowSearch) -> pa.RecordBatch:
    """Return the runs of non-duplicate windows.

    Salted shards also emit the first occurrence of each duplicate, since another salt bucket may contain it only once.
    """
    fragments = fragments.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
    doc_ids, doc_offsets, window_counts, copies, salted = columns_to_numpy(
        fragments, "doc_id", "offset", "windows", "copies", "salted"
    )
    texts = Texts.of(fragments["data"])
    rows = parent_indices(window_counts)
    window_ids = search.number_windows(texts, window_counts)
    positions = np.arange(len(rows))
    first_positions = np.full(window_ids.max() + 1, len(rows))
    np.minimum.at(first_positions, window_ids, positions)
    drop_all_copies = (np.bincount(window_ids, copies[rows])[window_ids] > 1) & (
        not search.keeps_first
    )
    should_emit = (first_positions[window_ids] == positions) & (
        salted[rows] | ~drop_all_copies
    )

    starts, ends = run_bounds(mark_run_starts(should_emit, drop_all_copies, rows))
    starts, ends = starts[should_emit[starts]], ends[should_emit[starts]]
    rows, local_starts = (
        rows[starts],
        starts - counts_to_offsets(window_counts)[rows[starts]],
    )
    lengths = np.where(salted[rows], ends - starts + search.window - 1, 1)
    return pa.record_batch(
        {
            "doc_id": doc_ids[rows],
            "offset": doc_offsets[rows] + local_starts,
            "windows": ends - starts,
            "salted": salted[rows],
            "copies": 1 + drop_all_copies[starts],
            "data": pc.if_else(
                salted[rows],
                search.cut(texts, rows, local_starts, local_starts + lengths),
                None,
            ),
        }
    )
