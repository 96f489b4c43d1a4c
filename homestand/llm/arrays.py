"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Texts are worked on about this many bytes at a time, which keeps a task's arrays small and in cache.
SLICE_BYTES = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map scrambled integers to numbers strictly between 0 and 1."""
    return ((bits >> 12).view(np.int64) + 0.5) * 2.0**-52


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every ``width`` consecutive hashes, doubling the length covered at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        joined = hashes[:-step] * _FIRST_MULTIPLIER
        joined ^= joined >> 29
        joined += hashes[step:]
        hashes, covered = joined, covered + step
    return hashes


def window_ids(numbers: np.ndarray, width: int) -> np.ndarray:
    """Number every ``width`` consecutive small numbers, so that exactly the equal windows share a number."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        pairs = pa.array(numbers[:-step] << 32 | numbers[step:])
        numbers = pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
        covered = covered + step
    return numbers


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return where each of several consecutive lists starts, and where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return, for every element of several consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that have these starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and every row that differs from the one before it."""
    marks = np.zeros(len(columns[0]), bool)
    marks[:1] = True
    for column in columns:
        marks[1:] |= column[1:] != column[:-1]
    return marks


def run_bounds(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and the exclusive ends of the runs that begin at each mark."""
    bounds = np.append(np.flatnonzero(marks), len(marks))
    return bounds[:-1], bounds[1:]


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive portions that weigh less than ``limit`` without their last row."""
    starts = np.flatnonzero(mark_run_starts(counts_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that each holds about ``limit`` bytes of a column without nulls."""
    for batch in batches:
        for rows in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy() + 1, limit
        ):
            yield batch[rows]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``keys`` so that no group is split. Groups must be bounded in size."""
    unfinished = []
    for batch in batches:
        rows = pa.concat_batches([*unfinished, batch])
        last = int(
            np.flatnonzero(mark_run_starts(*columns_to_numpy(rows, *keys))).max(
                initial=0
            )
        )
        if last:
            yield rows[:last]
        unfinished = [rows[last:]] if len(rows) else []
    yield from unfinished


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return columns of a batch as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_binary_array(counts: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Group the consecutive bytes of an array into values of the given lengths."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(counts)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )
