"""Per-shard suffix arrays built with SA-IS induced sorting (Nong, Zhang and Chan, 2009), and permuted LCP arrays."""

import numpy as np

from homestand.llm.arrays import mark_run_starts, counts_to_offsets, ranges, run_bounds

_UNFILLED = -1
# Scans are vectorised over runs of filled slots. Runs shorter than this fall back to a scalar loop.
_SHORT_STRETCH = 96
_COMPARISON_BATCH_SIZE = 1 << 20


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix start positions, in lexicographic suffix order, for an array of small non-negative integers."""
    terminated = np.zeros(len(text) + 1, np.int32)
    terminated[:-1] = text
    terminated[:-1] += 1
    return _sort_suffixes(terminated)[1:]


def permuted_lcp(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix (LCP) length with its suffix array predecessor.

    If both suffixes are preceded by the same byte, the value is reducible: it is the previous position's value minus 1.
    Only irreducible values need a direct comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(text)
    predecessors = np.empty(size, np.int64)
    predecessors[order] = np.concatenate([[size], order[:-1]])[:size]
    reducible = (predecessors > 0) & (predecessors < size)
    reducible[1:] &= text[:-1] == text[predecessors[1:] - 1]
    reducible[:1] = False
    irreducible = np.flatnonzero(~reducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text terminated by a unique 0 sentinel."""
    run_starts, run_ends = run_bounds(mark_run_starts(text))
    is_s_type = np.repeat(
        np.append(text[run_starts[:-1]] < text[run_starts[1:]], True),
        run_ends - run_starts,
    )
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    is_lms[-1] = True
    lms_starts = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    order = _induced_sort(
        text, is_s_type, _group_by_bucket(text[lms_starts], lms_starts)[1]
    )
    lms_order = (np.cumsum(is_lms) - 1)[order[is_lms[order]]]
    reduced_text = np.empty(len(lms_starts), np.int32)
    reduced_text[lms_order] = _name_substrings(
        text,
        lms_starts[lms_order],
        np.diff(lms_starts, append=lms_starts[-1])[lms_order] + 1,
    )
    if reduced_text.max() + 1 < len(lms_starts):
        lms_order = _sort_suffixes(reduced_text)
    return _induced_sort(text, is_s_type, lms_starts[lms_order])


def _name_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to sorted substrings, so equal substrings share a rank."""
    is_new = mark_run_starts(lengths)
    same_length = np.flatnonzero(~is_new)
    positions = ranges(starts[same_length], lengths[same_length])
    differs = (
        text[positions]
        != text[
            positions
            + np.repeat(
                starts[same_length - 1] - starts[same_length], lengths[same_length]
            )
        ]
    )
    is_new[same_length] = np.logical_or.reduceat(
        differs, counts_to_offsets(lengths[same_length])[:-1]
    )
    return np.cumsum(is_new) - 1


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Bucket the LMS suffixes, then induce L-type suffixes in a forward scan and S-type suffixes in a backward scan."""
    counts = np.bincount(2 * text + is_s_type, minlength=2 * (int(text.max()) + 1))
    bounds = counts_to_offsets(counts)
    alphabet_size = len(counts) // 2
    is_s_slot = np.repeat(np.tile([False, True], alphabet_size), counts)

    # Position 0 has no preceding symbol, so it is a safe placeholder for slots the forward scan does not use.
    order = np.where(is_s_slot, 0, _UNFILLED)
    lms_counts = np.bincount(text[lms_starts], minlength=alphabet_size)
    order[ranges(bounds[2::2] - lms_counts, lms_counts)] = lms_starts
    _scan(
        order,
        bounds[:-1:2].copy(),
        np.append(np.int32(-1), np.where(is_s_type[:-1], -1, text[:-1])),
    )

    order[1:][is_s_slot[1:]] = _UNFILLED
    reversed_buckets = np.append(
        np.int32(-1), np.where(is_s_type[:-1], alphabet_size - 1 - text[:-1], -1)
    )
    _scan(order[::-1], len(text) - bounds[:0:-2], reversed_buckets)
    return order


def _scan(order: np.ndarray, heads: np.ndarray, preceding_buckets: np.ndarray) -> None:
    """For each suffix ``i`` in ``order``, append ``i - 1`` to bucket ``preceding_buckets[i]`` if that is at least 0."""
    slots = order.data
    next_free = heads.data
    buckets = preceding_buckets.data
    cursor = 0
    lookahead = _SHORT_STRETCH
    size = len(order)
    while cursor < size:
        run = order[cursor : cursor + lookahead]
        gap = run.argmin()
        if run[gap] == _UNFILLED:
            run = run[:gap]
        lookahead = 4 * max(len(run), _SHORT_STRETCH)
        if len(run) < _SHORT_STRETCH:
            for suffix in slots[cursor : cursor + _SHORT_STRETCH]:
                bucket = buckets[suffix]
                if bucket >= 0:
                    slots[next_free[bucket]] = suffix - 1
                    next_free[bucket] += 1
            cursor += _SHORT_STRETCH
            continue
        targets = preceding_buckets[run]
        active = np.flatnonzero(targets >= 0)
        targets, suffixes = _group_by_bucket(targets[active], run[active])
        target_slots = (
            heads[targets] + np.arange(len(targets)) - targets.searchsorted(targets)
        )
        order[target_slots] = suffixes - 1
        np.maximum.at(heads, targets, target_slots + 1)
        cursor += len(run)


def _group_by_bucket(
    buckets: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets and values, stably sorted by bucket."""
    keys = buckets.astype(np.int64) << 32 | np.arange(len(buckets))
    keys.sort()
    return keys >> 32, values[keys & 0xFFFFFFFF]


def _match_lengths(
    text: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing eight bytes at a time with increasing strides."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(text) + 1, "<u8", padded, strides=(1,)).copy()
    limits = len(text) - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int64)
    active_pairs = np.arange(len(left_starts))
    bytes_compared = 0
    stride = 1
    while len(active_pairs):
        offsets = bytes_compared + 8 * np.arange(stride)
        diff_bits = chunks.take(left_starts[active_pairs, None] + offsets, mode="clip")
        diff_bits ^= chunks.take(
            right_starts[active_pairs, None] + offsets, mode="clip"
        )
        diff_index = (diff_bits != 0).argmax(axis=1)
        first_diff = diff_bits[np.arange(len(active_pairs)), diff_index]
        bytes_compared += 8 * stride
        lengths[active_pairs] = np.where(
            first_diff != 0,
            offsets[diff_index] + np.bitwise_count(~first_diff & (first_diff - 1)) // 8,
            bytes_compared,
        )
        active_pairs = active_pairs[
            (first_diff == 0) & (bytes_compared < limits[active_pairs])
        ]
        stride = max(
            1, min(2 * stride, _COMPARISON_BATCH_SIZE // max(len(active_pairs), 1))
        )
    return np.minimum(lengths, limits)
