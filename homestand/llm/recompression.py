"""Token sequence recompression (Jeż, 2015), with symbol IDs that are consistent across tasks.

Each round replaces every run of a repeated symbol with a new symbol, then partitions the alphabet into left and right
sets and replaces every left-right pair. A new symbol's ID is a hash of the symbols it replaces, and its side is
derived from its ID and the round. IDs are therefore globally consistent without a shuffle per round, and identical
passages compress to identical symbols except at their boundaries.

Each symbol tracks its *support*: the token range that determines whether it is created and survives to the current
round. Any text containing those tokens produces the same symbol.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from homestand.llm.arrays import GOLDEN_GAMMA, mark_run_starts, mix64, run_bounds


class Symbols(NamedTuple):
    """Symbol ``i`` has ID ``names[i]``, covers tokens ``bounds[i]:bounds[i + 1]`` and has support ``lows[i]:highs[i]``."""

    names: np.ndarray
    bounds: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def recompress(tokens: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the symbols of a non-empty sequence of 64-bit tokens before the first round and after each round."""
    bounds = np.arange(len(tokens) + 1, dtype=np.int32)
    symbols = Symbols(tokens, bounds, bounds[:-1], bounds[1:])
    yield symbols
    for level in range(rounds):
        symbols = _compress_pairs(_compress_runs(symbols, tokens), level)
        yield symbols


def _compress_runs(symbols: Symbols, tokens: np.ndarray) -> Symbols:
    """Collapse runs. Support extends one token to each side if that delimits the run, else over the whole neighbor."""
    starts, ends = run_bounds(mark_run_starts(symbols.names))
    symbol_ids = symbols.names[starts]
    long_runs = np.flatnonzero(ends - starts > 1)
    symbol_ids[long_runs] = mix64(
        mix64(symbol_ids[long_runs]) + (ends - starts)[long_runs].view(np.uint64)
    )
    bounds = np.append(symbols.bounds[starts], symbols.bounds[-1])
    first_tokens = tokens[bounds[:-1]]
    last_tokens = tokens[bounds[1:] - 1]
    lows = np.minimum(symbols.lows[starts], bounds[:-1] - 1)
    highs = np.maximum(symbols.highs[ends - 1], bounds[1:] + 1)
    extend_left = np.flatnonzero(last_tokens[1:] == last_tokens[:-1]) + 1
    extend_right = np.flatnonzero(first_tokens[1:] == first_tokens[:-1])
    for runs, neighbors in (
        (extend_left, starts[extend_left] - 1),
        (extend_right, ends[extend_right]),
    ):
        lows[runs] = np.minimum(lows[runs], symbols.lows[neighbors])
        highs[runs] = np.maximum(highs[runs], symbols.highs[neighbors])
    return Symbols(symbol_ids, bounds, lows, highs)


def _compress_pairs(symbols: Symbols, level: int) -> Symbols:
    """Merge left-right pairs. A symbol's support includes that of its candidate partner, whether or not they merge."""
    symbol_ids, bounds, lows, highs = symbols
    is_left = (symbol_ids >> level % 64 & 1).astype(bool)
    neighbors = np.arange(len(symbol_ids)) + 2 * is_left
    sentinels = np.array([-1, bounds[-1] + 1], np.int32)
    lows = np.minimum(
        lows, np.concatenate([sentinels[:1], lows, sentinels[1:]])[neighbors]
    )
    highs = np.maximum(
        highs, np.concatenate([sentinels[:1], highs, sentinels[1:]])[neighbors]
    )
    is_pair_start = is_left[:-1] & ~is_left[1:]
    pair_starts = np.flatnonzero(is_pair_start)
    symbol_ids = symbol_ids.copy()
    symbol_ids[pair_starts] = mix64(
        symbol_ids[pair_starts] * GOLDEN_GAMMA + symbol_ids[pair_starts + 1]
    )
    keep_idx = np.flatnonzero(np.append(True, ~is_pair_start))
    return Symbols(
        symbol_ids[keep_idx],
        np.append(bounds[keep_idx], bounds[-1]),
        lows[keep_idx],
        highs[keep_idx],
    )
