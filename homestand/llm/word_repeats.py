"""Substring deduplication by recompression: keep the first occurrence of every long word sequence."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    flatten,
    lit,
    regexp_extract_all,
    size,
)

from homestand.frames import with_column_once
from homestand.llm.arrays import (
    GOLDEN_GAMMA,
    mark_run_starts,
    mix64,
    ranges,
    window_hashes,
    window_ids,
)
from homestand.llm.recompression import recompress
from homestand.llm.repeats import MAX_SHARD_BYTES, repeated_spans
from homestand.llm.spans import between, spans_or_empty
from homestand.llm.tables import deduplicate_by_id
from homestand.llm.texts import WORD_PATTERN, Texts

MIN_WORDS = 20


def remove_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, max_shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Remove every window of ``min_words`` words that has an earlier occurrence, ordered by ``doc_id`` and position.

    Returns ``doc_id``, ``n_words``, the merged ``spans`` of removed words, and the space-separated ``kept`` words.
    Words are compared without normalisation, and windows are matched against the original input. Null text is treated
    as empty. Rows with a null id are ignored, rows are deduplicated by id, and other columns do not affect the result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    duplicate_spans = repeated_spans(
        docs, RecompressionSearch(min_words), max_shard_bytes
    )
    words, spans = col("words"), col("spans")
    docs_with_spans = docs.join(
        duplicate_spans.hint("shuffle_hash"), "doc_id", "left"
    ).withColumn("spans", spans_or_empty(spans))
    tokens = regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0)
    remaining_words = flatten(
        between(
            spans, size(words), lambda start, count: F.slice(words, start + 1, count)
        )
    )
    return with_column_once(docs_with_spans, "words", tokens).select(
        "doc_id",
        size(words).cast("long").alias("n_words"),
        "spans",
        array_join(remaining_words, " ").alias("kept"),
    )


@dataclass(frozen=True)
class RecompressionSearch:
    """Duplicate search that anchors word windows on recompression symbols and verifies matches on the exact words."""

    window: int
    keeps_first = True

    def units(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words = texts.words()
        return words.hashes(), words.offsets

    def anchors(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select each window's anchor from the symbols whose support lies inside it, so identical windows agree.

        The ideal support length is a third of the window: shorter ones match by chance too often, and longer ones fit
        too few windows. Ties are broken by the anchor hash, which combines the symbol with the words in its support.
        """
        ideal_length = self.window // 3 + 1
        prefix_sums = np.append(np.uint64(0), np.cumsum(units))
        candidates = []
        for symbols in recompress(units, rounds=self.window.bit_length() - 2):
            starts, ends = symbols.lows, symbols.highs
            valid_indices = np.flatnonzero(
                (ends - starts <= self.window) & (starts >= 0) & (ends <= len(units))
            )
            starts = starts[valid_indices]
            ends = ends[valid_indices]
            candidates.append(
                (
                    mix64(
                        symbols.names[valid_indices] * GOLDEN_GAMMA
                        + prefix_sums[ends]
                        - prefix_sums[starts]
                    ),
                    starts,
                    ends,
                )
            )
        hashes, starts, ends = (np.concatenate(column) for column in zip(*candidates))
        lengths = ends - starts
        length_penalty = np.minimum(
            np.where(
                lengths < ideal_length,
                3 * (ideal_length - lengths),
                lengths - ideal_length,
            ),
            255,
        )
        hashes = length_penalty.astype(np.uint64) << 56 | hashes >> 8

        window_anchors = _min_covering_value(hashes, ends, starts + self.window + 1)[
            self.window : len(units) + 1
        ]
        return window_anchors, _count_anchor_expirations(window_anchors, hashes, starts)

    def fingerprints(self, units: np.ndarray) -> np.ndarray:
        return window_hashes(units, self.window)

    def cut(
        self, texts: Texts, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.BinaryArray:
        words = texts.words()
        return texts.cut(
            words.starts[words.offsets[rows] + starts],
            words.ends[words.offsets[rows] + ends - 1],
        )

    def number_windows(self, fragments: Texts, windows: np.ndarray) -> np.ndarray:
        """Assign an id to each distinct window by prefix doubling, which is exact and free of hash collisions."""
        words = fragments.words()
        return window_ids(words.numbers(), self.window)[
            ranges(words.offsets[:-1], windows)
        ]


def _min_covering_value(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return, for each position, the minimum value among the ranges that cover it.

    Uses a sparse table, in which any range is covered by two blocks of a power-of-two length.
    """
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.full((levels.max() + 1, ends.max()), np.iinfo(np.uint64).max, np.uint64)
    for block_starts in (starts, ends - (1 << levels)):
        np.minimum.at(table.reshape(-1), levels * table.shape[1] + block_starts, values)
    for level in range(len(table) - 1, 0, -1):
        half = 1 << (level - 1)
        upper = table[level]
        lower = table[level - 1]
        np.minimum(lower, upper, out=lower)
        np.minimum(lower[half:], upper[:-half], out=lower[half:])
    return table[0]


def _count_anchor_expirations(
    window_anchors: np.ndarray, hashes: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return a running count of anchor expirations and changes, to detect runs that span multiple anchor occurrences."""
    expired = np.zeros(len(window_anchors) + 1, bool)
    expired[
        starts[
            (starts < len(window_anchors))
            & (hashes == window_anchors.take(starts, mode="clip"))
        ]
        + 1
    ] = True
    return np.cumsum(expired[:-1] | mark_run_starts(window_anchors))
