"""Suffix-array deduplication: remove long byte strings that occur more than once in a corpus (Lee et al., 2022)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, substring

from homestand.llm.arrays import mix64, ranges, window_hashes
from homestand.llm.repeats import MAX_SHARD_BYTES, repeated_spans
from homestand.llm.spans import between, spans_or_empty
from homestand.llm.suffix_array import permuted_lcp, suffix_array
from homestand.llm.tables import deduplicate_by_id, utf8_bytes
from homestand.llm.texts import Texts

MIN_BYTES = 200


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that are duplicated within or across documents.

    Returns ``doc_id``, ``n_bytes``, the merged byte ``spans`` that were removed, and the ``kept`` bytes, which may end
    mid-character. Duplicates are detected on the original input and all occurrences are removed. Matches never cross
    document boundaries. Null text is treated as empty. Rows with a null id are dropped, the rest are deduplicated by
    id, and other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    duplicate_spans = repeated_spans(
        docs, SuffixArraySearch(min_bytes), max_shard_bytes
    )
    data, spans = col("data"), col("spans")
    kept_parts = between(
        spans,
        F.length(data),
        lambda start, count: substring(data, start + 1, count).cast("string"),
    )
    return (
        docs.select("doc_id", utf8_bytes(col("text")).alias("data"))
        .join(duplicate_spans.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("spans", spans_or_empty(spans))
        .select(
            "doc_id",
            F.length(data).cast("long").alias("n_bytes"),
            "spans",
            array_join(kept_parts, "").cast("binary").alias("kept"),
        )
    )


@dataclass(frozen=True)
class SuffixArraySearch:
    """Shards byte windows by their minimizers and searches each shard with a suffix array."""

    window: int
    keeps_first = False

    def units(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        return texts.data, texts.offsets

    def anchors(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select each window's minimizer: the leftmost lowest-hash substring of one third the window length."""
        length = max(1, self.window // 3)
        hashes = _substring_hashes(units, length)
        position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        minimizers = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
        num_candidates = self.window - length + 1
        current_width = 1
        while current_width < num_candidates:
            step = min(current_width, num_candidates - current_width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            current_width = current_width + step
        positions = (minimizers & position_mask).view(np.int64)
        return hashes[positions], positions

    def fingerprints(self, units: np.ndarray) -> np.ndarray:
        return _substring_hashes(units, self.window)

    def cut(
        self,
        texts: Texts,
        row_indices: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.BinaryArray:
        return texts.cut(
            texts.offsets[row_indices] + starts, texts.offsets[row_indices] + ends
        )

    def number_windows(self, fragments: Texts, window_counts: np.ndarray) -> np.ndarray:
        """Assign one id to equal windows (adjacent in the suffix array), excluding any that overrun their fragment."""
        sorted_suffixes = suffix_array(fragments.data)
        ids = np.empty(len(sorted_suffixes), np.int64)
        ids[sorted_suffixes] = np.cumsum(
            permuted_lcp(fragments.data, sorted_suffixes)[sorted_suffixes] < self.window
        )
        return ids[ranges(fragments.offsets[:-1], window_counts)]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    return window_hashes(mix64(np.arange(256, dtype=np.uint64)).take(data), length)
