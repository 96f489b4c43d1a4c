"""Word shingle sets for a batch of texts. A non-empty text shorter than the shingle width yields a single shingle."""

from fractions import Fraction

import numpy as np

from homestand.llm.arrays import (
    mark_run_starts,
    mix64,
    counts_to_offsets,
    parent_indices,
    ranges,
    run_bounds,
    window_hashes,
    window_ids,
)
from homestand.llm.texts import Texts, Words


def shingle_hashes(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, concatenated in text order, and the count per text."""
    words = texts.lowered().words()
    padded, starts, counts = _pad_short_texts(words, words.hashes(), width)
    hash_sets = [
        np.sort(hashes)
        for hashes in np.split(
            mix64(window_hashes(padded, width)[starts]), np.cumsum(counts)[:-1]
        )
    ]
    hash_sets = [hashes[mark_run_starts(hashes)] for hashes in hash_sets]
    return np.concatenate(hash_sets), np.array([len(hashes) for hashes in hash_sets])


class ShingleSets:
    """Exact shingle sets for a batch of texts. Shingle IDs are derived from word IDs to rule out hash collisions."""

    def __init__(self, texts: Texts, width: int) -> None:
        words = texts.lowered().words()
        padded, starts, counts = _pad_short_texts(words, words.numbers() + 1, width)
        packed_keys = np.sort(
            parent_indices(counts) << 32 | window_ids(padded, width)[starts]
        )
        packed_keys = packed_keys[mark_run_starts(packed_keys)]
        self._shingles = packed_keys & 0xFFFFFFFF
        self._sizes = np.bincount(packed_keys >> 32, minlength=len(counts))
        self._offsets = counts_to_offsets(self._sizes)
        self._marks = np.zeros(len(padded), np.int32)

    def reach(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a mask of the pairs whose Jaccard similarity is at least ``threshold``.

        Sets must be non-empty. Consecutive pairs with the same ``left`` are processed together, which is faster.
        """
        overlap = np.zeros(len(left), np.int64)
        for start, end in zip(*run_bounds(mark_run_starts(left))):
            left_shingles = self._shingles[
                self._offsets[left[start]] : self._offsets[left[start] + 1]
            ]
            right_ids = right[start:end]
            self._marks[left_shingles] = 1
            matches = self._marks[
                self._shingles[ranges(self._offsets[right_ids], self._sizes[right_ids])]
            ]
            overlap[start:end] = np.add.reduceat(
                matches, counts_to_offsets(self._sizes[right_ids])[:-1]
            )
            self._marks[left_shingles] = 0
        min_jaccard = Fraction(threshold).limit_denominator()
        return overlap * min_jaccard.denominator >= min_jaccard.numerator * (
            self._sizes[left] + self._sizes[right] - overlap
        )


def _pad_short_texts(
    words: Words, values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad texts to at least ``width`` words. Return the padded values, shingle starts and shingles per text."""
    lengths = np.diff(words.offsets)
    padded_lengths = np.maximum(lengths, width)
    text_starts = counts_to_offsets(padded_lengths)[:-1]
    padded = np.zeros(padded_lengths.sum(), values.dtype)
    padded[ranges(text_starts, lengths)] = values
    counts = (padded_lengths - width + 1) * (lengths > 0)
    return padded, ranges(text_starts, counts), counts
