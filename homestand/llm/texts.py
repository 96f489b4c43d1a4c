"""Batches of texts and words backed by a single byte array, avoiding a Python object per text or word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from homestand.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    counts_to_offsets,
    ranges,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(
            self.data | ((self.data - ord("A") < 26).view(np.uint8) << 5), self.offsets
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Copy the given byte ranges into an Arrow binary array."""
        return to_binary_array(ends - starts, self.data[ranges(starts, ends - starts)])

    def words(self) -> "Words":
        """Tokenise all texts on ASCII whitespace."""
        is_word_byte = (self.data != ord(" ")) & (self.data - ord("\t") > 4)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return Words(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch of texts. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each full word to 64 bits, eight bytes at a time. Hashes are deterministic across tasks."""
        padded = np.concatenate([self.texts.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

        def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.view(np.uint64)
            return mix64(
                (chunks[positions] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN_GAMMA
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        tail_starts = np.repeat(self.starts[long_words], tail_counts) + 8 * ranges(
            np.ones_like(tail_counts), tail_counts
        )
        tail_hashes = hash_chunks(
            tail_starts, np.repeat(self.ends[long_words], tail_counts) - tail_starts
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, counts_to_offsets(tail_counts)[:-1])
        )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free integer IDs. The IDs are valid only within this batch."""
        return (
            self.texts.cut(self.starts, self.ends)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
