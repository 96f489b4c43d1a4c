"""Fuzzy matching of toxic terms, including obfuscated spellings, with each match weighted by its context."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from homestand.llm.arrays import (
    to_binary_array,
    to_list_array,
    counts_to_offsets,
    ranges,
)
from homestand.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from homestand.llm.texts import Texts

HITS_TYPE = "array<struct<term: string, start: int, end: int, edits: int, context: string, weight: double>>"
CONTEXT_WORDS = 8

# Weight multipliers for a term that is quoted, directed at the reader, in reported speech, or in any other context.
CONTEXT_WEIGHTS = {"quoted": 0.1, "addressed": 2.0, "reported": 0.4, "plain": 1.0}

# Leetspeak digit substitutions, and symbols that mask a letter inside a word.
_LEET_SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
_MASKS = "@$*!"
_MASK = ord("*")

# Cues for second-person address and for reported or mentioned speech in English, German, French and Spanish.
_SECOND_PERSON_PATTERN = re.compile(
    r"\b(you|your|yourself|bist|dich|deine?|toi|tu|vous|eres|usted)\b", re.IGNORECASE
)
_REPORTED_SPEECH_PATTERN = re.compile(
    r"\b(said|says|wrote|writes|called|quoted?|words?|terms?|sagte|schrieb|nannte|wort|dit|écrit|mot|dijo|palabra)\b",
    re.IGNORECASE,
)
_QUOTE_MARK_PATTERN = re.compile(
    r"""(?P<opening>(?<!\w)["'‘“](?=\w)|[„«])|(?<=\S)["'’“](?!\w)|[”»]"""
)


def _build_letter_table() -> np.ndarray:
    """Map each Basic Multilingual Plane code point to its lowercase letter, ``_MASK``, or 0 for word separators."""
    table = np.array(
        [ord(c.lower()[0]) if c.isalnum() else 0 for c in map(chr, range(0x10000))],
        np.uint16,
    )
    table[[ord(digit) for digit in _LEET_SUBSTITUTIONS]] = [
        ord(letter) for letter in _LEET_SUBSTITUTIONS.values()
    ]
    table[[ord(symbol) for symbol in _MASKS]] = _MASK
    return table


_LETTERS = _build_letter_table()


def edit_budget(term: str) -> int:
    """Return the maximum edit distance: 1 for terms of 5 to 8 letters and 2 for longer terms.

    Shorter terms allow no edits because they would produce too many false positives.
    """
    return (len(term) >= 5) + (len(term) >= 9)


def normalise_term(word: str) -> str:
    """Normalise a lexicon entry using :class:`Spellings`. The entry must be a single word."""
    tokens = Spellings.of(pa.array([word])).words()
    if len(tokens) != 1:
        raise ValueError(f"A lexicon entry must be one word, unlike {word!r}.")
    return tokens[0].as_py().decode("utf-16-le")


@dataclass(frozen=True)
class Spellings:
    """Tokenised texts, lowercased and with leetspeak digits mapped to letters. Positions are code point offsets."""

    joined: str
    offsets: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Spellings":
        """Tokenise a string column with no nulls. A newline is appended to each text so words cannot span texts."""
        terminated = pc.binary_join_element_wise(column.cast(pa.string()), "", "\n")
        joined = Texts.of(terminated).data.tobytes().decode()
        letters = _LETTERS.take(
            np.frombuffer(joined.encode("utf-32-le"), "<i4"), mode="clip"
        )
        mask_indices = np.flatnonzero(letters == _MASK)
        letters[
            mask_indices[
                (letters[mask_indices - 1] <= _MASK)
                | (letters[mask_indices + 1] <= _MASK)
            ]
        ] = 0
        bounds = np.flatnonzero(np.diff(letters != 0, prepend=False))
        return cls(
            joined,
            counts_to_offsets(pc.utf8_length(terminated).to_numpy()),
            letters,
            bounds[::2],
            bounds[1::2],
        )

    def first_words(self) -> np.ndarray:
        """Return the index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.offsets)

    def words(self) -> pa.BinaryArray:
        """Return the normalised words encoded as UTF-16LE."""
        lengths = self.ends - self.starts
        return to_binary_array(
            2 * lengths, self.letters[ranges(self.starts, lengths)].astype("<u2")
        )


class TermFinder:
    """Fuzzy term matcher. ``weights[term][edits]`` is the match confidence, from 0 to 1, at that edit distance."""

    def __init__(
        self,
        terms: Sequence[str],
        weights: Sequence[Sequence[float]],
        innocent: Sequence[str] = (),
    ) -> None:
        self._terms = list(terms)
        self._weights = np.reshape(weights, (len(terms), 3))
        self._lexicon = FuzzyLexicon(terms, list(map(edit_budget, terms)), innocent)

    def find(self, column: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's word count and its matches, the latter in the ``HITS_TYPE`` schema."""
        tokens = Spellings.of(column)
        term_ids, edits = self._lexicon.match(
            tokens.letters, tokens.starts, tokens.ends
        )
        hit_indices = np.flatnonzero(term_ids != NO_TERM)
        word_offsets = tokens.first_words()
        term_ids = term_ids[hit_indices]
        edits = edits[hit_indices]
        text_ids = np.searchsorted(word_offsets, hit_indices, "right") - 1
        starts = tokens.starts[hit_indices]
        ends = tokens.ends[hit_indices]

        # Extend each window up to the neighbouring words to include punctuation around its first and last words.
        before = hit_indices - CONTEXT_WORDS - 1
        after = hit_indices + CONTEXT_WORDS + 1
        window_starts = np.where(
            before >= word_offsets[text_ids],
            tokens.ends.take(before, mode="clip"),
            tokens.offsets[text_ids],
        )
        window_ends = np.where(
            after < word_offsets[text_ids + 1],
            tokens.starts.take(after, mode="clip"),
            tokens.offsets[text_ids + 1],
        )
        windows = zip(window_starts.tolist(), starts.tolist(), window_ends.tolist())
        contexts = [
            classify_context(tokens.joined[left:right], start - left)
            for left, start, right in windows
        ]
        fields = {
            "term": pa.array(self._terms, pa.string()).take(term_ids),
            "start": pa.array(starts - tokens.offsets[text_ids], pa.int32()),
            "end": pa.array(ends - tokens.offsets[text_ids], pa.int32()),
            "edits": pa.array(edits, pa.int32()),
            "context": pa.array(contexts, pa.string()),
            "weight": pa.array(
                self._weights[term_ids, edits]
                * [CONTEXT_WEIGHTS[name] for name in contexts]
            ),
        }
        hits = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return np.diff(word_offsets), to_list_array(
            np.bincount(text_ids, minlength=len(column)), hits
        )


def classify_context(window: str, term_start: int) -> str:
    """Classify the context of the term at ``term_start`` in ``window``, returning a ``CONTEXT_WEIGHTS`` key."""
    quotes = [
        (match.start() < term_start, bool(match["opening"]))
        for match in _QUOTE_MARK_PATTERN.finditer(window)
    ]
    previous_quote_opens = [is_opening for precedes, is_opening in quotes if precedes][
        -1:
    ]
    next_quote_opens = [is_opening for precedes, is_opening in quotes if not precedes][
        :1
    ]
    # The window may contain only the opening or the closing mark of a long quotation.
    if previous_quote_opens == [True] or next_quote_opens == [False]:
        return "quoted"
    if _REPORTED_SPEECH_PATTERN.search(window, 0, term_start):
        return "plain" if _SECOND_PERSON_PATTERN.search(window) else "reported"
    return "addressed" if _SECOND_PERSON_PATTERN.search(window) else "plain"
