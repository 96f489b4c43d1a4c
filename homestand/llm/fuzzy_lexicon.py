"""Fuzzy matching of words against a lexicon by edit distance."""

from collections.abc import Sequence

import numpy as np

NO_TERM = -1

_DEAD, _START, _UNKNOWN = 0, 1, -1
_NO_LETTER = -1
_MAX_TABLE_BYTES = 96 << 20
_BYTES_PER_POSITION = 80

# A trie node and the letter required to complete a pending transposition, if any.
_Position = tuple[int, int]


class FuzzyLexicon:
    """The Levenshtein automaton intersected with a trie of terms (Schulz and Mihov, 2002).

    An edit is an insertion, deletion, substitution or adjacent transposition. A state holds the trie nodes reachable
    from the input so far, each with its minimum edit count. States and transitions are computed lazily and cached in
    a table, so advancing all words by one letter takes a single array lookup. The cache is reset when it grows too
    large. ``max_edits`` is the edit limit for each term; ``innocent`` is an allowlist of words that never match.
    """

    def __init__(
        self,
        terms: Sequence[str],
        max_edits: Sequence[int],
        innocent: Sequence[str] = (),
    ) -> None:
        alphabet = sorted(
            {ord(letter) for word in (*terms, *innocent) for letter in word}
        )
        self._letter_of = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._letter_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1
        self._children: list[dict[int, int]] = [{}]
        self._budget_below = [0]
        self._ending: dict[int, tuple[int, int]] = {}
        for word in innocent:
            self._insert(word, NO_TERM, 0)
        for term_id, (term, edit_limit) in enumerate(zip(terms, max_edits)):
            self._insert(term, term_id, edit_limit)
        self._forget_states()

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest term and its edit distance for each non-empty word ``code_points[start:end]``.

        Ties go to the first term. A word that exceeds every term's edit limit gets ``NO_TERM``.
        """
        if (
            self._moves.nbytes + self._positions * _BYTES_PER_POSITION
            > _MAX_TABLE_BYTES
        ):
            self._forget_states()
        final_states = np.full(len(starts), _DEAD)
        word_indices = np.arange(len(starts))
        cursors = starts
        states = np.full(len(starts), _START)
        while len(word_indices):
            cells = states * self._width + self._letter_of.take(
                code_points[cursors], mode="clip"
            )
            for cell in np.unique(cells[self._moves[cells] == _UNKNOWN]).tolist():
                next_state = self._state_of(
                    self._read(self._states[cell // self._width], cell % self._width)
                )
                self._moves[cell] = next_state
            final_states[word_indices] = states = self._moves[cells]
            active = np.flatnonzero(
                (states != _DEAD) & (cursors + 1 < ends[word_indices])
            )
            word_indices = word_indices[active]
            cursors = cursors[active] + 1
            states = states[active]
        return self._verdicts[final_states, 1], self._verdicts[final_states, 0]

    def _insert(self, word: str, term_id: int, edit_limit: int) -> None:
        path = [0]
        for letter in self._letter_of[[ord(letter) for letter in word]].tolist():
            path.append(
                self._children[path[-1]].setdefault(letter, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._budget_below.append(0)
        for node in path:
            self._budget_below[node] = max(self._budget_below[node], edit_limit)
        self._ending.setdefault(path[-1], (term_id, edit_limit))

    def _forget_states(self) -> None:
        self._states: list[tuple] = []
        self._positions = 0
        self._numbers: dict[tuple, int] = {}
        self._moves = np.full(2 * self._width, _UNKNOWN)
        self._verdicts = np.zeros((2, 2), np.int32)
        start_positions: dict[_Position, int] = {}
        self._reach(start_positions, 0, 0)
        self._state_of({})
        self._state_of(start_positions)

    def _state_of(self, positions: dict[_Position, int]) -> int:
        state = tuple(
            sorted(
                (node, pending, edits) for (node, pending), edits in positions.items()
            )
        )
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            self._positions += len(state)
            if state_id == len(self._verdicts):
                self._moves = np.concatenate(
                    [self._moves, np.full_like(self._moves, _UNKNOWN)]
                )
                self._verdicts = np.concatenate([self._verdicts, self._verdicts])
            terminals = [
                (edits, *self._ending[n])
                for n, pending, edits in state
                if pending == _NO_LETTER and n in self._ending
            ]
            matches = [
                (edits, term_id)
                for edits, term_id, edit_limit in terminals
                if edits <= edit_limit
            ]
            self._verdicts[state_id] = min(matches, default=(0, NO_TERM))
        return state_id

    def _read(self, state: tuple, letter: int) -> dict[_Position, int]:
        reachable: dict[_Position, int] = {}
        for node, pending, edits in state:
            if pending != _NO_LETTER:
                if pending == letter:
                    self._reach(reachable, node, edits)
                continue
            self._reach(reachable, node, edits + 1)
            for expected, child in self._children[node].items():
                self._reach(reachable, child, edits + (expected != letter))
                if letter in self._children[child]:
                    self._reach(
                        reachable,
                        self._children[child][letter],
                        edits + 1,
                        owed=expected,
                    )
        return reachable

    def _reach(
        self,
        reachable: dict[_Position, int],
        node: int,
        edits: int,
        owed: int = _NO_LETTER,
    ) -> None:
        """Record a position and the descendants reachable from it by deleting letters of a term."""
        if edits <= self._budget_below[node] and edits < reachable.get(
            (node, owed), edits + 1
        ):
            reachable[node, owed] = edits
            if owed == _NO_LETTER and edits < self._budget_below[node]:
                for child in self._children[node].values():
                    self._reach(reachable, child, edits + 1)
