"""Fuzzy matching of words against a lexicon by edit distance.

The Levenshtein automata of all terms are intersected with the lexicon's trie. Each state is the
set of trie nodes reachable from the input so far, each with its minimum edit distance. States are
built lazily and cached in a transition table, so matching can be vectorized across words.
"""

from collections.abc import Collection, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payeelink.llm.batches import offsets

STEM_WILDCARD = "*"
NO_TERM = -1

_DEAD, _START, _NOT_MADE = 0, 1, -1


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 0 up to four characters, 1 up to eight, otherwise 2.

    Stems allow one edit if they have at least seven characters, and none otherwise.
    """
    if term.endswith(STEM_WILDCARD):
        return int(len(term[:-1]) >= 7)
    return min(2, (len(term) - 1) // 4)


class FuzzyLexicon:
    """Matches words to the closest term. A term ending in ``*`` is a stem and accepts any suffix.

    Terms also listed in ``exact`` must match without edits.
    """

    def __init__(self, terms: Sequence[str], exact: Collection[str] = ()) -> None:
        self._allowed = [0 if term in exact else allowed_edits(term) for term in terms]
        self._children: list[dict[str, int]] = [{}]
        self._budget = [max(self._allowed, default=0)]
        self._term_at = {
            self._insert(term, self._allowed[i]): i for i, term in enumerate(terms)
        }
        self._stems = {
            node for node, i in self._term_at.items() if terms[i][-1] == STEM_WILDCARD
        }

        # Character id 0 represents any character that does not appear in the lexicon.
        self._letters = ["", *sorted(set("".join(terms)) - {STEM_WILDCARD})]
        self._letter_of = np.zeros(
            max(map(ord, self._letters[1:]), default=0) + 2, np.int32
        )
        self._letter_of[list(map(ord, self._letters[1:]))] = range(
            1, len(self._letters)
        )

        self._states: list[tuple[tuple[int, int], ...]] = []
        self._numbers: dict[tuple[tuple[int, int], ...], int] = {}
        self._steps = np.full((64, len(self._letters)), _NOT_MADE, np.int32)
        self._accepted = np.zeros((64, 2), np.int32)
        start_state: dict[int, int] = {}
        self._reach(start_state, 0, 0)
        self._number({})
        self._number(start_state)

    def match(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term index (or ``NO_TERM``) and edit distance for each word.

        Matches are ranked by edit distance, then whole words before stems, then term order.
        """
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        char_ids = self._letter_of.take(code_points, mode="clip")
        bounds = offsets(pc.utf8_length(words).to_numpy())
        final_states = np.full(len(words), _DEAD)
        word_indices = np.flatnonzero(np.diff(bounds))
        states = np.full(len(word_indices), _START)
        positions = bounds[word_indices]
        while len(word_indices):
            states = self._step(states, char_ids[positions])
            positions = positions + 1
            at_end = positions == bounds[word_indices + 1]
            final_states[word_indices[at_end]] = states[at_end]
            active = ~at_end & (states != _DEAD)
            word_indices = word_indices[active]
            states = states[active]
            positions = positions[active]
        return self._accepted[final_states, 0], self._accepted[final_states, 1]

    def _insert(self, term: str, max_edits: int) -> int:
        node = 0
        for char in term:
            if char not in self._children[node]:
                self._children[node][char] = len(self._children)
                self._children.append({})
                self._budget.append(0)
            node = self._children[node][char]
            self._budget[node] = max(self._budget[node], max_edits)
        return node

    def _step(self, states: np.ndarray, char_ids: np.ndarray) -> np.ndarray:
        next_states = self._steps[states, char_ids]
        missing = np.flatnonzero(next_states == _NOT_MADE)
        for state, char_id in set(
            zip(states[missing].tolist(), char_ids[missing].tolist())
        ):
            next_state = self._number(self._read(state, self._letters[char_id]))
            self._steps[state, char_id] = next_state
        next_states[missing] = self._steps[states[missing], char_ids[missing]]
        return next_states

    def _read(self, state: int, char: str) -> dict[int, int]:
        """Return the nodes reached by consuming ``char`` as an insertion, match or substitution."""
        distances: dict[int, int] = {}
        for node, edits in self._states[state]:
            self._reach(distances, node, edits + (node not in self._stems))
            for expected, child in self._children[node].items():
                self._reach(distances, child, edits + (expected != char))
        return distances

    def _reach(self, distances: dict[int, int], node: int, edits: int) -> None:
        """Record a node and the descendants reachable by deletions within the edit budget."""
        if edits < distances.get(node, self._budget[node] + 1):
            distances[node] = edits
            for deleted_char, child in self._children[node].items():
                self._reach(distances, child, edits + (deleted_char != STEM_WILDCARD))

    def _number(self, distances: dict[int, int]) -> int:
        state = tuple(sorted(distances.items()))
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._steps):
                self._steps = np.vstack(
                    [self._steps, np.full_like(self._steps, _NOT_MADE)]
                )
                self._accepted = np.vstack([self._accepted, self._accepted])
            matches = [
                (edits, node in self._stems, self._term_at[node])
                for node, edits in state
                if node in self._term_at and edits <= self._allowed[self._term_at[node]]
            ]
            edits, _, term_index = min(matches, default=(0, False, NO_TERM))
            self._accepted[state_id] = term_index, edits
        return self._numbers[state]
