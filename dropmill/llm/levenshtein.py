"""Vectorized fuzzy matching of words against a lexicon, within a bounded edit distance.

The Levenshtein automata of all entries share one trie. Each state of the combined automaton is the set
of trie nodes reachable from the input read so far, each with its minimum edit distance. States are
built lazily and cached in a transition table, which is used to advance all words in lockstep.

An edit is an insertion, deletion, substitution or transposition of adjacent letters. A mask character in a word is a
wildcard that matches any single letter at no cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from dropmill.llm.words import to_code_points, lengths_to_offsets

MASK_CHARS = "*@$!"

_DEAD, _START, _UNKNOWN = 0, 1, -1
_NO_ENTRY = -1

# The best stem matching a prefix of the input so far: (edit distance, entry index).
StemMatch = tuple[int, int]
# A pending transposition: (required next letter, target node, edit distance).
Transposition = tuple[int, int, int]
State = tuple[frozenset[tuple[int, int]], frozenset[Transposition], StemMatch]

_NO_STEM = (0, _NO_ENTRY)


@dataclass(frozen=True)
class LexiconEntry:
    """A term that matches within ``max_edits`` edits, as a whole word or, if ``stem`` is set, as a prefix."""

    spelling: str
    max_edits: int = 0
    stem: bool = False


class LexiconAutomaton:
    """Finds each word's best entry, preferring an exact match, then the longest exact stem, then the fewest edits."""

    def __init__(self, entries: Sequence[LexiconEntry]) -> None:
        self._entries = entries
        alphabet = sorted(
            {ord(letter) for entry in entries for letter in entry.spelling}.union(
                map(ord, MASK_CHARS)
            )
        )
        # Characters outside the alphabet are equivalent, so they all map to symbol 0.
        self._letters = np.zeros(max(alphabet) + 2, np.int32)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._masks = set(self._letters[list(map(ord, MASK_CHARS))].tolist())
        self._children: list[dict[int, int]] = [{}]
        self._allowed = [0]
        self._words = {}
        self._stems = {}
        for index, entry in enumerate(entries):
            self._insert(index, entry)

        self._numbers: dict[State, int] = {}
        self._states: list[State] = []
        self._table = np.empty((0, len(alphabet) + 1), np.int32)
        self._outcomes = np.empty((0, 2), np.int32)
        self._number({}, set(), _NO_STEM)
        self._number(self._with_deletions({0: 0}), set(), _NO_STEM)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's best entry (-1 if none matches) and the edit distance to it."""
        code_points, lengths = to_code_points(words)
        symbols = self._letters[np.minimum(code_points, len(self._letters) - 1)]
        offsets = lengths_to_offsets(lengths)
        states = np.full(len(words), _START, np.int32)
        active = np.arange(len(words))
        max_length = max(
            (len(entry.spelling) + entry.max_edits for entry in self._entries),
            default=0,
        )
        for position in range(max_length + 1):
            active = active[(lengths[active] > position) & (states[active] != _DEAD)]
            current_states = states[active]
            current_symbols = symbols[offsets[active] + position]
            is_uncached = self._table[current_states, current_symbols] == _UNKNOWN
            for state_id, symbol in set(
                zip(
                    current_states[is_uncached].tolist(),
                    current_symbols[is_uncached].tolist(),
                )
            ):
                next_state_id = self._step(state_id, symbol)
                self._table[state_id, symbol] = next_state_id
            states[active] = self._table[current_states, current_symbols]
        return self._outcomes[states, 0], self._outcomes[states, 1]

    def _insert(self, index: int, entry: LexiconEntry) -> None:
        path = [0]
        for symbol in self._letters[list(map(ord, entry.spelling))].tolist():
            if symbol not in self._children[path[-1]]:
                self._children[path[-1]][symbol] = len(self._children)
                self._children.append({})
                self._allowed.append(0)
            path.append(self._children[path[-1]][symbol])
        (self._stems if entry.stem else self._words).setdefault(path[-1], index)
        for node in path:
            self._allowed[node] = max(self._allowed[node], entry.max_edits)

    def _step(self, state_id: int, symbol: int) -> int:
        distances: dict[int, int] = {}
        (nodes, pending_transpositions, stem), transpositions, is_wildcard = (
            self._states[state_id],
            set(),
            symbol in self._masks,
        )
        for label, node, edits in pending_transpositions:
            if is_wildcard or label == symbol:
                self._reach(distances, node, edits)
        for node, edits in nodes:
            self._reach(distances, node, edits + 1)
            for label, child in self._children[node].items():
                self._reach(
                    distances, child, edits + (label != symbol and not is_wildcard)
                )
                targets = (
                    target
                    for next_label, target in self._children[child].items()
                    if is_wildcard or next_label == symbol
                )
                transpositions.update(
                    (label, target, edits + 1)
                    for target in targets
                    if edits < self._allowed[target]
                )
        distances = self._with_deletions(distances)
        stem_matches = self._ended(distances, self._stems) + [stem] * (stem != _NO_STEM)
        best_stem = min(
            stem_matches,
            key=lambda m: (m[0], -len(self._entries[m[1]].spelling), m[1]),
            default=_NO_STEM,
        )
        return self._number(distances, transpositions, best_stem)

    def _ended(
        self, distances: dict[int, int], terminal_nodes: dict[int, int]
    ) -> list[tuple[int, int]]:
        """Return (edit distance, entry index) for each entry that ends at a reachable node within its edit limit."""
        candidates = (
            (edits, terminal_nodes[node])
            for node, edits in distances.items()
            if node in terminal_nodes
        )
        return [
            (edits, index)
            for edits, index in candidates
            if edits <= self._entries[index].max_edits
        ]

    def _reach(self, distances: dict[int, int], node: int, edits: int) -> bool:
        is_better = edits <= self._allowed[node] and edits < distances.get(
            node, edits + 1
        )
        if is_better:
            distances[node] = edits
        return is_better

    def _with_deletions(self, distances: dict[int, int]) -> dict[int, int]:
        """Add the nodes reachable by deleting letters from an entry (the epsilon closure)."""
        stack = list(distances)
        while stack:
            node = stack.pop()
            children = self._children[node].values()
            stack += [
                child
                for child in children
                if self._reach(distances, child, distances[node] + 1)
            ]
        return distances

    def _number(
        self,
        distances: dict[int, int],
        transpositions: set[Transposition],
        stem: StemMatch,
    ) -> int:
        state = frozenset(distances.items()), frozenset(transpositions), stem
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._table):
                pad_width = (0, state_id + 2), (0, 0)
                self._table = np.pad(self._table, pad_width, constant_values=_UNKNOWN)
                self._outcomes = np.pad(self._outcomes, pad_width)
            self._outcomes[state_id] = self._outcome(distances, stem)
        return self._numbers[state]

    def _outcome(self, distances: dict[int, int], stem: StemMatch) -> tuple[int, int]:
        word_matches = self._ended(distances, self._words)
        edits, index = (
            stem
            if stem != _NO_STEM
            and all(stem[0] < word_edits for word_edits, _ in word_matches)
            else min(word_matches, default=stem)
        )
        return index, edits
