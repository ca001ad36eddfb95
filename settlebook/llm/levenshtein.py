"""Fuzzy matching of words against a lexicon, using a Levenshtein automaton intersected with a trie.

Each state is the set of trie nodes reachable from the letters read so far, each with its minimum edit distance.
States and transitions are built lazily and cached, so a word costs one lookup per letter regardless of lexicon size,
and most words are rejected within a few letters.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from settlebook.llm.words import Words

# A term ending in this wildcard is a prefix term and matches any suffix.
SUFFIX_WILDCARD = "*"

_ANY_LETTER = -1
_DEAD_STATE = 0
_LETTER_BITS = 21


class _TriePosition(NamedTuple):
    """A position in the trie. During a transposition, `owed` is the letter that must come next to complete it."""

    node: int
    owed: int = 0


def edit_budget(term: str) -> int:
    """Return the maximum edit distance for a term. Prefix and very short terms get 0 to avoid false positives."""
    if term.endswith(SUFFIX_WILDCARD) or len(term) < 4:
        return 0
    return 1 if len(term) < 8 else 2


class LexiconAutomaton:
    """Finds terms within their `edit_budget` of a word, by insertion, deletion, substitution or transposition."""

    def __init__(self, terms: Sequence[str]) -> None:
        self._children: list[dict[int, int]] = [{}]
        self._budget_below = [max(map(edit_budget, terms), default=0)]
        self._terms_at: dict[int, list[str]] = defaultdict(list)
        for term in terms:
            self._insert(term)
        # Beyond this length only prefix terms can match, and their state no longer changes.
        self._horizon = (
            max((len(term) + edit_budget(term) for term in terms), default=0) + 1
        )

        self._states: list[dict[_TriePosition, int]] = [{}]
        self._numbers = {frozenset(): _DEAD_STATE}
        self._accepted: list[list[tuple[str, int]]] = [[]]
        self._transitions: dict[int, int] = {}
        self._start = self._state([(_TriePosition(0), 0)])

    def find(self, words: Words) -> Iterator[tuple[int, list[tuple[str, int]]]]:
        """Yield the index of each matching word, with its matched terms and their edit distances."""
        states = np.full(len(words), self._start)
        active = np.arange(len(words))
        for depth in range(self._horizon):
            active = active[
                (states[active] != _DEAD_STATE)
                & (words.starts[active] + depth < words.ends[active])
            ]
            transition_keys = (
                states[active] << _LETTER_BITS
                | words.letters[words.starts[active] + depth]
            )
            encoded_keys = pa.array(transition_keys).dictionary_encode()
            next_states = np.array(
                [
                    self._follow(key)
                    for key in encoded_keys.dictionary.to_numpy().tolist()
                ],
                int,
            )
            states[active] = next_states[encoded_keys.indices.to_numpy()]
        is_accepting = np.fromiter(map(bool, self._accepted), bool)
        for word_index in np.flatnonzero(is_accepting[states]).tolist():
            yield word_index, self._accepted[states[word_index]]

    def _insert(self, term: str) -> None:
        node = 0
        for letter in term.removesuffix(SUFFIX_WILDCARD):
            node = self._child(node, ord(letter))
            self._budget_below[node] = max(self._budget_below[node], edit_budget(term))
        self._terms_at[node].append(term)
        if term.endswith(SUFFIX_WILDCARD):
            wildcard_node = self._child(node, _ANY_LETTER)
            self._children[wildcard_node][_ANY_LETTER] = wildcard_node
            self._terms_at[wildcard_node].append(term)

    def _child(self, node: int, letter: int) -> int:
        if letter not in self._children[node]:
            self._children[node][letter] = len(self._children)
            self._children.append({})
            self._budget_below.append(0)
        return self._children[node][letter]

    def _follow(self, transition_key: int) -> int:
        if transition_key not in self._transitions:
            state_id, letter = divmod(transition_key, 1 << _LETTER_BITS)
            self._transitions[transition_key] = self._state(
                list(self._read(self._states[state_id], letter))
            )
        return self._transitions[transition_key]

    def _read(
        self, state: dict[_TriePosition, int], letter: int
    ) -> Iterator[tuple[_TriePosition, int]]:
        for (node, pending_letter), edits in state.items():
            if pending_letter:
                if letter == pending_letter:
                    yield _TriePosition(node), edits
                continue
            can_edit = edits < self._budget_below[node]
            if can_edit:
                yield _TriePosition(node), edits + 1
            for expected, child in self._children[node].items():
                if expected in (letter, _ANY_LETTER):
                    yield _TriePosition(child), edits
                elif can_edit:
                    yield _TriePosition(child), edits + 1
                    if letter in self._children[child]:
                        yield _TriePosition(
                            self._children[child][letter], owed=expected
                        ), edits + 1

    def _state(self, frontier: list[tuple[_TriePosition, int]]) -> int:
        """Get or create the state for `frontier` plus all positions reachable by deletions, and return its ID."""
        state: dict[_TriePosition, int] = {}
        while frontier:
            position, edits = frontier.pop()
            budget = self._budget_below[position.node]
            if edits < state.get(position, budget + 1):
                state[position] = edits
                if edits < budget and not position.owed:
                    frontier.extend(
                        (_TriePosition(child), edits + 1)
                        for child in self._children[position.node].values()
                    )

        state_id = self._numbers.setdefault(frozenset(state.items()), len(self._states))
        if state_id == len(self._states):
            candidates = [
                (self._terms_at.get(node, ()), edits)
                for (node, pending_letter), edits in state.items()
                if not pending_letter
            ]
            self._states.append(state)
            self._accepted.append(
                sorted(
                    (term, edits)
                    for terms, edits in candidates
                    for term in terms
                    if edits <= edit_budget(term)
                )
            )
        return state_id
