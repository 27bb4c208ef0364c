"""Fuzzy matching of words against a lexicon.

The Levenshtein automata of all terms are intersected with the lexicon's trie. Each resulting state
is the set of trie nodes reachable from the input so far, each with its minimum edit count. States
and transitions are built lazily and cached, so once the cache is warm a word costs one dictionary
lookup per character, regardless of the lexicon's size.

An edit is an insertion, deletion, substitution or transposition of adjacent characters (Schulz and
Mihov, "Fast String Correction with Levenshtein Automata", 2002).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

STEM_MARK = "*"

_MAX_CACHED_STATES = 50_000

# A pending transposition: the character that completes it, and the resulting node and edit count.
_Transposition = tuple[str, int, int]


@dataclass(slots=True)
class _State:
    """Trie nodes with their edit counts, pending transpositions, the best match and transitions."""

    nodes: tuple[tuple[int, int], ...]
    swaps: frozenset[_Transposition]
    match: tuple[int, int] | None
    following: dict[str, _State] = field(default_factory=dict)


class LexiconAutomaton:
    """Matches words against terms, each with its own maximum edit distance.

    A term ending in ``STEM_MARK`` is treated as a prefix, so it matches words with any suffix.
    """

    def __init__(self, terms: Sequence[tuple[str, int]]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._reach = [max((max_edits for _, max_edits in terms), default=0)]
        self._ends: dict[int, tuple[int, int]] = {}
        self._stems: set[int] = set()
        for term_idx, (term, max_edits) in enumerate(terms):
            node = 0
            for char in term:
                node = self._children[node].setdefault(char, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._reach.append(0)
                self._reach[node] = max(self._reach[node], max_edits)
            self._ends.setdefault(node, (term_idx, max_edits))
            if term.endswith(STEM_MARK):
                self._stems.add(node)
        self._forget_states()

    def match(self, word: str) -> tuple[int, int] | None:
        """Return (edit distance, term index) of the best match, or None. Ties go to the first term."""
        if len(self._states) > _MAX_CACHED_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._follow(state, char)
            if not state.nodes:
                return None
        return state.match

    def _forget_states(self) -> None:
        self._states: dict[tuple, _State] = {}
        start_nodes: dict[int, int] = {}
        self._enter(start_nodes, 0, 0)
        self._start = self._state_of(start_nodes)

    def _follow(self, state: _State, char: str) -> _State:
        """Build and cache the transition on ``char``.

        The character may be consumed as a match, insertion, substitution or transposition.
        """
        reachable: dict[int, int] = {}
        for expected_char, node, edits in state.swaps:
            if char == expected_char:
                self._enter(reachable, node, edits)
        for node, edits in state.nodes:
            children = self._children[node]
            if char in children:
                self._enter(reachable, children[char], edits)
            if node in self._stems:
                self._enter(reachable, node, edits)
            if edits < self._reach[node]:
                for next_node in (node, *children.values()):
                    self._enter(reachable, next_node, edits + 1)
        state.following[char] = self._state_of(
            reachable, self._swaps_begun(state, char)
        )
        return state.following[char]

    def _swaps_begun(self, state: _State, char: str) -> Iterator[_Transposition]:
        """Yield pending transpositions where ``char`` matches a term's character after next."""
        for node, edits in state.nodes:
            if edits < self._reach[node]:
                for skipped_char, child in self._children[node].items():
                    grandchild = self._children[child].get(char)
                    if grandchild is not None and edits < self._reach[grandchild]:
                        yield skipped_char, grandchild, edits + 1

    def _enter(self, reachable: dict[int, int], node: int, edits: int) -> None:
        """Add a node and its epsilon closure (deletions and ``STEM_MARK``) to ``reachable``."""
        if edits < reachable.get(node, self._reach[node] + 1):
            reachable[node] = edits
            children = self._children[node]
            if STEM_MARK in children:
                self._enter(reachable, children[STEM_MARK], edits)
            if edits < self._reach[node]:
                for child in children.values():
                    self._enter(reachable, child, edits + 1)

    def _state_of(
        self, reachable: dict[int, int], transpositions: Iterable[_Transposition] = ()
    ) -> _State:
        nodes = tuple(sorted(reachable.items()))
        key = (nodes, frozenset(transpositions))
        if key not in self._states:
            terminals = (
                (edits, *self._ends[node])
                for node, edits in nodes
                if node in self._ends
            )
            matches = (
                (edits, term_idx)
                for edits, term_idx, max_edits in terminals
                if edits <= max_edits
            )
            self._states[key] = _State(*key, min(matches, default=None))
        return self._states[key]
