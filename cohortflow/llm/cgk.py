"""An LSH index for finding passages within a word-level edit distance of a bounded set of items.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each
step emits the current word, and a random bit derived from the step and the word decides whether to
advance. Two walks misaligned by an edit tend to resynchronise, so a small edit distance maps to a
small Hamming distance, which can be detected by sampling a few coordinates.

The hash functions and sampled coordinates repeat every ``PERIOD`` steps. An item therefore has one
key per period of its walk, and one pass over a text covers all item lengths at all positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cohortflow.llm.tokens import (
    GOLDEN_GAMMA,
    distinct,
    offsets,
    segment_ids,
    concat_ranges,
)

PERIOD = 16
SAMPLED_COORDINATES = 4

# Keys that sample fewer distinct positions of an item would cause too many collisions.
MIN_KEY_WORDS = 3

_TRIALS_PER_CLASS = 2000
_TRIAL_WORDS_PER_CLASS = 200_000
_MAX_REPETITIONS = 256
_FILTER_SLOTS_PER_KEY = 64
_MAX_CELLS = 2**20


@dataclass(frozen=True)
class Walk:
    """A random CGK embedding and the coordinates sampled from each period."""

    coins: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def draw(cls, rng: np.random.Generator) -> Walk:
        multipliers = rng.integers(0, 2**64, PERIOD, np.uint64) | np.uint64(1)
        return cls(
            multipliers, np.sort(rng.choice(PERIOD, SAMPLED_COORDINATES, replace=False))
        )

    def advance(
        self, words: np.ndarray, positions: np.ndarray, start: int, stop: int
    ) -> np.ndarray:
        """Return the walks' positions at step ``stop``, given ``positions`` at step ``start``."""
        for multiplier in self.coins[start:stop]:
            positions = positions + (
                (words.take(positions, mode="clip") * multiplier).view(np.int64) < 0
            )
        return positions

    def sampled_places(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Embed each string at 3 steps per word and return a row of sampled positions per period."""
        samples = [np.empty((0, SAMPLED_COORDINATES), np.int64)]
        positions = bounds[:-1]
        ends = bounds[1:]
        steps_left = 3 * np.diff(bounds)
        while len(positions):
            period_positions = []
            for start, stop in zip([0, *self.coordinates], [*self.coordinates, PERIOD]):
                positions = self.advance(words, positions, start, stop)
                period_positions.append(positions)
            samples.append(
                np.column_stack(period_positions[:-1])[period_positions[-2] < ends]
            )
            active = (positions < ends) & (steps_left > PERIOD)
            positions = positions[active]
            ends = ends[active]
            steps_left = steps_left[active] - PERIOD
        return np.concatenate(samples)


class HashTable:
    """One LSH repetition: the item keys for a single walk, sorted ascending."""

    def __init__(self, walk: Walk, words: np.ndarray, bounds: np.ndarray) -> None:
        positions = walk.sampled_places(words, bounds)
        positions = positions[
            np.count_nonzero(np.diff(positions), axis=1) + 1 >= MIN_KEY_WORDS
        ]
        prefixes = [words[positions[:, 0]]]
        for column in positions.T[1:]:
            prefixes.append(prefixes[-1] * GOLDEN_GAMMA + words[column])
        order = np.argsort(prefixes[-1])
        self.walk = walk
        self.prefixes = [prefix[order] for prefix in prefixes]
        self.anchors = positions[order, 0]

    def collisions(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start positions of matching keys in ``words`` and the items, in bounded batches.

        Walks from different windows are identical once they converge, so one walk per word,
        starting at the first sampled step, covers them all. A walk is pruned once its samples are
        not a prefix of any item key.
        """
        starts = positions = self._survivors(words, 0)
        keys, steps = words[starts], self.walk.coordinates
        for sample_idx in range(1, SAMPLED_COORDINATES):
            positions = self.walk.advance(
                words, positions, steps[sample_idx - 1], steps[sample_idx]
            )
            keys = keys * GOLDEN_GAMMA + words.take(positions, mode="clip")
            active = self._survivors(keys, sample_idx)
            starts = starts[active]
            positions = positions[active]
            keys = keys[active]
        first_match = np.searchsorted(self.prefixes[-1], keys)
        n_matches = np.searchsorted(self.prefixes[-1], keys, "right") - first_match
        for batch in _batch_slices(len(keys), n_matches.max(initial=1)):
            entries = concat_ranges(first_match[batch], n_matches[batch])
            yield np.repeat(starts[batch], n_matches[batch]), self.anchors[entries]

    def _survivors(self, keys: np.ndarray, sample_idx: int) -> np.ndarray:
        n_bits = (_FILTER_SLOTS_PER_KEY * len(self.anchors) + 1).bit_length()
        shift = np.uint64(64 - n_bits)
        prefix_filter = np.zeros(2**n_bits, np.bool_)
        prefix_filter[(self.prefixes[sample_idx] >> shift).view(np.int64)] = True
        return np.flatnonzero(prefix_filter.take((keys >> shift).view(np.int64)))


class CgkIndex:
    """An LSH index over items, given as word hashes delimited by the ``bounds`` offsets.

    Hash tables are added until every item has a key, so exact copies are always found, and until
    recall reaches ``target_recall`` on trial copies with the maximum allowed number of random
    edits. Short items are the hardest to find, so the target must be met in each length class
    (lengths within a factor of two).
    """

    def __init__(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        max_edit_ratio: float,
        target_recall: float,
        seed: int = 0,
    ) -> None:
        self.words = words
        self.bounds = bounds
        self.lengths = np.diff(bounds)
        self.item_of = segment_ids(self.lengths)
        self.max_edits = np.floor(self.lengths * max_edit_ratio + 1e-9).astype(np.int64)
        self.length_class = np.unique(
            np.floor(np.log2(self.lengths)), return_inverse=True
        )[1]
        self.tables: list[HashTable] = []
        self._add_tables(target_recall, np.random.default_rng(seed))

    def search(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each item's best match in each text as (text, item, edits, start, end) rows."""
        matches = [np.empty((0, 5), np.int64)]
        candidates = self._candidates(words, bounds)
        classes = self.length_class[candidates[:, 0]]
        for group in (
            candidates[classes == class_id] for class_id in distinct(classes)
        ):
            for batch in _batch_slices(len(group), 2 * self.lengths[group[:, 0]].max()):
                matches.append(self._verify(group[batch], words, bounds))
        sorted_matches = np.unique(np.concatenate(matches), axis=0)
        return sorted_matches[
            np.unique(sorted_matches[:, :2], axis=0, return_index=True)[1]
        ]

    def _candidates(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return distinct candidates as (item, text, estimated window start) rows."""
        margin = self.lengths.max()
        shape = len(self.bounds), len(bounds), len(words) + margin
        flat_indices = np.empty(0, np.int64)
        for table in self.tables:
            for positions, anchors in table.collisions(words):
                items = self.item_of[anchors]
                texts = np.searchsorted(bounds, positions, "right") - 1
                starts = positions - (anchors - self.bounds[items])
                new_indices = np.ravel_multi_index(
                    (items, texts, starts + margin), shape
                )
                flat_indices = distinct(np.concatenate([flat_indices, new_indices]))
        return np.column_stack(np.unravel_index(flat_indices, shape)) - [0, 0, margin]

    def _verify(
        self, candidates: np.ndarray, words: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Align each item with its window, padded for shifts from edits and clipped to the text."""
        items, texts, starts = candidates.T
        lengths = self.lengths[items]
        padding = 2 * self.max_edits[items]
        starts = np.maximum(starts - padding, bounds[texts])
        window_lengths = np.minimum(lengths + 2 * padding, bounds[texts + 1] - starts)
        patterns = _to_padded_matrix(self.words, self.bounds[items], lengths)
        rows, edits, match_starts, match_ends = closest_substrings(
            patterns,
            lengths,
            _to_padded_matrix(words, starts, window_lengths),
            self.max_edits[items],
        )
        shift = (starts - bounds[texts])[rows]
        return np.column_stack(
            [texts[rows], items[rows], edits, shift + match_starts, shift + match_ends]
        )

    def _add_tables(self, target_recall: float, rng: np.random.Generator) -> None:
        originals = self._trial_items(rng)
        copies = [self._edited_copy(item, rng) for item in originals]
        trial_words = np.concatenate(copies)
        trial_ids = segment_ids([len(copy) for copy in copies])
        found = np.zeros(len(copies), np.bool_)
        has_key = np.zeros(len(self.lengths), np.bool_)
        classes = self.length_class[originals]
        recall = 0.0
        while recall < target_recall or not has_key.all():
            if len(self.tables) == _MAX_REPETITIONS:
                raise ValueError(f"recall stays at {recall:.3f}; allow fewer edits")
            table = HashTable(Walk.draw(rng), self.words, self.bounds)
            self.tables.append(table)
            has_key[self.item_of[table.anchors]] = True
            for positions, anchors in table.collisions(trial_words):
                trials = trial_ids[positions]
                found[trials[originals[trials] == self.item_of[anchors]]] = True
            recall = (np.bincount(classes, found) / np.bincount(classes)).min()

    def _trial_items(self, rng: np.random.Generator) -> np.ndarray:
        samples = []
        for class_id in distinct(self.length_class):
            items = rng.choice(
                np.flatnonzero(self.length_class == class_id), _TRIALS_PER_CLASS
            )
            samples.append(
                items[offsets(self.lengths[items])[:-1] < _TRIAL_WORDS_PER_CLASS]
            )
        return np.concatenate(samples)

    def _edited_copy(self, item: int, rng: np.random.Generator) -> np.ndarray:
        """Copy the item with its maximum number of random deletions, substitutions or insertions."""
        edit_positions = rng.choice(
            self.lengths[item], self.max_edits[item], replace=False
        )
        repeats = np.ones(self.lengths[item], np.int64)
        repeats[edit_positions] = rng.integers(0, 3, len(edit_positions))
        copy = np.repeat(self.words[self.bounds[item] : self.bounds[item + 1]], repeats)
        new_word_positions = offsets(repeats)[
            edit_positions[repeats[edit_positions] > 0]
        ]
        copy[new_word_positions] = rng.integers(
            0, 2**64, len(new_word_positions), np.uint64
        )
        return copy


def closest_substrings(
    patterns: np.ndarray,
    lengths: np.ndarray,
    windows: np.ndarray,
    max_edits: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return (row, edits, start, end) for windows that contain their pattern within ``max_edits``.

    Computes the semi-global edit distance table (free start and end), vectorised over all rows.
    Each cell stores ``edits * edit_cost + start``, so the minimum also encodes where its alignment
    starts.
    """
    edit_cost = windows.shape[1] + 1
    rows = np.arange(len(windows))
    columns = np.arange(edit_cost)
    costs = np.tile(columns, (len(windows), 1))
    for position in range(patterns.shape[1]):
        diagonal_costs = costs[:, :-1] + edit_cost * (
            windows[rows] != patterns[rows, position, None]
        )
        next_costs = costs + edit_cost
        np.minimum(next_costs[:, 1:], diagonal_costs, out=next_costs[:, 1:])
        next_costs = (
            np.minimum.accumulate(next_costs - edit_cost * columns, axis=1)
            + edit_cost * columns
        )
        costs = np.where(position < lengths[rows, None], next_costs, costs)
        within_budget = costs.min(axis=1) // edit_cost <= max_edits[rows]
        rows = rows[within_budget]
        costs = costs[within_budget]
        if not len(rows):
            break
    edits, starts = np.divmod(costs.min(axis=1), edit_cost)
    return rows, edits, starts, costs.argmin(axis=1)


def _to_padded_matrix(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return slices of ``words`` as the rows of a zero-padded matrix."""
    columns = np.arange(lengths.max())
    in_bounds = columns < lengths[:, None]
    return np.where(in_bounds, words.take(starts[:, None] + columns, mode="clip"), 0)


def _batch_slices(n_rows: int, cells_per_row: int) -> Iterator[slice]:
    batch_size = max(_MAX_CELLS // max(cells_per_row, 1), 1)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))
