"""Relative Lempel-Ziv parsing of excerpts against one reference block (based on Kuruppu, Puglisi and Zobel)."""

import numpy as np

from hubbub.llm.arrays import counts_to_offsets, interval_mask, expand, find_true_runs


class ReferenceBlock:
    """Concatenated excerpts indexed by a suffix array. Each is parsed against all other positions in the block.

    ``word_ids`` holds the words of all excerpts and ``lengths`` their word counts. ``twin`` flags
    excerpts that have exact duplicates, of which only one copy is stored.
    """

    def __init__(self, word_ids: np.ndarray, lengths: np.ndarray, twin: np.ndarray):
        self._starts = counts_to_offsets(lengths + 1)[:-1]
        self._ends = self._starts + lengths
        self._twin = twin
        self._owner = np.repeat(np.arange(len(lengths)), lengths + 1)
        # Append a unique separator to each excerpt so that matches cannot cross excerpt boundaries.
        separators = -1 - np.arange(len(lengths))
        self._ranks = _prefix_doubling_ranks(
            np.insert(word_ids.astype(np.int64), np.cumsum(lengths), separators)
        )
        self._suffixes = np.empty(len(self._owner), np.int64)
        self._suffixes[self._ranks[-1]] = np.arange(len(self._owner))

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the longest match length, in words, at each position. The best match is adjacent in the suffix array."""
        ranks = self._ranks[-1][positions]
        excerpt_indices = self._owner[positions]
        prev_lcp, next_lcp = (
            self._common(positions, self._suffixes.take(ranks + step, mode="wrap"))
            for step in (-1, 1)
        )
        return np.where(
            self._twin[excerpt_indices],
            self._ends[excerpt_indices] - positions,
            np.maximum(prev_lcp, next_lcp),
        )

    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of the greedy LZ factors.

        Each factor is the longest match starting where the previous one ended. An unmatched word
        forms its own factor. Parsing is vectorized across all excerpts.
        """
        starts, ends, positions = [], [], self._starts
        while len(positions):
            factor_ends = positions + np.maximum(self.longest_match(positions), 1)
            starts.append(positions)
            ends.append(factor_ends)
            positions = factor_ends[factor_ends < self._ends[self._owner[positions]]]
        return np.concatenate(starts), np.concatenate(ends)

    def duplicate_spans(
        self, min_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``(excerpt, start, end)`` spans covered by matches of at least ``min_words`` (must be >= 2)."""
        starts, ends = self.factors()
        is_long = ends - starts >= min_words
        crossing_starts, crossing_ends = self._across_boundaries(
            starts, ends, min_words
        )
        spans = np.concatenate([starts[is_long], crossing_starts]), np.concatenate(
            [ends[is_long], crossing_ends]
        )
        merged_starts, merged_ends = find_true_runs(
            interval_mask(len(self._owner), *spans)
        )
        excerpt_indices = self._owner[merged_starts]
        return (
            excerpt_indices,
            merged_starts - self._starts[excerpt_indices],
            merged_ends - self._starts[excerpt_indices],
        )

    def _across_boundaries(
        self, starts: np.ndarray, ends: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find long matches that greedy parsing misses because they start inside a factor and cross its end.

        No match starting inside a factor extends further than the one starting at its last word, so
        that match determines which boundaries and start positions need to be checked.
        """
        max_ends = ends - 1 + self.longest_match(ends - 1)
        max_starts = np.minimum(ends - 1, max_ends - min_words)
        factor_indices, offsets = expand(
            np.where(max_ends > ends, np.maximum(max_starts - starts, 0), 0)
        )
        positions = starts[factor_indices] + 1 + offsets
        lengths = self.longest_match(positions)
        return (
            positions[lengths >= min_words],
            (positions + lengths)[lengths >= min_words],
        )

    def _common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        prefix_length = np.zeros(len(left), np.int64)
        for level in reversed(range(len(self._ranks) - 1)):
            ranks = self._ranks[level]
            prefix_length += (
                ranks[left + prefix_length] == ranks[right + prefix_length]
            ) * (1 << level)
        return prefix_length


def _prefix_doubling_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank all suffixes by their first 1, 2, 4, ... symbols, until the ranks are unique."""
    levels, keys = [], symbols
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        prefix_length = 1 << len(levels)
        levels.append(ranks)
        if len(unique_keys) == len(symbols):
            return levels
        keys = ranks * (len(unique_keys) + 1)
        keys[:-prefix_length] += ranks[prefix_length:] + 1
