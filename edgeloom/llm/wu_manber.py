"""Multi-pattern search over a sequence of word ids (Wu and Manber, 1994)."""

from __future__ import annotations

import numpy as np

from edgeloom.llm.arrays import hash_rows, concat_ranges

# Words per segment. Each segment has its own cursor, and all cursors advance in one vectorized step.
_LANE = 256
_MAX_TABLE_BITS = 24


class PatternTable:
    """The shift table and suffix buckets for distinct, equal-length patterns, one per row."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(3, (self.length + 1) // 2)
        self._mask = (1 << min(_MAX_TABLE_BITS, patterns.size.bit_length() + 6)) - 1

        # For the block ending at a cursor, store the largest shift that cannot skip a match.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(self._mask + 1, max_shift, np.min_scalar_type(max_shift))
        words = patterns.ravel()
        ends = np.arange(self.length - 1, patterns.size, self.length)
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hash(words, ends - shift)] = shift

        keys = self._bucket_keys(words, ends)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match, including overlapping ones."""
        ends = self._possible_ends(words)
        keys = self._bucket_keys(words, ends)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, side="right") - bucket_starts
        starts = np.repeat(ends - self.length + 1, bucket_sizes)
        pattern_ids = self._by_bucket[concat_ranges(bucket_starts, bucket_sizes)]
        for offset in range(self.length):
            is_match = words[starts + offset] == self.patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def _possible_ends(self, words: np.ndarray) -> np.ndarray:
        cursors = np.arange(self.length - 1, len(words), _LANE)
        limits = np.minimum(cursors + _LANE, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hash(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _block_hash(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            hash_rows(*(words[ends - offset] for offset in range(self._block)))
            & self._mask
        )

    def _bucket_keys(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine the suffix block's hash with a prefix hash that subdivides large buckets."""
        prefix_hash = np.zeros(len(ends), np.int64)
        for offset in range(self._block, self.length):
            prefix_hash = hash_rows(prefix_hash + words[ends - offset])
        return self._block_hash(words, ends) << 32 | prefix_hash & 0xFFFFFFFF
