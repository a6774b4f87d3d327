"""Wu-Manber multi-pattern search over word ids, vectorized across segments (lanes) of the text."""

import numpy as np

from rotorline.llm.arrays import lengths_to_offsets

_MAX_BLOCK = 3
_LANE_SIZE = 256
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Searches sequences for one or more equal-length patterns, given as rows of ``patterns``.

    The shift table maps the hash of a window's suffix block to the distance the window can advance
    before that block could align with a pattern. When the shift is zero, the window is compared
    against the patterns with the same suffix hash.
    """

    def __init__(self, patterns: np.ndarray):
        self.width = patterns.shape[1]
        self._patterns = patterns
        self._block = min(self.width, _MAX_BLOCK)
        self._table_bits = max(12, (16 * len(patterns)).bit_length())

        max_shift = self.width - self._block + 1
        words = patterns.ravel()
        ends = np.arange(1, len(patterns) + 1) * self.width - 1
        self._shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(self.width)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hashes(words, ends - shift)] = shift

        suffix_hashes = self._block_hashes(words, ends)
        self._bucketed = np.argsort(suffix_hashes).astype(np.int32)
        self._suffixes, bucket_sizes = np.unique(suffix_hashes, return_counts=True)
        self._buckets = lengths_to_offsets(bucket_sizes)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlaps."""
        ends = self._stops(words)
        buckets = np.searchsorted(self._suffixes, self._block_hashes(words, ends))
        cursors = self._buckets[buckets]
        limits = self._buckets[buckets + 1]
        starts = ends - self.width + 1
        matches = [np.empty((2, 0), np.int64)]
        while len(starts):
            candidates = np.stack([starts, self._bucketed[cursors]])
            candidates = candidates[
                :, words[starts] == self._patterns[candidates[1], 0]
            ]
            windows = words[candidates[0, :, None] + np.arange(self.width)]
            matches.append(
                candidates[:, (windows == self._patterns[candidates[1]]).all(axis=1)]
            )
            has_next = cursors + 1 < limits
            starts = starts[has_next]
            cursors = cursors[has_next] + 1
            limits = limits[has_next]
        return tuple(np.hstack(matches))

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Return the end positions of zero-shift windows, advancing all lane cursors together."""
        cursors = np.arange(self.width - 1, len(words), _LANE_SIZE)
        limits = np.minimum(cursors + _LANE_SIZE, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidate_ends)

    def _block_hashes(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (hashes + words[ends - offset].astype(np.uint64)) * _MULTIPLIER
        return (hashes >> (64 - self._table_bits)).astype(np.int64)
