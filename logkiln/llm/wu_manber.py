"""Wu-Manber (1994) multi-pattern search, using words as the alphabet.

The *shift table* gives, for a block of words, how far the search can skip before a pattern could end. Where the shift
is zero, a hash of that suffix block and the preceding words identifies a *bucket* of patterns. The tables record only
which buckets are occupied, not the patterns, so their size is bounded. Adding patterns only shortens shifts and yields
more candidate matches; the caller verifies each candidate against the patterns in its bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from logkiln.llm.texts import GOLDEN, ByteSpans, mix64

BLOCK_WORDS = 2
LANE_WORDS = 128
# Each table has 2^bits cells of eight bytes, so both together take at most 64 MB.
MIN_CELL_BITS, MAX_CELL_BITS = 14, 22

# A shift table cell has four slots, each a bitmask of the distances from a pattern's end at which a block occurs.
_DISTANCES = 16
_BITS_PER_BUCKET = 4


@dataclass(frozen=True)
class WuManber:
    """The layout of both tables in one cell array. Patterns only set bits, so tasks can populate it in parallel."""

    cell_bits: int

    @classmethod
    def for_patterns(cls, count: int, max_cell_bits: int = MAX_CELL_BITS) -> WuManber:
        return cls(min(max(count.bit_length() + 1, MIN_CELL_BITS), max_cell_bits))

    @property
    def size(self) -> int:
        return 2 << self.cell_bits

    def buckets(self, hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """Return the bucket hash of the ``length`` words ending at each index in ``ends`` (inclusive)."""
        block_size = min(BLOCK_WORDS, length)
        return self._suffixes(hashes, ends, length) ^ mix64(
            _hash_ending_at(hashes, ends - block_size, length - block_size) + GOLDEN
        )

    def entries(
        self, hashes: np.ndarray, ends: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell indices and bitmasks to set for the patterns of ``length`` words ending at ``ends``."""
        min_distances = np.full(len(hashes), _DISTANCES, np.uint64)
        for distance in reversed(range(self._longest_shift(length))):
            min_distances[ends - distance] = distance
        block_ends = np.flatnonzero(min_distances < _DISTANCES)
        slot_cells, offsets = self._slots(hashes, block_ends, length)
        bucket_cells, masks = self._marks(self.buckets(hashes, ends, length))
        return np.concatenate([slot_cells, bucket_cells]), np.concatenate(
            [1 << (offsets + min_distances[block_ends]), masks]
        )

    def search(
        self, cells: np.ndarray, words: ByteSpans, hashes: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the last word index of each ``length``-word match within a single text, plus a few false positives."""
        ends = self.stops(cells, hashes, length)
        ends = ends[words.owner[ends] == words.owner[ends - length + 1]]
        cell_indices, masks = self._marks(self.buckets(hashes, ends, length))
        return ends[cells[cell_indices] & masks == masks]

    def stops(self, cells: np.ndarray, hashes: np.ndarray, length: int) -> np.ndarray:
        """Return the word indices with zero shift, where a pattern may end. Scans lanes in lockstep, one cursor each."""
        cursors = np.arange(length - 1, len(hashes), LANE_WORDS)
        limits = np.minimum(cursors + LANE_WORDS, len(hashes))
        candidates = [cursors[:0]]
        while len(cursors):
            cell_indices, offsets = self._slots(hashes, cursors, length)
            distance_masks = cells[cell_indices] >> offsets | 1 << self._longest_shift(
                length
            )
            shifts = np.bitwise_count(~distance_masks & (distance_masks - 1))
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < limits
            cursors = cursors[in_lane]
            limits = limits[in_lane]
        return np.concatenate(candidates)

    @staticmethod
    def _longest_shift(length: int) -> int:
        return min(max(length - BLOCK_WORDS, 0) + 1, _DISTANCES)

    @staticmethod
    def _suffixes(hashes: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        return mix64(_hash_ending_at(hashes, ends, min(BLOCK_WORDS, length)) + length)

    def _slots(
        self, hashes: np.ndarray, ends: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        suffix_hashes = self._suffixes(hashes, ends, length)
        return (suffix_hashes >> (64 - self.cell_bits)).view(np.int64), (
            suffix_hashes & 3
        ) * _DISTANCES

    def _marks(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        masks = np.bitwise_or.reduce(
            [1 << (buckets >> 6 * i & 63) for i in range(_BITS_PER_BUCKET)]
        )
        return (buckets >> (64 - self.cell_bits) | 1 << self.cell_bits).view(
            np.int64
        ), masks


def _hash_ending_at(hashes: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    result = np.zeros(len(ends), np.uint64)
    for offset in range(count):
        result = (result + hashes[ends - offset]) * GOLDEN
    return result
