"""Vectorised shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from logkiln.llm.texts import (
    GOLDEN,
    Texts,
    counts_to_offsets,
    mix64,
    concat_ranges,
    rolling_hashes,
)

EMPTY_SLOT = np.iinfo(np.uint64).max
FRACTION_BITS = 40


def build_shingle_sets(
    texts: Texts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-text offsets and the sorted, distinct 64-bit hashes of each text's word shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words has one shingle of all its words.
    """
    words = texts.lower().words()
    counts = np.minimum(words.counts, np.maximum(words.counts - shingle_size + 1, 1))
    starts = concat_ranges(words.bounds[:-1], counts)
    shingles = rolling_hashes(
        words.hashes(),
        starts,
        np.minimum(starts + shingle_size, np.repeat(words.bounds[1:], counts)),
    )
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return counts_to_offsets(is_first)[offsets], shingles[is_first]


def compute_signatures(
    offsets: np.ndarray, elements: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return a signature of ``num_slots`` values for each set.

    The probability that two signatures match in a slot is the Jaccard similarity of their sets.

    Each element seeds a Fisher-Yates shuffle of the slots. Its hash value for a slot is the slot's rank in that
    permutation plus a random fraction, and each slot keeps the minimum. Because an element uses each rank only once,
    the slots are negatively correlated and the estimate has lower variance than with independent MinHashes. Ranks are
    processed in order, and a set stops early once all its slots are filled, since later ranks cannot lower a minimum.
    An empty set has ``EMPTY_SLOT`` in every slot.
    """
    set_sizes = np.diff(offsets)
    signatures = np.full((len(set_sizes), num_slots), EMPTY_SLOT, np.uint64)
    set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)

    # At rank 0 every permutation is the identity. Large sets finish here, so their permutations are never allocated.
    swap_indices, hashes = _draw_swap_and_hash(elements, 0, num_slots)
    np.minimum.at(signatures.reshape(-1), set_ids * num_slots + swap_indices, hashes)
    is_incomplete = (set_sizes > 0) & (signatures == EMPTY_SLOT).any(axis=1)
    is_active = is_incomplete[set_ids]
    elements = elements[is_active]
    set_ids = set_ids[is_active]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    perm_offsets = np.arange(len(elements)) * num_slots
    permutations[perm_offsets + swap_indices[is_active]] = 0

    for rank in range(1, num_slots):
        if not len(elements):
            break
        swap_indices, hashes = _draw_swap_and_hash(elements, rank, num_slots)
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + permutations[perm_offsets + swap_indices],
            hashes,
        )
        permutations[perm_offsets + swap_indices] = permutations[perm_offsets + rank]
        incomplete_sets = np.flatnonzero(is_incomplete)
        is_incomplete[incomplete_sets] = (
            signatures[incomplete_sets] == EMPTY_SLOT
        ).any(axis=1)
        is_active = is_incomplete[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        perm_offsets = perm_offsets[is_active]
    return signatures


def _draw_swap_and_hash(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index in ``[rank, num_slots)`` and its hash value for this rank."""
    random_bits = mix64(elements + np.uint64(int(GOLDEN) * (rank + 1) % 2**64))
    swap_indices = rank + (
        (random_bits >> FRACTION_BITS) * (num_slots - rank) >> (64 - FRACTION_BITS)
    ).view(np.int64)
    return swap_indices, (rank << FRACTION_BITS) | (
        random_bits & (2**FRACTION_BITS - 1)
    )


def compute_band_keys(signatures: np.ndarray, slots_per_band: int) -> np.ndarray:
    """Return each signature's LSH band keys: the hash of each band's slots combined with the band index."""
    band_starts = np.arange(0, signatures.size, slots_per_band)
    band_hashes = rolling_hashes(
        mix64(signatures.reshape(-1)), band_starts, band_starts + slots_per_band
    ).reshape(len(signatures), -1)
    return (band_hashes + np.arange(band_hashes.shape[1], dtype=np.uint64)).view(
        np.int64
    )
