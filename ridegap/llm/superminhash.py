"""Vectorized shingling and SuperMinHash signatures (Ertl, *SuperMinHash*, 2017) for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridegap.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    hash_words,
    mix64,
    concat_ranges,
    split_by_budget,
)

_NOT_SPACE = ~np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
_UNSET = np.iinfo(np.uint64).max
# Each element needs its own permutation of the slots, so cap the batch size to bound memory use.
_ELEMENTS_AT_ONCE = 1 << 16


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    Texts are split on ASCII whitespace and only ASCII letters are lowercased. A text with fewer than
    ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    words = hash_words(pc.ascii_lower(texts), _NOT_SPACE)
    counts = np.maximum(words.sizes - shingle_size + 1, words.sizes > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * GOLDEN_GAMMA + words.values.take(
            starts + offset, mode="clip"
        ) * (starts + offset < text_ends)
    shingles = RaggedArray.of_sizes(mix64(hashes), counts)
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = np.ones(len(starts), bool)
    is_first_occurrence[1:] = (shingles.values[1:] != shingles.values[:-1]) | (
        text_ends[1:] != text_ends[:-1]
    )
    return shingles.keep(is_first_occurrence)


def _update_minima(
    minima: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update the signatures in ``minima`` in place. ``set_ids`` maps each element to its set.

    Each element seeds a Fisher-Yates shuffle of the slots, and the slot at each rank gets the candidate
    value ``rank + fraction``. A set terminates early once all its slot values are below the next rank.
    """
    size = minima.shape[1]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
    )
    offsets = np.arange(len(elements)) * size
    active_sets, counts = np.unique(set_ids, return_counts=True)
    for rank, salt in enumerate(np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA):
        hashes = mix64(elements + salt)
        swap_idx = (
            offsets + rank + ((hashes >> 32) * (size - rank) >> 32).view(np.int64)
        )
        slots = permutations[swap_idx]
        permutations[swap_idx] = permutations[offsets + rank]
        candidates = (hashes & 0xFFFFFFFF) + (rank << 32)
        np.minimum.at(
            minima.reshape(-1),
            np.repeat(active_sets * size, counts) + slots,
            candidates,
        )

        is_active = minima[active_sets].max(axis=1) >> 32 > rank
        if not is_active.any():
            return
        if not is_active.all():
            mask = np.repeat(is_active, counts)
            elements = elements[mask]
            offsets = offsets[mask]
            active_sets = active_sets[is_active]
            counts = counts[is_active]


def compute_signatures(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` values for each set.

    The probability that two signatures match in a given slot equals the Jaccard similarity of their sets.
    """
    minima = np.full((len(sets.sizes), size), _UNSET)
    set_ids = sets.owners
    for start_set, end_set in split_by_budget(sets.sizes, _ELEMENTS_AT_ONCE // 2):
        for start in range(
            sets.offsets[start_set], sets.offsets[end_set], _ELEMENTS_AT_ONCE
        ):
            batch = slice(start, min(start + _ELEMENTS_AT_ONCE, sets.offsets[end_set]))
            _update_minima(minima, sets.values[batch], set_ids[batch])
    return minima


def band_keys(sets: RaggedArray, num_bands: int, band_size: int) -> np.ndarray:
    """Compute ``num_bands`` LSH keys per set. Two sets share a key if their signatures match across that band."""
    size = num_bands * band_size
    slot_hashes = mix64(
        compute_signatures(sets, size) + np.arange(size, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return slot_hashes.reshape(-1, num_bands, band_size).sum(axis=2).view(np.int64)
