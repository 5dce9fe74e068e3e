"""Array building blocks for tasks: lists of unequal length, hashing, and the words of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 over the golden ratio: an odd multiplier that spreads consecutive numbers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Lists of unequal length, laid end to end. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        return cls.of_sizes(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The number of the list that each value is in."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def row(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def keep(self, wanted: np.ndarray) -> RaggedArray:
        """The same lists with only the values that a mask selects."""
        positions = np.flatnonzero(wanted)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, laid end to end."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut positions into consecutive runs, each of which costs less than ``budget`` without its last position."""
    spent = (np.cumsum(costs) - costs) // budget
    return pairwise([*np.flatnonzero(np.diff(spent, prepend=-1)).tolist(), len(costs)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the finalizer of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of texts without nulls, not copied."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def space_padded_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of texts, each between two spaces, so that no word runs from one text into the next."""
    return utf8_bytes(pc.binary_join_element_wise("", texts, "", " "))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position, the eight bytes from there on as one number, the first byte lowest."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> RaggedArray:
    """A 64-bit hash of each word of each text. A word is a run of bytes for which ``word_bytes`` is true."""
    data, offsets = space_padded_bytes(texts)
    inside = word_bytes.take(data)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[::2]
    lengths = edges[1::2] - edges[::2]
    # A word's hash is the sum over its eight-byte pieces, each scrambled with its distance from the word's end.
    counts = (lengths + 7) >> 3
    skipped = 8 * concat_ranges(np.zeros_like(counts), counts)
    remaining = (np.repeat(lengths, counts) - skipped).astype(np.uint64)
    pieces = sliding_uint64(data)[np.repeat(starts, counts) + skipped] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    hashes = np.add.reduceat(
        mix64(mix64(pieces) + remaining * GOLDEN_GAMMA), np.cumsum(counts) - counts
    )
    return RaggedArray(hashes, np.searchsorted(starts, offsets))
