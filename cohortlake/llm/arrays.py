"""NumPy and Arrow array helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Values per block, small enough to stay in the CPU cache across several operations.
_BLOCK_VALUES = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = np.empty_like(values)
    for start in range(0, len(values), _BLOCK_VALUES):
        source = values[start : start + _BLOCK_VALUES]
        block = mixed[start : start + _BLOCK_VALUES]
        np.bitwise_xor(source, source >> 30, out=block)
        block *= _MULTIPLIERS[0]
        block ^= block >> 27
        block *= _MULTIPLIERS[1]
        block ^= block >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_bounds(sorted_values)[:-1]]


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted values of a 64-bit integer array.

    ``sort`` is several times faster than ``argsort``, so each index is packed into the low bits of
    its value. A second sort fixes the order of the few values that differ only in those bits.
    """
    if len(values) < 2:
        return np.arange(len(values)), values
    min_value = values.min()
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = (values - min_value).view(np.uint64)
    packed <<= 64 - max((int(values.max()) - int(min_value)).bit_length(), 1)
    packed &= ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        order = order[np.argsort(sorted_values, kind="stable")]
        sorted_values = values[order]
    return order, sorted_values


class Groups:
    """The elements of an array of 64-bit integers, grouped by value.

    ``keys`` holds the distinct values in ascending order, ``of`` holds each element's group index,
    and ``sample`` holds the index of one representative element per group.
    """

    def __init__(self, values: np.ndarray):
        order, sorted_values = _sort_with_indices(values)
        is_group_start = np.ones(len(values), bool)
        np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_group_start[1:])
        group_starts = np.flatnonzero(is_group_start)
        self.keys = sorted_values[group_starts]
        self.sample = order[group_starts]
        is_group_start[:1] = False
        self.of = np.empty(len(values), np.intp)
        self.of[order] = np.cumsum(is_group_start, dtype=np.int32)

    def __len__(self) -> int:
        return len(self.keys)

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum integer or boolean values per group."""
        sums = np.zeros(len(self), np.int64)
        np.add.at(sums, self.of, values.astype(np.int64, copy=False))
        return sums

    def min(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum value per group."""
        minimums = values[self.sample]
        np.minimum.at(minimums, self.of, values)
        return minimums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``max_bytes`` in a text column."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_bounds(lengths_to_offsets(sizes)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)
