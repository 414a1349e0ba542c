"""Hashing and ragged-array utilities for processing rows within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    offsets = sizes_to_offsets((ends - starts + 7) >> 3)
    span_ids = offsets_to_segment_ids(offsets)
    positions = (
        np.arange(0, 8 * len(span_ids), 8) + (starts - 8 * offsets[:-1])[span_ids]
    )
    remaining = ends[span_ids] - positions
    blocks = uint64_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
    prefix_sums = np.zeros(len(span_ids) + 1, np.uint64)
    np.cumsum(
        mix64(blocks + remaining.view(np.uint64) * GOLDEN_GAMMA), out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[offsets])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by start position."""
    if width == 1:
        return hashes
    half_hashes = hash_windows(hashes, (width + 1) // 2)
    shift = width // 2
    return mix64(half_hashes[:-shift] * GOLDEN_GAMMA + half_hashes[shift:])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the contiguous segments that make up ``values``. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative integers ascending and return them with their original indices.

    Packing each value and its index into one sort key is several times as fast as an argsort.
    """
    index_bits = len(values).bit_length()
    key_bits = int(values.max(initial=0)).bit_length() + index_bits
    if key_bits >= 64:
        indices = values.argsort(kind="stable")
        return values[indices].astype(np.int64), indices
    keys = values.astype(np.int32 if key_bits < 32 else np.int64)
    keys <<= index_bits
    indices = np.arange(len(keys), dtype=keys.dtype)
    keys |= indices
    keys.sort()
    np.bitwise_and(keys, 2**index_bits - 1, out=indices)
    keys >>= index_bits
    return keys.astype(np.int64, copy=False), indices.astype(np.int64, copy=False)


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of duplicates, excluding each value's first occurrence."""
    order = np.argsort(values)
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.minimum.reduceat(order, find_run_offsets(values[order])[:-1])] = (
        False
    )
    return is_duplicate


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices covering all items, each totaling at most ``limit`` plus one item."""
    for start, end in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, end)
