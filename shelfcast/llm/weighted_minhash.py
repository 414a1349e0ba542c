"""Improved consistent weighted sampling (Ioffe, 2010) and weighted Jaccard similarity.

The probability that two vectors produce the same sample equals their weighted Jaccard similarity:
the sum of the per-shingle minimum weights divided by the sum of the per-shingle maximum weights.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    offsets_to_segment_ids,
    segment_indices,
    segment_sums,
)
from shelfcast.llm.texts import MEGABYTE, split_batches, get_bytes_and_offsets

_SAMPLING_BYTES = MEGABYTE // 8


class SparseVectors(NamedTuple):
    """A batch of non-empty sparse vectors in CSR layout, with row offsets in ``bounds``."""

    shingles: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def read_vectors(rows: pa.RecordBatch) -> SparseVectors:
    """Decode sparse vectors from the binary ``shingles`` and ``weights`` columns."""
    (shingles, byte_offsets), (weights, _) = get_bytes_and_offsets(
        rows["shingles"]
    ), get_bytes_and_offsets(rows["weights"])
    return SparseVectors(
        shingles.view(np.uint64), weights.view(np.float64), byte_offsets // 8
    )


def compute_signatures(vectors: SparseVectors, num_samples: int) -> np.ndarray:
    """Return a hash of the selected shingle and its quantized weight for each sample and vector."""
    log_weights = np.log(vectors.weights).astype(np.float32)
    starts = vectors.bounds[:-1]
    vector_ids = offsets_to_segment_ids(vectors.bounds)
    samples = np.empty((num_samples, len(starts)), np.uint64)
    seeds = (
        mix64(np.arange(1, 5 * num_samples + 1, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(num_samples, 5, 1)
    )
    keys = mix64(vectors.shingles).astype(np.uint32)
    for sample_index in range(num_samples):
        u1, u2, u3, u4, shifts = _hash_to_uniform(keys ^ seeds[sample_index])
        step_sizes = -np.log(u1 * u2)
        log_scales = np.log(-np.log(u3 * u4))
        quantized_weights = np.floor(log_weights / step_sizes + shifts)
        scores = log_scales - step_sizes * (quantized_weights - shifts + 1)
        min_indices = np.flatnonzero(
            scores == np.minimum.reduceat(scores, starts).take(vector_ids)
        )
        selected = min_indices[np.searchsorted(min_indices, starts)]
        selected_weights = quantized_weights[selected].astype(np.int64).view(np.uint64)
        samples[sample_index] = (
            vectors.shingles[selected] + selected_weights * GOLDEN_GAMMA
        )
    return mix64(samples)


def band_buckets(bands: int, samples_per_band: int, rows: pa.Table) -> pa.Array:
    """Return each vector's LSH bucket keys, computed by hashing each band's index and samples."""
    chunks = [np.empty(0, np.uint64)]
    for batch in split_batches(iter(rows.to_batches()), "shingles", _SAMPLING_BYTES):
        signatures = compute_signatures(read_vectors(batch), bands * samples_per_band)
        keys = np.arange(bands, dtype=np.uint64)[:, None]
        for row in signatures.reshape(samples_per_band, bands, -1):
            keys = mix64(keys * GOLDEN_GAMMA + row)
        chunks.append(keys.T.ravel())
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * bands
    return pa.ListArray.from_arrays(offsets, np.concatenate(chunks).view(np.int64))


class WeightedJaccardScorer:
    """Computes exact weighted Jaccard similarities within a batch of vectors."""

    def __init__(self, vectors: SparseVectors) -> None:
        unique_shingles, self._kinds = np.unique(vectors.shingles, return_inverse=True)
        self._weights = vectors.weights
        self._bounds = vectors.bounds
        self._sizes, self._totals = np.diff(self._bounds), segment_sums(
            self._weights, self._bounds
        )
        self._spread = np.zeros(len(unique_shingles))

    def similarities(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the similarity of the query vector to each candidate, all given by index."""
        query_slice = slice(self._bounds[query], self._bounds[query + 1])
        sizes = self._sizes[candidates]
        candidate_entries = segment_indices(self._bounds[candidates], sizes)
        self._spread[self._kinds[query_slice]] = self._weights[query_slice]
        min_weights = np.minimum(
            self._spread[self._kinds[candidate_entries]],
            self._weights[candidate_entries],
        )
        self._spread[self._kinds[query_slice]] = 0
        intersections = segment_sums(min_weights, sizes_to_offsets(sizes))
        return intersections / (
            self._totals[query] + self._totals[candidates] - intersections
        )


def _hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    """Map each 32-bit key to a float in the open interval (0, 1) with the MurmurHash3 finalizer."""
    keys ^= keys >> np.uint32(16)
    keys *= np.uint32(0x85EBCA6B)
    keys ^= keys >> np.uint32(13)
    keys *= np.uint32(0xC2B2AE35)
    odd_values = (keys >> np.uint32(8)) | np.uint32(1)
    return odd_values.view(np.int32).astype(np.float32) * np.float32(2**-24)
