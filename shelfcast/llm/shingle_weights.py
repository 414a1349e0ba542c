"""TF-IDF vectors of word shingles, with document frequencies computed over the whole corpus.

Distinct texts are partitioned into *blocks* and shingles into hash *ranges*, both of a fixed size.
Each block sends its partial counts to each range and receives the global counts that exceed them.
A shingle present in every text therefore costs one entry per block, and no text is shuffled twice.

A group of near duplicates counts as one document; otherwise, the larger the group, the less its
common shingles would weigh relative to its edits. A second aggregation therefore sums *shares*
(fractional document counts): a text counts as ``1 / n`` of a document, for the largest ``n`` such
that over a third of its shingles each occur in at least ``n`` texts. A passage that makes up a
smaller part of many texts still counts once per text.

Shingles unique to one text cannot match anything, so they are merged into a single shingle with
their total weight, which preserves all weighted Jaccard similarities. A text is pruned if so much
of its weight is unique that it cannot reach the threshold with any other text.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    find_run_offsets,
    mix64,
    offsets_to_segment_ids,
    segment_indices,
    segment_sums,
    hash_windows,
)
from shelfcast.llm.texts import (
    MEGABYTE,
    Batches,
    split_batches,
    to_binary_column,
    find_words,
    get_bytes_and_offsets,
)

_VECTORS_SCHEMA = "node long, digest binary, size long, shingles binary, weights binary, buckets array<long>"
BLOCK_BYTES = 4 * MEGABYTE
_TEXT_OVERHEAD = 64
# Hash bytes needed to distinguish up to a million shingles within a range.
_KEY_BYTES = 6
# A node id packs the mean IDF of the text's shingles, its block id and its index in the block.
_PLACE_BITS = 22
_BLOCK_BITS = 28
_WEIGHT_STEPS = 256
# Sparse encoding: counts other than 1 are sent as (key index, count) pairs.
_COUNT_DTYPE = np.dtype([("place", "<u4"), ("count", "<i8")])
_COUNT_BITS = 40
# Shares are fixed-point integers, so that their sums do not depend on how texts are partitioned.
_DOCUMENT_SHARE_SCALE = 2**30


class _ShingleBlock(NamedTuple):
    """An inverted index from shingles to a block's distinct texts.

    Attributes:
        digests: Text digests, sorted ascending.
        shingles: Distinct shingle hashes, sorted ascending.
        bounds: Offsets of each shingle's postings in ``texts`` and ``frequencies``.
    """

    digests: pa.Array
    shingles: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray
    frequencies: np.ndarray


def build_weighted_vectors(
    texts: DataFrame,
    n_distinct_texts: int,
    distinct_bytes: int,
    shingle_words: int,
    threshold: float,
    bucket_fn: Callable[[pa.Table], pa.Array],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Build the vector and LSH ``buckets`` of each text that could reach ``threshold`` with another.

    ``texts`` must have ``digest`` and ``text`` columns. A shingle's weight is its term frequency
    times ``1 + ln((1 + n_distinct_texts) / (1 + doc_freq))``, where ``doc_freq`` is the rounded sum
    of the shares of the texts containing it, and at least 1. A shingle is ``shingle_words``
    lowercased words, or all the words of a shorter text.

    ``shingles`` and ``weights`` hold 64-bit hashes and doubles. ``node`` ids are ordered by mean
    IDF, so the lowest id in a group of near duplicates is its most representative text.
    """
    n_partitions = max(
        1, math.ceil((distinct_bytes + _TEXT_OVERHEAD * n_distinct_texts) / block_bytes)
    )
    blocks = (
        texts.select("digest", "text")
        .mapInArrow(_hash_words, "digest binary, words binary")
        .withColumn("block", pmod(xxhash64("digest"), lit(n_partitions)))
        .repartition("block")
        .groupBy("block")
    )

    def count_shingles(rows: pa.Table) -> pa.Table:
        return _count_block_shingles(rows, shingle_words, n_partitions)

    def compute_shares(rows: pa.Table, global_stats: pa.Table) -> pa.Table:
        return _compute_block_shares(rows, global_stats, shingle_words, n_partitions)

    def build_vectors(rows: pa.Table, global_stats: pa.Table) -> pa.Table:
        vectors = _build_block_vectors(
            rows, global_stats, shingle_words, n_partitions, n_distinct_texts, threshold
        )
        return vectors.append_column("buckets", bucket_fn(vectors))

    partial_counts = blocks.applyInArrow(
        count_shingles, "range long, sender long, keys binary, counts binary"
    )
    global_counts = partial_counts.groupBy("range").applyInArrow(
        _totals, "range long, sender long, counts binary"
    )
    shares_schema = "range long, sender long, counts binary, shares binary"
    partial_shares = blocks.cogroup(global_counts.groupBy("sender")).applyInArrow(
        compute_shares, f"{shares_schema}, keys binary"
    )
    global_shares = partial_shares.groupBy("range").applyInArrow(
        _aggregate_shares, shares_schema
    )
    return blocks.cogroup(global_shares.groupBy("sender")).applyInArrow(
        build_vectors, _VECTORS_SCHEMA
    )


def _deduplicate_by_digest(
    rows: pa.RecordBatch | pa.Table,
) -> pa.RecordBatch | pa.Table:
    return rows.take(pc.index_in(rows["digest"].unique().sort(), rows["digest"]))


def _hash_words(batches: Batches) -> Batches:
    for batch in split_batches(map(_deduplicate_by_digest, batches), "text"):
        words = find_words(pc.utf8_lower(batch["text"]))
        hashes = to_binary_column(words.hashes.astype(np.uint32), words.bounds)
        yield pa.record_batch({"digest": batch["digest"], "words": hashes})


def _read_block(rows: pa.Table, shingle_words: int) -> _ShingleBlock:
    rows = _deduplicate_by_digest(rows)
    data, byte_offsets = get_bytes_and_offsets(rows["words"].combine_chunks())
    word_hashes = data.view(np.uint32)
    word_counts = np.diff(byte_offsets) // word_hashes.itemsize
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, shingle_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[segment_indices(padded_offsets[:-1], word_counts)] = word_hashes
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    hashes = hash_windows(mix64(padded), shingle_words)[
        segment_indices(padded_offsets[:-1], shingle_counts)
    ]

    order = np.argsort(hashes)
    hashes = hashes[order]
    shingle_offsets = find_run_offsets(hashes)
    postings = (
        offsets_to_segment_ids(shingle_offsets) << _PLACE_BITS
    ) | offsets_to_segment_ids(sizes_to_offsets(shingle_counts))[order]
    postings.sort(kind="stable")
    run_offsets = find_run_offsets(postings)
    postings = postings[run_offsets[:-1]]
    return _ShingleBlock(
        digests=rows["digest"].combine_chunks(),
        shingles=hashes[shingle_offsets[:-1]],
        bounds=find_run_offsets(postings >> _PLACE_BITS),
        texts=postings & (2**_PLACE_BITS - 1),
        frequencies=np.diff(run_offsets),
    )


def _partition_by_range(
    shingles: np.ndarray, n_ranges: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition sorted shingles by hash range, returning the non-empty range ids and their offsets."""
    range_ids = ((shingles >> np.uint64(32)) * np.uint64(n_ranges)) >> np.uint64(32)
    offsets = find_run_offsets(range_ids)
    return range_ids[offsets[:-1]].view(np.int64), offsets


def _pack_counts(counts: np.ndarray, mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    indices = np.flatnonzero(mask)
    packed_offsets = np.searchsorted(indices, offsets)
    packed = np.empty(len(indices), _COUNT_DTYPE)
    packed["place"], packed["count"] = (
        indices - offsets[offsets_to_segment_ids(packed_offsets)],
        counts[indices],
    )
    return to_binary_column(
        packed.view(np.uint8), packed_offsets * _COUNT_DTYPE.itemsize
    )


def _unpack_counts(
    column: pa.ChunkedArray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Update ``counts`` in place from ``column``, whose per-row indices are relative to ``starts``."""
    data, byte_offsets = get_bytes_and_offsets(column.combine_chunks())
    packed = data.view(_COUNT_DTYPE)
    counts[
        starts[offsets_to_segment_ids(byte_offsets // _COUNT_DTYPE.itemsize)]
        + packed["place"]
    ] = packed["count"]
    return counts


def _pack_keys(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    keys = shingles.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].ravel()
    return to_binary_column(keys, offsets * _KEY_BYTES)


def _unpack_keys(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = get_bytes_and_offsets(column.combine_chunks())
    offsets = byte_offsets // _KEY_BYTES
    keys = np.zeros(offsets[-1], np.uint64)
    keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES] = data.reshape(-1, _KEY_BYTES)
    return keys, offsets


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum values by key and return each element's group total, in input order."""
    order = np.argsort(keys)
    run_offsets = find_run_offsets(keys[order])
    sums = np.empty_like(values)
    sums[order] = segment_sums(values[order], run_offsets).repeat(np.diff(run_offsets))
    return sums


def _count_block_shingles(
    rows: pa.Table, shingle_words: int, n_ranges: int
) -> pa.Table:
    block = _read_block(rows, shingle_words)
    range_ids, offsets = _partition_by_range(block.shingles, n_ranges)
    counts = np.diff(block.bounds)
    return pa.table(
        {
            "range": range_ids,
            "sender": pa.repeat(rows["block"][0], len(range_ids)),
            "keys": _pack_keys(block.shingles, offsets),
            "counts": _pack_counts(counts, counts > 1, offsets),
        }
    )


def _totals(told: pa.Table) -> pa.Table:
    """Sum a range's partial counts and return, per block, the totals that exceed its local counts."""
    keys, offsets = _unpack_keys(told["keys"])
    counts = _unpack_counts(told["counts"], offsets, np.ones(len(keys), np.int64))
    totals = _sum_by_key(keys, counts)
    packed_totals = _pack_counts(totals, totals > counts, offsets)
    return told.select(["range", "sender"]).append_column("counts", packed_totals)


def _read_document_frequencies(
    block: _ShingleBlock, global_stats: pa.Table, n_ranges: int
) -> tuple[np.ndarray, ...]:
    """Return document frequencies, the indices of cross-block shingles and their per-range offsets."""
    range_ids, offsets = _partition_by_range(block.shingles, n_ranges)
    starts = offsets[np.searchsorted(range_ids, global_stats["range"].to_numpy())]
    data, byte_offsets = get_bytes_and_offsets(global_stats["counts"].combine_chunks())
    packed = data.view(_COUNT_DTYPE)
    packed_offsets = byte_offsets // _COUNT_DTYPE.itemsize
    doc_freqs = np.diff(block.bounds)
    cross_block_indices = (
        starts[offsets_to_segment_ids(packed_offsets)] + packed["place"]
    )
    doc_freqs[cross_block_indices] = packed["count"]
    return doc_freqs, cross_block_indices, packed_offsets


def _sum_local_shares(block: _ShingleBlock, doc_freqs: np.ndarray) -> np.ndarray:
    """For each shingle, sum the shares of the block's texts that contain it."""
    sorted_keys = np.sort(
        block.texts << _COUNT_BITS | doc_freqs.repeat(np.diff(block.bounds))
    )
    shingle_counts = np.bincount(block.texts)
    n_copies = sorted_keys[shingle_counts.cumsum() - 1 - shingle_counts // 3] & (
        2**_COUNT_BITS - 1
    )
    return segment_sums(
        ((_DOCUMENT_SHARE_SCALE + n_copies - 1) // n_copies)[block.texts], block.bounds
    )


def _compute_block_shares(
    rows: pa.Table, global_stats: pa.Table, shingle_words: int, n_ranges: int
) -> pa.Table:
    """Append the block's ``shares`` and ``keys`` for cross-block shingles to ``global_stats``."""
    shares = keys = pa.array([], pa.binary())
    if len(global_stats):
        block = _read_block(rows, shingle_words)
        doc_freqs, cross_block_indices, offsets = _read_document_frequencies(
            block, global_stats, n_ranges
        )
        shares = to_binary_column(
            _sum_local_shares(block, doc_freqs)[cross_block_indices], offsets
        )
        keys = _pack_keys(block.shingles[cross_block_indices], offsets)
    return global_stats.append_column("shares", shares).append_column("keys", keys)


def _aggregate_shares(told: pa.Table) -> pa.Table:
    keys, offsets = _unpack_keys(told["keys"])
    shares = get_bytes_and_offsets(told["shares"].combine_chunks())[0].view(np.int64)
    totals = to_binary_column(_sum_by_key(keys, shares), offsets)
    return told.select(["range", "sender", "counts"]).append_column("shares", totals)


def _build_block_vectors(
    rows: pa.Table,
    global_stats: pa.Table,
    shingle_words: int,
    n_ranges: int,
    n_distinct_texts: int,
    threshold: float,
) -> pa.Table:
    block = _read_block(rows, shingle_words)
    # global_stats is empty only if the block has no shingles.
    doc_freqs = shares = np.empty(0, np.int64)
    if len(global_stats):
        doc_freqs, cross_block_indices, _ = _read_document_frequencies(
            block, global_stats, n_ranges
        )
        shares = _sum_local_shares(block, doc_freqs)
        shares[cross_block_indices] = get_bytes_and_offsets(
            global_stats["shares"].combine_chunks()
        )[0].view(np.int64)
    shingle_ids = offsets_to_segment_ids(block.bounds)
    adjusted_doc_freqs = np.maximum(
        (shares + _DOCUMENT_SHARE_SCALE // 2) // _DOCUMENT_SHARE_SCALE, 1
    )
    weights, unadjusted_weights = (
        block.frequencies
        * (1 + np.log((1 + n_distinct_texts) / (1 + freqs)))[shingle_ids]
        for freqs in (adjusted_doc_freqs, doc_freqs)
    )
    is_shared = (doc_freqs > 1)[shingle_ids]

    sum_by_text = partial(np.bincount, block.texts, minlength=len(block.digests))
    total_weight = sum_by_text(weights)
    shared_weight = sum_by_text(weights * is_shared)
    is_candidate = (shared_weight > 0) & (shared_weight >= threshold * total_weight)
    candidates = np.flatnonzero(is_candidate)
    mean_idf = (
        sum_by_text(unadjusted_weights)[candidates]
        / sum_by_text(block.frequencies)[candidates]
    )
    quantized_idf = (mean_idf * _WEIGHT_STEPS).astype(np.int64)
    nodes = (
        ((quantized_idf << _BLOCK_BITS) | rows["block"][0].as_py()) << _PLACE_BITS
    ) | candidates

    posting_indices = np.flatnonzero(is_shared & is_candidate[block.texts])
    has_unique = total_weight[candidates] > shared_weight[candidates]
    digests = block.digests.take(candidates)
    merged_shingles = get_bytes_and_offsets(pc.binary_slice(digests, 0, 8))[0].view(
        np.uint64
    )
    text_ids = np.concatenate([block.texts[posting_indices], candidates[has_unique]])
    shingles = np.concatenate(
        [block.shingles[shingle_ids[posting_indices]], merged_shingles[has_unique]]
    )
    weights = np.concatenate(
        [
            weights[posting_indices],
            (total_weight - shared_weight)[candidates[has_unique]],
        ]
    )
    order = np.argsort(text_ids, kind="stable")
    vector_offsets = find_run_offsets(text_ids[order])
    return pa.table(
        {
            "node": nodes,
            "digest": digests,
            "size": np.diff(vector_offsets),
            "shingles": to_binary_column(shingles[order], vector_offsets),
            "weights": to_binary_column(weights[order], vector_offsets),
        }
    )
