"""Hashed word and character n-gram features for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import find_run_offsets, segment_sums, hash_windows
from shelfcast.llm.texts import code_point_offsets, find_words, slice_texts_by_size

# Sentinel for an n-gram that would extend past the end of its text. Models give it zero weight.
NO_NGRAM = 0
# N-grams made of a single repeated word share a bucket, so that models generalize across them.
_REPEAT_BUCKET = 1
_RESERVED_BUCKETS = 2
# An odd 32-bit multiplier close to 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class NgramOccurrences(NamedTuple):
    """The n-gram bucket at each word or character position, with per-text offsets in ``bounds``."""

    buckets: np.ndarray
    bounds: np.ndarray


class NgramCounts(NamedTuple):
    """Each text's distinct buckets and their counts, with per-text offsets in ``bounds``."""

    buckets: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Maps every n-gram of a text to one of ``2 ** bits`` buckets.

    Character n-grams cross word boundaries and include the newline appended to each text.
    """

    word_orders: tuple[int, ...] = (1, 2, 3)
    char_orders: tuple[int, ...] = (3,)
    bits: int = 18
    lowercase: bool = False

    def __post_init__(self) -> None:
        if (
            min(self.word_orders + self.char_orders, default=0) < 1
            or not 2 <= self.bits <= 30
        ):
            raise ValueError(
                "orders must be given and at least 1, and bits between 2 and 30"
            )

    @property
    def size(self) -> int:
        """The number of buckets."""
        return 2**self.bits

    def occurrences(self, texts: pa.Array) -> Iterator[NgramOccurrences]:
        """Yield the hashed n-grams of the full texts, one n-gram order at a time."""
        words = find_words(pc.utf8_lower(texts) if self.lowercase else texts)
        for order in self.word_orders:
            hashes = hash_windows(words.hashes, order)
            buckets = self._buckets(
                (hashes >> np.uint64(32)).astype(np.uint32), len(words.hashes)
            )
            if order > 1:
                first, *rest = (
                    words.hashes[shift:][: len(hashes)] for shift in range(order)
                )
                buckets[
                    np.flatnonzero(np.all([first == other for other in rest], 0))
                ] = _REPEAT_BUCKET
            yield _mask_cross_text_ngrams(buckets, words.bounds, order)

        chars = np.frombuffer(words.data.tobytes().decode().encode("utf-32-le"), "<u4")
        offsets = code_point_offsets(words.data, words.text_bounds)
        hashes = np.ones(len(chars) + 1, np.uint32)
        for order in range(1, max(self.char_orders, default=0) + 1):
            hashes = (
                (hashes ^ (hashes >> np.uint32(15)))[:-1] + chars[order - 1 :]
            ) * _HASH_MULTIPLIER
            if order in self.char_orders:
                yield _mask_cross_text_ngrams(
                    self._buckets(hashes, len(chars)), offsets, order
                )

    def counts(self, texts: pa.Array) -> NgramCounts:
        """Count the n-grams of the full texts, grouped by text and bucket."""
        key_dtype = np.uint32 if (len(texts) + 1) * self.size <= 2**32 else np.uint64
        base_keys = np.arange(len(texts) + 1, dtype=key_dtype) << key_dtype(self.bits)
        ngrams = self.occurrences(texts)
        keys = np.concatenate(
            [
                base_keys[:-1].repeat(np.diff(offsets)) | buckets
                for buckets, offsets in ngrams
            ]
        )
        keys.sort()
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        counts = np.diff(run_offsets).astype(np.float32)
        buckets = (keys & key_dtype(self.size - 1)).astype(np.int32)
        counts[buckets == NO_NGRAM] = 0
        return NgramCounts(buckets, counts, np.searchsorted(keys, base_keys))

    def shares(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct buckets and their relative frequencies."""
        rows = []
        for batch_slice in slice_texts_by_size(texts):
            buckets, counts, offsets = self.counts(texts[batch_slice])
            counts /= np.maximum(segment_sums(counts, offsets), 1).repeat(
                np.diff(offsets)
            )
            rows += [
                (buckets[start:end], counts[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
        return rows

    def _buckets(self, hashes: np.ndarray, size: int) -> np.ndarray:
        buckets = np.full(size, NO_NGRAM, np.uint32)
        high_bits = hashes >> np.uint32(32 - self.bits)
        np.maximum(high_bits, _RESERVED_BUCKETS, out=buckets[: len(hashes)])
        return buckets


def _mask_cross_text_ngrams(
    buckets: np.ndarray, offsets: np.ndarray, order: int
) -> NgramOccurrences:
    for shift in range(1, order):
        buckets[(offsets[1:] - shift)[np.diff(offsets) >= shift]] = NO_NGRAM
    return NgramOccurrences(buckets, offsets)
