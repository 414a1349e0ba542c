"""Exact word counts and lookups, using packed integer keys instead of strings for most words.

A *key* is a 64-bit integer with the word in its high bytes and the word's byte length in its lowest
byte. Words longer than seven bytes do not fit; they share a sentinel key and are compared as strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import sizes_to_offsets, find_run_offsets
from shelfcast.llm.texts import (
    MEGABYTE,
    get_bytes_and_offsets,
    slice_texts_by_size,
    find_word_boundaries,
)

_LONG_WORD_BYTES = 8
# Multipliers, indexed by word length, that shift bytes past the word's end out of an 8-byte read.
_SHIFTS = np.array(
    [0, *(256 ** (_LONG_WORD_BYTES - size) for size in range(1, _LONG_WORD_BYTES)), 0],
    np.uint64,
)
_CACHED_BYTES = MEGABYTE // 4


def count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words in ``texts`` and their occurrence counts."""
    keys, long_words, _ = _tokenize(texts)
    keys = keys[keys != _LONG_WORD_BYTES]
    keys.sort()
    run_offsets = find_run_offsets(keys)
    words, counts = long_words.value_counts().flatten()
    words = pa.concat_arrays([_decode_keys(keys[run_offsets[:-1]]), words])
    return words, np.append(np.diff(run_offsets), counts.to_numpy())


def look_up_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Look up each text's words, followed by an empty end-of-text token, in ``vocabulary``.

    Returns the vocabulary indices (-1 if not found), each text's offsets into those indices, and
    the out-of-vocabulary words.
    """
    (keys, long_words, text_offsets), (vocab_data, vocab_offsets) = _tokenize(
        texts
    ), get_bytes_and_offsets(vocabulary)
    keys = np.insert(keys, text_offsets[1:], 0)
    vocab_keys = _encode_keys(vocab_data, vocab_offsets[:-1], vocab_offsets[1:])
    vocab_indices = _look_up_indices(keys, vocab_keys)
    long_vocab_indices = np.flatnonzero(vocab_keys == _LONG_WORD_BYTES)
    long_matches = _look_up_indices(long_words, vocabulary.take(long_vocab_indices))
    vocab_indices[np.flatnonzero(keys == _LONG_WORD_BYTES)] = np.append(
        long_vocab_indices, -1
    )[long_matches]

    oov_keys = keys[vocab_indices < 0]
    oov_words = pa.concat_arrays(
        [_decode_keys(oov_keys), long_words.filter(long_matches < 0)]
    )
    take_indices = np.arange(len(oov_keys))
    take_indices[oov_keys == _LONG_WORD_BYTES] = np.arange(
        len(oov_keys), len(oov_words)
    )
    return (
        vocab_indices,
        text_offsets + np.arange(len(text_offsets)),
        oov_words.take(take_indices),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return all word keys, the long words as strings, and each text's offsets into the keys."""
    chunks = [
        (np.empty(0, np.uint64), pa.array([], pa.string()), np.empty(0, np.int64))
    ]
    for row_slice in slice_texts_by_size(texts, _CACHED_BYTES):
        terminated_texts = pc.binary_join_element_wise(
            texts[row_slice].cast(pa.string()), "", "\n"
        )
        data, text_offsets = get_bytes_and_offsets(terminated_texts)
        starts, ends = find_word_boundaries(data)
        keys = _encode_keys(data, starts, ends)
        long_indices = np.flatnonzero(keys == _LONG_WORD_BYTES)
        word_counts = np.diff(starts.searchsorted(text_offsets))
        chunks.append(
            (
                keys,
                _spans_to_strings(data, starts[long_indices], ends[long_indices]),
                word_counts,
            )
        )
    keys, long_words, word_counts = zip(*chunks)
    return (
        np.concatenate(keys),
        pa.concat_arrays(long_words),
        sizes_to_offsets(np.concatenate(word_counts)),
    )


def _encode_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.append(data, np.zeros(_LONG_WORD_BYTES, np.uint8))
    sizes = np.minimum(ends - starts, _LONG_WORD_BYTES)
    keys = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))[starts]
    keys *= _SHIFTS.take(sizes)
    keys |= sizes.view(np.uint64)
    return keys


def _decode_keys(keys: np.ndarray) -> pa.Array:
    data = keys.astype("<u8").view(np.uint8)
    ends = np.arange(1, len(keys) + 1) * _LONG_WORD_BYTES
    return _spans_to_strings(data, ends - data[::_LONG_WORD_BYTES], ends)


def _spans_to_strings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Convert sorted byte spans to strings by taking every other segment between their offsets."""
    offsets = np.zeros(2 * len(starts) + 1, np.int32)
    offsets[1::2], offsets[2::2] = starts, ends
    segments = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return segments.take(np.arange(1, len(segments), 2))


def _look_up_indices(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    return np.array(pc.index_in(values, pa.array(value_set)).fill_null(-1))
