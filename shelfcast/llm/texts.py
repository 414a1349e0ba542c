"""Helpers for processing Arrow batches of text in chunks to bound per-task memory.

Texts are never split, so a chunk can exceed its size limit by up to one text. A *word* is a run of
characters other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import slice_by_size, hash_spans

MEGABYTE = 2**20
# Bytes added to the size of every text, even an empty one, so rows per chunk are bounded too.
_ROW_OVERHEAD = 256

Batches = Iterator[pa.RecordBatch]


class Words(NamedTuple):
    """Word offsets and hashes for a batch of texts.

    Attributes:
        data: The concatenated UTF-8 bytes of the texts, each text followed by a line feed.
        text_bounds: The start offset of each text in ``data``, followed by the final end offset.
        starts: The start offset of each word in ``data``; ``ends`` holds the end offsets.
        bounds: The index of each text's first word, followed by the total word count.
        hashes: A 64-bit hash of each word.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the line boundaries as byte offsets (including line feeds) and as word offsets."""
        byte_offsets = np.concatenate([[0], np.flatnonzero(self.data == ord("\n")) + 1])
        return byte_offsets, np.searchsorted(self.starts, byte_offsets)


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def slice_texts_by_size(
    texts: pa.Array, chunk_bytes: int = MEGABYTE
) -> Iterator[slice]:
    """Yield slices that split a non-null column into chunks of about ``chunk_bytes`` bytes."""
    yield from slice_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD, chunk_bytes
    )
    # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Batches, column: str, chunk_bytes: int = MEGABYTE
) -> Batches:
    """Split batches into chunks that each hold about ``chunk_bytes`` bytes of ``column``."""
    for batch in batches:
        for row_slice in slice_texts_by_size(batch[column], chunk_bytes):
            yield batch[row_slice]


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Mapping[str, object]],
    schema: str,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """Append the columns in ``schema`` by applying ``compute`` to chunks of ``source``.

    Existing columns with the same names are replaced. Only ``source`` is sent to Python.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @arrow_udf(output_schema)
    def compute_in_chunks(values: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in slice_texts_by_size(values, chunk_bytes):
            outputs = compute(values[row_slice])
            arrays = [pa.array(outputs[field.name], field.type) for field in fields]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    result = compute_in_chunks(source)
    return df.withColumns({name: result[name] for name in output_schema.names})


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and value offsets of a non-null string or binary column."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column with the bytes of one segment of ``values`` per row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & np.uint8(0xC0) == 0x80


def code_point_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(is_continuation_byte(data)), byte_offsets
    )


def find_words(texts: pa.Array, ignore_case: bool = False) -> Words:
    """Locate and hash the words of all texts at once. Offsets always refer to the original text."""
    terminated_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    data, text_offsets = get_bytes_and_offsets(terminated_texts)
    starts, ends = find_word_boundaries(data)
    if ignore_case:
        lowercase_data, _ = get_bytes_and_offsets(pc.utf8_lower(terminated_texts))
        hashes = hash_spans(lowercase_data, *find_word_boundaries(lowercase_data))
    else:
        hashes = hash_spans(data, starts, ends)
    return Words(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets), hashes
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, returning a flat array of words and each text's offsets in it."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = tokens.offsets.to_numpy()
    return tokens.values.filter(is_word), offsets - np.flatnonzero(
        ~is_word
    ).searchsorted(offsets)


def find_word_boundaries(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word. ``data`` must end with whitespace."""
    boundaries = np.flatnonzero(np.diff(is_white_space(data), prepend=True))
    return boundaries[0::2].copy(), boundaries[1::2].copy()
