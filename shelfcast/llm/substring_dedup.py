"""Deduplicate lines and passages across a corpus, keeping only the first occurrence of each.

Units of text are normalized, hashed and grouped by digest across the corpus, and every occurrence
except the earliest is removed. The primary unit is the line. A passage pasted into the middle of a
line shares no complete line with its source, so texts are also fingerprinted with *spans*:
fixed-length word windows selected by winnowing, so that copies of a passage yield the same spans
(Schleimer, Wilkerson and Aiken, 2003).

Short lines can repeat by chance, so they are removed only if they appear in many documents.

Each task first deduplicates locally within each chunk of its input. This limits skew: even a line
that appears in every document contributes only one row per chunk to its digest group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    dense_rank,
    lit,
    nth_value,
    sort_array,
    struct,
    when,
)

from shelfcast.llm.arrays import (
    GOLDEN_GAMMA,
    find_run_offsets,
    mix64,
    offsets_to_segment_ids,
    segment_sums,
    duplicate_mask,
    hash_spans,
    hash_windows,
)
from shelfcast.llm.tables import (
    select_versioned_documents,
    with_document_attributes,
    materialize_and_clean_shuffle,
)
from shelfcast.llm.texts import (
    MEGABYTE,
    Batches,
    Words,
    split_batches,
    code_point_offsets,
    find_words,
    slice_texts_by_size,
)

_UNITS_SCHEMA = (
    "rank long, doc_id long, version long, digest long, start int, end int, is_unit boolean, "
    "is_repeat boolean"
)
_RANGES_TYPE = "array<struct<start: int, end: int>>"
_BATCH_BYTES = 16 * MEGABYTE


@dataclass(frozen=True)
class UnitSettings:
    """Settings that define the deduplication units. Case and whitespace are always normalized.

    Attributes:
        min_line_words: Word count at which a line qualifies as a unit.
        passage_words: Any duplicate passage of this length has a span removed, regardless of its
            offset; at most ``passage_words - span_words`` words remain at each end. ``None``
            compares lines only.
        span_words: Span length in words. Shorter duplicates within a line are not removed.
        min_line_chars: Number of non-whitespace characters at which a line qualifies as a unit
            regardless of word count, e.g. for scripts written without spaces.
        boilerplate_documents: Number of documents a shorter line must appear in to qualify as a
            unit. Blank lines never qualify.
    """

    min_line_words: int = 5
    passage_words: int | None = 50
    span_words: int = 36
    min_line_chars: int = 40
    boilerplate_documents: int = 10

    def __post_init__(self) -> None:
        if min(self.min_line_words, self.span_words) < 1:
            raise ValueError("a unit needs at least one word")
        if min(self.min_line_chars, self.boilerplate_documents) < 1:
            raise ValueError("a unit needs at least one character and one document")
        if self.passage_words is not None and self.passage_words < self.span_words:
            raise ValueError("a passage cannot be shorter than a span")


def find_duplicate_ranges(
    docs: DataFrame, settings: UnitSettings = UnitSettings(), rank: Column | None = None
) -> DataFrame:
    """Return the ``removed`` text ranges for each ``doc_id`` and ``version`` that has duplicates.

    Occurrences are ordered by the integer ``rank`` (e.g. a crawl time), then by ``doc_id`` (both
    nulls last), then by position, so duplicates within a document are removed too. Different texts
    with the same id are ordered by their hash. Rows with the same id and text count as one document.
    """
    rank = (lit(0) if rank is None else rank).cast("long").alias("rank")
    sort_keys = (asc_nulls_last("rank"), asc_nulls_last("doc_id"), "version")
    # Sort so that a retried task builds the same chunks and flags the same local duplicates.
    ranked_df = select_versioned_documents(docs, rank).sortWithinPartitions(*sort_keys)
    units_df = ranked_df.mapInArrow(partial(_find_units, settings), _UNITS_SCHEMA)
    ordered_window = Window.partitionBy("digest").orderBy(*sort_keys, "start")
    ordered_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    version_differs, start_differs = (
        col(name) != nth_value(name, 1).over(ordered_window)
        for name in ("version", "start")
    )
    digest_window = Window.partitionBy("digest")
    is_boilerplate = (
        dense_rank().over(digest_window.orderBy("version"))
        >= settings.boilerplate_documents
    )
    return (
        units_df.withColumn(
            "is_repeat", col("is_repeat") | version_differs | start_differs
        )
        .withColumn("is_unit", col("is_unit") | is_boilerplate)
        .withColumn("is_unit", F.max("is_unit").over(digest_window))
        .filter("is_unit AND is_repeat")
        .groupBy("doc_id", "version")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("removed"))
        .withColumn("removed", arrow_udf(_merge_ranges, _RANGES_TYPE)("removed"))
    )


def remove_duplicate_substrings(
    docs: DataFrame, settings: UnitSettings = UnitSettings(), rank: Column | None = None
) -> DataFrame:
    """Remove the ranges found by :func:`find_duplicate_ranges` from ``text``, keeping every row.

    Adds or replaces the ``removed`` column: the sorted ranges that were removed, as ``start`` and
    exclusive ``end`` code point offsets into the original text. Lines are removed with their line
    feed, and spans with their trailing whitespace. Null, empty and duplicate-free texts are left
    unchanged and get no ranges; a text made up entirely of duplicates becomes empty.
    """

    def build_columns(attributes: Column) -> dict[str, Column]:
        removed = coalesce(attributes["removed"], array().cast(_RANGES_TYPE))
        affected_text = when(attributes.isNotNull(), col("text"))
        deduplicated_text = arrow_udf(_remove_ranges, "string")(affected_text, removed)
        return {"text": coalesce(deduplicated_text, "text"), "removed": removed}

    return with_document_attributes(
        docs,
        materialize_and_clean_shuffle(find_duplicate_ranges(docs, settings, rank)),
        build_columns,
    )


def _find_units(settings: UnitSettings, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        docs = batch.filter(~duplicate_mask(batch["version"].to_numpy()))
        chunks = [
            _extract_units(docs["text"], row_slice, settings)
            for row_slice in slice_texts_by_size(docs["text"])
        ]
        text_indices, digests, starts, ends, is_unit = map(np.concatenate, zip(*chunks))
        short_lines = np.flatnonzero(~is_unit)
        is_unit[short_lines] = (
            _count_texts_per_digest(digests[short_lines], text_indices[short_lines])
            >= settings.boilerplate_documents
        )
        is_duplicate = is_unit & duplicate_mask(digests)
        # Known duplicates need no grouping, so give them unique digests to avoid shuffle skew.
        versions = docs["version"].to_numpy().view(np.uint64)[text_indices]
        digests = np.where(
            is_duplicate,
            mix64(versions + starts.view(np.uint64) * GOLDEN_GAMMA),
            digests,
        )
        yield pa.record_batch(
            {
                **{
                    name: docs[name].take(text_indices)
                    for name in ("rank", "doc_id", "version")
                },
                "digest": digests.view(np.int64),
                "start": starts.astype(np.int32),
                "end": ends.astype(np.int32),
                "is_unit": is_unit,
                "is_repeat": is_duplicate,
            }
        )


def _count_texts_per_digest(digests: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return, for each element of ``digests``, the number of distinct texts that contain it."""
    digest_ids = np.unique(digests, return_inverse=True)[1]
    return np.bincount(digest_ids[~duplicate_mask((digest_ids << 32) + texts)])[
        digest_ids
    ]


def _extract_units(
    column: pa.Array, row_slice: slice, settings: UnitSettings
) -> tuple[np.ndarray, ...]:
    """Return the row, digest, start, end and is-long flag of each line and span, in text order."""
    words = find_words(column[row_slice], ignore_case=True)
    candidates = [_extract_lines(words, settings)]
    if settings.passage_words is not None:
        candidates.append(_winnow_spans(words, settings))
    digests, starts, ends, is_long = map(np.concatenate, zip(*candidates))
    order = np.argsort(starts, kind="stable")
    text_indices = np.searchsorted(words.text_bounds, starts[order], side="right") - 1
    ends = np.minimum(ends[order], words.text_bounds[text_indices + 1] - 1)
    byte_offsets = np.array([words.text_bounds[text_indices], starts[order], ends])
    text_starts, starts, ends = code_point_offsets(words.data, byte_offsets)
    return (
        text_indices + row_slice.start,
        digests[order],
        starts - text_starts,
        ends - text_starts,
        is_long[order],
    )


def _extract_lines(words: Words, settings: UnitSettings) -> tuple[np.ndarray, ...]:
    byte_offsets, word_offsets = words.lines()
    starts, ends = code_point_offsets(words.data, np.array([words.starts, words.ends]))
    word_counts = np.diff(word_offsets)
    char_counts = segment_sums(ends - starts, word_offsets)
    is_long = (word_counts >= settings.min_line_words) | (
        char_counts >= settings.min_line_chars
    )
    line_indices = np.flatnonzero(word_counts)
    hash_offsets = word_offsets * words.hashes.itemsize
    digests = hash_spans(
        words.hashes.view(np.uint8),
        hash_offsets[line_indices],
        hash_offsets[line_indices + 1],
    )
    return (
        digests,
        byte_offsets[line_indices],
        byte_offsets[line_indices + 1],
        is_long[line_indices],
    )


def _winnow_spans(words: Words, settings: UnitSettings) -> tuple[np.ndarray, ...]:
    """Select the leftmost minimum-hash span in each passage-length sliding window."""
    digests = hash_windows(words.hashes, settings.span_words)
    text_indices = offsets_to_segment_ids(words.bounds)
    spans_per_passage = settings.passage_words - settings.span_words + 1
    index_mask = np.uint64(2**32 - 1)
    window_mins = (digests & ~index_mask) | np.arange(len(digests), dtype=np.uint64)
    width = 1
    while width < spans_per_passage:
        shift = min(width, spans_per_passage - width)
        window_mins = np.minimum(window_mins[:-shift], window_mins[shift:])
        width = width + shift
    selected = window_mins[
        text_indices[: len(window_mins)] == text_indices[settings.passage_words - 1 :]
    ]
    span_indices = (selected[find_run_offsets(selected)[:-1]] & index_mask).view(
        np.int64
    )
    span_ends = np.append(words.starts, len(words.data))[
        span_indices + settings.span_words
    ]
    return (
        digests[span_indices],
        words.starts[span_indices],
        span_ends,
        np.ones(len(span_indices), bool),
    )


def _merge_ranges(ranges: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent ranges within each row. The ranges must be sorted."""
    row_indices = pc.list_parent_indices(ranges).to_numpy()
    starts, ends = (field.to_numpy() for field in ranges.flatten().flatten())
    row_bases = row_indices << 32
    running_max_end = np.maximum.accumulate(row_bases + ends)
    group_starts = np.flatnonzero(
        row_bases + starts > np.append(-1, running_max_end)[:-1]
    )
    merged = [starts[group_starts], np.maximum.reduceat(ends, group_starts)]
    offsets = np.searchsorted(
        row_indices[group_starts], np.arange(len(ranges) + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(merged, ["start", "end"])
    )


def _remove_ranges(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def remove_from_text(text: str, ranges: list[dict]) -> str:
        starts = [0, *(interval["end"] for interval in ranges)]
        ends = [*(interval["start"] for interval in ranges), len(text)]
        return "".join(text[start:end] for start, end in zip(starts, ends))

    rows = zip(texts.to_pylist(), removed.to_pylist())
    return pa.array(
        [text and remove_from_text(text, ranges) for text, ranges in rows], pa.string()
    )
