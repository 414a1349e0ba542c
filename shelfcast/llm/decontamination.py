"""Detect benchmark contamination in training documents with spaced seeds, using only Spark SQL.

A document overlaps a benchmark item if a window of aligned words matches with only a few
substitutions. A *seed* hashes the words at a mask's ``1`` positions, so it tolerates substitutions
at the other positions (Ma, Tromp and Li, 2002). The masks are chosen so that at least one avoids
any allowed set of substitutions, so joining on seeds produces no false negatives. Each candidate
match is then verified against the surrounding words.

The corpus is never shuffled. The benchmark's seeds are broadcast in blocks of a bounded size, with
one scan of the corpus per block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    reverse,
    sequence,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from shelfcast.llm.tables import (
    select_versioned_documents,
    with_document_attributes,
    exclude_documents,
)
from shelfcast.llm.texts import text_or_empty
from shelfcast.operators.joins import union_by_name
from shelfcast.sources.sinks import write_scratch

# Matches a run of letters and digits, or a single character from scripts written without spaces.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}]"


@dataclass(frozen=True)
class SeedSettings:
    """Overlap thresholds and the spaced-seed masks used to detect overlaps.

    Attributes:
        window: Number of aligned words compared at a time.
        substitutions: Maximum number of mismatched words per window.
        masks: Spaced-seed patterns. Validation fails if they could all miss an overlap.
        seeds_per_block: Number of benchmark seeds per broadcast, at about 250 bytes each.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")
    seeds_per_block: int = 1_000_000

    def __post_init__(self) -> None:
        for mask in self.masks:
            if (
                set(mask) - set("01")
                or mask[:1] + mask[-1:] != "11"
                or len(mask) > self.window
            ):
                raise ValueError(
                    f"{mask!r} is not a mask that fits the window and ends in ones"
                )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask survives substitutions at the positions {mismatches}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The word offsets hashed by each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Return one row per overlapping document, benchmark item and alignment.

    ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``version``, ``item_id``,
    the zero-based position of the first matching word in each text (``doc_start``, ``item_start``)
    and the ``length`` through the last matching word. Case and punctuation are ignored.

    Items with fewer words than the per-window match threshold must match in full. Items shorter
    than every mask are too short to indicate contamination and never match, nor do null or empty
    texts. Duplicate rows in either input do not produce additional overlaps.
    """
    seed_index = write_scratch(_build_seed_index(benchmark, settings))
    num_blocks = max(1, math.ceil(seed_index.count() / settings.seeds_per_block))
    block_id = pmod(xxhash64(*seed_index.columns), lit(num_blocks))
    seeds = _generate_seeds(select_versioned_documents(docs), settings)
    block_matches = (
        _verify_seed_matches(seeds, seed_index.filter(block_id == i), settings)
        for i in range(num_blocks)
    )
    windows = (
        next(block_matches)
        if num_blocks == 1
        else union_by_name(map(write_scratch, block_matches))
    )
    return (
        windows.groupBy("doc_id", "version", "item_id", "shift")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select(
            "doc_id",
            "version",
            "item_id",
            col("first").alias("doc_start"),
            (col("first") - col("shift")).alias("item_start"),
            (col("last") - col("first") + 1).alias("length"),
        )
    )


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Add or replace the ``contaminated``, ``n_items`` and ``longest_overlap`` columns.

    ``n_items`` counts distinct overlapping item ids, and ``longest_overlap`` is measured in words.
    Each row is evaluated on its own text, even if its id is null or duplicated. If the benchmark
    is empty, no rows are flagged.
    """

    def build_columns(overlap_stats: Column) -> dict[str, Column]:
        return {
            "contaminated": overlap_stats.isNotNull(),
            "n_items": coalesce(overlap_stats["items"], lit(0)),
            "longest_overlap": coalesce(overlap_stats["length"], lit(0)),
        }

    overlaps = find_benchmark_overlaps(docs, benchmark, settings).groupBy(
        "doc_id", "version"
    )
    item_count = count_distinct(struct("item_id")).alias("items")
    return with_document_attributes(
        docs, overlaps.agg(item_count, F.max("length").alias("length")), build_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SeedSettings = SeedSettings()
) -> DataFrame:
    """Drop rows of ``docs`` that overlap any benchmark item, preserving all columns."""
    return exclude_documents(docs, find_benchmark_overlaps(docs, benchmark, settings))


def _generate_seeds(df: DataFrame, settings: SeedSettings) -> DataFrame:
    """Replace ``text`` with padded ``words`` and emit a ``seed`` per ``position`` and ``mask``."""

    def null_padding(size: int) -> Column:
        return array_repeat(lit(None).cast("long"), size)

    def hash_seed(mask_id: int, offsets: list[int]) -> Column:
        indices = (col("position") + (settings.reach + offset) for offset in offsets)
        return xxhash64(lit(mask_id), *(get("words", index) for index in indices))

    words = regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)
    hashes = transform(words, lambda word: xxhash64(word))
    padded = concat(null_padding(settings.reach), hashes, null_padding(settings.window))
    last_position = greatest(_word_count(settings) - 1, lit(0))
    seeds = array(
        *(
            hash_seed(mask_id, offsets)
            for mask_id, offsets in enumerate(settings.offsets)
        )
    )
    return (
        df.withColumn("words", padded)
        .drop("text")
        .withColumn("position", explode(sequence(lit(0), last_position)))
        .select("*", posexplode(seeds).alias("mask", "seed"))
    )


def _word_count(settings: SeedSettings) -> Column:
    return F.size("words") - (settings.reach + settings.window)


def _seed_context(settings: SeedSettings) -> Column:
    """Return the words spanned by all windows that could contain a seed at ``position``."""
    return F.slice("words", col("position") + 1, settings.reach + settings.window)


def _build_seed_index(benchmark: DataFrame, settings: SeedSettings) -> DataFrame:
    mask_length = lit([len(mask) for mask in settings.masks])[col("mask")]
    min_matches = least(
        _word_count(settings), lit(settings.window - settings.substitutions)
    )
    return (
        _generate_seeds(benchmark.select("item_id", "text").distinct(), settings)
        .filter(col("position") + mask_length <= _word_count(settings))
        .select(
            "seed",
            "item_id",
            col("position").alias("item_position"),
            min_matches.alias("needed"),
            _seed_context(settings).alias("item_words"),
        )
    )


def _verify_seed_matches(
    seeds: DataFrame, index_block: DataFrame, settings: SeedSettings
) -> DataFrame:
    """Return candidate windows that meet the threshold, with first and last match positions."""

    def compare_window(start: Column) -> Column:
        slices = (
            F.slice(col_name, start + 1, settings.window)
            for col_name in ("words", "item_words")
        )
        return zip_with(
            *slices,
            lambda doc_word, item_word: coalesce(doc_word == item_word, lit(False)),
        )

    candidates = seeds.join(broadcast(index_block), "seed").withColumn(
        "words", _seed_context(settings)
    )
    windows = transform(sequence(lit(0), lit(settings.reach)), compare_window)
    start = col("position") - settings.reach + col("window")
    return (
        candidates.select("*", posexplode(windows).alias("window", "equal"))
        .filter(F.size(array_remove("equal", False)) >= col("needed"))
        .select(
            "doc_id",
            "version",
            "item_id",
            (col("position") - col("item_position")).alias("shift"),
            (start + array_position("equal", True) - 1).alias("first"),
            (start + settings.window - array_position(reverse("equal"), True)).alias(
                "last"
            ),
        )
    )
