"""Distributed boosting passes: tasks build histograms, which Spark aggregates for split finding.

All models are trained in the same passes. Executors return only histograms, whose size is
independent of the row count. Aggregated histograms are reused between passes, so tasks count only
what cannot be derived from them: the smaller child of the last split or, for a new tree, the rows
whose residual side changed with the previous tree. Tasks are stateless and safe to retry.

If the shared folder is mounted, tasks read their blocks directly from it (see ``block_files``).
Otherwise Spark caches the blocks and sends them to the tasks on every pass.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.learning.binning import BLOCK_SCHEMA, Batches, Block, read_blocks
from shelfcast.learning.block_files import read_file, write_file, write_residuals
from shelfcast.learning.kernels import (
    BINS,
    SIDES,
    Learner,
    Trees,
    add_trees,
    band_table,
    count_paired_sides,
    count_records,
    count_sides,
    filled_cells,
    merge_bands,
    pair_records,
    pairs_pay,
    record_pairs,
    side_cells,
    split_counts,
    unpair_bins,
)
from shelfcast.session import (
    default_setting,
    materialize,
    get_mounted_folder,
    create_temporary_folder,
)

# Maximum partial histograms a task merges per model. Larger inputs use tree aggregation.
MAX_FAN_IN = 64
# Maximum total partial histograms collected to the driver for the final merge. At least one per
# model is always collected.
MAX_COLLECTED_PARTIALS = 128
# Rows to buffer before building a histogram, enough to make counting features in pairs worthwhile.
_ROWS_PER_HISTOGRAM = 100_000
# If at most this fraction of rows is weighted, count all rows once and add the extra weight after.
_MAX_WEIGHTED_SHARE = 0.25
# Residual band tables are larger than histograms, so their row buffer is scaled by this factor.
_COUNTS_PER_BAND_TABLE = 8
# Memory-mapped files use no task memory, so one task can replace this many cache-based tasks.
_TASKS_PER_FILE = 8
# Refresh the cached residuals once they are this many trees behind.
_CACHE_REFRESH_INTERVAL = 4
# Small batches let a task process one block while the next arrives instead of waiting for them all.
_ARROW_BATCH_CONFIG = ("spark.sql.execution.arrow.maxBytesPerBatch", "1m")
_COUNTS_SCHEMA = "model int, item_type string, size long, counts binary"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TrainingState(NamedTuple):
    """State that tasks need to update the residuals in their blocks.

    Attributes:
        unapplied: Each learner's completed trees not yet applied to the stored residuals.
        is_own: Whether each learner has its own row of stored residuals. Until the first
            checkpoint, learners share the residuals of the initial prediction.
        folder: Location of the stored residuals when tasks read from block files.
    """

    learners: Sequence[Learner]
    unapplied: Sequence[Trees]
    is_own: bool
    folder: str | None = None

    def up_to_date(self, block: Block) -> Block:
        """Return the block with one row of residuals per learner and all pending trees applied."""
        updated = [
            add_trees(residuals, block.bins, *trees)
            for _, residuals, trees in self.stored(block)
        ]
        return block._replace(residuals=np.array(updated))

    def stored(self, block: Block) -> Iterator[tuple[int, np.ndarray, Trees]]:
        """Yield the index, stored residuals and pending trees of each learner in the block's fold.

        The trees' feature indices are remapped to match the block's.
        """
        fold_model_ids = [
            model_id
            for model_id, learner in enumerate(self.learners)
            if learner.fold == block.fold
        ]
        for residual_idx, model_id in enumerate(fold_model_ids):
            learner, (features, thresholds, leaf_values) = (
                self.learners[model_id],
                self.unapplied[model_id],
            )
            if self.is_own:
                residuals = block.residuals[residual_idx]
            else:
                residuals = block.residuals[learner.residual] - np.float32(learner.base)
            yield model_id, residuals, Trees(
                np.take(learner.columns, features), thresholds, -leaf_values
            )


class PassSpec(NamedTuple):
    """Specification of a training pass for the tree at index ``tree`` in every model.

    Attributes:
        splits: For each model and completed level, the feature, the threshold and a flag that is 1
            if the right child has fewer rows.
        is_update: Whether the previous tree's root histograms are available and tasks reapply that
            tree. If so, the first pass computes only the delta to those histograms.
        save_to: Folder where tasks write the updated residuals for their block files.
    """

    tree: int
    depth: int
    splits: np.ndarray
    is_update: bool
    save_to: str | None = None

    @classmethod
    def first(cls, progress: TrainingState, tree_idx: int) -> PassSpec:
        """Create the spec for a tree's first pass, which builds root histograms from all rows."""
        splits = np.empty((len(progress.learners), 0, 3), np.int64)
        return cls(tree_idx, progress.unapplied[0].features.shape[1], splits, False)

    @property
    def level(self) -> int:
        """The tree level to split. At full depth, the pass computes leaf values instead."""
        return self.splits.shape[1]

    @property
    def counted_level(self) -> int:
        """The level whose leaves group the counts: the one before the last split, or the root."""
        return max(self.level - 1, 0)


class _HistogramRows(NamedTuple):
    """Histogram input rows, sorted by ``cells``. Negative ``copies`` (weights) subtract rows."""

    records: np.ndarray
    cells: np.ndarray
    copies: np.ndarray


class _ResidualRows(NamedTuple):
    """Input rows for a residual band table, with their leaf assignments in a completed tree."""

    leaves: np.ndarray
    residuals: np.ndarray
    copies: np.ndarray


def train_distributed(
    blocks_df: DataFrame,
    num_tasks: int,
    learners: Sequence[Learner],
    ensembles: Sequence[Trees],
    checkpoint_rounds: Sequence[int],
) -> Iterator[list[Trees]]:
    """Train all learners, yielding their ensembles at each round in ``checkpoint_rounds``."""
    mounted_folder = get_mounted_folder(blocks_df.sparkSession)
    if mounted_folder is None:
        yield from _train_from_cache(
            blocks_df, num_tasks, learners, ensembles, checkpoint_rounds
        )
    else:
        with create_temporary_folder(mounted_folder) as folder:
            yield from _train_from_files(
                blocks_df, num_tasks, learners, ensembles, checkpoint_rounds, folder
            )


def run_pass(
    blocks_df: DataFrame, num_tasks: int, progress: TrainingState, step: PassSpec
) -> list[np.ndarray]:
    """Run one pass and return each model's histogram, aggregated across all tasks."""
    num_models = len(progress.learners)
    max_partials = min(MAX_FAN_IN, max(1, MAX_COLLECTED_PARTIALS // num_models))
    if progress.folder and num_tasks <= max_partials:
        # A DataFrame reuses its RDD, so Spark plans the query once instead of on every pass.
        partial_counts = blocks_df.rdd.mapPartitions(
            partial(_count_files, progress, step)
        ).collect()
    else:
        partial_counts = _tree_aggregate_counts(
            blocks_df, num_tasks, max_partials, progress, step
        )
    totals = _merge_serialized_counts(step, partial_counts)
    return [totals[model_id] for model_id in range(num_models)]


def _tree_aggregate_counts(
    blocks_df: DataFrame,
    num_tasks: int,
    max_partials: int,
    progress: TrainingState,
    step: PassSpec,
) -> list[Row]:
    """Tree-aggregate the task histograms to at most ``max_partials`` per model and collect them."""
    counts_df = blocks_df.mapInArrow(
        partial(_count_partition, progress, step), _COUNTS_SCHEMA
    )
    num_partials = num_tasks
    while num_partials > max_partials:
        num_partials = math.ceil(num_partials / MAX_FAN_IN)
        reducer_id = col("model") * num_partials + spark_partition_id() % num_partials
        num_reducers = min(num_tasks, num_partials * len(progress.learners))
        counts_df = counts_df.withColumn("receiver", reducer_id).repartitionById(
            num_reducers, "receiver"
        )
        counts_df = counts_df.mapInArrow(
            partial(_merge_count_batches, step), _COUNTS_SCHEMA
        )
    with default_setting(blocks_df.sparkSession, *_ARROW_BATCH_CONFIG):
        return counts_df.collect()


def _train_from_cache(
    blocks_df: DataFrame,
    num_tasks: int,
    learners: Sequence[Learner],
    ensembles: Sequence[Trees],
    checkpoint_rounds: Sequence[int],
) -> Iterator[list[Trees]]:
    """Train on blocks cached by Spark.

    Every pass reapplies the trees missing from the cached residuals, so the cache is refreshed
    every few trees. Each refresh starts from the last checkpoint rather than the previous cache,
    which limits the lineage to a single step.
    """
    cached_df = blocks_df.persist()
    num_checkpointed = 0
    num_applied = 0
    root_histograms: list[np.ndarray] = []

    def build_state(start_round: int) -> TrainingState:
        return TrainingState(
            learners,
            [ensemble.since(start_round) for ensemble in ensembles],
            start_round > 0,
        )

    def refresh_residuals(stale_df: DataFrame, start_round: int) -> DataFrame:
        return stale_df.mapInArrow(
            partial(_update_residuals, build_state(start_round)), BLOCK_SCHEMA
        )

    try:
        for checkpoint_round in checkpoint_rounds:
            for tree_idx in range(len(ensembles[0].features), checkpoint_round):
                if tree_idx - num_applied >= _CACHE_REFRESH_INTERVAL:
                    cached_df.unpersist()
                    cached_df, num_applied = (
                        refresh_residuals(blocks_df, num_checkpointed).persist(),
                        tree_idx,
                    )
                root_histograms = _compute_root_histograms(
                    cached_df,
                    num_tasks,
                    build_state(num_applied),
                    tree_idx,
                    root_histograms,
                )
                new_trees = _grow_trees(
                    cached_df,
                    num_tasks,
                    build_state(num_applied),
                    tree_idx,
                    root_histograms,
                )
                ensembles = [
                    ensemble.then(new_tree)
                    for ensemble, new_tree in zip(ensembles, new_trees)
                ]
            yield ensembles
            if checkpoint_round < checkpoint_rounds[-1]:
                blocks_df, num_checkpointed = (
                    materialize(refresh_residuals(cached_df, num_applied)),
                    checkpoint_round,
                )
                cached_df.unpersist()
                cached_df, num_applied = blocks_df.persist(), checkpoint_round
    finally:
        cached_df.unpersist()


def _train_from_files(
    blocks_df: DataFrame,
    num_tasks: int,
    learners: Sequence[Learner],
    ensembles: Sequence[Trees],
    checkpoint_rounds: Sequence[int],
    folder: str,
) -> Iterator[list[Trees]]:
    """Train on block files in ``folder``. A tree's first pass saves residuals for later passes."""
    num_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_tasks, num_cores * math.ceil(num_tasks / num_cores / _TASKS_PER_FILE)
    )
    residuals_dir, num_applied = create_temporary_folder(folder), len(
        ensembles[0].features
    )
    write_blocks = partial(
        _write_block_files,
        TrainingState(learners, ensembles, False),
        folder,
        residuals_dir.name,
    )
    # Cache the paths for data locality: each task runs on the node that has its file in memory.
    paths_df = materialize(
        blocks_df.coalesce(num_tasks).mapInArrow(write_blocks, "path string")
    ).persist()
    root_histograms: list[np.ndarray] = []

    def build_state() -> TrainingState:
        return TrainingState(
            learners,
            [ensemble.since(num_applied) for ensemble in ensembles],
            True,
            residuals_dir.name,
        )

    try:
        for checkpoint_round in checkpoint_rounds:
            for tree_idx in range(len(ensembles[0].features), checkpoint_round):
                next_residuals_dir = create_temporary_folder(folder)
                root_histograms = _compute_root_histograms(
                    paths_df,
                    num_tasks,
                    build_state(),
                    tree_idx,
                    root_histograms,
                    next_residuals_dir.name,
                )
                residuals_dir.cleanup()
                residuals_dir, num_applied = next_residuals_dir, tree_idx
                new_trees = _grow_trees(
                    paths_df, num_tasks, build_state(), tree_idx, root_histograms
                )
                ensembles = [
                    ensemble.then(new_tree)
                    for ensemble, new_tree in zip(ensembles, new_trees)
                ]
            yield ensembles
    finally:
        residuals_dir.cleanup()
        paths_df.unpersist()


def _compute_root_histograms(
    blocks_df: DataFrame,
    num_tasks: int,
    progress: TrainingState,
    tree_idx: int,
    previous_histograms: list[np.ndarray],
    save_to: str | None = None,
) -> list[np.ndarray]:
    """Compute each learner's next root histogram, updating the previous one when possible."""
    is_update = bool(previous_histograms and len(progress.unapplied[0].features))
    step = PassSpec.first(progress, tree_idx)._replace(
        is_update=is_update, save_to=save_to
    )
    pass_counts = run_pass(blocks_df, num_tasks, progress, step)
    return (
        list(map(np.add, previous_histograms, pass_counts))
        if is_update
        else pass_counts
    )


def _grow_trees(
    blocks_df: DataFrame,
    num_tasks: int,
    progress: TrainingState,
    tree_idx: int,
    root_histograms: list[np.ndarray],
) -> list[tuple]:
    """Grow each learner's next tree from its root histogram."""
    learners, step, histograms = (
        progress.learners,
        PassSpec.first(progress, tree_idx),
        root_histograms,
    )
    for _ in range(step.depth):
        best_splits = np.array(
            [_find_best_split(*args, tree_idx) for args in zip(learners, histograms)]
        )
        step = step._replace(
            splits=np.concatenate([step.splits, best_splits[:, None]], axis=1)
        )
        pass_counts = run_pass(blocks_df, num_tasks, progress, step)
        if step.level < step.depth:
            histograms = list(
                map(split_counts, histograms, pass_counts, best_splits[:, 2])
            )
    cells_by_model = map(filled_cells, pass_counts)
    leaf_values = [
        learner.leaf_values(cells, step.depth)
        for learner, cells in zip(learners, cells_by_model)
    ]
    return list(zip(step.splits[..., 0], step.splits[..., 1], leaf_values))


def _find_best_split(
    learner: Learner, counts: np.ndarray, tree_idx: int
) -> tuple[int, int, int]:
    feature, threshold = learner.best_split(counts, tree_idx)
    return (
        feature,
        threshold,
        int(2 * counts[feature, ..., threshold + 1 :].sum() < counts[feature].sum()),
    )


def _update_residuals(progress: TrainingState, batches: Batches) -> Batches:
    for block in read_blocks(batches):
        yield progress.up_to_date(block).to_batch()


def _write_block_files(
    progress: TrainingState, folder: str, residuals_folder: str, batches: Batches
) -> Batches:
    blocks = map(progress.up_to_date, read_blocks(batches))
    yield pa.record_batch({"path": [write_file(blocks, folder, residuals_folder)]})


def _read_block_files(
    progress: TrainingState, step: PassSpec, batches: Batches
) -> Iterator[Block]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        blocks = list(read_file(path, progress.folder))
        if step.save_to:
            write_residuals(map(progress.up_to_date, blocks), path, step.save_to)
        yield from blocks


def _count_files(
    progress: TrainingState, step: PassSpec, files: Iterable[Row]
) -> list[dict]:
    paths = pa.record_batch(
        {"path": pa.array([file.path for file in files], pa.string())}
    )
    return [
        part
        for batch in _count_partition(progress, step, iter([paths]))
        for part in batch.to_pylist()
    ]


def _count_partition(
    progress: TrainingState, step: PassSpec, batches: Batches
) -> Batches:
    totals: dict[int, np.ndarray] = {}
    buffers: dict[int, list[_HistogramRows | _ResidualRows]] = {}
    flush_threshold = _ROWS_PER_HISTOGRAM * (
        _COUNTS_PER_BAND_TABLE if step.level == step.depth else 1
    )
    for block in (
        _read_block_files(progress, step, batches)
        if progress.folder
        else read_blocks(batches)
    ):
        if block.records is None and 0 < step.level < step.depth:
            block = block._replace(records=pair_records(block.bins))
        for model_id, stored_residuals, trees in progress.stored(block):
            learner = progress.learners[model_id]
            splits = step.splits[model_id]
            chunks = buffers.setdefault(model_id, [])
            if step.level == step.depth:
                residuals = add_trees(stored_residuals, block.bins, *trees)
                chunks.append(
                    _ResidualRows(
                        _assign_leaves(learner, block.bins, splits),
                        residuals,
                        block.copies,
                    )
                )
            elif step.level:
                chunks.append(
                    _select_smaller_child_rows(
                        learner, block, stored_residuals, trees, splits
                    )
                )
            else:
                chunks += _select_root_rows(
                    learner, block, stored_residuals, trees, step.is_update
                )
            if sum(len(chunk.copies) for chunk in chunks) >= flush_threshold:
                _accumulate_counts(
                    totals,
                    model_id,
                    _build_histogram(learner, buffers.pop(model_id), step),
                    step,
                )
    for model_id, chunks in buffers.items():
        _accumulate_counts(
            totals,
            model_id,
            _build_histogram(progress.learners[model_id], chunks, step),
            step,
        )
    return _serialize_counts(totals)


def _select_rows(
    learner: Learner, block: Block, row_indices: np.ndarray, cells: np.ndarray
) -> _HistogramRows:
    """Select rows from a block, truncating records after the last feature pair the learner uses."""
    row_indices = row_indices.take(cells.take(row_indices).argsort(kind="stable"))
    num_pairs = max(learner.columns) // 2 + 1
    if block.records is None:
        records = pair_records(block.bins[: 2 * num_pairs].take(row_indices, axis=1))
    else:
        records = block.records.take(row_indices, axis=0)[:, :num_pairs]
    return _HistogramRows(
        records, cells.take(row_indices), block.copies.take(row_indices)
    )


def _assign_leaves(
    learner: Learner, bins: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    leaves = np.zeros(bins.shape[1], np.uint8)
    for feature, threshold, _ in splits.tolist():
        leaves += leaves
        leaves += (bins[learner.columns[feature]] > threshold).view(np.uint8)
    return leaves


def _select_root_rows(
    learner: Learner,
    block: Block,
    stored_residuals: np.ndarray,
    trees: Trees,
    is_update: bool,
) -> list[_HistogramRows]:
    """Select all rows in a block or, for an update, only those whose side the last tree changed.

    Changed rows are returned twice, to add them to the new side and subtract them from the old.
    """
    previous_residuals = add_trees(
        stored_residuals, block.bins, *(field[:-1] for field in trees)
    )
    sides = learner.sides(add_trees(previous_residuals, block.bins, *trees.since(-1)))
    if not is_update:
        return [_select_rows(learner, block, np.arange(len(sides)), sides)]
    previous_sides = learner.sides(previous_residuals)
    changed_indices = np.flatnonzero(sides != previous_sides)
    to_add, to_subtract = (
        _select_rows(learner, block, changed_indices, cells)
        for cells in (sides, previous_sides)
    )
    return [to_add, to_subtract._replace(copies=-to_subtract.copies)]


def _select_smaller_child_rows(
    learner: Learner,
    block: Block,
    stored_residuals: np.ndarray,
    trees: Trees,
    splits: np.ndarray,
) -> _HistogramRows:
    """Select a block's rows in the smaller child of the last split, keyed by parent and side."""
    feature, threshold, is_right_smaller = splits[-1].tolist()
    bins = block.bins[learner.columns[feature]]
    row_indices = np.flatnonzero(
        bins > threshold if is_right_smaller else bins <= threshold
    )
    residuals = (
        add_trees(stored_residuals, block.bins, *trees)
        if len(trees.features)
        else stored_residuals
    )
    leaves = _assign_leaves(learner, block.bins, splits[:-1])
    cells = side_cells(leaves, learner.sides(residuals), len(splits) - 1)
    return _select_rows(learner, block, row_indices, cells)


def _build_histogram(
    learner: Learner, chunks: Sequence[_HistogramRows | _ResidualRows], step: PassSpec
) -> np.ndarray:
    if step.level == step.depth:
        return band_table(*map(np.concatenate, zip(*chunks)), step.depth)
    (records, cells, weights), level = zip(*chunks), step.counted_level
    num_rows = sum(map(len, weights))
    weighted_indices = [np.flatnonzero(w != 1) for w in weights]
    if sum(
        map(len, weighted_indices)
    ) > _MAX_WEIGHTED_SHARE * num_rows or not pairs_pay(num_rows, level):
        return _build_weighted_histogram(chunks, level)[learner.columns]
    weighted_chunks = (
        _HistogramRows(*(column[indices] for column in chunk))
        for chunk, indices in zip(chunks, weighted_indices)
    )
    extra_counts = _build_weighted_histogram(
        [chunk._replace(copies=chunk.copies - 1.0) for chunk in weighted_chunks], level
    )
    return (count_records(records, cells, level) + extra_counts)[learner.columns]


def _build_weighted_histogram(
    chunks: Sequence[_HistogramRows], level: int
) -> np.ndarray:
    records, cells, weights = map(np.concatenate, zip(*chunks))
    pairs = record_pairs(records)
    leaves = cells // SIDES
    kernel_args = (leaves, cells - leaves * SIDES, weights.astype(np.float64), level)
    if pairs_pay(len(weights), level):
        return count_paired_sides(pairs, *kernel_args)
    return count_sides(unpair_bins(pairs), *kernel_args)


def _accumulate_counts(
    totals: dict[int, np.ndarray], model_id: int, counts: np.ndarray, step: PassSpec
) -> None:
    totals[model_id] = (
        _sum_counts([totals[model_id], counts], step) if model_id in totals else counts
    )


def _sum_counts(partial_counts: Sequence[np.ndarray], step: PassSpec) -> np.ndarray:
    if step.level == step.depth:
        return merge_bands(
            [part.reshape(-1, 2**step.depth + 1) for part in partial_counts]
        )
    return np.sum(partial_counts, axis=0, dtype=np.float64).reshape(
        -1, 2**step.counted_level, SIDES, BINS
    )


def _serialize_counts(totals: dict[int, np.ndarray]) -> Batches:
    """Downcast counts to the smallest dtype that fits and compress them, as most are near zero."""
    for model_id, counts in totals.items():
        downcast_counts = counts.astype(
            np.min_scalar_type(-1 - int(np.abs(counts).max()))
        )
        yield pa.record_batch(
            {
                "model": pa.array([model_id], pa.int32()),
                "item_type": [downcast_counts.dtype.name],
                "size": [downcast_counts.nbytes],
                "counts": [pa.compress(downcast_counts.tobytes(), "lz4", asbytes=True)],
            }
        )


def _merge_serialized_counts(
    step: PassSpec, partial_counts: Iterable[Row | dict]
) -> dict[int, np.ndarray]:
    parts_by_model: dict[int, list[Row | dict]] = {}
    for part in partial_counts:
        parts_by_model.setdefault(part["model"], []).append(part)
    return {
        model_id: _sum_counts(list(map(_deserialize_counts, parts)), step)
        for model_id, parts in parts_by_model.items()
    }


def _deserialize_counts(part: Row | dict) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(part["counts"], part["size"], "lz4"), part["item_type"]
    )


def _merge_count_batches(step: PassSpec, batches: Batches) -> Batches:
    return _serialize_counts(
        _merge_serialized_counts(
            step, (part for batch in batches for part in batch.to_pylist())
        )
    )
