"""Log-bilinear language model with a fixed context window (Mnih and Hinton, 2007).

Context embeddings are multiplied by per-position matrices and summed into a predicted embedding.
An output unit's logit is the dot product of that prediction and its own embedding, plus a bias.
Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012), which avoids summing over all
units. Scoring computes the full softmax, so its probabilities are exactly normalized.

Token IDs are assigned by descending count. Each shortlisted token has its own output unit, and the
last unit is the root of a hierarchical softmax tree over the remaining *rare* tokens. The predicted
embedding also determines each branch probability (Mnih and Hinton, 2009), so every token is both
predicted from its context and used as context.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info

from shelfcast.llm.arrays import (
    find_run_offsets,
    offsets_to_segment_ids,
    sort_with_indices,
)
from shelfcast.llm.logistic import sigmoid
from shelfcast.llm.token_tree import TreePaths, TokenTree

_CACHE_LINE_BYTES = 64
_ROWS_PER_STEP = 2048
_CONTEXTS_PER_MATMUL = 64
_UNITS_PER_PRODUCT = 32_768
_PATHS_PER_PRODUCT = 512
_MAX_SAFE_LOG = 40
_FACTOR_TABLE_BYTES = 64 * 2**20
_INIT_SCALE = 0.1
_SINGLE_TOKEN_TREE = TokenTree(np.ones(1), np.ones(1, np.int64), max_vectors=1)


class Layers(NamedTuple):
    """Per-layer views of a flat parameter or gradient array.

    Attributes:
        inputs: Context embeddings, including one for the padding before the start of a text.
        positions: Per-position matrices, stacked vertically.
        outputs: Output embedding of each unit.
        biases: Bias of each unit, added to its log frequency.
        forks: Embeddings of the tree's internal nodes.
    """

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray
    forks: np.ndarray


class _SparseGradient(NamedTuple):
    """Selected ``rows`` of a layer, with their current ``values`` and their ``gradient``."""

    rows: np.ndarray
    values: np.ndarray
    gradient: np.ndarray


@dataclass(frozen=True, eq=False)
class LogBilinear:
    """Log-bilinear model. ``frequencies`` is the units' unigram distribution, also used for noise."""

    frequencies: np.ndarray
    context: int
    dimensions: int
    parameters: np.ndarray
    tree: TokenTree

    @classmethod
    def untrained(
        cls,
        frequencies: np.ndarray,
        context_size: int,
        dimensions: int,
        seed: int,
        tree: TokenTree = _SINGLE_TOKEN_TREE,
    ) -> LogBilinear:
        """Initialize a model that predicts the unigram distribution."""
        n_units = len(frequencies)
        n_parameters = (
            2 * (n_units + tree.vectors) + context_size * dimensions
        ) * dimensions + n_units
        model = cls(
            frequencies,
            context_size,
            dimensions,
            np.zeros(n_parameters, np.float32),
            tree,
        )
        layers = model.layers(model.parameters)
        rng = np.random.default_rng(seed)
        layers.inputs[:] = rng.normal(0, _INIT_SCALE, layers.inputs.shape)
        layers.positions[:] = rng.normal(0, dimensions**-0.5, layers.positions.shape)
        return model

    @property
    def root(self) -> int:
        """Index of the last output unit, which is also the ID of the first rare token."""
        return len(self.frequencies) - 1

    def layers(self, flat: np.ndarray) -> Layers:
        """Split a flat array with the parameter layout into per-layer views."""
        n_units = len(self.frequencies)
        dim = self.dimensions
        split_points = np.cumsum(
            [n_units + self.tree.vectors, self.context * dim, n_units]
        )
        inputs, positions, outputs, nodes = np.split(
            flat[:-n_units].reshape(-1, dim), split_points
        )
        return Layers(inputs, positions, outputs, flat[-n_units:], nodes)

    def contexts(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the input IDs preceding each token, nearest first, padded at the start of a text."""
        padding_id = len(self.frequencies)
        input_ids = np.empty(len(tokens), np.int32)
        for chunk in _iter_slices(len(tokens), _UNITS_PER_PRODUCT):
            chunk_ids = tokens[chunk].astype(np.int64)
            rare_idx = np.flatnonzero(chunk_ids >= self.root)
            chunk_ids[rare_idx] = self.root + self.tree.slots(
                chunk_ids[rare_idx] - self.root
            )
            input_ids[chunk] = chunk_ids + (chunk_ids >= padding_id)
        contexts = np.empty((len(input_ids), self.context), np.int32)
        for column in contexts.T:
            column[1:] = input_ids[:-1]
            column[bounds[:-1]] = padding_id
            input_ids = column
        return contexts

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability, normalizing each distinct context once."""
        layers = self.layers(_copy_aligned(self.parameters))
        biases = layers.biases + np.log(self.frequencies).astype(np.float32)
        result = _log_normalizers(layers, biases, contexts)
        for chunk in _iter_slices(len(tokens), _UNITS_PER_PRODUCT):
            rows = chunk.start + np.flatnonzero(tokens[chunk] < self.root)
            unit_ids = tokens[rows].astype(np.intp)
            predicted = _predict_embeddings(
                layers.inputs, layers.positions, contexts.take(rows, axis=0)
            )
            logits = np.einsum(
                "ij,ij->i", predicted, layers.outputs.take(unit_ids, axis=0)
            )
            result[rows] = np.minimum(logits + biases[unit_ids] - result[rows], 0)
        # Process rare tokens in tree order, so that adjacent tokens read the same internal nodes.
        rare_idx = np.flatnonzero(tokens >= self.root)
        sorted_tokens, order = sort_with_indices(tokens[rare_idx])
        for chunk in _iter_slices(len(rare_idx), _UNITS_PER_PRODUCT):
            rows = rare_idx[order[chunk]]
            leaf_ids = sorted_tokens[chunk] - self.root
            run_offsets = find_run_offsets(leaf_ids)
            paths = self.tree.paths(leaf_ids[run_offsets[:-1]])
            path_idx = offsets_to_segment_ids(run_offsets)
            predicted = _predict_embeddings(
                layers.inputs, layers.positions, contexts.take(rows, axis=0)
            )
            log_probs = np.minimum(
                predicted @ layers.outputs[-1] + biases[-1] - result[rows], 0
            )
            for block in _iter_slices(len(rows), _PATHS_PER_PRODUCT):
                block_paths = paths.take(path_idx[block])
                n_unshared = self.tree.unshared_turns(leaf_ids[block])
                log_probs[block] += _path_log_probabilities(
                    block_paths, n_unshared, layers.forks, predicted[block]
                )
            result[rows] = log_probs
        return result

    def trained(
        self,
        contexts: np.ndarray,
        tokens: np.ndarray,
        batch_size: int,
        noise_samples: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> LogBilinear:
        """Return a copy of the model trained for one Adagrad epoch on the shuffled examples."""
        model = replace(self, parameters=_copy_aligned(self.parameters))
        layers = self.layers(model.parameters)
        accumulators = self.layers(_copy_aligned(np.ones_like(self.parameters)))
        (paths, path_idx), noise_cdf = (
            self._paths(tokens),
            self.frequencies.cumsum()[:-1],
        )
        # Store each example contiguously, so that fetching it reads one cache line.
        examples = np.column_stack([tokens, path_idx, contexts])
        examples = examples.astype(
            np.min_scalar_type(max(examples.max(initial=0), self.root))
        )
        for rows in _iter_minibatches(
            rng.permutation(len(tokens)), batch_size, noise_samples
        ):
            # Systematic sampling makes lookups cheap and spreads each group across the distribution.
            n_samples = len(rows) * noise_samples
            noise = noise_cdf.searchsorted(
                (np.arange(n_samples) + rng.random()) / n_samples
            )
            grouped_noise = noise.reshape(noise_samples, -1).T
            batch = examples.take(rows, axis=0)
            targets = batch[..., 0].astype(np.intp)
            batch_contexts = batch[..., 2:].astype(np.intp)
            batch_paths = paths.take(
                batch[..., 1].compress(targets.ravel() >= self.root)
            )
            grads = self._slopes(
                layers, batch_contexts, targets, grouped_noise, batch_paths
            )
            for layer, accumulator, grad in zip(layers, accumulators, grads):
                _apply_adagrad_step(layer, accumulator, grad, np.float32(learning_rate))
        return model

    def gradient(
        self, contexts: np.ndarray, tokens: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the dense gradient of the NCE loss plus the hierarchical softmax loss.

        ``tokens`` and ``noise`` have one row per group of examples that share noise samples.
        """
        (paths, path_idx), dense_grad = self._paths(tokens), np.zeros_like(
            self.parameters
        )
        rare_paths = paths.take(path_idx[tokens >= self.root])
        grads = self._slopes(
            self.layers(self.parameters), contexts, tokens, noise, rare_paths
        )
        for layer, grad in zip(self.layers(dense_grad), grads):
            layer[grad.rows] = grad.gradient
        return dense_grad

    def _paths(self, tokens: np.ndarray) -> tuple[TreePaths, np.ndarray]:
        """Return the tree paths of the distinct rare tokens, and each rare token's index into them."""
        rare_idx = np.flatnonzero(tokens >= self.root)
        path_idx = np.zeros(tokens.shape, np.int32)
        leaf_ids = tokens.take(rare_idx).astype(np.int64) - self.root
        unique_idx, inverse = _kinds(leaf_ids)
        path_idx.put(rare_idx, inverse)
        return self.tree.paths(leaf_ids[unique_idx]), path_idx

    def _slopes(
        self,
        layers: Layers,
        contexts: np.ndarray,
        tokens: np.ndarray,
        noise: np.ndarray,
        paths: TreePaths,
    ) -> list[_SparseGradient]:
        """Compute each layer's sparse gradient over the rows that the examples use."""
        unit_ids = np.minimum(tokens, self.root)
        rare_idx = np.flatnonzero(tokens >= self.root)
        dim = self.dimensions
        log_noise_ratio = np.float32(np.log(noise.shape[1]))
        noise, n_repeats = _collapse_repeated_noise(noise)
        inputs = layers.inputs.take(contexts, axis=0).reshape(unit_ids.size, -1)
        predicted = (inputs @ layers.positions).reshape(*unit_ids.shape, -1)
        true_vectors, noise_vectors = (
            layers.outputs.take(ids, axis=0) for ids in (unit_ids, noise)
        )
        true_biases, noise_biases = map(
            (layers.biases - log_noise_ratio).take, (unit_ids, noise)
        )
        true_logits = np.einsum("gij,gij->gi", predicted, true_vectors) + true_biases
        noise_logits = (
            noise_vectors @ predicted.swapaxes(1, 2).copy() + noise_biases[..., None]
        )
        true_errors = sigmoid(true_logits).reshape(-1, 1) - 1
        noise_errors = sigmoid(noise_logits)
        noise_errors[:, -1] *= n_repeats
        predicted_grads = (noise_errors.swapaxes(1, 2) @ noise_vectors).reshape(-1, dim)
        predicted_grads += true_errors * true_vectors.reshape(-1, dim)

        shortlist_idx = np.flatnonzero(tokens < self.root)
        shortlist_preds, rare_preds = (
            predicted.reshape(-1, dim).take(idx, axis=0)
            for idx in (shortlist_idx, rare_idx)
        )
        node_grads, rare_pred_grads = _path_gradients(
            paths, layers.forks, rare_preds, self.tree.leftmost_slots
        )
        _put_rows(
            predicted_grads,
            rare_idx,
            predicted_grads.take(rare_idx, axis=0) + rare_pred_grads,
        )

        # All rare tokens map to the root unit, so one product accumulates its gradient.
        errors = true_errors.take(shortlist_idx)
        root_errors = true_errors.take(rare_idx)
        output_ids = np.concatenate(
            [unit_ids.take(shortlist_idx), [self.root], noise.ravel()]
        )
        noise_grads = (noise_errors @ predicted).reshape(-1, dim)
        output_grads = np.concatenate(
            [errors[:, None] * shortlist_preds, [root_errors @ rare_preds], noise_grads]
        )
        output_rows, _, output_grads = _sum_by_row_index(
            output_ids, partial(output_grads.take, axis=0)
        )
        errors = [
            errors,
            [root_errors.sum()],
            np.einsum("gji->gj", noise_errors).ravel(),
        ]
        bias_grads = np.bincount(output_ids, np.concatenate(errors))[
            output_rows
        ].astype(output_grads.dtype)
        input_grads = (predicted_grads @ layers.positions.T.copy()).reshape(-1, dim)
        input_rows, unique_idx, input_grads = _sum_by_row_index(
            contexts, partial(input_grads.take, axis=0)
        )
        return [
            _SparseGradient(
                input_rows,
                inputs.reshape(-1, dim).take(unique_idx, axis=0),
                input_grads,
            ),
            _SparseGradient(
                np.arange(len(layers.positions)),
                layers.positions,
                inputs.T @ predicted_grads,
            ),
            _SparseGradient(
                output_rows, layers.outputs.take(output_rows, axis=0), output_grads
            ),
            _SparseGradient(output_rows, layers.biases.take(output_rows), bias_grads),
            node_grads,
        ]


def _iter_slices(size: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, size, step))


def _collapse_repeated_noise(noise: np.ndarray) -> tuple[np.ndarray, int]:
    """Drop duplicates of the last noise column; return the result and that column's multiplicity."""
    keep_mask = (noise != noise[:, -1:]).any(axis=0)
    keep_mask[-1] = True
    return noise.compress(keep_mask, axis=1), 1 + int(np.count_nonzero(~keep_mask))


def _kinds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in ascending key order, and the inverse indices."""
    sorted_keys, order = sort_with_indices(keys)
    run_offsets = find_run_offsets(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = offsets_to_segment_ids(run_offsets)
    return order[run_offsets[:-1]], inverse


def _group_contexts(columns: Iterator[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicographic sort order of the contexts and the offsets of runs of equal ones."""
    keys = next(columns).astype(np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = _kinds(keys)[1]
        keys *= radix
        keys += column
    keys, order = sort_with_indices(keys)
    return order, find_run_offsets(keys)


def _predict_embeddings(
    embeddings: np.ndarray, projection: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    return (
        embeddings.take(contexts, axis=0).reshape(len(contexts), len(projection))
        @ projection
    )


def _log_normalizers(
    layers: Layers, biases: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Compute the log-sum-exp of all output logits for each context.

    A logit is a sum over positions, so its exponential is a product of two factors: one for the
    context's most frequent token, read from a lookup table, and one for the remaining tokens, shared
    by all contexts with those tokens. If even the most frequent token is too rare for the table,
    the normalizer is computed directly.
    """
    context_size = contexts.shape[1]
    result = np.empty(len(contexts), biases.dtype)
    lookup_positions = _most_frequent_input_positions(
        contexts, _FACTOR_TABLE_BYTES // biases.nbytes
    )
    for position in range(context_size + 1):
        mask, sort_columns = lookup_positions == position, sorted(
            range(context_size), key=position.__eq__
        )
        order, offsets = _group_contexts(
            contexts[:, col].compress(mask) for col in sort_columns
        )
        order = np.flatnonzero(mask)[order]
        unique_contexts = contexts.take(order[offsets[:-1]], axis=0)
        result[order] = _sorted_log_normalizers(
            layers, biases, unique_contexts, position
        ).repeat(np.diff(offsets))
    return result


def _most_frequent_input_positions(contexts: np.ndarray, limit: int) -> np.ndarray:
    """Return the position of each context's lowest ID, or the context size if none is below ``limit``."""
    context_size = contexts.shape[1]
    min_ids = np.minimum(reduce(np.minimum, contexts.T), limit - 1)
    positions = np.zeros(len(contexts), np.min_scalar_type(context_size))
    is_unmatched = np.ones(len(contexts), bool)
    for column in contexts.T:
        is_unmatched &= column != min_ids
        positions += is_unmatched
    return positions


def _sorted_log_normalizers(
    layers: Layers, biases: np.ndarray, contexts: np.ndarray, lookup_position: int
) -> np.ndarray:
    """Compute log normalizers of sorted contexts, using log space near overflow or underflow."""
    exponentiator = _ScoreExponentiator(layers)
    positions = np.arange(contexts.shape[1])
    with np.errstate(all="ignore"):
        weights = np.exp(biases)
        if lookup_position < len(positions):
            rows = contexts[:, lookup_position]
            other_positions = np.delete(positions, lookup_position)
            table = _build_factor_table(exponentiator, weights, lookup_position, rows)
            sums = _grouped_factor_sums(
                table,
                rows,
                exponentiator,
                other_positions,
                contexts.take(other_positions, axis=1),
            )
        else:
            sums = np.empty(len(contexts), weights.dtype)
            for chunk, factors in exponentiator.of(positions, contexts):
                np.matmul(factors, weights, out=sums[chunk])
        log_sums = np.log(sums, out=sums)
    for row in np.flatnonzero(~(np.abs(log_sums) < _MAX_SAFE_LOG)):
        predicted = _predict_embeddings(
            layers.inputs, layers.positions, contexts[row, None]
        )[0]
        log_sums[row] = np.logaddexp.reduce(
            layers.outputs @ predicted + biases, dtype=np.float64
        )
    return log_sums


def _build_factor_table(
    exponentiator: _ScoreExponentiator,
    weights: np.ndarray,
    position: int,
    input_ids: np.ndarray,
) -> np.ndarray:
    """Build a lookup table of ``exp(partial logits) * weights`` by input ID for one position."""
    table = np.empty((input_ids.max(initial=0) + 1, len(weights)), weights.dtype)
    unique_ids = np.flatnonzero(np.bincount(input_ids))
    for chunk, factors in exponentiator.of([position], unique_ids[:, None]):
        factors *= weights
        # An extreme factor could hide overflow or underflow in the other; NaN forces the fallback.
        is_in_range = (
            np.abs(np.log([factors.min(axis=1), factors.max(axis=1)])) < _MAX_SAFE_LOG
        )
        factors[~is_in_range.all(axis=0)] = np.nan
        table[unique_ids[chunk]] = factors
    return table


class _ScoreExponentiator:
    """Exponentiates the partial logits that a subset of context positions contributes to all units."""

    def __init__(self, layers: Layers) -> None:
        (self._power, log_base), (n_units, dim) = _fastest_power(), layers.outputs.shape
        self._inputs = layers.inputs
        self._matrices = layers.positions.reshape(-1, dim, dim)
        self._outputs = _copy_aligned(layers.outputs.T / log_base)
        self._buffer = _copy_aligned(
            np.zeros((_CONTEXTS_PER_MATMUL, n_units), layers.outputs.dtype)
        )

    def of(
        self, positions: Sequence[int], rows: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of ``rows`` and their exponentiated logits. Each step overwrites the buffer."""
        projection = self._matrices[positions].reshape(-1, len(self._outputs))
        for offset in range(0, len(rows), _UNITS_PER_PRODUCT):
            predicted = _predict_embeddings(
                self._inputs, projection, rows[offset : offset + _UNITS_PER_PRODUCT]
            )
            for start in range(0, len(predicted), _CONTEXTS_PER_MATMUL):
                block = predicted[start : start + _CONTEXTS_PER_MATMUL]
                scores = np.matmul(block, self._outputs, out=self._buffer[: len(block)])
                self._power(scores, out=scores)
                yield slice(offset + start, offset + start + len(block)), scores


def _grouped_factor_sums(
    table: np.ndarray,
    rows: np.ndarray,
    exponentiator: _ScoreExponentiator,
    positions: np.ndarray,
    other_ids: np.ndarray,
) -> np.ndarray:
    """Return the dot product of each selected table row with the factors of its ``other_ids``.

    Equal rows of ``other_ids`` are adjacent and form a group that shares its factors. Groups of the
    same size are processed as one matrix.
    """
    sums = np.empty(len(rows), table.dtype)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (other_ids[1:] != other_ids[:-1]).any(axis=1)
    offsets = np.flatnonzero(is_boundary)
    group_sizes, group_ids = sort_with_indices(np.diff(offsets))
    for start, end in pairwise(find_run_offsets(group_sizes).tolist()):
        member_idx = offsets[group_ids[start:end], None] + np.arange(group_sizes[start])
        table_rows = rows[member_idx].astype(np.intp)
        group_sums = np.empty(member_idx.shape, sums.dtype)
        for chunk, factors in exponentiator.of(
            positions, other_ids.take(member_idx[:, 0], axis=0)
        ):
            _dot_rows(table, table_rows[chunk], factors, group_sums[chunk])
        sums[member_idx] = group_sums
    return sums


def _dot_rows(
    table: np.ndarray, rows: np.ndarray, vectors: np.ndarray, out: np.ndarray
) -> None:
    """Compute ``out[i, j] = table[rows[i, j]] @ vectors[i]`` in blocks that fit the CPU cache."""
    step = max(1, _CONTEXTS_PER_MATMUL // rows.shape[1])
    for row_start in range(0, len(rows), step):
        block_vectors = vectors[row_start : row_start + step, None]
        for col_start in range(0, rows.shape[1], _CONTEXTS_PER_MATMUL):
            block = slice(row_start, row_start + step), slice(
                col_start, col_start + _CONTEXTS_PER_MATMUL
            )
            np.vecdot(table.take(rows[block], axis=0), block_vectors, out=out[block])


def _path_log_probabilities(
    paths: TreePaths, low: int, node_embeddings: np.ndarray, predicted: np.ndarray
) -> np.ndarray:
    """Return the log probability of each tree path, taking a single logarithm per path.

    The paths share all but their ``low`` deepest nodes, so one matmul scores the shared nodes.
    """
    logits = predicted @ node_embeddings.take(paths.slots[0], axis=0).T.copy()
    if low:
        logits[:, :low] = (
            node_embeddings.take(paths.slots[:, :low], axis=0) @ predicted[..., None]
        )[..., 0]
    logits *= paths.signs
    logits += paths.log_odds
    with np.errstate(over="ignore"):
        inverse_probs = np.negative(logits.T, order="C")
        np.exp(inverse_probs, out=inverse_probs)
        inverse_probs += 1
        neg_log_probs = np.log(inverse_probs.prod(axis=0))
    if len(overflow_idx := np.flatnonzero(neg_log_probs == np.inf)):
        neg_log_probs[overflow_idx] = np.logaddexp(0, -logits[overflow_idx]).sum(axis=1)
    return -neg_log_probs


def _fastest_power() -> tuple[np.ufunc, float]:
    """Return an exponential ufunc and the log of its base. ``exp2`` is faster only if vectorized."""
    loops = opt_func_info("^exp2$", "float32").get("exp2", {}).values()
    if any(not loop["current"].startswith("baseline") for loop in loops):
        return np.exp2, math.log(2)
    return np.exp, 1.0


def _path_gradients(
    paths: TreePaths,
    node_embeddings: np.ndarray,
    predicted: np.ndarray,
    leftmost_slots: np.ndarray,
) -> tuple[_SparseGradient, np.ndarray]:
    """Return the path loss gradients with respect to the node and predicted embeddings.

    Most paths share a prefix with the leftmost path, so one matmul accumulates its gradients.
    """
    slots = np.vstack([paths.slots, leftmost_slots], dtype=np.intp)
    vectors = node_embeddings.take(slots, axis=0)
    signs = paths.signs.astype(node_embeddings.dtype)
    # For a branch with sign s, s * (sigmoid(s * x) - 1) equals (tanh(x / 2) - s) / 2.
    errors = (vectors[:-1] @ predicted[..., None])[..., 0]
    errors += signs * paths.log_odds
    errors *= 0.5
    np.tanh(errors, out=errors)
    errors -= signs
    errors *= 0.5
    predicted_grads = (errors[:, None] @ vectors[:-1])[:, 0]

    is_leftmost = paths.slots == leftmost_slots
    leftmost_idx = np.arange(len(leftmost_slots))
    branch_idx = np.append(np.flatnonzero(~is_leftmost), errors.size + leftmost_idx)
    sources = np.concatenate([predicted, (errors * is_leftmost).T @ predicted])
    source_rows = branch_idx.astype(np.uint32) // max(len(leftmost_slots), 1)
    source_rows[len(branch_idx) - len(leftmost_idx) :] = len(predicted) + leftmost_idx
    scales = np.append(errors, np.ones(len(leftmost_idx), errors.dtype)).take(
        branch_idx
    )

    def compute_terms(indices: np.ndarray) -> np.ndarray:
        terms = sources.take(source_rows.take(indices), axis=0)
        return np.multiply(terms, scales.take(indices)[:, None], out=terms)

    node_rows, unique_idx, node_grads = _sum_by_row_index(
        slots.take(branch_idx), compute_terms
    )
    values = vectors.reshape(-1, node_embeddings.shape[1]).take(
        branch_idx.take(unique_idx), axis=0
    )
    return _SparseGradient(node_rows, values, node_grads), predicted_grads


def _iter_minibatches(
    order: np.ndarray, batch_size: int, group_size: int
) -> Iterator[np.ndarray]:
    """Split ``order`` into minibatches with one row per group. Any remainder is one short group."""
    remainder_start = len(order) - len(order) % group_size
    groups = order[:remainder_start].reshape(-1, group_size)
    step = max(1, batch_size // group_size)
    for start in range(0, len(groups), step):
        yield groups[start : start + step]
    if remainder_start < len(order):
        yield order[None, remainder_start:]


def _sum_by_row_index(
    rows: np.ndarray, get_terms: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``rows``, the index of one occurrence of each, and their summed terms.

    That occurrence initializes the sum and the duplicates are scatter-added, which avoids a sort.
    """
    rows, indices = rows.ravel().astype(np.intp, copy=False), np.arange(
        rows.size, dtype=np.int32
    )
    index_by_row = np.empty(rows.max(initial=0) + 1, np.int32)
    index_by_row[rows] = indices
    canonical_idx = index_by_row.take(rows)
    unique_idx = (canonical_idx == indices).nonzero()[0]
    duplicate_idx = (canonical_idx != indices).nonzero()[0]
    sums = get_terms(unique_idx)
    indices[unique_idx] = np.arange(len(unique_idx), dtype=np.int32)
    _scatter_add_rows(
        sums, indices.take(canonical_idx.take(duplicate_idx)), get_terms(duplicate_idx)
    )
    return rows.take(unique_idx), unique_idx, sums


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add vectors to rows that may repeat. A complex view allows adding two columns at a time."""
    if table.shape[1] % 2 == 0:
        table, values = (
            array.view(f"c{2 * array.itemsize}") for array in (table, values)
        )
    rows = rows.astype(np.intp)
    for column, terms in zip(table.T, values.T):
        np.add.at(column, rows, terms)


def _apply_adagrad_step(
    layer: np.ndarray,
    accumulator: np.ndarray,
    sparse_grad: _SparseGradient,
    learning_rate: float,
) -> None:
    """Apply one in-place Adagrad update to distinct rows, in chunks that fit the CPU cache."""
    for chunk in _iter_slices(len(sparse_grad.rows), _ROWS_PER_STEP):
        rows, values, grad = (field[chunk] for field in sparse_grad)
        sum_squares = accumulator.take(rows, axis=0)
        update = np.square(grad)
        sum_squares += update
        _put_rows(accumulator, rows, sum_squares)
        np.multiply(grad, learning_rate, out=update)
        update /= np.sqrt(sum_squares, out=sum_squares)
        _put_rows(layer, rows, np.subtract(values, update, out=update))


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``table[rows] = values``, copying each row as a single element."""
    row_dtype = np.dtype(f"V{table.strides[0]}")
    table.view(row_dtype).put(rows, values.view(row_dtype))


def _copy_aligned(values: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, so that reading a short vector fetches only one line."""
    buffer = np.empty(values.nbytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    aligned = (
        buffer[start : start + values.nbytes].view(values.dtype).reshape(values.shape)
    )
    aligned[:] = values
    return aligned
