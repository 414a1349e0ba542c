"""Segmentation lattices over a fixed subword vocabulary, with forward-backward inference."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    find_run_offsets,
    offsets_to_segment_ids,
)
from shelfcast.llm.texts import get_bytes_and_offsets

_NUM_BYTE_VALUES = 256


class PieceTrie:
    """A vocabulary of byte strings, stored as a reverse trie traversed from a piece's last byte.

    All 256 single bytes are included, with their values as ids, so any text can be segmented.
    Multi-byte pieces are assigned the subsequent ids in sorted order.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        multibyte_pieces = sorted({piece for piece in pieces if len(piece) > 1})
        self.size = _NUM_BYTE_VALUES + len(multibyte_pieces)
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(multibyte_pieces, _NUM_BYTE_VALUES)
        }
        nodes = {bytes([value]): value for value in range(_NUM_BYTE_VALUES)}
        self._levels = []
        while multibyte_pieces:
            length = len(self._levels) + 2
            suffixes = sorted({piece[-length:] for piece in multibyte_pieces})
            transitions = pa.array(
                [nodes[s[1:]] * _NUM_BYTE_VALUES + s[0] for s in suffixes], pa.int32()
            )
            self._levels.append(
                (transitions, np.array([ids.get(s, -1) for s in suffixes], np.int32))
            )
            nodes = {suffix: node for node, suffix in enumerate(suffixes)}
            multibyte_pieces = [
                piece for piece in multibyte_pieces if len(piece) > length
            ]

    def ending_at(
        self, data: np.ndarray, end_positions: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each piece length, the indices of matching ``end_positions`` and their piece ids.

        ``data`` must start with a sentinel byte that appears in no multi-byte piece.
        """
        active = np.arange(len(end_positions))
        nodes = data[end_positions].astype(np.int32)
        yield 1, active, nodes
        for length, (transitions, node_piece_ids) in enumerate(self._levels, 2):
            keys = nodes * _NUM_BYTE_VALUES + data.take(
                end_positions.take(active) - (length - 1)
            )
            nodes = pc.index_in(keys, transitions).fill_null(-1).to_numpy()
            matched = np.flatnonzero(nodes >= 0)
            if not len(matched):
                return
            active = active.take(matched)
            nodes = nodes.take(matched)
            piece_ids = node_piece_ids.take(nodes)
            terminal = np.flatnonzero(piece_ids >= 0)
            yield length, active.take(terminal), piece_ids.take(terminal)


class Lattice:
    """A lattice of all piece matches in a batch of words, each prefixed with a space.

    A *state* is the position after a byte, and an *edge* is a piece connecting two states. Edges
    are sorted by end position within their word, so all words are processed in lockstep.
    """

    def __init__(self, words: pa.Array, pieces: PieceTrie) -> None:
        # 0xFF never occurs in UTF-8, so it serves as a word boundary and each word's start state.
        prefixed_words = pc.binary_join_element_wise(
            b"\xff", words.cast(pa.binary()), b" "
        )
        data, offsets = get_bytes_and_offsets(prefixed_words)
        depths = np.arange(len(data)) - offsets[offsets_to_segment_ids(offsets)]
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        states = np.argsort(depths, kind="stable")[len(words) :]

        matches = []
        in_degrees = np.zeros(len(states), np.int64)
        for length, indices, piece_ids in pieces.ending_at(data, states):
            edge_ranks = in_degrees.take(indices)
            in_degrees[indices] = edge_ranks + 1
            matches.append((length, indices, piece_ids, edge_ranks))
        self._edge_bounds = sizes_to_offsets(in_degrees)
        self._sources, self._pieces = np.empty((2, self._edge_bounds[-1]), np.int64)
        for length, indices, piece_ids, edge_ranks in matches:
            edges = self._edge_bounds.take(indices) + edge_ranks
            self._sources[edges], self._pieces[edges] = (
                states.take(indices) - length,
                piece_ids,
            )
        self._states = states
        self._depth_bounds = find_run_offsets(depths.take(states))
        self._finals = offsets[1:] - 1
        self._size = len(data)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood, marginalized over all segmentations.

        ``log_probabilities`` has one row per piece, and the result has the same columns.
        """
        return self._forward(log_probabilities)[self._finals]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over the words' segmentations under a single model."""
        forward = self._forward(log_probabilities)
        state_counts = np.zeros(self._size)
        edge_counts = np.empty(len(self._pieces))
        state_counts[self._finals] = word_counts
        for depth in reversed(range(len(self._depth_bounds) - 1)):
            states, edges, offsets = self._step(depth)
            sources = self._sources[edges]
            targets = states.repeat(np.diff(offsets))
            scores = forward[sources] + log_probabilities[self._pieces[edges]]
            edge_counts[edges] = (
                np.exp(scores - forward[targets]) * state_counts[targets]
            )
            state_counts[sources] += edge_counts[edges]
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _step(self, depth: int) -> tuple[np.ndarray, slice, np.ndarray]:
        """Return the states at ``depth``, their incoming edges and the per-state edge offsets."""
        start = self._depth_bounds[depth]
        end = self._depth_bounds[depth + 1]
        offsets = self._edge_bounds[start : end + 1]
        return (
            self._states[start:end],
            slice(offsets[0], offsets[-1]),
            offsets - offsets[0],
        )

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._size, *log_probabilities.shape[1:]))
        for depth in range(len(self._depth_bounds) - 1):
            states, edges, offsets = self._step(depth)
            scores = forward.take(self._sources[edges], axis=0)
            scores += log_probabilities.take(self._pieces[edges], axis=0)
            forward[states] = np.logaddexp.reduceat(scores, offsets[:-1])
        return forward
