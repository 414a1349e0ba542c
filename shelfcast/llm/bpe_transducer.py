"""Streaming byte-pair encoding with constant memory per symbol stream.

Later symbols in a word can change earlier tokens, but only within a bounded distance: each step
backward requires a later merge rule than the previous one (Berglund and van der Merwe, 2023). That
distance is the merge list's *lookahead*. Tokens that end further back are final and are emitted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    find_run_offsets,
    offsets_to_segment_ids,
    segment_indices,
)


class Merge(NamedTuple):
    """A BPE rule that merges two adjacent tokens into one."""

    left: int
    right: int
    merged: int


class MergeTransducer:
    """Applies BPE merges in rank order, left to right, to streams of any length.

    Each word is a separate stream, and streams advance together so the work can be vectorized.
    Each token may be produced by only one rule, which must precede the rules that use it.

    Attributes:
        lookahead: Number of symbols that must follow a token for it to be final.
        capacity: Maximum number of symbols buffered per stream.
    """

    def __init__(self, merges: Sequence[Merge], stride: int = 4096) -> None:
        lengths = _token_lengths(merges)
        self.lookahead = _compute_lookahead(merges, lengths)
        self.capacity = self.lookahead + max(stride, *lengths.values(), 1)
        left_ids, right_ids, self._merged = np.array(merges, np.int32).reshape(-1, 3).T
        pair_keys = np.append(
            _pack_pair_keys(left_ids, right_ids), np.iinfo(np.int64).max
        )
        self._pair_ranks = np.argsort(pair_keys).astype(np.int32)
        self._pairs = np.sort(pair_keys)

    def stream(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and ids of the tokens finalized at each step.

        ``offsets`` splits ``symbols`` into words, which must be non-empty. Each step reads at most
        ``capacity`` symbols past the tokens already emitted for a word.
        """
        starts, ends = offsets[:-1], offsets[1:]
        while len(starts):
            sizes = np.minimum(ends - starts, self.capacity)
            positions = segment_indices(starts, sizes)
            window_offsets = sizes_to_offsets(sizes)
            token_starts, tokens = self._apply_merges(
                symbols[positions], window_offsets
            )
            window_ids = offsets_to_segment_ids(window_offsets)[token_starts]
            token_ends = np.append(token_starts[1:], len(positions))
            emit_limits = window_offsets[1:] - self.lookahead * (starts + sizes < ends)
            is_final = token_ends <= emit_limits[window_ids]
            yield positions[token_starts[is_final]], tokens[is_final]
            starts = starts + np.bincount(
                window_ids, (token_ends - token_starts) * is_final
            ).astype(np.int64)
            starts, ends = starts[starts < ends], ends[starts < ends]

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all tokens from :meth:`stream` in order, along with each word's token offsets."""
        tokens_by_position = np.full(len(symbols), -1, np.int32)
        for positions, tokens in self.stream(symbols, offsets):
            tokens_by_position[positions] = tokens
        positions = np.flatnonzero(tokens_by_position >= 0)
        return tokens_by_position[positions], positions.searchsorted(offsets)

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left_ids, right_ids)
        indices = self._pairs.searchsorted(keys)
        return np.where(
            self._pairs[indices] == keys, self._pair_ranks[indices], len(self._merged)
        )

    def _apply_merges(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge each window as if it were a complete word; return token start positions and ids."""
        no_merge_rank = len(self._merged)
        output = np.full(len(tokens), -1, np.int32)
        positions = np.arange(len(tokens))
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        ranks[offsets[1:] - 1] = no_merge_rank
        while len(tokens):
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_active = (min_ranks < no_merge_rank).repeat(np.diff(offsets))
            done_indices = np.flatnonzero(~is_active)
            output[positions[done_indices]] = tokens[done_indices]
            matches = np.flatnonzero(
                (ranks == min_ranks.repeat(np.diff(offsets))) & is_active
            )
            # When a rule's matches overlap, as in "aaa", merge only every other match.
            run_offsets = find_run_offsets(matches - np.arange(len(matches)))
            matches = matches[
                (
                    np.arange(len(matches))
                    - run_offsets[:-1].repeat(np.diff(run_offsets))
                )
                & 1
                == 0
            ]
            tokens[matches], ranks[matches], is_active[matches + 1] = (
                self._merged[ranks[matches]],
                -1,
                False,
            )

            active_indices = np.flatnonzero(is_active)
            offsets = sizes_to_offsets(
                np.diff(offsets - matches.searchsorted(offsets))[
                    min_ranks < no_merge_rank
                ]
            )
            tokens = tokens[active_indices]
            ranks = ranks[active_indices]
            positions = positions[active_indices]
            is_stale = ranks < 0
            is_stale[:-1] |= ranks[1:] < 0
            is_stale[offsets[1:] - 1], ranks[offsets[1:] - 1] = False, no_merge_rank
            stale_indices = np.flatnonzero(is_stale)
            ranks[stale_indices] = self._ranks(
                tokens[stale_indices], tokens[stale_indices + 1]
            )
        token_starts = np.flatnonzero(output >= 0)
        return token_starts, output[token_starts]


def _pack_pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    return left_ids.astype(np.int64) << 32 | right_ids


def _token_lengths(merges: Sequence[Merge]) -> dict[int, int]:
    """Return the length in symbols of each merged token."""
    merged_ids = {merge.merged for merge in merges}
    lengths = {}
    for left, right, merged in merges:
        if merged in lengths or any(
            part in merged_ids and part not in lengths for part in (left, right)
        ):
            raise ValueError(
                f"token {merged} is made twice, or before one of its parts"
            )
        lengths[merged] = lengths.get(left, 1) + lengths.get(right, 1)
    return lengths


def _compute_lookahead(merges: Sequence[Merge], lengths: dict[int, int]) -> int:
    """Compute how many trailing symbols could be tokenized differently given more input.

    ``suffix_lengths[token]`` is the maximum length of an unresolved suffix starting with that
    token. A rule whose right token starts the suffix may or may not apply, so the suffix extends
    to include its left token and then starts with either that token or the merged one.
    """
    suffix_lengths: Counter[int] = Counter()
    for left, right, merged in merges:
        suffix_lengths[left] = suffix_lengths[merged] = max(
            suffix_lengths[left], suffix_lengths[right] + lengths.get(left, 1)
        )
    return max(suffix_lengths.values(), default=0)
