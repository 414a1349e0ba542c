"""An implicit binary tree that assigns a unique path to each token in a vocabulary of any size.

Token ids are assigned by descending count, and the bits of an id encode its path. The weight of any
subtree can be derived from the number of tokens with each count, so the tree is never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    find_run_offsets,
    mix64,
    offsets_to_segment_ids,
)


class TreePaths(NamedTuple):
    """Token paths, with one row per token and one column per internal node on its path.

    Attributes:
        slots: The index of the node's vector.
        signs: 1 where the path takes the right branch and -1 where it takes the left.
        log_odds: The prior log odds of that branch from counts alone; infinite if it has no sibling.
    """

    slots: np.ndarray
    signs: np.ndarray
    log_odds: np.ndarray

    def take(self, indices: np.ndarray) -> TreePaths:
        """Return the paths at the given row indices."""
        return TreePaths(*(field.take(indices, axis=0) for field in self))


@dataclass(frozen=True, eq=False)
class TokenTree:
    """A run-length encoded tree: ``sizes[i]`` consecutive tokens each have weight ``weights[i]``."""

    weights: np.ndarray
    sizes: np.ndarray
    max_vectors: int

    @property
    def tokens(self) -> int:
        """The number of leaves."""
        return int(self.sizes.sum())

    @property
    def vectors(self) -> int:
        """The number of rows in an embedding table for the tokens or for the internal nodes."""
        return min(self.tokens, self.max_vectors)

    @cached_property
    def leftmost_slots(self) -> np.ndarray:
        """The vector indices of the internal nodes on the path to the most frequent token."""
        return self.paths(np.zeros(1, np.int64)).slots[0]

    def slots(self, ids: np.ndarray) -> np.ndarray:
        """Map ids to embedding rows. If the table is too small, higher ids hash into its second half."""
        if self.tokens <= self.max_vectors:
            return ids
        num_dedicated = self.max_vectors // 2
        hashed = mix64(ids.astype(np.uint64)) % np.uint64(
            self.max_vectors - num_dedicated
        )
        return np.where(ids < num_dedicated, ids, num_dedicated + hashed.view(np.int64))

    def unshared_turns(self, token_ids: np.ndarray) -> int:
        """Count the bottom levels at which the sorted tokens' paths use different internal nodes."""
        return (int(token_ids[0] ^ token_ids[-1]) >> 1).bit_length()

    def paths(self, token_ids: np.ndarray) -> TreePaths:
        """Compute token paths. An internal node takes the id of its right subtree's first token.

        Branches shared by adjacent tokens are computed once, so sorted ids are fastest.
        """
        offsets = sizes_to_offsets(self.sizes)
        cum_weights = np.append(0, np.cumsum(self.weights * self.sizes))

        def sum_subtree_weights(nodes: np.ndarray, height: int) -> np.ndarray:
            first_leaf = nodes << height
            return np.interp(
                first_leaf + 2**height, offsets, cum_weights
            ) - np.interp(first_leaf, offsets, cum_weights)

        shape = ((self.tokens - 1).bit_length(), len(token_ids))
        paths_by_level = TreePaths(
            *(np.empty(shape, dtype) for dtype in (np.int32, np.int8, np.float32))
        )
        nodes, node_indices, node_weights = (
            token_ids,
            np.arange(len(token_ids)),
            sum_subtree_weights(token_ids, 0),
        )
        for height in range(shape[0]):
            sibling_offsets = find_run_offsets(nodes >> 1)
            parents = nodes[sibling_offsets[:-1]] >> 1
            parent_indices = offsets_to_segment_ids(sibling_offsets)
            parent_weights = sum_subtree_weights(parents, height + 1)
            slots = self.slots(np.minimum((nodes | 1) << height, self.tokens - 1))
            with np.errstate(divide="ignore"):
                log_odds = np.log(
                    node_weights / (parent_weights[parent_indices] - node_weights)
                )
            for field, values in zip(
                paths_by_level, (slots, 2 * (nodes & 1) - 1, log_odds)
            ):
                values.astype(field.dtype).take(
                    node_indices, out=field[height], mode="clip"
                )
            nodes, node_indices, node_weights = (
                parents,
                parent_indices.take(node_indices),
                parent_weights,
            )
        return TreePaths(*(field.T.copy() for field in paths_by_level))
