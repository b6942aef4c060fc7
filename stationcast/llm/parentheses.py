"""Balanced-parentheses forest encoding with batched range min-max tree searches (Navarro and Sadakane, 2014).

A node is identified by the position of its opening parenthesis. The *excess* at a position is the number of unclosed
parentheses before it. Excess changes by one per position, so a range contains a given excess if and only if that value
lies between the range's minimum and maximum.
"""

import numpy as np

from stationcast.llm.batches import counts_to_offsets
from stationcast.llm.fm_index import RankBitVector

BLOCK_BITS = 32
_NOT_FOUND = -1


class BalancedParentheses:
    """Succinct forest built from a mask of opening parentheses.

    In the min and max trees, entry ``i`` has children ``2i`` and ``2i + 1``.
    """

    def __init__(self, is_open: np.ndarray):
        self._opens = RankBitVector(is_open)
        self._leaves = RankBitVector(is_open & ~np.roll(is_open, -1))
        excess = counts_to_offsets(np.where(is_open, 1, -1))
        block_starts = np.arange(0, len(excess), BLOCK_BITS)
        self._first_block = 1 << (len(block_starts) - 1).bit_length()
        self._least = self._tree(
            np.minimum, np.minimum.reduceat(excess, block_starts), len(is_open)
        )
        self._most = self._tree(
            np.maximum, np.maximum.reduceat(excess, block_starts), -1
        )

    def _tree(
        self, reducer: np.ufunc, block_values: np.ndarray, identity: int
    ) -> np.ndarray:
        tree = np.full(2 * self._first_block, identity, np.int32)
        width = self._first_block
        tree[width : width + len(block_values)] = block_values
        while width := width // 2:
            tree[width : 2 * width] = reducer.reduce(
                tree[2 * width : 4 * width].reshape(-1, 2), axis=1
            )
        return tree

    def nodes_before(self, positions: np.ndarray) -> np.ndarray:
        """Return a node's preorder index or, for a closing parenthesis, that of the first node after the subtree."""
        return self._opens.rank(positions)

    def leaves_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves before each position, i.e. the rank of the pattern ``()``."""
        return self._leaves.rank(positions)

    def excess(self, positions: np.ndarray) -> np.ndarray:
        return 2 * self.nodes_before(positions) - positions

    def _scan_block(
        self, positions: np.ndarray, targets: np.ndarray, step: int
    ) -> np.ndarray:
        matches = np.full(len(positions), _NOT_FOUND)
        pending = np.arange(len(positions))
        while len(pending):
            is_match = self.excess(positions) == targets
            matches[pending[is_match]] = positions[is_match]
            is_active = ~is_match & (
                (positions + step) // BLOCK_BITS == positions // BLOCK_BITS
            )
            pending = pending[is_active]
            positions = positions[is_active] + step
            targets = targets[is_active]
        return matches

    def _next_block(
        self, blocks: np.ndarray, targets: np.ndarray, step: int
    ) -> np.ndarray:
        """Find the next block containing each target: ascend until a sibling contains it, then descend that sibling."""

        def contains_target(
            entries: np.ndarray, query_indices: np.ndarray
        ) -> np.ndarray:
            return (self._least[entries] <= targets[query_indices]) & (
                targets[query_indices] <= self._most[entries]
            )

        entries = blocks + self._first_block
        near_side = int(step < 0)
        ascending = np.arange(len(entries))
        while len(ascending):
            current = entries[ascending]
            sibling_matches = (current & 1 == near_side) & contains_target(
                current ^ 1, ascending
            )
            entries[ascending] = np.where(sibling_matches, current ^ 1, current >> 1)
            ascending = ascending[~sibling_matches]
        while len(descending := np.flatnonzero(entries < self._first_block)):
            near_child = 2 * entries[descending] + near_side
            entries[descending] = np.where(
                contains_target(near_child, descending), near_child, near_child ^ 1
            )
        return entries - self._first_block

    def _search(self, starts: np.ndarray, targets: np.ndarray, step: int) -> np.ndarray:
        """Find the nearest position with each target excess, from each start (inclusive) in direction ``step``."""
        matches = self._scan_block(starts, targets, step)
        pending = np.flatnonzero(matches == _NOT_FOUND)
        blocks = self._next_block(starts[pending] // BLOCK_BITS, targets[pending], step)
        matches[pending] = self._scan_block(
            blocks * BLOCK_BITS + (step < 0) * (BLOCK_BITS - 1), targets[pending], step
        )
        return matches

    def find_close(self, nodes: np.ndarray) -> np.ndarray:
        """Return the position of each node's matching closing parenthesis."""
        return self._search(nodes + 1, self.excess(nodes), 1) - 1

    def enclose(self, nodes: np.ndarray) -> np.ndarray:
        """Return the parent of each node. The input nodes must not be roots."""
        return self._search(nodes - 1, self.excess(nodes) - 1, -1)
