"""Bidirectional FM-index (Lam et al., 2009) with batched single-symbol pattern extension in either direction.

A pattern is represented by two equal-length intervals: the rows prefixed by the pattern in the Burrows-Wheeler
transform (BWT) of the text, and the rows prefixed by its reverse in the BWT of the reversed text. Rows are sorted
only up to the maximum pattern length (Petri et al., 2011), so repetitive text adds no extra cost.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from stationcast.llm.batches import counts_to_offsets, run_bounds

SEPARATOR = 0
_LOW_32_BITS_MASK = (1 << 32) - 1


class Extensions(NamedTuple):
    """A batch of patterns, each formed by adding ``symbol`` to the pattern at index ``stem`` of a previous batch."""

    forward: np.ndarray
    backward: np.ndarray
    counts: np.ndarray
    stem: np.ndarray
    symbol: np.ndarray

    def take(self, indices: np.ndarray) -> "Extensions":
        return Extensions(*(field[indices] for field in self))

    def mirrored(self) -> "Extensions":
        return self._replace(forward=self.backward, backward=self.forward)


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    keys = symbols.astype(np.int64) << 32
    keys |= np.arange(len(symbols))
    keys.sort()
    return np.bitwise_and(keys, _LOW_32_BITS_MASK, out=keys)


def burrows_wheeler(text: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the BWT of ``text``, sorting rotations only as deep as patterns of ``max_length`` require."""
    positions = np.arange(len(text))
    for _ in range(max_length - 1):
        positions = positions[_stable_argsort(text.take(positions, mode="wrap"))] - 1
    return text.take(positions, mode="wrap")


class _BwtIndex:
    def __init__(self, text: np.ndarray, max_length: int, first_column: np.ndarray):
        self._text = text
        self._longest = max_length
        self._first_column = first_column

    @cached_property
    def _last_to_first(self) -> np.ndarray:
        """LF mapping: for each row's last symbol, the number of smaller symbols plus its rank among equal ones."""
        last_column = burrows_wheeler(self._text, self._longest)
        lf_mapping = np.empty(len(self._text), np.int32)
        lf_mapping[_stable_argsort(last_column)] = np.arange(
            len(lf_mapping), dtype=np.int32
        )
        return lf_mapping

    def prepend(self, patterns: Extensions) -> Extensions:
        """Run one backward search step for every symbol in each pattern's interval.

        The reversed pattern's interval is partitioned among those symbols in sorted order.
        """
        offsets = counts_to_offsets(patterns.counts)
        rows = np.repeat(patterns.forward - offsets[:-1], patterns.counts) + np.arange(
            offsets[-1]
        )
        parent_keys = np.repeat(np.arange(len(patterns.counts)) << 32, patterns.counts)
        lf_rows = parent_keys | self._last_to_first[rows]
        lf_rows.sort()
        lf_rows &= _LOW_32_BITS_MASK
        symbols = self._first_column[lf_rows]
        bounds = run_bounds(parent_keys | symbols)
        valid_runs = np.flatnonzero(symbols[bounds[:-1]] != SEPARATOR)
        run_starts = bounds[valid_runs]
        parent_idx = parent_keys[run_starts] >> 32
        backward = (patterns.backward - offsets[:-1])[parent_idx] + run_starts
        return Extensions(
            lf_rows[run_starts],
            backward,
            bounds[valid_runs + 1] - run_starts,
            parent_idx,
            symbols[run_starts],
        )


class BidirectionalIndex:
    """Bidirectional FM-index for patterns of up to ``max_length`` symbols.

    The text must end with ``SEPARATOR``, with all other symbols numbered from 1. Patterns never contain the
    separator. Each of the two transforms is built lazily.
    """

    def __init__(self, text: np.ndarray, max_length: int):
        self._counts = np.bincount(text)
        first_column = np.repeat(
            np.arange(len(self._counts), dtype=np.int32), self._counts
        )
        self._forward, self._backward = (
            _BwtIndex(seq, max_length, first_column)
            for seq in (text, text[::-1].copy())
        )

    def symbols(self) -> Extensions:
        """Return all single-symbol patterns."""
        symbols = np.arange(1, len(self._counts))
        rows = counts_to_offsets(self._counts)[symbols]
        return Extensions(
            rows, rows, self._counts[symbols], np.zeros_like(symbols), symbols
        )

    def extend_left(self, patterns: Extensions) -> Extensions:
        return self._forward.prepend(patterns)

    def extend_right(self, patterns: Extensions) -> Extensions:
        return self._backward.prepend(patterns.mirrored()).mirrored()
