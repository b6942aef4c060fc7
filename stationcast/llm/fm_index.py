"""FM-index over one shard of short word sequences, with search vectorized across all query sequences.

Backward search follows Ferragina and Manzini (2000); matching statistics follow Ohlebusch, Gog and Kügel (2010).
"""

from typing import NamedTuple

import numpy as np

from stationcast.llm.batches import counts_to_offsets

_CODE_BITS = 48


class RankBitVector:
    """Packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits.astype(bool), (0, 64 - len(bits) % 64))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = counts_to_offsets(np.bitwise_count(self.words)).astype(np.int32)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self.before[word_index] + np.bitwise_count(
            self.words[word_index] & low_mask
        )


class _WaveletLevel(NamedTuple):
    """Concatenated nodes at one depth. Excludes symbols with shorter codes, whose rows precede ``first_row``."""

    first_symbol: int
    first_row: int
    first_child: int
    child_rows: np.ndarray
    bits: RankBitVector


class WaveletTree:
    """Shannon-coded wavelet tree that uses at most one bit per symbol more than the sequence's entropy.

    Symbols should be numbered by descending frequency, so that codes increase with the symbol and leaves are sorted.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        weights = np.maximum.accumulate(counts[::-1])[::-1]
        code_lengths = np.maximum(np.ceil(np.log2(weights.sum() / weights)), 1).astype(
            np.int64
        )
        self.codes = counts_to_offsets(1 << (_CODE_BITS - code_lengths))[:-1]
        self.levels: list[_WaveletLevel] = []
        first_rows = counts_to_offsets(counts)
        sequence = sequence.copy()
        for depth in range(1, code_lengths[-1] + 1):
            first_symbol = int(np.searchsorted(code_lengths, depth))
            first_row = first_rows[first_symbol]
            first_child = self.codes[first_symbol] >> (_CODE_BITS - depth)
            symbols = sequence[first_row:].copy()
            children = (self.codes[symbols] >> (_CODE_BITS - depth)) - first_child
            child_sizes = np.bincount(
                children, minlength=(children.max() | 1) + 1
            ).reshape(-1, 2)
            node_start_ranks = np.cumsum(child_sizes, axis=0) - child_sizes
            child_rows = (
                first_row
                + counts_to_offsets(child_sizes.ravel())[:-1]
                - node_start_ranks.ravel()
            )
            bits = children & 1
            rank1 = np.cumsum(bits) - bits
            sequence[
                child_rows[children]
                + np.where(bits, rank1, np.arange(len(rank1)) - rank1)
            ] = symbols
            self.levels.append(
                _WaveletLevel(
                    first_symbol,
                    first_row,
                    first_child,
                    child_rows,
                    RankBitVector(bits),
                )
            )

    def sorted_rank(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """LF-map each column of ``rows``: count all smaller symbols plus occurrences of its symbol before the row."""
        order = np.argsort(symbols)
        symbols = symbols[order]
        rows = rows.take(order, axis=1)
        codes = self.codes[symbols]
        for depth, level in enumerate(self.levels, 1):
            start = np.searchsorted(symbols, level.first_symbol)
            if start == len(symbols):
                break
            children = (codes[start:] >> (_CODE_BITS - depth)) - level.first_child
            level_rows = rows[:, start:] - level.first_row
            rank1 = level.bits.rank(level_rows)
            rows[:, start:] = level.child_rows[children] + np.where(
                children & 1, rank1, level_rows - rank1
            )
        result = np.empty_like(rows)
        result[:, order] = rows
        return result


def _build_suffix_and_lcp_arrays(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) lengths of adjacent suffixes."""
    size, rank_history = len(ranks), []
    while not rank_history or ranks.max() < size - 1:
        prefix_length = 1 << len(rank_history)
        rank_history.append(ranks)
        rank_pairs = ranks.astype(np.int64) << 32
        rank_pairs[:-prefix_length] += ranks[prefix_length:]
        suffix_array = np.argsort(rank_pairs)
        ranks = np.empty(size, np.int32)
        ranks[suffix_array] = counts_to_offsets(np.diff(rank_pairs[suffix_array]) != 0)
    lcp = np.zeros(size - 1, np.int64)
    for power, ranks in reversed(list(enumerate(rank_history))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]).astype(
            np.int64
        ) << power
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0 for zeros. ``values[0]`` must be zero."""
    previous = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous


class FMIndex:
    """Burrows-Wheeler transform stored as a wavelet tree, with parent LCP intervals for shortening failed matches.

    Sequence ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``. Symbols are numbered consecutively from 0.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        num_sequences = len(offsets) - 1
        self.renumbered = (
            np.argsort(np.argsort(-np.bincount(symbols), kind="stable")) + 1
        )
        text = np.insert(self.renumbered[symbols], offsets[1:], 0)
        # Give each terminator a distinct rank so that no comparison or match crosses a sequence boundary.
        ranks = (text + num_sequences).astype(np.int32)
        ranks[text == 0] = np.arange(num_sequences)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(ranks)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self.shared = np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
        self.parent_rows = np.stack(
            [
                _previous_smaller(self.shared),
                self.size - _previous_smaller(self.shared[::-1])[::-1],
            ]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each sequence.

        A match in sequence ``i`` must occur at least ``min_counts[i]`` times in the index.
        """
        symbols, statistics = self.renumbered[symbols], np.zeros(len(symbols), np.int64)
        starts, cursor = offsets[:-1], offsets[1:] - 1
        match_lengths = np.zeros(len(starts), np.int64)
        rows = np.stack([match_lengths, match_lengths + self.size])
        while (active := cursor >= starts).any():
            starts, cursor, match_lengths, min_counts, rows = (
                x[..., active]
                for x in (starts, cursor, match_lengths, min_counts, rows)
            )
            extended_rows = self.transform.sorted_rank(symbols[cursor], rows)
            found = extended_rows[1] - extended_rows[0] >= min_counts
            should_advance = found | (match_lengths == 0)
            boundary = np.where(
                self.shared[rows[0]] >= self.shared[rows[1]], rows[0], rows[1]
            )
            rows = np.where(found, extended_rows, self.parent_rows[:, boundary])
            match_lengths = np.where(found, match_lengths + 1, self.shared[boundary])
            statistics[cursor] = match_lengths
            cursor = cursor - should_advance
        return statistics
