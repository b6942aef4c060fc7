"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding followed by bit sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each step emits the
current symbol, and a random bit determined by the step and symbol decides whether to advance. Walks over similar
sequences diverge at an edit and quickly resynchronize, so a small edit distance gives a small Hamming distance.
"""

import numpy as np

from stationcast.llm.batches import enumerate_groups
from stationcast.llm.words import HashFilter

STEPS_PER_SYMBOL = 1.75
TABLES_PER_WALK = 4
SAMPLED_STEPS = 4
_MAX_EMBEDDING_CELLS = 1 << 20


class CgkTables:
    """LSH tables over fixed-width windows, with several tables sampled from each of ``walks`` CGK embeddings."""

    def __init__(self, windows: np.ndarray, labels: np.ndarray, walks: int, seed: int):
        rng = np.random.default_rng([seed, windows.shape[1]])
        steps = max(int(STEPS_PER_SYMBOL * windows.shape[1]), SAMPLED_STEPS)
        self.coins = rng.integers(1 << 32, size=(steps, walks, 1), dtype=np.uint32) | 1
        self.sampled = rng.random((walks, TABLES_PER_WALK, steps)).argsort()[
            ..., :SAMPLED_STEPS
        ]
        self.factors = (
            rng.integers(1 << 64, size=(*self.sampled.shape, 1), dtype=np.uint64) | 1
        )
        keys = np.concatenate(
            [self._keys(chunk) for _, chunk in self._chunks(windows)], axis=1
        )
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.labels = labels[order % len(labels)].astype(np.int32)
        self.filter = HashFilter(self.keys)

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed rows of 32-bit symbols, right-padded with ones. The result has shape (steps, walks, rows)."""
        steps, walks, _ = self.coins.shape
        padded = np.ones((len(windows), steps + 1), np.uint32)
        padded[:, : windows.shape[1]] = windows
        positions = np.tile(np.arange(len(windows)) * (steps + 1), (walks, 1))
        embeddings = np.empty((steps, *positions.shape), np.uint32)
        for symbols, multipliers in zip(embeddings, self.coins, strict=True):
            padded.take(positions, out=symbols, mode="clip")
            positions += symbols * multipliers >> 31
        return embeddings

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        walk_idx = np.arange(len(self.sampled))[:, None, None]
        return (
            (self.embed(windows)[self.sampled, walk_idx] * self.factors)
            .sum(axis=2)
            .reshape(-1, len(windows))
        )

    def _chunks(self, windows: np.ndarray) -> list[tuple[int, np.ndarray]]:
        chunk_size = max(1, _MAX_EMBEDDING_CELLS // self.coins.size)
        return [
            (start, windows[start : start + chunk_size])
            for start in range(0, len(windows), chunk_size)
        ]

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (row index, label) pairs for rows of ``windows`` that share a key with an indexed window."""
        pairs = [np.zeros(0, np.int64)]
        for first_row, chunk in self._chunks(windows):
            keys = self._keys(chunk).ravel()
            probe_idx = np.flatnonzero(self.filter.may_hold(keys))
            starts, stops = (
                np.searchsorted(self.keys, keys[probe_idx], side)
                for side in ("left", "right")
            )
            hit_idx, offsets = enumerate_groups(stops - starts)
            pairs.append(
                np.unique(
                    (first_row + probe_idx[hit_idx] % len(chunk)) << 32
                    | self.labels[starts[hit_idx] + offsets]
                )
            )
        return np.divmod(np.concatenate(pairs), 1 << 32)
