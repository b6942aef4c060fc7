"""Shingle sets and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.llm.batches import counts_to_offsets
from stationcast.llm.words import GOLDEN, mix64, split_words, window_hashes

EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48


class ShingleSets(NamedTuple):
    """Shingle hashes per text. The set for text ``t`` is ``hashes[offsets[t]:offsets[t + 1]]``, sorted ascending."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return one hash per shingle set."""
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix64(self.hashes + np.uint64(seed)))]
        )
        return np.diff(prefix_sums[self.offsets]).view(np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct ASCII-lowercased ``width``-word shingles; a shorter non-empty text is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    # Pad short texts to one full window with a sentinel that no word hashes to.
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    shingles = window_hashes(
        np.insert(hashes, np.repeat(words.first[1:], pad_counts), 0), width
    )
    sets = []
    for start, end in pairwise((words.first + counts_to_offsets(pad_counts)).tolist()):
        sorted_hashes = np.sort(shingles[start : max(start, end - width + 1)])
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return ShingleSets(
        np.concatenate(sets),
        counts_to_offsets([len(shingle_set) for shingle_set in sets]),
    )


def compute_similarity_sketches(sets: ShingleSets, bins: int) -> np.ndarray:
    """Sketch each set as ``bins`` values; two sets match in a bin with probability equal to their Jaccard similarity.

    Each round hashes every shingle into one bin, which keeps the minimum value from the earliest round to reach it.
    The first ``bins`` rounds pick bins at random and the next ``bins`` rounds fill one bin each, so only the empty set
    has empty bins. A set is skipped once its sketch is full, after about ``size + bins * log(bins)`` hashes.
    """
    sketches = np.full((len(sets.sizes), bins), EMPTY_BIN, np.uint64)
    set_ids = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    hashes = sets.hashes
    is_unfilled, next_round = sets.sizes > 0, 0
    while len(hashes):
        # Later rounds never overwrite earlier ones, so several rounds can be batched.
        rounds = np.arange(
            next_round, min(next_round + next_round // 2 + 1, 2 * bins), dtype=np.uint64
        )[:, None]
        round_hashes = mix64(hashes + rounds * GOLDEN)
        bin_ids = np.where(
            rounds < bins,
            (round_hashes >> 32) * np.uint64(bins) >> 32,
            rounds - np.uint64(bins),
        )
        values = (rounds << _VALUE_BITS) | (
            round_hashes & np.uint64((1 << _VALUE_BITS) - 1)
        )
        np.minimum.at(
            sketches.ravel(),
            (set_ids * bins + bin_ids.view(np.int64)).ravel(),
            values.ravel(),
        )
        is_unfilled[is_unfilled] = sketches[is_unfilled].max(axis=1) == EMPTY_BIN
        is_active = is_unfilled[set_ids]
        set_ids = set_ids[is_active]
        hashes = hashes[is_active]
        next_round = next_round + len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Hash each of a sketch's ``bands`` equal-sized LSH bands, mixing in bin positions so their keys differ."""
    bin_hashes = mix64(
        sketches + np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN
    )
    return bin_hashes.reshape(len(sketches), bands, -1).sum(axis=2).view(np.int64)
