"""Utilities for splitting a task's Arrow batches into size-bounded chunks and for indexing ragged arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
ROW_BYTES = 1 << 10


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of up to roughly 1 MB of text and 1,000 rows. Individual texts are never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        for start, stop in pairwise(
            run_bounds((np.cumsum(sizes) - sizes) // CHUNK_BYTES)
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], pa.Array],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each batch at the row where its cumulative size reaches ``target_size``."""
    buffer, remaining = [], target_size
    for batch in batches:
        offsets = counts_to_offsets(
            np.maximum(size_fn(batch).fill_null(0).to_numpy(), 1)
        )
        start = 0
        while (
            stop := int(np.searchsorted(offsets, offsets[start] + remaining))
        ) <= len(batch):
            yield pa.concat_batches([*buffer, batch.slice(start, stop - start)])
            buffer, remaining, start = [], target_size, stop
        if start < len(batch):
            buffer.append(batch.slice(start))
            remaining -= offsets[-1] - offsets[start]
    if buffer:
        yield pa.concat_batches(buffer)


def chunk_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Chunk rows sorted by ``key`` like ``chunk_text_batches``, keeping rows with the same key in one chunk."""
    buffer: list[pa.RecordBatch] = []
    for chunk in chunk_text_batches(batches):
        keys = chunk[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, chunk.slice(0, last_group_start)])
            buffer = []
        buffer.append(chunk.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
