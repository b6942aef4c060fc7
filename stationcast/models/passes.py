"""A distributed pass over the windows: each task reduces its partition, and Spark merges the partial results."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from functools import partial, reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

from stationcast.models.dataset import Dataset, read_segments
from stationcast.operators import WindowSpec

Batches = Iterator[pa.RecordBatch]
Result = TypeVar("Result")

ROWS_PER_TASK = 1 << 19
MERGE_FAN_IN = 32


def add(left, right):
    """Add two arrays, or two nested dictionaries of arrays with the same structure."""
    return (
        {key: add(value, right[key]) for key, value in left.items()}
        if isinstance(left, dict)
        else left + right
    )


def _serialize_item(item) -> pa.RecordBatch:
    """Pickle an item into a binary column, which Spark can cache and return without per-value conversion."""
    return pa.record_batch({"item": [pickle.dumps(item, pickle.HIGHEST_PROTOCOL)]})


def _deserialize_items(batches: Batches) -> Iterator:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["item"]
    )


def _merge_results(merge: Callable, batches: Batches) -> Batches:
    results = _deserialize_items(batches)
    if (first := next(results, None)) is not None:
        yield _serialize_item(reduce(merge, results, first))


class SegmentPartitions:
    """The segments of a dataset with ``rows`` rows, partitioned into full task waves regardless of station.

    Each task receives its items as a single-use iterator. Inside a ``with`` block, the output of :meth:`map` stays
    cached for repeated passes. Partitions from a lost executor are recomputed.
    """

    def __init__(self, dataset: Dataset, specs: Sequence[WindowSpec], rows: int):
        parallelism = dataset.series.sparkSession.sparkContext.defaultParallelism
        self._tasks = parallelism * max(
            1, math.ceil(rows / ROWS_PER_TASK / parallelism)
        )
        self._items = dataset.segments(specs, partitions=self._tasks)
        self._read = read_segments

    def __enter__(self) -> SegmentPartitions:
        self._items.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._items.unpersist()

    def table(self, func: Callable[[Iterable], Batches], schema: str) -> DataFrame:
        """Apply ``func`` to each partition and return the batches it yields as a DataFrame."""
        read_items = self._read
        return self._items.mapInArrow(lambda batches: func(read_items(batches)), schema)

    def map(
        self, func: Callable[[Iterable], Iterable], decode: Callable = lambda item: item
    ) -> SegmentPartitions:
        """Apply ``func`` to the items of each partition, preserving the partitioning.

        Items must be plain data, as executors may not have this package. Tasks apply ``decode`` when reading them.
        """
        mapped = copy(self)
        mapped._items = self.table(
            lambda items: map(_serialize_item, func(items)), "item binary"
        )
        mapped._read = lambda batches: map(decode, _deserialize_items(batches))
        return mapped

    def run(
        self,
        task: Callable[[Iterable], Result],
        merge: Callable[[Result, Result], Result] = add,
    ) -> Result:
        """Run ``task`` on each partition and tree-reduce the results, so that the driver collects only a few."""
        results, n_partitions = (
            self.map(lambda items: [task(items)])._items,
            self._tasks,
        )
        while n_partitions > MERGE_FAN_IN:
            n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
            results = results.repartition(n_partitions).mapInArrow(
                partial(_merge_results, merge), "item binary"
            )
        # Spark may not run any tasks for an empty DataFrame.
        return reduce(
            merge, [pickle.loads(row.item) for row in results.collect()] or [task([])]
        )
