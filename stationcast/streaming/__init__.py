"""Incrementally maintained tables over streams of export lines and readings.

Corrections arrive months late and must not be dropped, so no watermark can bound Spark's state.
Where state would grow with the series, the output table serves as the state: each micro-batch commits
one table version, numbered by batch ID, and writes little more than its own rows. This makes
updates idempotent when Spark replays a batch after a restart.
"""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stationcast.storage import Folder


class View(Protocol):
    """A materialized view that :func:`start_foreach_batch` can update from any stream."""

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Batch IDs are consecutive from 0, and only the latest may be replayed."""

    def read(self) -> DataFrame:
        """Read the view as of the last committed batch."""


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, at an ``interval`` like ``"10 minutes"`` or else until input runs out.

    ``checkpoint`` is the stream's checkpoint location and must always stay paired with the view's folder.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint.path).start()
