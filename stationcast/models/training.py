"""The training loop, with per-epoch checkpoints so that an interrupted run can resume."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stationcast.models.base import (
    Arrays,
    Forecaster,
    Learner,
    OptimizerState,
    Task,
    mean_of,
)
from stationcast.models.dataset import Dataset, Segment, Windows
from stationcast.models.passes import SegmentPartitions, add
from stationcast.operators import WindowSpec
from stationcast.packing import pack, unpack
from stationcast.session import create_small_df
from stationcast.storage import Folder

_log = logging.getLogger(__name__)
_SPLITS = ("train", "val")
CONCAT_ROWS = 1 << 15

Losses = tuple[float | None, float | None]
_WindowsBySpec = dict[WindowSpec, list[Windows]]


def as_losses(pair: Sequence[float]) -> Losses:
    return tuple(None if np.isnan(loss) else float(loss) for loss in pair)


@dataclass(frozen=True)
class Fitted:
    """A trained model and its (training, validation) loss pairs. A loss is ``None`` if its split has no windows.

    Losses are recorded before training (``start``), after each epoch (``history``), per output at the end
    if the learner reports them separately (``output_losses``), and for a persistence baseline that repeats
    each target's last history value (``naive``). Dropped windows are those that contained a null.
    """

    model: Forecaster
    loss: str
    start: Losses
    history: list[Losses]
    output_losses: list[Losses]
    naive: Losses
    train_windows: int
    val_windows: int
    train_dropped: int
    val_dropped: int
    optimizer: OptimizerState | None = None

    @property
    def final(self) -> Losses:
        return self.history[-1] if self.history else (None, None)

    @classmethod
    def from_state(cls, learner: Learner, state: Arrays) -> Fitted:
        return cls(
            learner.forecaster(state),
            learner.loss,
            as_losses(state["start"]),
            [as_losses(pair) for pair in state["history"]],
            [
                as_losses(pair)
                for pair in np.column_stack([state["loss"], state["val_loss"]])
            ],
            as_losses(list(map(mean_of, state["naive"], state["census"]))),
            *state["census"].tolist(),
            *state["dropped"].tolist(),
            (
                learner.optimizer_state(state)
                if hasattr(learner, "optimizer_state")
                else None
            ),
        )


def loss_history(spark: SparkSession, fitted: Fitted) -> DataFrame:
    """Return one row per epoch or boosting round, numbered from 0 or from where a saved optimizer left off."""
    epochs = enumerate(
        fitted.history,
        fitted.optimizer.epochs_done - len(fitted.history) if fitted.optimizer else 0,
    )
    rows = [
        (epoch, fitted.train_windows, fitted.val_windows, *losses)
        for epoch, losses in epochs
    ]
    return create_small_df(
        spark,
        rows,
        "epoch_no int, train_windows long, val_windows long, loss double, val_loss double",
    )


def compute_window_stats(share: Sequence[Windows]) -> Arrays:
    (window_counts, dropped_counts), naive_loss_sums = np.zeros(
        (2, len(_SPLITS)), np.int64
    ), np.zeros(len(_SPLITS))
    for windows in share:
        split_index = _SPLITS.index(windows.split)
        window_counts[split_index] += len(windows)
        dropped_counts[split_index] += windows.dropped
        naive_loss_sums[split_index] += (
            np.abs(windows.naive() - windows.y).mean(axis=(1, 2)).sum()
        )
    return {
        "census": window_counts,
        "dropped": dropped_counts,
        "naive": naive_loss_sums,
    }


def _run_task(task: Task, first_pass: bool, share: Sequence[Windows]) -> Arrays:
    """Run ``task`` on one segment at a time and sum the results, so they do not depend on Spark's partitioning."""
    parts = [[windows] for windows in share if len(windows)] or [[]]
    return reduce(add, map(task, parts)) | (
        compute_window_stats(share) if first_pass else {}
    )


def next_task(learner: Learner, state: Arrays) -> Task:
    """Return the function that the next pass applies to each subset of the windows."""
    return partial(_run_task, learner.task(state), not state)


def state_changes(learner: Learner, state: Arrays, totals: Arrays) -> Arrays:
    """Compute the updates to the training state from the aggregated results of a pass."""
    window_stats = (
        {} if state else {name: totals[name] for name in ("census", "dropped", "naive")}
    )
    changes = learner.advance(state | window_stats, totals)
    losses = np.array(
        [np.mean(changes.get(name, np.nan)) for name in ("loss", "val_loss")]
    )
    if state:
        return changes | {"history": np.vstack([state["history"], losses])}
    return changes | window_stats | {"start": losses, "history": np.zeros((0, 2))}


def is_finished(learner: Learner, state: Arrays) -> bool:
    return bool(state) and (
        len(state["history"]) >= learner.epochs or bool(state.get("converged", False))
    )


def _windows(segments: Sequence[Segment], spec: WindowSpec) -> list[Windows]:
    return [windows for segment in segments for windows in segment.windows(spec)]


def fit_in_task(learner: Learner, segments: Sequence[Segment]) -> Fitted:
    """Run all training passes over a few segments in memory, without launching Spark jobs."""
    windows = _windows(segments, learner.spec)
    state = {}
    while not is_finished(learner, state):
        state |= state_changes(learner, state, next_task(learner, state)(windows))
    return Fitted.from_state(learner, state)


def checkpoint_name(name: str, learner: Learner, data_fingerprint: str) -> str:
    return sha256(f"{name} {learner!r} {data_fingerprint}".encode()).hexdigest()[:24]


class _CheckpointLog:
    """Incremental checkpoints of the training state, stored as one small file of changes per pass."""

    def __init__(self, folder: Folder, max_passes: int):
        self._folder = folder
        self._passes = min(len(folder.names()), max_passes)
        self.state: Arrays = {}
        for pass_index in range(self._passes):
            self.state |= unpack(folder.get(f"pass-{pass_index}.npz"))

    def record(self, changes: Arrays) -> None:
        self._folder.put(f"pass-{self._passes}.npz", pack(changes))
        self._passes += 1
        self.state |= changes


def _batch_windows(
    specs: Sequence[WindowSpec],
    concat_specs: Container[WindowSpec],
    segments: Iterable[Segment],
) -> Iterator:
    """Yield lists of windows, one per segment or, for ``concat_specs``, concatenated to about ``CONCAT_ROWS`` rows."""
    buffers = defaultdict(partial(defaultdict, list))
    for segment in segments:
        segment_windows = [
            windows for spec in specs for windows in segment.windows(spec)
        ]
        if unbuffered := [
            windows for windows in segment_windows if windows.spec not in concat_specs
        ]:
            yield unbuffered
        for windows in (
            windows for windows in segment_windows if windows.spec in concat_specs
        ):
            buffers[windows.split][windows.spec].append(windows)
        for split, parts_by_spec in list(buffers.items()):
            if any(
                sum(len(part.rows) for part in parts) >= CONCAT_ROWS
                for parts in parts_by_spec.values()
            ):
                yield list(map(Windows.joined, buffers.pop(split).values()))
    yield from (
        list(map(Windows.joined, parts_by_spec.values()))
        for parts_by_spec in buffers.values()
    )


def _prepare_windows(
    partitions: SegmentPartitions, learners: Sequence[Learner]
) -> SegmentPartitions:
    """Build and scale each spec's windows once for all passes. Specs with identical rows share one array."""
    specs = list(dict.fromkeys(learner.spec for learner in learners))
    concat_specs = set(specs) - {
        learner.spec
        for learner in learners
        if not getattr(learner, "joins_segments", False)
    }
    learners_with_prepare = [
        learner for learner in learners if hasattr(learner, "prepare")
    ]

    def prepare_batch(batch: Sequence[Windows]) -> list[list[dict]]:
        records_by_spec = [[] for _ in specs]
        for windows in batch:
            shared_rows = next(
                other.rows
                for other in batch
                if np.array_equal(other.rows, windows.rows)
            )
            windows = replace(windows, rows=shared_rows)
            for learner in learners_with_prepare:
                if learner.spec == windows.spec and len(windows):
                    learner.prepare(windows)
            records_by_spec[specs.index(windows.spec)].append(windows.plain())
        return records_by_spec

    def restore_batch(records_by_spec: list[list[dict]]) -> _WindowsBySpec:
        return {
            spec: [Windows.from_plain(spec, **fields) for fields in records]
            for spec, records in zip(specs, records_by_spec)
        }

    return partitions.map(
        lambda segments: map(
            prepare_batch, _batch_windows(specs, concat_specs, segments)
        ),
        restore_batch,
    )


def _segment_results(
    tasks: Mapping[str, tuple[WindowSpec, Task]], segment: _WindowsBySpec
) -> Iterator[tuple[str, Arrays]]:
    task_groups = defaultdict(list)
    for name, (spec, task) in tasks.items():
        for windows in filter(len, segment[spec]):
            task_groups[
                windows.split, task.kind if hasattr(task, "together") else name
            ].append((name, task, windows))
    for names, group_tasks, parts in (zip(*group) for group in task_groups.values()):
        yield from zip(
            names,
            (
                group_tasks[0].together(group_tasks, parts)
                if len(group_tasks) > 1
                else [group_tasks[0](list(parts))]
            ),
        )


def _run_tasks(
    tasks: Mapping[str, tuple[WindowSpec, Task]],
    starting: Sequence[str],
    segments: Iterable[_WindowsBySpec],
) -> dict[str, Arrays]:
    """Sum each task's results, adding window statistics for the tasks named in ``starting``.

    Only one segment is held in memory at a time.
    """
    totals, window_stats = {}, {name: compute_window_stats([]) for name in starting}
    for segment in segments:
        window_stats = {
            name: add(stats, compute_window_stats(segment[tasks[name][0]]))
            for name, stats in window_stats.items()
        }
        for name, result in _segment_results(tasks, segment):
            totals[name] = add(totals[name], result) if name in totals else result
    return {
        name: (totals.get(name) or task([])) | window_stats.get(name, {})
        for name, (_, task) in tasks.items()
    }


def fit_forecasters(
    dataset: Dataset,
    learners: Mapping[str, Learner],
    folder: Folder,
    after_epoch: Callable[[str, int], None] = lambda name, epoch: None,
) -> dict[str, Fitted]:
    """Train several named models together, sharing every pass over the data.

    Each model is checkpointed in ``folder`` under a hash of its settings and the data, so a rerun
    resumes from the last completed epoch if both are unchanged and starts from scratch otherwise.
    ``after_epoch`` is called with the model name and epoch number once each epoch is checkpointed.
    """
    specs = [learner.spec for learner in learners.values()]
    n_rows, data_fingerprint = dataset.size_and_identity(
        sorted({col for spec in specs for col in spec.columns})
    )
    checkpoints = {
        name: _CheckpointLog(
            folder / checkpoint_name(name, learner, data_fingerprint),
            learner.epochs + 1,
        )
        for name, learner in learners.items()
    }
    with _prepare_windows(
        SegmentPartitions(dataset.only(*_SPLITS), specs, n_rows),
        list(learners.values()),
    ) as partitions:
        while pending := [
            name
            for name in learners
            if not is_finished(learners[name], checkpoints[name].state)
        ]:
            tasks = {
                name: (
                    learners[name].spec,
                    learners[name].task(checkpoints[name].state),
                )
                for name in pending
            }
            starting = [name for name in pending if not checkpoints[name].state]
            for name, totals in partitions.run(
                partial(_run_tasks, tasks, starting)
            ).items():
                checkpoint = checkpoints[name]
                checkpoint.record(
                    state_changes(learners[name], checkpoint.state, totals)
                )
                if (epoch := len(checkpoint.state["history"]) - 1) >= 0:
                    _log.info(
                        "%s, epoch %d: loss %.5f, validation %.5f",
                        name,
                        epoch,
                        *checkpoint.state["history"][epoch],
                    )
                    after_epoch(name, epoch)
    return {
        name: Fitted.from_state(learner, checkpoints[name].state)
        for name, learner in learners.items()
    }


def fit_forecaster(
    dataset: Dataset, learner: Learner, folder: Folder, **options
) -> Fitted:
    """Train one model on the pooled data of all stations; see :func:`fit_forecasters`."""
    return fit_forecasters(dataset, {"model": learner}, folder, **options)["model"]
