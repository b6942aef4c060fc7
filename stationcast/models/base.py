"""Model interfaces for the training and scoring jobs. Implement these protocols to add a custom model."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from hashlib import sha256
from typing import Literal, Protocol, runtime_checkable

import numpy as np
from pyspark.sql import DataFrame

from stationcast.models.dataset import Dataset, Windows
from stationcast.operators import WindowSpec
from stationcast.packing import pack, unpack

Arrays = dict[str, np.ndarray]
Task = Callable[[Sequence[Windows]], Arrays]


class Forecaster(Protocol):
    """A trained model. It is sent to the executors, so it must be picklable."""

    spec: WindowSpec

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return scaled forecasts, ordered by step and then target, for inputs shaped (window, row, feature)."""

    def to_record(self) -> dict:
        """Serialize the model's ``kind`` and any of ``bias``, ``weights`` (a list of vectors) and ``content`` (bytes).

        Required only for saving. A model with extra artifacts also implements ``save_files(folder)``, and its loader
        (see ``register_kind``) receives that folder in the record's ``files`` entry.
        """


@runtime_checkable
class JvmForecaster(Protocol):
    """A forecaster that can also score a whole dataset without running Python on the executors."""

    def transform(
        self, dataset: Dataset, passthrough_cols: Sequence[str], labelled: bool
    ) -> DataFrame:
        """Return one row of arrays per window, with the columns of ``scoring.window_fields``."""


@dataclass(frozen=True, eq=False)
class OptimizerState:
    """Optimizer ``settings`` and accumulated state (``learned``), needed alongside the model to resume training."""

    epochs_done: int
    settings: dict
    learned: Arrays

    def __repr__(self) -> str:
        checksum = sha256(
            b"".join(array.tobytes() for array in self.learned.values())
        ).hexdigest()[:16]
        return (
            f"OptimizerState({self.epochs_done}, {self.settings}, checksum={checksum})"
        )

    def forgotten(self) -> OptimizerState:
        """Return a copy with only the settings and epoch count, to resume training from the weights alone."""
        return replace(self, learned={})

    def to_record(self) -> dict:
        return {
            "epochs_done": self.epochs_done,
            "settings": json.dumps(self.settings),
            "learned": pack(self.learned),
        }

    @classmethod
    def from_record(cls, record: dict) -> OptimizerState:
        return cls(
            record["epochs_done"],
            json.loads(record["settings"]),
            unpack(record["learned"]),
        )


class Learner(Protocol):
    """A training algorithm that makes passes over the windows and sums the results across segments.

    Training starts from an empty state and takes ``epochs + 1`` passes: the first initializes, and
    each later one evaluates the model produced by the previous pass. The learner's ``repr`` must
    include its settings, as a dataclass's does, because an interrupted run resumes only if they match.

    Optional members:

    - ``optimizer_state(state)`` returns state to save with the model.
    - ``prepare(windows)`` can add to the windows' ``notes`` before they are cached for training.
    - ``joins_segments``, if true, lets tasks receive windows merged from several segments of the same split.
    """

    spec: WindowSpec
    epochs: int
    loss: Literal["mae", "mse"]

    def task(self, state: Arrays) -> Task:
        """Return a function that computes partial sums from one segment's train or val windows, or from empty input.

        Segments depend only on the data, so the model is independent of the number of tasks. If a task has a ``kind``
        and a ``together(tasks, windows)`` method, that is called once for all jointly trained tasks of that kind.
        """

    def advance(self, state: Arrays, totals: Arrays) -> Arrays:
        """Return the state entries to update, given the summed task results.

        ``state["census"]`` holds the train and val window counts. From the second pass on, the
        result includes ``loss`` and ``val_loss``; a true ``converged`` triggers early stopping.
        """

    def forecaster(self, state: Arrays) -> Forecaster:
        """Build the model from the current state."""


def mean_of(total: np.ndarray, count: float) -> np.ndarray:
    """Return ``total / count``, or NaN if ``count`` is zero."""
    return total / count if count else np.full_like(total, np.nan)
