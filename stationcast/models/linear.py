"""Linear forecasters and their default training algorithm."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from hashlib import sha256
from itertools import pairwise
from typing import Literal

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stationcast.models.base import Arrays, OptimizerState, Task, mean_of
from stationcast.models.convolution import error_filters, measure, coarsen_pooling
from stationcast.models.dataset import Windows
from stationcast.models.kinds import register_kind
from stationcast.models.passes import add
from stationcast.operators import WindowSpec

# Windows per chunk, sized so that each computation fits in the CPU cache.
_FORECAST_CHUNK = 32
_GRADIENT_CHUNK = 160
_GRAM_CHUNK = 1024

# Minimum inputs per window and minimum window count at which convolution computes the same sums faster.
_CONVOLVED_CELLS, _CONVOLVED_WINDOWS = 512, 2500

# Smaller errors are treated as zero, so that floating-point rounding cannot affect training.
_NOISE_TOLERANCE = 1e-9


@dataclass(frozen=True, eq=False)
class LinearForecaster:
    """A linear model: output ``step * K + target`` is its bias plus its weights times the history, oldest row first.

    A ``level`` model has one output per target, repeated for every step.
    """

    spec: WindowSpec
    bias: np.ndarray
    weights: np.ndarray
    level: bool = False

    def __post_init__(self):
        n_outputs = len(self.spec.targets) if self.level else self.spec.n_outputs
        if self.bias.shape != (n_outputs,) or self.weights.shape != (
            n_outputs,
            self.spec.n_inputs,
        ):
            raise ValueError(
                f"bias {self.bias.shape} and weights {self.weights.shape} do not fit {self.spec}"
            )

    def __repr__(self) -> str:
        checksum = sha256(self.bias.tobytes() + self.weights.tobytes()).hexdigest()[:16]
        return f"LinearForecaster({self.spec}, level={self.level}, checksum={checksum})"

    @classmethod
    def from_record(cls, spec: WindowSpec, record: dict) -> LinearForecaster:
        level = record.get("kind") == "level"
        return cls(
            spec,
            np.array(record["bias"], float),
            np.array(record["weights"], float),
            level,
        )

    def to_record(self) -> dict:
        return {
            "kind": "level" if self.level else "linear",
            "bias": self.bias,
            "weights": list(self.weights),
        }

    def predict(self, x: np.ndarray) -> np.ndarray:
        forecast = np.empty((len(x), len(self.bias)))
        for start in range(0, len(x), _FORECAST_CHUNK):
            chunk = np.ascontiguousarray(x[start : start + _FORECAST_CHUNK])
            forecast[start : start + _FORECAST_CHUNK] = (
                chunk.reshape(len(chunk), -1) @ self.weights.T
            )
        return np.tile(forecast + self.bias, self.spec.n_outputs // len(self.bias))


register_kind("linear", LinearForecaster.from_record)
register_kind("level", LinearForecaster.from_record)


@dataclass(frozen=True)
class GradientLearner:
    """Trains a linear forecaster by full-batch preconditioned gradient descent, one step per epoch.

    The history is first pooled into ``capacity`` groups of rows per feature: single rows for recent
    lags and progressively longer spans for older ones. The first pass accumulates the Gram matrix of
    these inputs. Its inverse preconditions every step, so that a dozen steps do the work of
    thousands of mini-batches. A step that would increase an output's loss is rejected and the step
    size reduced. The result does not depend on how Spark partitions the windows.

    Pass a ``start`` model to warm-start from its weights, and its ``optimizer`` state to resume training
    exactly where it stopped. With ``level``, a single value per target is fitted to all forecast steps.
    """

    spec: WindowSpec
    epochs: int = field(default=15, repr=False)
    loss: Literal["mae", "mse"] = "mae"
    capacity: int = 32
    ridge: float = 30.0
    level: bool = False
    start: LinearForecaster | None = None
    optimizer: OptimizerState | None = None

    def __post_init__(self):
        if self.loss not in ("mae", "mse"):
            raise ValueError(f"unknown loss {self.loss!r}")
        if not isinstance(self.start, LinearForecaster | None):
            raise ValueError(
                f"only a linear model can be trained further by gradient steps, not {self.start!r}"
            )
        if self.start is not None and (self.start.spec, self.start.level) != (
            self.spec,
            self.level,
        ):
            raise ValueError(
                f"the model was made for {self.start.spec}, but the windows are {self.spec}"
            )

    @classmethod
    def continuing(
        cls, model: LinearForecaster, optimizer: OptimizerState, epochs: int
    ) -> GradientLearner:
        """Create a learner that resumes training from ``model`` and ``optimizer`` for ``epochs`` more epochs."""
        return cls(
            model.spec, epochs, **optimizer.settings, start=model, optimizer=optimizer
        )

    def optimizer_state(self, state: Arrays) -> OptimizerState:
        """Export per-output step sizes and the preconditioner, which is normalized per window so the data can grow."""
        settings = {
            name: getattr(self, name) for name in ("loss", "capacity", "ridge", "level")
        }
        epochs_done = len(state["history"]) + (
            self.optimizer.epochs_done if self.optimizer else 0
        )
        if "step" not in state or not state["census"][0]:
            return OptimizerState(epochs_done, settings, self._inherited)
        learned = {
            "step": state["step"],
            "preconditioner": state["inverse"] * state["census"][0],
        }
        return OptimizerState(epochs_done, settings, learned)

    @property
    def _inherited(self) -> Arrays:
        return self.optimizer.learned if self.optimizer else {}

    @cached_property
    def _edges(self) -> np.ndarray:
        """The boundaries of the pooling groups within the history, oldest first."""
        n_rows = len(self.spec.history_offsets)
        groups = np.arange(min(self.capacity, n_rows) + 1)
        lags = groups + np.rint(
            (n_rows - groups[-1]) * (groups / groups[-1]) ** 6
        ).astype(int)
        return n_rows - lags[::-1]

    @property
    def _shape(self) -> tuple[int, int]:
        n_outputs = len(self.spec.targets) if self.level else self.spec.n_outputs
        return 1 + (len(self._edges) - 1) * len(self.spec.features), n_outputs

    @property
    def n_parameters(self) -> int:
        return self._shape[0] * self._shape[1]

    @cached_property
    def _start_name(self) -> str:
        return repr(self.start)

    @property
    def joins_segments(self) -> bool:
        return self.spec.n_inputs >= _CONVOLVED_CELLS

    def _convolves(self, windows: Windows) -> bool:
        return self.joins_segments and len(windows) >= _CONVOLVED_WINDOWS

    def prepare(self, windows: Windows) -> None:
        """Cache the warm-start model's forecasts, which never change and would otherwise dominate each epoch's cost."""
        if (
            self.start is not None
            and self._start_name not in windows.notes
            and not self._convolves(windows)
        ):
            windows.notes[self._start_name] = self.start.predict(windows.x).reshape(
                windows.y.shape
            )

    def _labels(self, windows: Windows) -> np.ndarray:
        """Return labels or warm-start residuals, shaped (1, output, window) or (step, output, window) if ``level``."""
        self.prepare(windows)
        y = (
            windows.y
            if self.start is None
            else windows.y - windows.notes[self._start_name]
        )
        return np.ascontiguousarray(y.transpose(1, 2, 0)).reshape(
            -1, self._shape[1], len(windows)
        )

    def _chunks(
        self, windows: Windows, y: np.ndarray, chunk_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of prefix sums, indexed by group edge, feature and window, with the matching slice of ``y``.

        A pooled input is the difference of the prefix sums at its group's edges, so a long history costs
        no more than a short one.
        """
        stride = self.spec.stride
        prefix_sums = np.zeros(
            (len(self.spec.features), len(windows.rows) + stride + chunk_size)
        )
        for phase in range(stride):
            sums = np.cumsum(windows.rows[phase::stride].T, axis=1)
            prefix_sums[:, phase + stride :: stride][:, : sums.shape[1]] = sums
        shifted = sliding_window_view(prefix_sums, chunk_size, axis=1).swapaxes(0, 1)
        edges = self._edges * stride

        run_starts = np.flatnonzero(np.diff(windows.starts) > 1) + 1
        for start, stop in pairwise(
            sorted({*range(0, len(windows), chunk_size), *run_starts, len(windows)})
        ):
            sums = shifted[windows.starts[start] + edges, :, : stop - start]
            yield sums.reshape(-1, stop - start), y[..., start:stop]

    def _slope(self, error: np.ndarray) -> np.ndarray:
        """Return the loss derivative up to a constant factor. Multiplying it by the error gives the loss."""
        if self.loss == "mse":
            return error
        return (
            (error > _NOISE_TOLERANCE).view(np.int8)
            - (error < -_NOISE_TOLERANCE).view(np.int8)
        ).astype(float)

    def _measure(
        self,
        weights: np.ndarray,
        first_pass: bool,
        batches: Iterable[tuple[Windows, np.ndarray]],
    ) -> Arrays:
        """Accumulate each output's losses and gradient at ``weights``, plus the normal equations on the first pass."""
        (n_inputs, n_outputs), n_features = weights.shape, len(self.spec.features)
        totals = {"train": np.zeros(n_outputs), "val": np.zeros(n_outputs)}
        if first_pass:
            totals |= {
                "gram": np.zeros((n_inputs, n_inputs)),
                "moment": np.zeros_like(weights),
            }

        # Difference the weights once to avoid differencing the prefix sums of every window.
        padded = np.pad(weights[1:], ((n_features, n_features), (0, 0)))
        bias = weights[0, :, None]
        edge_weights = np.ascontiguousarray(
            (padded[:-n_features] - padded[n_features:]).T
        )
        bias_grad = np.zeros(n_outputs)
        edge_grad = np.zeros(edge_weights.T.shape)
        for windows, labels in batches:
            for sums, y in self._chunks(
                windows, labels, _GRAM_CHUNK if first_pass else _GRADIENT_CHUNK
            ):
                error = edge_weights @ sums + bias - y
                loss_grad = self._slope(error)
                totals[windows.split] += np.vecdot(loss_grad, error).sum(axis=0) / len(
                    y
                )
                if windows.split != "train":
                    continue
                loss_grad = loss_grad[0] if len(y) == 1 else loss_grad.mean(axis=0)
                bias_grad += loss_grad.sum(axis=1)
                edge_grad += sums @ loss_grad.T
                if first_pass:
                    design = np.ones((n_inputs, sums.shape[1]))
                    np.subtract(sums[n_features:], sums[:-n_features], out=design[1:])
                    totals["gram"] += design @ design.T
                    totals["moment"] += design @ error.mean(axis=0).T
        return totals | {
            "gradient": np.vstack(
                [bias_grad, edge_grad[n_features:] - edge_grad[:-n_features]]
            )
        }

    def _initial_weights(self) -> np.ndarray:
        """Return a zero update for a warm start, or otherwise weights that predict each target's last value."""
        weights = np.zeros(self._shape)
        features = self.spec.features
        targets = self.spec.targets
        latest_group = weights[-len(features) :]
        group_size = self._edges[-1] - self._edges[-2]
        for target_index, target in enumerate(targets):
            if self.start is None and target in features:
                latest_group[features.index(target), target_index :: len(targets)] = (
                    1 / group_size
                )
        return weights

    def _preconditioner(self, gram: np.ndarray) -> np.ndarray:
        """Invert the Gram matrix with ridge damping proportional to each input's variance."""
        count = max(gram[0, 0], 1)
        variance = np.maximum(gram.diagonal() / count - (gram[0] / count) ** 2, 0)
        return np.linalg.inv(
            gram + np.diag(self.ridge * variance + 1e-11 * gram.diagonal() + 1e-11)
        )

    def task(self, state: Arrays) -> Task:
        weights = state["trial"] if state else self._initial_weights()
        return _LinearPassTask(
            replace(self, optimizer=None), weights, not state and not self._inherited
        )

    def advance(self, state: Arrays, totals: Arrays) -> Arrays:
        loss, val_loss = (
            mean_of(totals[split], count)
            for split, count in zip(("train", "val"), state["census"])
        )
        stats = {"loss": loss, "val_loss": val_loss, "gradient": totals["gradient"]}
        if "gram" in totals:
            weights = self._initial_weights()
            inverse = self._preconditioner(totals["gram"])
            least_squares = weights - inverse @ totals["moment"]
            return stats | {
                "weights": weights,
                "inverse": inverse,
                "trial": least_squares,
            }
        if "weights" not in state:
            weights = self._initial_weights()
            step = self._inherited["step"]
            inverse = self._inherited["preconditioner"] / max(state["census"][0], 1)
            trial = weights - step * (inverse @ totals["gradient"])
            return stats | {
                "weights": weights,
                "inverse": inverse,
                "step": step,
                "trial": trial,
            }

        improved = loss < state["loss"]
        best = {
            key: np.where(improved, new, state[key])
            for key, new in (stats | {"weights": state["trial"]}).items()
        }
        if "step" in state:
            # Secant line search: estimate the best step size from the slopes at both ends of the last step.
            delta = state["trial"] - state["weights"]
            before = (state["gradient"] * delta).sum(axis=0)
            after = (totals["gradient"] * delta).sum(axis=0)
            step_scale = np.divide(
                -before,
                after - before,
                out=np.full_like(before, np.inf),
                where=after > before,
            )
            step = state["step"] * np.where(
                improved, step_scale.clip(0.3, 2), step_scale.clip(0.1, 0.4)
            )
        else:
            step = (
                np.nan_to_num(best["loss"])
                if self.loss == "mae"
                else np.ones_like(loss)
            )
        return best | {
            "step": step,
            "trial": best["weights"] - step * (state["inverse"] @ best["gradient"]),
        }

    def forecaster(self, state: Arrays) -> LinearForecaster:
        bias = state["weights"][0]
        pooled_weights = state["weights"][1:].T
        group_weights = pooled_weights.reshape(len(bias), -1, len(self.spec.features))
        weights = np.repeat(group_weights, np.diff(self._edges), axis=1).reshape(
            len(bias), -1
        )
        if self.start is not None:
            bias = bias + self.start.bias
            weights = weights + self.start.weights
        return LinearForecaster(self.spec, bias, weights, self.level)


@dataclass(frozen=True, eq=False)
class _LinearPassTask:
    """The per-partition computation for one learner in one training pass."""

    learner: GradientLearner
    weights: np.ndarray
    first_pass: bool

    def __call__(self, partition: Sequence[Windows]) -> Arrays:
        learner = self.learner
        batches = (
            (windows, learner._labels(windows))
            for windows in partition
            if not learner._convolves(windows)
        )
        totals = learner._measure(self.weights, self.first_pass, batches)
        for windows in filter(learner._convolves, partition):
            totals |= add(next(self._convolved([self], windows)), totals)
        return totals

    @cached_property
    def _filters(self) -> np.ndarray:
        model = self.learner.forecaster({"weights": self.weights})
        return error_filters(model.spec, model.bias, model.weights)

    def _convolved(
        self, tasks: Sequence[_LinearPassTask], windows: Windows
    ) -> Iterator[Arrays]:
        """Yield each task's sums, extracted from one fused model that combines all their outputs and group edges."""
        edges = np.unique(np.concatenate([task.learner._edges for task in tasks]))
        filters = np.hstack([task._filters for task in tasks])
        n_outputs = windows.spec.n_outputs
        fused = measure(windows, filters, edges, self.learner._slope, self.first_pass)
        gram = fused.pop("gram", None)
        for task_index, task in enumerate(tasks):
            totals, task_edges = {}, task.learner._edges
            for name, total in fused.items():
                by_step = total[
                    ..., task_index * n_outputs : (task_index + 1) * n_outputs
                ]
                mean = by_step.reshape(
                    *total.shape[:-1], -1, task.weights.shape[1]
                ).mean(axis=-2)
                totals[name] = (
                    mean
                    if name == windows.split
                    else coarsen_pooling(mean, edges, task_edges)
                )
            yield (
                totals
                if gram is None
                else totals
                | {
                    "gram": coarsen_pooling(
                        coarsen_pooling(gram, edges, task_edges).T, edges, task_edges
                    )
                }
            )

    @property
    def kind(self) -> tuple:
        """A grouping key for tasks that share a loss and either convolve the same rows or build the same inputs."""
        learner, spec = self.learner, self.learner.spec
        if learner.joins_segments:
            return spec, learner.loss, self.first_pass
        n_labels = len(spec.label_offsets) if learner.level else 1
        return (
            spec.features,
            spec.history,
            spec.stride,
            learner.capacity,
            learner.loss,
            n_labels,
            self.first_pass,
        )

    def together(
        self, tasks: Sequence[_LinearPassTask], parts: Sequence[Windows]
    ) -> Iterator[Arrays]:
        """Yield the results of tasks with the same ``kind``, each evaluated on its own windows of one segment.

        On the windows they all share, the tasks are fused into one multi-output model with a single Gram matrix.
        Concatenated segments are shared only within a window spec, because the row layout differs between specs.
        """
        if self.learner._convolves(parts[0]):
            yield from (
                task([]) | totals
                for task, totals in zip(tasks, self._convolved(tasks, parts[0]))
            )
            return
        if self.learner.joins_segments:
            yield from (task([part]) for task, part in zip(tasks, parts))
            return
        is_common = np.bincount(np.concatenate([part.starts for part in parts])) == len(
            parts
        )
        common = replace(parts[0], starts=np.flatnonzero(is_common))
        labels = [task.learner._labels(part) for task, part in zip(tasks, parts)]
        common_masks = [is_common[part.starts] for part in parts]
        stacked = np.hstack(
            [
                y if mask.all() else y.compress(mask, axis=2)
                for y, mask in zip(labels, common_masks)
            ]
        )
        fused = self.learner._measure(
            np.hstack([task.weights for task in tasks]),
            self.first_pass,
            [(common, stacked)],
        )
        bounds = pairwise(np.cumsum([0, *(task.weights.shape[1] for task in tasks)]))
        for task, part, y, mask, (start, stop) in zip(
            tasks, parts, labels, common_masks, bounds
        ):
            totals = {
                name: total if name == "gram" else total[..., start:stop]
                for name, total in fused.items()
            }
            if not mask.all():
                remainder = replace(part, starts=part.starts[~mask]), y.compress(
                    ~mask, axis=2
                )
                totals = add(
                    totals,
                    task.learner._measure(task.weights, self.first_pass, [remainder]),
                )
            yield totals
