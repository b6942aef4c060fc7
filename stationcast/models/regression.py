"""Optimal unregularized linear forecasters, used as baselines for all other models."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np

from stationcast.models.base import Arrays, Task, mean_of
from stationcast.models.dataset import Dataset, Segment, Windows
from stationcast.models.linear import LinearForecaster
from stationcast.models.passes import SegmentPartitions
from stationcast.networks import SPLITS
from stationcast.operators import WindowSpec


def _design_matrix(windows: Windows) -> np.ndarray:
    return np.hstack([np.ones((len(windows), 1)), windows.x.reshape(len(windows), -1)])


def _solve_least_squares(
    matrix: np.ndarray, rhs: np.ndarray, cutoff: float
) -> np.ndarray:
    """Solve a least-squares system, tolerating rank deficiency from constant or duplicate inputs."""
    norms = np.linalg.norm(matrix, axis=0)
    norms[norms == 0] = 1
    return (np.linalg.lstsq(matrix / norms, rhs, rcond=cutoff)[0].T / norms).T


@dataclass(frozen=True)
class LeastSquaresFit:
    """The fitted model (``None`` if there are no training windows), with the window count and MSE per split."""

    model: LinearForecaster | None
    windows: dict[str, int]
    mse: dict[str, float | None]


Factors = dict[str, tuple[int, np.ndarray]]


def _merge_factors(left: Factors, right: Factors) -> Factors:
    merged = {
        split: (
            left[split][0] + count,
            np.linalg.qr(np.vstack([left[split][1], rows]), mode="r"),
        )
        for split, (count, rows) in right.items()
    }
    return left | merged


def _factorize_partition(spec: WindowSpec, segments: Iterable[Segment]) -> Factors:
    factors = dict.fromkeys(
        SPLITS, (0, np.zeros((1, 1 + spec.n_inputs + spec.n_outputs)))
    )
    for segment in segments:
        for windows in filter(len, segment.windows(spec)):
            rows = np.hstack(
                [_design_matrix(windows), windows.y.reshape(len(windows), -1)]
            )
            factors = _merge_factors(factors, {windows.split: (len(windows), rows)})
    return factors


def fit_least_squares(dataset: Dataset, spec: WindowSpec) -> LeastSquaresFit:
    """Fit ordinary least squares on the training windows and compute the MSE of every split in a single pass.

    Tasks reduce inputs and labels to a small triangular factor (a tall-and-skinny QR), which, unlike
    the normal equations, is numerically stable for unscaled inputs such as pressure. A split's factor
    also gives any model's error on that split, so evaluation needs no second scan.
    """
    partitions = SegmentPartitions(dataset, [spec], dataset.series.count())
    factors = partitions.run(partial(_factorize_partition, spec), _merge_factors)
    counts = {split: count for split, (count, _) in factors.items()}
    if not counts["train"]:
        return LeastSquaresFit(None, counts, dict.fromkeys(SPLITS))
    solution = _solve_least_squares(
        *np.hsplit(factors["train"][1], [1 + spec.n_inputs]), cutoff=1e-11
    )
    residual_transform = np.vstack([solution, -np.eye(spec.n_outputs)])
    mse = {
        split: (
            float(np.square(factor @ residual_transform).sum() / count / spec.n_outputs)
            if count
            else None
        )
        for split, (count, factor) in factors.items()
    }
    return LeastSquaresFit(
        LinearForecaster(spec, solution[0], solution[1:].T), counts, mse
    )


@dataclass(frozen=True)
class LeastAbsoluteLearner:
    """Minimizes each output's absolute error by iteratively reweighted least squares (IRLS).

    Each pass accumulates one weighted Gram matrix per output, which is practical for up to a few hundred
    inputs per window. Training converges once a pass improves no output by more than the relative ``tolerance``.
    It fails if it has not converged after ``epochs`` passes; rerunning with more epochs resumes from there.
    """

    spec: WindowSpec
    epochs: int = field(default=500, repr=False)
    tolerance: float = 1e-4

    loss = "mae"
    # Over-relaxation factor. The weighted squares are an upper bound on the loss, so any factor below 2 still descends.
    _OVERSHOOT = 1.6

    def _measure(
        self,
        weights: np.ndarray,
        error_floor: np.ndarray | None,
        partition: Sequence[Windows],
    ) -> Arrays:
        n_inputs, n_outputs = weights.shape
        totals = {"train": np.zeros(n_outputs), "val": np.zeros(n_outputs)}
        totals |= {
            "gram": np.zeros((n_outputs, n_inputs, n_inputs)),
            "gradient": np.zeros_like(weights),
        }
        for windows in partition:
            design = np.asfortranarray(_design_matrix(windows))
            error = design @ weights - windows.y.reshape(len(windows), -1)
            totals[windows.split] += np.abs(error).sum(axis=0)
            if windows.split != "train":
                continue
            if error_floor is None:
                totals["gram"] += design.T @ design
                totals["gradient"] += design.T @ error
                continue
            sample_weights = 1 / np.maximum(np.abs(error), error_floor)
            totals["gradient"] += design.T @ (sample_weights * error)
            for output_index, sqrt_weights in enumerate(
                np.sqrt(sample_weights.T, order="C")
            ):
                weighted_design = design.T * sqrt_weights
                totals["gram"][output_index] += weighted_design @ weighted_design.T
        return totals

    def _initial_weights(self) -> np.ndarray:
        return np.zeros((1 + self.spec.n_inputs, self.spec.n_outputs))

    def task(self, state: Arrays) -> Task:
        if not state:
            return partial(self._measure, self._initial_weights(), None)
        # Errors below the floor are penalized quadratically. The floor decays as the fit converges.
        floor_ratio = max(0.1 * 0.5 ** len(state["history"]), 1e-3)
        return partial(
            self._measure,
            state["trial"],
            np.nan_to_num(state["loss"]) * floor_ratio + 1e-8,
        )

    def advance(self, state: Arrays, totals: Arrays) -> Arrays:
        loss, val_loss = (
            mean_of(totals[split], count)
            for split, count in zip(("train", "val"), state["census"])
        )
        systems = zip(totals["gram"], totals["gradient"].T)
        step = np.column_stack(
            [
                _solve_least_squares(gram, gradient, cutoff=1e-13)
                for gram, gradient in systems
            ]
        )
        if "trial" not in state:
            return {"weights": self._initial_weights(), "loss": loss, "trial": -step}
        improving = np.abs(state["loss"] - loss) > self.tolerance * loss + 1e-8
        return {
            "weights": state["trial"],
            "loss": loss,
            "val_loss": val_loss,
            "trial": state["trial"] - self._OVERSHOOT * step,
            "converged": np.array(len(state["history"]) > 0 and not improving.any()),
        }

    def forecaster(self, state: Arrays) -> LinearForecaster:
        if not state.get("converged", False):
            raise ArithmeticError(
                f"the least absolute error was not reached in {self.epochs} passes"
            )
        return LinearForecaster(self.spec, state["weights"][0], state["weights"][1:].T)
