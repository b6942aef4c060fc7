"""Numerical tests for the learners, using in-memory windows."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stationcast.models import GradientLearner, LeastAbsoluteLearner, LinearForecaster
from stationcast.models.dataset import read_segments
from stationcast.models.kinds import from_record, to_record
from stationcast.models.training import fit_in_task
from stationcast.operators import WindowSpec
from tests.building import reference_windows, weather

SPEC = WindowSpec(
    ("air_temp", "humidity", "rain"), ("air_temp", "rain"), history=40, horizon=6
)


def segments(**splits: dict) -> list:
    metadata = {
        "station": "a",
        "first_window": 0,
        "kept_share": 1.0,
        "max_windows": 10**6,
        "split_rows": 10**6,
    }
    rows = [
        metadata | {"split": split, "rows": pa.table(columns).to_pylist()}
        for split, columns in splits.items()
    ]
    return list(read_segments([pa.RecordBatch.from_pylist(rows)]))


@pytest.fixture(scope="module")
def seasonal() -> list:
    values = weather("a", 2500, seed=5)[list(SPEC.features)]
    values = (values - values.mean()) / values.std()
    values.iloc[[300, 301, 900], 1] = np.nan
    return segments(train=dict(values[:2000]), val=dict(values[2000:]))


def mean_error(model, segment, power: int = 1) -> float:
    (windows,) = segment.windows(model.spec)
    return (
        np.abs(model.predict(windows.x).reshape(windows.y.shape) - windows.y) ** power
    ).mean()


@pytest.mark.parametrize(
    "learner",
    [
        GradientLearner(SPEC, capacity=12),
        GradientLearner(SPEC, loss="mse"),
        GradientLearner(SPEC, level=True),
        GradientLearner(
            WindowSpec(SPEC.features, SPEC.targets, history=40, horizon=6, stride=3),
            capacity=8,
        ),
    ],
)
def test_train_loss_never_increases_and_final_losses_match_returned_model(
    seasonal, learner
):
    fitted = fit_in_task(learner, seasonal)
    losses = [fitted.start[0], *(loss for loss, _ in fitted.history)]
    assert (
        len(fitted.history) == 15
        and losses == sorted(losses, reverse=True)
        and losses[-1] < losses[0]
    )
    power = 2 if learner.loss == "mse" else 1
    assert fitted.history[-1] == pytest.approx(
        [mean_error(fitted.model, segment, power) for segment in seasonal], rel=1e-9
    )


def test_windows_with_nulls_are_counted_and_dropped(seasonal):
    fitted = fit_in_task(GradientLearner(SPEC), seasonal)
    assert (fitted.train_windows, fitted.train_dropped) == (1954 - 81, 81)
    assert (fitted.val_windows, fitted.val_dropped) == (454, 0)
    assert (
        fitted.start == pytest.approx(fitted.naive)
        and fitted.history[-1][1] < fitted.naive[1]
    )


def test_training_is_stable_under_floating_point_noise():
    values = weather("a", 800, seed=8)[list(SPEC.features)]
    baseline, perturbed = (
        fit_in_task(GradientLearner(SPEC), segments(train=dict(values + offset)))
        for offset in (0.3, 0.3 + 1e-13)
    )
    assert perturbed.history[-1][0] == pytest.approx(baseline.history[-1][0], rel=1e-9)


def test_level_forecast_is_constant_across_horizon(seasonal):
    model = fit_in_task(GradientLearner(SPEC, level=True), seasonal).model
    forecast = model.predict(np.random.default_rng(0).normal(size=(70, 40, 3))).reshape(
        70, 6, 2
    )
    assert (forecast == forecast[:, :1]).all()


def test_warm_start_continues_training_and_rejects_incompatible_models(seasonal):
    initial_model = LinearForecaster(
        SPEC, np.ones(12), np.random.default_rng(0).normal(size=(12, 120)) / 100
    )
    fitted = fit_in_task(GradientLearner(SPEC, start=initial_model), seasonal)
    assert fitted.start[0] == pytest.approx(mean_error(initial_model, seasonal[0]))
    assert (
        fitted.start[0]
        > fitted.history[-1][0]
        == pytest.approx(mean_error(fitted.model, seasonal[0]))
    )
    with pytest.raises(ValueError, match="was made for"):
        GradientLearner(
            WindowSpec(SPEC.features[::-1], SPEC.targets, 40, 6), start=initial_model
        )
    with pytest.raises(ValueError, match="do not fit"):
        LinearForecaster(SPEC, np.ones(12), np.ones((12, 119)))


@pytest.mark.parametrize(("rows", "seed"), [(6, 0), (12, 1), (25, 2), (30, 3), (30, 4)])
def test_least_absolute_learner_matches_brute_force_optimum(rows, seed):
    """The optimum exactly fits as many windows as it has coefficients, so enumerating those subsets finds it."""
    values = np.random.default_rng(seed).standard_t(1.5, rows).cumsum()
    spec = WindowSpec(("v", "flat"), ("v",), 3, 1)
    x, y = reference_windows(values, values, 3, 1)
    design = np.column_stack([np.ones(len(x)), x])
    subsets = map(list, combinations(range(len(x)), min(4, len(x))))
    best_mae = min(
        np.abs(design @ np.linalg.lstsq(design[subset], y[subset])[0] - y).mean()
        for subset in subsets
    )
    fitted = fit_in_task(
        LeastAbsoluteLearner(spec),
        segments(train={"v": values, "flat": np.ones(len(values))}),
    )
    assert best_mae - 1e-9 <= fitted.history[-1][0] <= best_mae * 1.005 + 1e-6


def test_fit_raises_if_not_converged(seasonal):
    with pytest.raises(ArithmeticError, match="not reached in 2 passes"):
        fit_in_task(LeastAbsoluteLearner(SPEC, epochs=2), seasonal)


@pytest.mark.parametrize(
    "learner", [GradientLearner(SPEC, 1), GradientLearner(SPEC, 1, level=True)]
)
def test_models_round_trip_through_records(seasonal, learner):
    model = fit_in_task(learner, seasonal).model
    assert mean_error(from_record(to_record(model)), seasonal[1]) == mean_error(
        model, seasonal[1]
    )


@pytest.mark.parametrize(
    "learner", [GradientLearner(SPEC, 2), LeastAbsoluteLearner(SPEC)]
)
def test_empty_input_gives_null_losses_and_finite_forecasts(learner):
    fitted = fit_in_task(learner, [])
    assert (
        fitted.history[-1] == (None, None)
        and np.isfinite(fitted.model.predict(np.ones((1, 40, 3)))).all()
    )


@pytest.mark.parametrize("level", [False, True])
def test_batched_tasks_of_same_kind_match_individual_runs(seasonal, level):
    horizons = (6, 6, 6) if level else (1, 6, 24)
    specs = [
        WindowSpec(SPEC.features, SPEC.features[i:], 40, horizon)
        for i, horizon in enumerate(horizons)
    ]
    tasks = [GradientLearner(spec, level=level).task({}) for spec in specs]
    assert (
        {task.kind for task in tasks}
        == {tasks[0].kind}
        != {GradientLearner(SPEC, capacity=5).task({}).kind}
    )
    for segment in seasonal:
        task_windows = [next(segment.windows(spec)) for spec in specs]
        for task, windows, batched in zip(
            tasks, task_windows, tasks[0].together(tasks, task_windows), strict=True
        ):
            individual = task([windows])
            assert batched.keys() == individual.keys()
            for name, expected in individual.items():
                np.testing.assert_allclose(
                    batched[name], expected, rtol=1e-9, atol=1e-8
                )


def test_warm_start_model_predicts_each_window_once_across_epochs(
    seasonal, monkeypatch
):
    batch_sizes = []
    predict = LinearForecaster.predict
    monkeypatch.setattr(
        LinearForecaster,
        "predict",
        lambda model, x: batch_sizes.append(len(x)) or predict(model, x),
    )
    fitted = fit_in_task(
        GradientLearner(
            SPEC, start=LinearForecaster(SPEC, np.ones(12), np.ones((12, 120)))
        ),
        seasonal,
    )
    assert sum(batch_sizes) == fitted.train_windows + fitted.val_windows
