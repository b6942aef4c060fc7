"""Tests that long-history training by convolution over concatenated segments matches the per-window sums."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from stationcast import models
from stationcast import operators as op
from stationcast.models import Dataset, GradientLearner, LinearForecaster, convolution
from stationcast.models.dataset import Windows, read_segments
from stationcast.models.training import _run_tasks, fit_in_task
from tests.building import to_spark, weather
from tests.test_learners import segments

SPEC = op.WindowSpec(
    ("air_temp", "humidity", "rain", "pressure"),
    ("rain", "soil_temp"),
    history=130,
    horizon=5,
)


def make_synthetic_windows(spec: op.WindowSpec, split: str) -> list[Windows]:
    """Build windows for segments of varying length with missing feature and label values; one has no valid window."""
    batches = []
    for num_rows in (2600, spec.reach + 2, 1900):
        values = weather("a", num_rows, seed=num_rows)[list(spec.columns)]
        values = (values - values.mean()) / (values.std() + 0.1)
        values.iloc[100:103, 1] = values.iloc[900:901, 1] = values.iloc[
            1500:1501, -1
        ] = np.nan
        batches += segments(**{split: dict(values)})[0].windows(spec)
    return batches


def assert_matches_per_window_results(learner: GradientLearner, monkeypatch) -> None:
    trial_weights = (
        np.random.default_rng(0).normal(size=learner.task({}).weights.shape) / 50
    )
    for split, state in (
        ("train", {}),
        ("train", {"trial": trial_weights}),
        ("val", {}),
        ("val", {"trial": trial_weights}),
    ):
        task, batches = learner.task(state), make_synthetic_windows(learner.spec, split)
        expected = task([*filter(len, batches)])
        concatenated = Windows.joined(batches)
        assert concatenated.dropped == sum(batch.dropped for batch in batches) > 0
        with monkeypatch.context() as patcher:
            patcher.delattr(Windows, "x")
            patcher.delattr(GradientLearner, "_chunks")
            learner.prepare(concatenated)
            actual = task([concatenated])
        assert actual.keys() == expected.keys() and not concatenated.notes
        for name, total in expected.items():
            np.testing.assert_allclose(actual[name], total, rtol=1e-9, atol=1e-7)


@pytest.mark.parametrize(
    "learner",
    [
        GradientLearner(SPEC),
        GradientLearner(SPEC, loss="mse"),
        GradientLearner(SPEC, level=True),
        GradientLearner(replace(SPEC, history=400, stride=3)),
        *(
            GradientLearner(replace(SPEC, label=label))
            for label in ("point", "next", "start")
        ),
    ],
)
def test_convolution_matches_per_window_sums(learner, monkeypatch):
    assert_matches_per_window_results(learner, monkeypatch)


@pytest.mark.parametrize("capacity", [1, 12, 64, 500])
def test_gram_matrix_does_not_materialise_windows_at_any_capacity(
    capacity, monkeypatch
):
    assert_matches_per_window_results(
        GradientLearner(SPEC, capacity=capacity), monkeypatch
    )


def test_warm_start_uses_convolution_instead_of_per_window_forecasts(monkeypatch):
    initial_model = LinearForecaster(
        SPEC, np.arange(10.0) / 9, np.random.default_rng(1).normal(size=(10, 520)) / 100
    )
    assert_matches_per_window_results(
        GradientLearner(SPEC, start=initial_model), monkeypatch
    )


@pytest.mark.parametrize("split", ["train", "val"])
@pytest.mark.parametrize("first_pass", [True, False])
def test_models_with_same_spec_share_one_transform_regardless_of_capacity(
    split, first_pass
):
    batches = make_synthetic_windows(SPEC, split)
    rng = np.random.default_rng(2)
    tasks = {}
    for capacity, level in ((1, False), (12, True), (24, False), (64, False)):
        learner = GradientLearner(SPEC, capacity=capacity, level=level)
        trial_weights = rng.normal(size=learner.task({}).weights.shape) / 50
        tasks[str(capacity)] = SPEC, learner.task(
            {} if first_pass else {"trial": trial_weights}
        )
    with patch.object(
        convolution, "_stretches", wraps=convolution._stretches
    ) as transform_spy:
        actual = _run_tasks(tasks, [], [{SPEC: [Windows.joined(batches)]}])
    assert transform_spy.call_count == 1
    for model_name, (_, task) in tasks.items():
        expected = task([*filter(len, batches)])
        assert actual[model_name].keys() == expected.keys()
        for name, total in expected.items():
            np.testing.assert_allclose(
                actual[model_name][name], total, rtol=1e-9, atol=1e-7
            )


def test_joint_training_on_concatenated_and_separate_segments_matches_standalone_fits(
    spark, folder
):
    weather_pdf = pd.concat(
        [weather(name, hours, seed=hours) for name, hours in (("a", 24000), ("b", 900))]
    )
    weather_pdf.iloc[[700, 18000], weather_pdf.columns.get_loc("humidity")] = np.nan
    series_df = op.split_chronological(
        to_spark(spark, weather_pdf[["station", "ts", *SPEC.columns]])
    )
    dataset = Dataset(
        series_df, op.fit_scaler(series_df, SPEC.columns), segment_windows=500
    )
    specs = {
        "long": SPEC,
        "other": replace(SPEC, targets=("air_temp",)),
        "short": replace(SPEC, history=6),
    }
    learners = {name: GradientLearner(spec, epochs=4) for name, spec in specs.items()}
    assert [learner.joins_segments for learner in learners.values()] == [
        True,
        True,
        False,
    ]
    separate_segments = list(
        read_segments(
            dataset.only("train", "val")
            .segments([*specs.values()])
            .toArrow()
            .to_batches()
        )
    )
    for name, fit in models.fit_forecasters(dataset, learners, folder).items():
        expected = fit_in_task(learners[name], separate_segments)
        assert (fit.train_windows, fit.val_windows) == (
            expected.train_windows,
            expected.val_windows,
        )
        assert (fit.train_dropped, fit.val_dropped) == (
            expected.train_dropped,
            expected.val_dropped,
        )
        np.testing.assert_allclose(
            [*fit.history, fit.start], [*expected.history, expected.start], rtol=1e-8
        )


def test_labels_that_are_also_features_are_cached_only_once():
    for spec, labels_are_features in (
        (replace(SPEC, targets=("rain", "air_temp")), True),
        (SPEC, False),
    ):
        windows = make_synthetic_windows(spec, "train")[0]
        assert ("label_rows" not in windows.plain()) == labels_are_features
        np.testing.assert_array_equal(
            Windows.from_plain(spec, **windows.plain()).y, windows.y
        )
