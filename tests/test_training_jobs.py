"""Test training jobs on synthetic weather data: holdout accuracy, outputs and resuming from a checkpoint."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from stationcast import models
from stationcast.jobs import experiments, resuming, scoring
from stationcast.models.kinds import to_record
from stationcast.plans import specs
from tests.building import (
    as_export,
    as_readings,
    make_export_line,
    reference_windows,
    to_pandas,
    weather,
    write_table,
)
from tests.comparing import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    """Write four stations: a long one with leading humidity nulls, a short one, one without pressure, one with one row."""
    lengths = {"long": 4800, "short": 700, "partial": 500, "single": 1}
    pdf = pd.concat(
        [weather(name, n, seed=n) for name, n in lengths.items()], ignore_index=True
    )
    pdf.loc[[*range(20), 1000, 4700], "humidity"] = np.nan
    pdf.loc[pdf.station == "partial", "pressure"] = np.nan
    untrained = models.LinearForecaster(
        specs.HUMIDITY, np.full(12, 0.5), np.zeros((12, 2700))
    )
    path = tmp_path_factory.mktemp("weather")
    write_table(
        path,
        "saved_models",
        [{"model_name": "humidity_12h", "network": "readings"} | to_record(untrained)],
    )
    write_table(path, "station_readings", [*as_readings(pdf), {"station": "long"}])
    return write_table(
        path, "station_export", [*as_export(pdf), make_export_line(-1, None, None)]
    )


def compute_expected_steps(
    source: str, query_name: str, history: int, targets: list[str]
) -> pd.DataFrame:
    """Return the timestamp, actual value and naive forecast per test window, step and target for the long station."""
    series = (
        run_reference_query(source, query_name)
        .to_pandas()
        .query("station == 'long'")
        .sort_values("ts")
    )
    test_rows = series[int(len(series) * 0.9) :].to_dict("records")
    rows = [
        (
            window_id,
            step,
            row["ts"],
            row[name],
            test_rows[window_id + history - 1][name],
        )
        for window_id in range(len(test_rows) - history - 12)
        for step, row in enumerate(test_rows[window_id + history :][:12])
        for name in sorted(targets)
    ]
    return pd.DataFrame(rows, columns=["window_id", "step", "ts", "actual", "naive"])


def complete_windows(
    source: str, query_name: str, split: str
) -> tuple[np.ndarray, np.ndarray]:
    rows = [
        row
        for row in run_reference_query(source, query_name).to_pylist()
        if row["split"] == split
    ]
    x, y = (
        np.array([row[column] for row in rows], float).reshape(len(rows), -1)
        for column in "xy"
    )
    is_complete = ~np.isnan(x.sum(axis=1) + y.sum(axis=1))
    return x[is_complete], y[is_complete]


def compute_least_absolute_error(x: np.ndarray, y: np.ndarray) -> float:
    """Estimate the minimum mean absolute error using iteratively reweighted least squares (IRLS)."""
    design = np.insert(x, 0, 1, axis=1)
    sample_weights = np.ones(len(y))
    for _ in range(300):
        weighted = design.T * sample_weights
        error = np.abs(design @ np.linalg.solve(weighted @ design, weighted @ y) - y)
        sample_weights = 1 / np.maximum(error, 1e-7)
    return error.mean()


def test_fit_minimizes_mae_and_training_converges_in_ten_epochs(spark, source):
    fits = to_pandas(experiments.fit_least_absolute_error(spark, source), "step")
    for split, loss in (("val", fits.val_loss), ("train", fits.loss)):
        x, y = complete_windows(source, "temperature_windows", split)
        np.testing.assert_allclose(
            np.abs(x @ np.stack(fits.weights).T + fits.bias.to_numpy() - y).mean(
                axis=0
            ),
            loss,
        )
    min_losses = [compute_least_absolute_error(x, labels) for labels in y.T]
    np.testing.assert_allclose(fits.loss, min_losses, rtol=1e-3)

    history = to_pandas(experiments.training_loss_history(spark, source), "epoch_no")
    assert history.epoch_no.tolist() == list(range(10))
    assert (
        history.loss[0]
        > history.loss[9]
        == pytest.approx(np.mean(min_losses), rel=1e-3)
    )


def test_reloaded_forecaster_returns_same_predictions(spark, source):
    pdf = to_pandas(experiments.save_and_reload_forecaster(spark, source), "station")
    assert len(pdf) == 12 * (480 - 22 + 70 - 22) and np.isfinite(pdf.prediction).all()
    np.testing.assert_allclose(pdf.reloaded, pdf.prediction, atol=1e-9)


def test_saved_model_supports_forecast_trace_and_resumed_training(
    spark, source, folder
):
    series = run_reference_query(source, "standardize_readings").to_pandas()
    scaled = series.query("station == 'long' and split == 'val'").sort_values("ts")
    x, y = reference_windows(
        scaled[[*specs.HUMIDITY.features]].to_numpy(),
        scaled.humidity.to_numpy(),
        300,
        12,
    )
    *_, last_epoch = experiments.resume_humidity_training(
        spark, source, folder.path
    ).collect()
    assert last_epoch.epoch_no == 14 and last_epoch.loss < last_epoch.start_loss
    assert last_epoch.start_val_loss == pytest.approx(np.abs(y - 0.5).mean())
    assert last_epoch.val_loss == pytest.approx(
        np.abs(models.load_forecaster(spark, folder.path)[0].predict(x) - y).mean()
    )
    ground_truth = to_pandas(
        scoring.humidity_trace(spark, source).where("kind = 'truth'"),
        "window_id",
        "row_offset",
    )
    expected = compute_expected_steps(
        source, "reading_features", 300, ["humidity"]
    ).query("150 <= window_id <= 152")
    np.testing.assert_allclose(ground_truth.physical, expected.actual)
    with pytest.raises(LookupError, match="no saved model"):
        experiments.resume_humidity_training(spark, source, model_name="absent")


def test_sweeps_build_separate_windows_and_model_per_setting(spark, source, folder):
    horizons = to_pandas(
        experiments.sweep_horizon(spark, source, folder.path), "horizon"
    )
    assert horizons.train_windows.tolist() == [
        3360 - 20 + 489 - 2 * (120 + steps) for steps in (1, 5, 12, 24)
    ]
    assert (
        horizons.val_loss.is_monotonic_increasing
        and (horizons.val_loss < horizons.naive_val_loss).all()
    )
    assert (folder / "losses").read().count() == 4 * 15
    histories = to_pandas(experiments.sweep_history(spark, source), "history_rows")
    assert histories.val_windows.tolist() == [960 - 132 + 141 - 132, 960 - 312]
    assert (histories.val_loss < histories.naive_val_loss).all()
    capacities = to_pandas(experiments.sweep_capacity(spark, source), "capacity")
    assert (
        capacities.n_parameters.diff()[1:] > 0
    ).all() and capacities.val_loss.min() < capacities.naive_val_loss[0]


def test_fit_per_station_reports_trained_and_untrained_stations(spark, source):
    rows = {
        row.station: row for row in experiments.fit_per_station(spark, source).collect()
    }
    assert rows["partial"][1:] == rows["single"][1:] == (False, 0, 0, None, None, None)
    assert (
        rows["long"][1:4] == (True, 3360 - 20 - 132, 960 - 132)
        and rows["long"].loss < rows["long"].naive_loss
    )


def get_modification_times(path: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for pattern in ("_SUCCESS", "*.npz")
        for file in path.rglob(pattern)
    }


def test_resuming_with_optimizer_state_matches_uninterrupted_training(
    spark, source, folder, tmp_path
):
    result = to_pandas(
        resuming.resume_from_optimizer_state(spark, source, folder.path),
        "run_name",
        "epoch_no",
    )
    resumed, uninterrupted, weights_only = (
        run.reset_index() for _, run in result.groupby("run_name")
    )
    assert (
        result.epoch_no.tolist() == 3 * list(range(15))
        and result.bias.notna().eq(result.epoch_no == 14).all()
    )
    np.testing.assert_allclose(
        resumed[["loss", "val_loss"]], uninterrupted[["loss", "val_loss"]], rtol=1e-9
    )
    assert not np.allclose(
        np.stack(weights_only.weights[14]), np.stack(uninterrupted.weights[14])
    )
    scaled = (
        run_reference_query(source, "standardize_readings")
        .to_pandas()
        .query("station == 'long' and split == 'val'")
    )
    scaled = scaled.sort_values("ts")
    x, y = reference_windows(
        scaled[[*specs.HUMIDITY.features]].to_numpy(),
        scaled.humidity.to_numpy(),
        300,
        12,
    )
    forecast = (
        x.reshape(len(x), -1) @ np.stack(resumed.weights[14]).T + resumed.bias[14]
    )
    assert resumed.val_loss[14] == pytest.approx(np.abs(forecast - y).mean())

    checkpoint_dir = (folder / "half_trained").path
    original_mtimes = get_modification_times(tmp_path / "half_trained")
    continued = to_pandas(
        resuming.continue_saved_training(
            spark, source, model_dir=checkpoint_dir, epochs=3
        ),
        "epoch_no",
    )
    np.testing.assert_allclose(
        continued[["epoch_no", "loss"]],
        uninterrupted[["epoch_no", "loss"]][5:8],
        rtol=1e-9,
    )
    assert get_modification_times(tmp_path / "half_trained") == original_mtimes
    with pytest.raises(ValueError, match="folder of its own"):
        resuming.continue_saved_training(spark, source, checkpoint_dir, checkpoint_dir)
    with pytest.raises(FileNotFoundError, match="no completely saved"):
        resuming.continue_saved_training(
            spark, source, model_dir=(folder / "absent").path
        )
    unseen_source = write_table(
        tmp_path / "strangers",
        "station_readings",
        as_readings(weather("new", 20, seed=0)),
    )
    with pytest.raises(ValueError, match="knows none of the stations"):
        resuming.continue_saved_training(spark, unseen_source, model_dir=checkpoint_dir)
    models.save_forecaster(
        folder / "bare",
        "bare",
        "readings",
        *models.load_forecaster(spark, checkpoint_dir)
    )
    with pytest.raises(ValueError, match="without an optimizer's state"):
        resuming.continue_saved_training(
            spark, source, model_dir=(folder / "bare").path
        )


def test_saved_station_models_reproduce_forecasts(spark, source, folder):
    forecasts_df = experiments.forecast_with_station_trainer(spark, source, folder.path)
    assert_same_rows(
        scoring.score_station_models(spark, source, folder.path).select(
            *forecasts_df.columns
        ),
        forecasts_df,
    )
    skipped_stations = (folder / "stations_without_model").read().collect()
    assert sorted(skipped_stations) == [
        (station, "no_complete_train_window") for station in ("partial", "single")
    ]
