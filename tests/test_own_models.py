"""Tests for custom trainers, custom model kinds and resuming training from saved optimizer state."""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from stationcast import models
from stationcast import operators as op
from stationcast.models import (
    Dataset,
    GradientLearner,
    LinearForecaster,
    Trainer,
    kinds,
)
from stationcast.packing import pack, unpack
from stationcast.session import create_small_df
from tests.building import reference_windows, to_pandas, to_spark, weather
from tests.comparing import assert_same_rows

SPEC = op.WindowSpec(
    ("humidity", "air_temp"), ("air_temp", "pressure"), history=6, horizon=2
)


def nearest_window_trainer(**options) -> Trainer:
    """Build a nearest-neighbor trainer that stores every window and predicts the labels of the closest one."""

    def predict(content: bytes, x: np.ndarray) -> np.ndarray:
        train_data = unpack(content)
        return train_data["y"][
            np.abs(x[:, None] - train_data["x"]).sum(axis=(2, 3)).argmin(axis=1)
        ]

    return Trainer(
        "nearest_window", SPEC, lambda x, y: pack({"x": x, "y": y}), predict, **options
    )


@pytest.fixture(autouse=True)
def own_register(monkeypatch):
    monkeypatch.setattr(kinds, "_LOADERS", dict(kinds._LOADERS))


@pytest.fixture(scope="module")
def dataset(spark) -> Dataset:
    """Build four station series: long with nulls, short, constant-pressure and single-row."""
    lengths = {"long": 900, "short": 150, "stuck": 150, "single": 1}
    pdf = pd.concat(
        [weather(name, n, seed=n) for name, n in lengths.items()], ignore_index=True
    )
    pdf.loc[pdf.station == "stuck", "pressure"] = 950.0
    pdf.loc[[*range(45), 300, 850], "humidity"] = np.nan
    series_df = op.split_chronological(
        to_spark(spark, pdf[["station", "ts", *SPEC.columns]])
    )
    return Dataset(
        series_df, op.fit_scaler(series_df, SPEC.columns), segment_windows=20
    )


def test_trainer_receives_all_complete_train_windows_per_station_in_order(dataset):
    rows = {
        row.station: row
        for row in models.train_per_series(dataset, nearest_window_trainer()).collect()
    }
    scaled = to_pandas(
        op.standardize(dataset.only("train").series, dataset.scaler), "ts"
    )
    for station in ("long", "short"):
        station_pdf = scaled[scaled.station == station]
        train_data = unpack(rows[station].content)
        x, y = reference_windows(
            station_pdf[[*SPEC.features]].to_numpy(),
            station_pdf[[*SPEC.targets]].to_numpy(),
            6,
            2,
        )
        is_complete = ~np.isnan(x.sum(axis=(1, 2)))
        np.testing.assert_array_equal(train_data["x"], x[is_complete])
        np.testing.assert_array_equal(train_data["y"], y[is_complete])
        assert (rows[station].train_windows, rows[station].reason) == (
            is_complete.sum(),
            None,
        )
    for row in (rows["stuck"], rows["single"]):
        assert (row.train_windows, row.content, row.reason) == (
            0,
            None,
            "no_complete_train_window",
        )


def test_station_over_window_limit_is_rejected_rather_than_truncated(dataset):
    with pytest.raises(
        ValueError, match="'long' has 622 train windows, but nearest_window takes 621"
    ):
        models.train_per_series(dataset, nearest_window_trainer(most_windows=621))
    models.train_per_series(dataset, nearest_window_trainer(most_windows=622))
    models_df = models.train_per_series(
        dataset, nearest_window_trainer(most_windows=621), oversized="report"
    )
    reasons = dict(models_df.select("station", "reason").collect())
    assert (reasons["long"], reasons["short"]) == ("too_many_windows", None)


def test_non_bytes_trainer_output_raises_with_station_name(dataset):
    short_dataset = replace(dataset, series=op.filter_station(dataset.series, "short"))
    with pytest.raises(PythonException, match="(?s)must return bytes.*station 'short'"):
        models.train_per_series(
            short_dataset, replace(nearest_window_trainer(), train=lambda x, y: y)
        ).collect()


def test_saved_station_models_match_individual_backtests_regardless_of_partitioning(
    spark, dataset, folder
):
    trainer = nearest_window_trainer()
    test_dataset = dataset.only("test")
    models.save_station_models(
        folder, models.train_per_series(dataset, trainer), dataset.scaler
    )
    models_df, scaler = models.load_station_models(spark, folder.path)
    with pytest.raises(ValueError, match="unknown kind of model 'nearest_window'"):
        models.backtest_per_series(models_df, test_dataset)
    models.register_kind(trainer.kind, trainer.load)
    station_backtests = [
        op.filter_station(
            models.backtest(kinds.from_record(row.asDict()), test_dataset), row.station
        )
        for row in models_df.collect()
    ]
    expected = op.union_periods(station_backtests).toArrow()
    for part_windows in (30, 10**6):
        actual_df = models.backtest_per_series(
            models_df, replace(test_dataset, scaler=scaler), part_windows=part_windows
        )
        assert_same_rows(actual_df, expected)
    with pytest.raises(FileNotFoundError, match="no completely saved"):
        models.load_station_models(spark, (folder / "absent").path)


def test_empty_dataset_produces_no_models_or_forecasts(spark, dataset, folder):
    empty_dataset = replace(dataset, series=dataset.series.limit(0))
    models.save_station_models(
        folder,
        models.train_per_series(empty_dataset, nearest_window_trainer()),
        dataset.scaler,
    )
    models_df, scaler = models.load_station_models(spark, folder.path)
    assert (
        models.backtest_per_series(models_df, replace(dataset, scaler=scaler)).count()
        == 0
    )


def test_station_models_preserve_kind_stride_and_label(spark, dataset):
    weights = np.random.default_rng(0).normal(size=(2, 12))
    station_models = {
        "long": LinearForecaster(
            replace(SPEC, stride=2, label="next"), np.ones(2), weights[:, :6]
        ),
        "short": LinearForecaster(SPEC, np.ones(2), weights, level=True),
    }
    rows = [
        {"station": station} | kinds.to_record(model)
        for station, model in station_models.items()
    ]
    actual_df = models.backtest_per_series(
        create_small_df(spark, rows, f"station string, {kinds.MODEL_FIELDS}"), dataset
    )
    station_backtests = [
        op.filter_station(models.backtest(model, dataset), station)
        for station, model in station_models.items()
    ]
    assert_same_rows(actual_df, op.union_periods(station_backtests))


@dataclass
class ClippedForecaster:
    spec: op.WindowSpec
    limit: float

    def predict(self, x):
        return x[:, -2:].reshape(len(x), -1).clip(-self.limit, self.limit)

    def to_record(self):
        return {"kind": "clipped"}

    def save_files(self, folder):
        folder.put("limit.txt", repr(self.limit).encode())


def test_custom_model_kind_must_be_registered_to_save_or_load(spark, dataset, folder):
    with pytest.raises(ValueError, match="unknown kind of model 'clipped'"):
        models.save_forecaster(
            folder, "own", "export", ClippedForecaster(SPEC, 0.25), dataset.scaler
        )
    assert folder.names() == []
    models.register_kind(
        "clipped",
        lambda spec, record: ClippedForecaster(
            spec, float(record["files"].get("limit.txt"))
        ),
    )
    models.save_forecaster(
        folder, "own", "export", ClippedForecaster(SPEC, 0.25), dataset.scaler
    )
    assert models.load_forecaster(spark, folder.path)[0] == ClippedForecaster(
        SPEC, 0.25
    )
    del kinds._LOADERS["clipped"]
    with pytest.raises(ValueError, match="unknown kind of model 'clipped'"):
        models.load_forecaster(spark, folder.path)


def test_save_auto_registers_deserializable_model_class(spark, folder):
    class Doubled(LinearForecaster):
        def to_record(self):
            return super().to_record() | {"kind": "doubled"}

        def predict(self, x):
            return 2 * super().predict(x)

    models.save_forecaster(
        folder, "own", "export", Doubled(SPEC, np.ones(4), np.zeros((4, 12))), None
    )
    assert models.load_forecaster(spark, folder.path)[0].predict(
        np.zeros((1, 6, 2))
    ).tolist() == [[2] * 4]


def test_onnx_forecaster_round_trips_through_save_and_load(spark, data_dir, folder):
    network = models.OnnxForecaster.from_table(spark, data_dir, "air_5h_dense")
    models.save_forecaster(folder, "network", "export", network, None)
    x = np.random.default_rng(0).normal(
        size=(3, network.spec.history, len(network.spec.features))
    )
    np.testing.assert_array_equal(
        models.load_forecaster(spark, folder.path)[0].predict(x), network.predict(x)
    )


@pytest.mark.parametrize(
    "settings", [{}, {"loss": "mse", "level": True, "capacity": 3, "ridge": 300.0}]
)
def test_resumed_training_matches_uninterrupted_training(
    spark, dataset, folder, settings
):
    uninterrupted = models.fit_forecaster(
        dataset, GradientLearner(SPEC, 7, **settings), folder / "unbroken"
    )
    learner = GradientLearner(SPEC, 3, **settings)
    history = []
    for run_dir in (folder / name for name in "abc"):
        fitted = models.fit_forecaster(dataset, learner, run_dir / "training")
        models.save_forecaster(
            run_dir, "part", "export", fitted.model, dataset.scaler, fitted.optimizer
        )
        history += (
            models.loss_history(spark, fitted)
            .select("epoch_no", "loss", "val_loss")
            .collect()
        )
        model = models.load_forecaster(spark, run_dir.path)[0]
        optimizer = models.load_optimizer(spark, run_dir.path)
        learner = GradientLearner.continuing(model, optimizer, epochs=2)
    np.testing.assert_allclose(
        history,
        [(epoch, *losses) for epoch, losses in enumerate(uninterrupted.history)],
        rtol=1e-10,
    )
    np.testing.assert_allclose(model.weights, uninterrupted.model.weights, atol=1e-9)


def test_resumed_optimizer_reduces_loss_on_noisier_data(dataset, folder):
    short_dataset = replace(dataset, series=op.filter_station(dataset.series, "short"))
    initial = models.fit_forecaster(short_dataset, GradientLearner(SPEC, 2), folder)
    noisy_dataset = replace(
        dataset,
        series=dataset.series.withColumn("air_temp", F.expr("air_temp + pos % 3")),
    )
    resumed = models.fit_forecaster(
        noisy_dataset,
        GradientLearner.continuing(initial.model, initial.optimizer, 5),
        folder,
    )
    assert (
        resumed.train_windows > 5 * initial.train_windows
        and resumed.optimizer.epochs_done == 7
    )
    assert initial.final[0] < resumed.final[0] < 0.9 * resumed.start[0]
