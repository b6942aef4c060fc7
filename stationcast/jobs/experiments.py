"""Training experiments: hyperparameter sweeps, per-station models, baselines and fine-tuning of saved models."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationcast import models
from stationcast.models import Dataset, GradientLearner, Learner, Trainer
from stationcast.networks import SPLITS
from stationcast.plans import saved
from stationcast.plans.export import ExportPlan
from stationcast.plans.readings import ReadingsPlan, holdout_dataset
from stationcast.plans.specs import AIR, HUMIDITY, NEXT_HOUR, TEMPERATURE
from stationcast.session import run_concurrently, create_small_df
from stationcast.sources.readings import read_readings
from stationcast.storage import output_folder

# A single station has few training windows, so its model is smaller and more regularized than the pooled model.
STATION_LEARNER = GradientLearner(AIR, capacity=16, ridge=1000.0)
STATION_TRAINER = models.analogue_trainer(AIR)


def _run_sweep(
    spark: SparkSession,
    source: str,
    output: str | None,
    param_schema: str,
    learners: Mapping[tuple, Learner],
) -> DataFrame:
    """Train the learners together and write each one's loss history.

    ``learners`` is keyed by tuples of hyperparameter values that match ``param_schema``.
    """
    folder = output_folder(spark, output)
    param_name = param_schema.split()[0]
    learners_by_name = {
        f"{param_name}={params[0]}": learner for params, learner in learners.items()
    }
    fits = models.fit_forecasters(
        ExportPlan(spark, source).dataset, learners_by_name, folder / "training"
    )
    writes = (
        partial((folder / "losses" / name).write, models.loss_history(spark, fit))
        for name, fit in fits.items()
    )
    run_concurrently(spark, *writes)
    rows = [
        (*params, fit.train_windows, fit.val_windows, *fit.history[-1], fit.naive[1])
        for params, fit in zip(learners, fits.values())
    ]
    metrics_schema = "train_windows long, val_windows long, loss double, val_loss double, naive_val_loss double"
    return create_small_df(spark, rows, f"{param_schema}, {metrics_schema}")


def sweep_horizon(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    horizons: Sequence[int] = (1, 5, 12, 24),
) -> DataFrame:
    """Compare air temperature error across forecast horizons, training a new model for each. Writes ``losses``."""
    learners = {
        (horizon,): GradientLearner(replace(AIR, horizon=horizon))
        for horizon in horizons
    }
    return _run_sweep(spark, source, output, "horizon int", learners)


def sweep_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    histories: Sequence[int] = (120, 300),
) -> DataFrame:
    """Compare air temperature error across history lengths. Writes ``losses``."""
    learners = {
        (history,): GradientLearner(replace(AIR, history=history))
        for history in histories
    }
    return _run_sweep(spark, source, output, "history_rows int", learners)


def sweep_capacity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    capacities: Sequence[int] = (12, 24, 32, 64),
) -> DataFrame:
    """Compare air temperature models by the width of their first (pooling) layer. Writes ``losses``."""
    learners = [GradientLearner(AIR, capacity=capacity) for capacity in capacities]
    learners_by_size = {
        (learner.capacity, learner.n_parameters): learner for learner in learners
    }
    return _run_sweep(
        spark, source, output, "capacity int, n_parameters long", learners_by_size
    )


def fit_per_station(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    learner: Learner = STATION_LEARNER,
) -> DataFrame:
    """Train a separate air temperature model for each export station using the given learner.

    Stations without complete training windows are reported as untrained. Writes ``scaler`` and
    ``station_models``, in which each model's ``history`` holds its per-epoch losses.
    """
    plan = ExportPlan(spark, source)
    folder = output_folder(spark, output)
    fits = models.fit_per_series(plan.dataset, learner, folder / "training")
    fits = models.save_station_models(folder, fits, plan.scaler)
    stations = (
        (folder / "scaler").write(plan.scaler.table()).select("station").distinct()
    )
    return stations.join(fits, "station", "left").selectExpr(
        "station",
        "history IS NOT NULL AS trained",
        "coalesce(train_windows, 0) AS train_windows",
        "coalesce(val_windows, 0) AS val_windows",
        "try_element_at(history, -1).loss AS loss",
        "try_element_at(history, -1).val_loss AS val_loss",
        "naive_loss",
    )


def forecast_with_station_trainer(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trainer: Trainer = STATION_TRAINER,
    oversized: str = "fail",
) -> DataFrame:
    """Fit a model per export station with a custom trainer, serialize the models, then reload them and forecast.

    The default trainer uses the analogue method: it predicts air temperature from what followed a day with similar
    changes. A station that exceeds the trainer's window limit fails the job or, if ``oversized`` is ``report``, gets
    no model. Writes ``station_models`` with their scaling statistics, ``stations_without_model`` with the reason for
    each, and the test ``forecasts`` in physical units. The forecasts include a ``target`` column if the trainer has
    multiple targets.
    """
    dataset = ExportPlan(spark, source).dataset
    folder = output_folder(spark, output)
    stations = models.save_station_models(
        folder, models.train_per_series(dataset, trainer, oversized), dataset.scaler
    )
    (folder / "stations_without_model").write(
        stations.filter("reason IS NOT NULL").select("station", "reason")
    )

    loaded_models, scaler = models.load_station_models(spark, folder.path)
    test_set = replace(dataset, scaler=scaler).only("test")
    forecasts = models.backtest_per_series(
        loaded_models, test_set, {trainer.kind: trainer.load}, labelled=True
    )
    forecasts = forecasts.select(
        "station", "window_id", "step", "target", "ts", "actual", "prediction"
    )
    return (folder / "forecasts").write(
        forecasts if len(trainer.spec.targets) > 1 else forecasts.drop("target")
    )


def _temperature_dataset(spark: SparkSession, source: str | Sequence[str]) -> Dataset:
    return ReadingsPlan(spark, source, measures=TEMPERATURE.features).dataset


def training_loss_history(
    spark: SparkSession,
    source: str | Sequence[str],
    output: str | None = None,
    epochs: int = 10,
) -> DataFrame:
    """Train a temperature forecaster on the long-format readings and report its per-epoch losses.

    State and losses are checkpointed to ``training`` after each epoch, so an interrupted run resumes from there.
    Writes ``losses``.
    """
    folder = output_folder(spark, output)
    learner = GradientLearner(TEMPERATURE, epochs)
    dataset = _temperature_dataset(spark, source)
    fit = models.fit_forecaster(dataset, learner, folder / "training")
    return (folder / "losses").write(models.loss_history(spark, fit))


def resume_humidity_training(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_name: str = "humidity_12h",
    epochs: int = 15,
    model_dir: str | None = None,
) -> DataFrame:
    """Fine-tune the saved humidity model and report its initial and per-epoch losses.

    Loads the model from ``saved_models`` or, together with its scaler, from ``model_dir``. Writes the
    new ``model`` with its scaler and leaves the original unchanged.
    """
    base_model, plan = saved.resolve_model(
        spark, source, model_name, model_dir, ReadingsPlan
    )
    learner = GradientLearner(HUMIDITY, epochs, start=base_model)
    folder = saved.fine_tune_output_folder(spark, output, model_dir)
    dataset = plan.dataset
    fit = models.fit_forecaster(dataset, learner, folder / "training")
    models.save_forecaster(
        folder,
        f"{model_name}_resumed",
        "readings",
        fit.model,
        dataset.scaler,
        fit.optimizer,
    )
    rows = [
        (epoch, fit.train_windows, fit.val_windows, *fit.start, *losses)
        for epoch, losses in enumerate(fit.history)
    ]
    base_schema = "epoch_no int, train_windows long, val_windows long, start_loss double, start_val_loss double"
    return create_small_df(spark, rows, f"{base_schema}, loss double, val_loss double")


def save_and_reload_forecaster(
    spark: SparkSession, source: str | Sequence[str], output: str | None = None
) -> DataFrame:
    """Train and save a temperature forecaster, reload it from the saved files alone, and return both forecasts."""
    dataset = _temperature_dataset(spark, source)
    folder = output_folder(spark, output)
    model = models.fit_forecaster(
        dataset, GradientLearner(TEMPERATURE, epochs=10), folder / "training"
    ).model
    models.save_forecaster(folder, "temperature", "readings", model, dataset.scaler)
    loaded_model, loaded_scaler = models.load_forecaster(spark, folder.path)

    test_set = dataset.only("test")
    variants = {
        "prediction": (model, test_set),
        "reloaded": (loaded_model, Dataset(test_set.series, loaded_scaler)),
    }
    return models.backtest_side_by_side(variants, how="left").drop(
        "split", "target", "ts"
    )


def fit_least_absolute_error(
    spark: SparkSession, source: str | Sequence[str], output: str | None = None
) -> DataFrame:
    """Fit a linear 12-step temperature forecaster by minimizing mean absolute error until convergence."""
    dataset = _temperature_dataset(spark, source)
    folder = output_folder(spark, output)
    fit = models.fit_forecaster(
        dataset, models.LeastAbsoluteLearner(TEMPERATURE), folder / "training"
    )
    rows = [
        (
            step,
            fit.train_windows,
            fit.model.bias[step],
            fit.model.weights[step],
            *losses,
        )
        for step, losses in enumerate(fit.output_losses)
        if fit.train_windows
    ]
    schema = "step int, train_windows long, bias double, weights array<double>, loss double, val_loss double"
    return create_small_df(spark, rows, schema)


def fit_next_step_least_squares(
    spark: SparkSession, source: str | Sequence[str]
) -> DataFrame:
    """Fit a linear next-hour temperature model by least squares, as a baseline for other models."""
    fit = models.fit_least_squares(
        holdout_dataset(read_readings(spark, source)), NEXT_HOUR
    )
    coefficients = (
        (None, None) if fit.model is None else (fit.model.bias[0], fit.model.weights[0])
    )
    row = (
        *(fit.windows[split] for split in SPLITS),
        *coefficients,
        *(fit.mse[split] for split in SPLITS),
    )
    schema = (
        "train_windows long, val_windows long, test_windows long, bias double, weights array<double>, "
        "train_mse double, val_mse double, test_mse double"
    )
    return create_small_df(spark, [row], schema)
