"""Jobs that resume training from a saved model and its optimizer state, matching an uninterrupted run."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationcast import models
from stationcast.models import Dataset, Fitted, GradientLearner
from stationcast.operators import Scaler
from stationcast.plans import saved
from stationcast.plans.export import ExportPlan
from stationcast.plans.readings import ReadingsPlan
from stationcast.plans.specs import HUMIDITY
from stationcast.session import run_concurrently, create_small_df
from stationcast.storage import Folder, output_folder

FIRST_EPOCHS, FURTHER_EPOCHS = 5, 10

_PLANS = {"export": ExportPlan, "readings": ReadingsPlan}


def _load_learner_and_scaler(
    spark: SparkSession, model_dir: str, network: str, epochs: int, weights_only: bool
) -> tuple[GradientLearner, Scaler]:
    if network not in _PLANS:
        raise ValueError(
            f"the model in {model_dir} is for the network {network!r}, not one of {list(_PLANS)}"
        )
    model, scaler = saved.load_model_for_plan(spark, model_dir, _PLANS[network])
    optimizer = models.load_optimizer(spark, model_dir)
    return (
        GradientLearner.continuing(
            model, optimizer.forgotten() if weights_only else optimizer, epochs
        ),
        scaler,
    )


def _train_and_save(
    dataset: Dataset,
    network: str,
    learners: Mapping[Folder, GradientLearner],
    checkpoint_folder: Folder,
) -> list[Fitted]:
    """Train the learners together and save each model to its folder with its optimizer state and ``losses``."""

    def save_model(folder: Folder, fitted: Fitted) -> None:
        model_name = "_".join(fitted.model.spec.targets)
        models.save_forecaster(
            folder, model_name, network, fitted.model, dataset.scaler, fitted.optimizer
        )
        (folder / "losses").write(models.loss_history(folder.spark, fitted))

    learners_by_name = {
        folder.path.rpartition("/")[2]: learner for folder, learner in learners.items()
    }
    fits = list(
        models.fit_forecasters(dataset, learners_by_name, checkpoint_folder).values()
    )
    run_concurrently(
        checkpoint_folder.spark,
        *(partial(save_model, *pair) for pair in zip(learners, fits, strict=True)),
    )
    return fits


def continue_saved_training(
    spark: SparkSession,
    source: str | Sequence[str],
    output: str | None = None,
    model_dir: str | None = None,
    epochs: int = FURTHER_EPOCHS,
    weights_only: bool = False,
) -> DataFrame:
    """Resume training the linear model in ``model_dir`` with its saved step sizes and preconditioner.

    The source must belong to the model's station network and may contain new data. The model spec, scaler and
    settings are loaded from ``model_dir``, which is not modified. If it is omitted, a humidity model is first
    trained for five epochs and saved to ``first_run``. Writes ``model`` in the same resumable format and returns
    the ``losses`` of the additional epochs.
    """
    folder = saved.fine_tune_output_folder(spark, output, model_dir)
    initial_dataset = None
    if model_dir is None:
        model_dir = (first_run_folder := folder / "first_run").path
        initial_dataset = ReadingsPlan(spark, source).dataset
        _train_and_save(
            initial_dataset,
            "readings",
            {first_run_folder: GradientLearner(HUMIDITY, FIRST_EPOCHS)},
            first_run_folder / "training",
        )
    network = models.saved_record(spark, model_dir)["network"]
    learner, scaler = _load_learner_and_scaler(
        spark, model_dir, network, epochs, weights_only
    )
    dataset = (
        replace(initial_dataset, scaler=scaler)
        if initial_dataset
        else _PLANS[network](spark, source, scaler=scaler).dataset
    )
    stations = dataset.series.filter("pos = 0").select("station")
    if (
        stations.join(scaler.table(), "station", "semi").isEmpty()
        and not stations.isEmpty()
    ):
        raise ValueError(
            f"the scaler in {model_dir} knows none of the stations of these data"
        )
    _train_and_save(dataset, network, {folder: learner}, folder / "training")
    return (folder / "losses").read()


def resume_from_optimizer_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_name: str = "humidity_12h",
    first_epochs: int = FIRST_EPOCHS,
    further_epochs: int = FURTHER_EPOCHS,
) -> DataFrame:
    """Train a humidity model in three ways to show that resuming with optimizer state matches an uninterrupted run.

    ``unbroken`` trains without interruption. ``resumed`` continues from the ``half_trained`` folder, as in
    :func:`continue_saved_training`, and ``weights_only`` continues from it with the optimizer state reset. Each run
    is saved under its name. Returns one row per run and epoch; each run's last row holds its final ``bias`` and
    ``weights``.
    """
    initial_model, plan = saved.resolve_model(
        spark, source, model_name, None, ReadingsPlan
    )
    folder = output_folder(spark, output)
    dataset = plan.dataset
    epochs_by_run = {
        "unbroken": first_epochs + further_epochs,
        "half_trained": first_epochs,
    }
    learners = {
        folder / name: GradientLearner(initial_model.spec, epochs, start=initial_model)
        for name, epochs in epochs_by_run.items()
    }
    uninterrupted, half_trained = _train_and_save(
        dataset, "readings", learners, folder / "training"
    )

    learner, scaler = _load_learner_and_scaler(
        spark, (folder / "half_trained").path, "readings", further_epochs, False
    )
    weights_only_learner = replace(learner, optimizer=learner.optimizer.forgotten())
    learners = {
        folder / "resumed": learner,
        folder / "weights_only": weights_only_learner,
    }
    resumed, weights_only = _train_and_save(
        replace(dataset, scaler=scaler), "readings", learners, folder / "training"
    )

    runs = {
        "unbroken": [uninterrupted],
        "resumed": [half_trained, resumed],
        "weights_only": [half_trained, weights_only],
    }
    rows = []
    for name, fits in runs.items():
        epoch_metrics = [
            (fit.train_windows, fit.val_windows, *losses)
            for fit in fits
            for losses in fit.history
        ]
        epoch_params = [(None, None)] * (len(epoch_metrics) - 1) + [
            (fits[-1].model.bias, list(fits[-1].model.weights))
        ]
        rows += [
            (name, epoch_no, *metrics, *params)
            for epoch_no, (metrics, params) in enumerate(
                zip(epoch_metrics, epoch_params)
            )
        ]
    metrics_schema = "run_name string, epoch_no int, train_windows long, val_windows long, loss double, val_loss double"
    return create_small_df(
        spark,
        rows,
        f"{metrics_schema}, bias array<double>, weights array<array<double>>",
    )
