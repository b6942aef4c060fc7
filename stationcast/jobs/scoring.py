"""Batch scoring and evaluation jobs for saved models.

``model_name`` selects a row of the source's ``saved_models`` table. If ``model_dir`` (the output
folder of a forecast job) is given instead, the model and scaler are loaded from there, and the
source may also be text files.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast import models
from stationcast import operators as op
from stationcast.functions import has_prediction
from stationcast.functions.sql import to_columns
from stationcast.networks import EXPORT_MEASURES, READING_FEATURES
from stationcast.operators.gaps import was_measured
from stationcast.plans import saved
from stationcast.plans.export import ExportPlan
from stationcast.plans.readings import ReadingsPlan
from stationcast.plans.specs import AIR
from stationcast.session import run_concurrently
from stationcast.sources.tables import read_table
from stationcast.storage import materialize, output_folder

# Validation errors equal to this many decimal places are ties: they differ only due to summation order.
TIE_DECIMALS = 12


def _read_export_models(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "saved_models").filter("network = 'export'")


def score_saved_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_name: str = "four_12h",
    model_dir: str | None = None,
) -> DataFrame:
    """Score every test window with a saved model, in scaled units. Writes ``forecasts``."""
    model, plan = saved.resolve_model(spark, source, model_name, model_dir)
    forecasts = models.backtest(model, plan.dataset.only("test"))
    scaled_df = forecasts.selectExpr(
        "station",
        "window_id",
        "step",
        "target",
        "ts",
        "scaled_prediction AS prediction",
    )
    return (output_folder(spark, output) / "forecasts").write(scaled_df)


def score_external_network(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    network: str = "soil_air_12h_recurrent",
    targets: Sequence[str] = AIR.targets,
) -> DataFrame:
    """Score every test window with a user-supplied neural network, in physical units. Writes ``forecasts``.

    ``network`` names a row of ``saved_networks``, or an ``.onnx`` file that forecasts 12 steps of
    ``targets`` from 120 rows of all twelve features.
    """
    if network.endswith(".onnx"):
        model = models.OnnxForecaster.from_file(
            spark, network, replace(AIR, targets=tuple(targets))
        )
    else:
        model = models.OnnxForecaster.from_table(spark, source, network)
    forecasts = models.backtest(model, ExportPlan(spark, source).dataset.only("test"))
    unscaled_df = forecasts.select(
        "station", "window_id", "step", "target", "ts", "actual", "prediction"
    )
    return (output_folder(spark, output) / "forecasts").write(unscaled_df)


def score_station_models(
    spark: SparkSession, source: str, model_dir: str | None = None
) -> DataFrame:
    """Backtest each station with its latest saved model. Model specs may differ between stations.

    ``model_dir`` is the output folder of a per-station training job, with models of any registered type.
    """
    if model_dir is None:
        models_df = read_table(spark, source, "station_models")
        station_models = op.keep_latest(
            models_df, ["station"], ["saved_at", "model_id"]
        )
        scaler = None
    else:
        station_models, scaler = models.load_station_models(spark, model_dir)
        station_models = station_models.selectExpr("*", "BIGINT(NULL) AS model_id")
    forecasts = models.backtest_per_series(
        station_models, ExportPlan(spark, source, scaler=scaler).dataset.only("test")
    )
    return forecasts.select(
        "station",
        "window_id",
        "step",
        "target",
        "model_id",
        "ts",
        "actual",
        "prediction",
    )


def _temperature_backtest(model: models.Forecaster, plan: ExportPlan) -> DataFrame:
    test_dataset = plan.dataset.only("test")
    flagged_dataset = replace(
        test_dataset,
        series=test_dataset.series.withColumn(
            "measured", was_measured("air_temp", EXPORT_MEASURES)
        ),
    )
    columns = (
        "station",
        "window_id",
        "step",
        "anchor_ts",
        "ts",
        "prediction",
        "actual",
        "measured",
    )
    forecasts = models.backtest(model, flagged_dataset, carry=["measured"]).filter(
        "target = 'air_temp'"
    )
    return forecasts.selectExpr(*columns, "prediction - actual AS residual")


def backtest_air_temperature(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_name: str = "air_12h",
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the saved temperature model's test forecasts with actuals, in degrees Celsius. Writes ``backtest``."""
    backtest_df = _temperature_backtest(
        *saved.resolve_model(spark, source, model_name, model_dir)
    )
    return (output_folder(spark, output) / "backtest").write(backtest_df)


def backtest_single_series(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    station: str | None = None,
    series: str | None = None,
    model_name: str = "humidity_12h",
) -> DataFrame:
    """Backtest the saved humidity model on the readings of one or all stations, treated as a single series.

    ``series`` is the path of a wide table (``ts`` and the eight measures, no station) to use instead
    of the readings. Writes ``scaled``, ``scaler`` and ``backtest``, all without a station column.
    """
    if series is not None and station is not None:
        raise ValueError("a wide series has no stations to choose from")
    model = models.load_saved_model(spark, source, model_name)
    folder = output_folder(spark, output)
    plan_source = (
        source
        if series is None
        else op.as_series(spark.read.parquet(series), keys=(), check=True)
    )
    plan = ReadingsPlan(spark, plan_source, station, keys=())
    forecasts = models.backtest(model, plan.dataset.only("test")).filter(
        "target = 'humidity'"
    )
    backtest_df, *_ = run_concurrently(
        spark,
        partial(
            (folder / "backtest").write,
            forecasts.select("window_id", "step", "ts", "actual", "prediction"),
        ),
        partial(
            (folder / "scaled").write,
            plan.scaled.select("ts", "split", *READING_FEATURES),
        ),
        partial((folder / "scaler").write, plan.scaler.table()),
    )
    return backtest_df


def error_by_month_and_hour(
    spark: SparkSession,
    source: str,
    model_name: str = "air_12h",
    model_dir: str | None = None,
) -> DataFrame:
    """Aggregate temperature forecast errors by month and hour of day, excluding imputed actuals."""
    measured_df = _temperature_backtest(
        *saved.resolve_model(spark, source, model_name, model_dir)
    ).filter("measured")
    month_hour_df = measured_df.selectExpr(
        "*", "month(ts) AS month_no", "hour(ts) AS hour_no"
    )
    return models.forecast_errors(month_hour_df, ["month_no", "hour_no"])


def saved_model_losses(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate every saved export model on the validation and test windows, counting all-zero forecasts."""
    models_df = _read_export_models(spark, source)
    error_sums = models.error_sums(
        ExportPlan(spark, source).dataset.only("val", "test"),
        models.model_batches(models_df),
    )
    model_splits = models_df.selectExpr(
        "model_name", "explode(array('val', 'test')) AS split"
    )
    losses = model_splits.join(
        models.scaled_losses(error_sums, model_splits.columns),
        model_splits.columns,
        "left",
    )
    return losses.drop("dropped").fillna({"windows": 0, "zero_windows": 0})


def error_by_lead_time(spark: SparkSession, source: str) -> DataFrame:
    """Compare each saved export model's error by lead time with a persistence baseline, in physical units."""
    batches = models.model_batches(_read_export_models(spark, source))
    error_sums = models.error_sums(
        ExportPlan(spark, source).dataset.only("test"), batches
    )
    return models.errors_by_output(error_sums, ["model_name"])


def feature_importance(
    spark: SparkSession, source: str, model_dir: str | None = None
) -> DataFrame:
    """Compute feature importance per saved export model: the increase in validation error when a feature is ablated.

    If ``model_dir`` is given, only the model in that folder is evaluated; it may be of any type.
    """
    if model_dir is None:
        plan = ExportPlan(spark, source)
        batches = models.model_batches(_read_export_models(spark, source))
    else:
        model_name = models.saved_record(spark, model_dir)["model_name"]
        model, plan = saved.resolve_model(spark, source, model_name, model_dir)
        batches = [{model_name: model}]
    return models.feature_importance(plan.dataset.only("val"), batches)


def window_table_errors(
    spark: SparkSession,
    source: str,
    model_name: str = "four_12h",
    model_dir: str | None = None,
) -> DataFrame:
    """Score the test tensors as exported for external training, and return scaled errors per target and step.

    Forecasts are joined to their labels by window, as external forecasts would be. Windows with
    all-zero forecasts are included in the errors and counted in ``zero_windows``.
    """
    model, plan = saved.resolve_model(spark, source, model_name, model_dir)
    windows = op.cut_windows(plan.scaled.filter("split = 'test'"), model.spec)
    scored_df = models.predict_windows(
        model, windows.select("station", "split", "window_id", "x")
    ).drop("x")
    scored_df = materialize(scored_df).withColumn(
        "all_zero", ~has_prediction("forecast")
    )
    forecasts = op.explode_window(
        scored_df, "forecast", model.spec.targets
    ).withColumnRenamed("value", "prediction")
    aligned_df = models.align_actuals(forecasts, windows, model.spec.targets)
    return models.forecast_errors(
        aligned_df, ["target", "step"], extra=["count_if(all_zero) AS zero_windows"]
    )


def best_model_per_station(spark: SparkSession, source: str) -> DataFrame:
    """Select each station's best saved 12-hour temperature model by validation error, and report its test error."""
    candidates = _read_export_models(spark, source).filter(
        "horizon = 12 AND targets = array('air_temp')"
    )
    error_sums = models.error_sums(
        ExportPlan(spark, source).dataset.only("val", "test"),
        models.model_batches(candidates),
    )
    agg_exprs = [
        expr
        for split in ("val", "test")
        for expr in (
            f"sum(IF(split = '{split}', windows, 0)) AS {split}_windows",
            f"max(IF(split = '{split}', mae, NULL)) AS {split}_mae",
        )
    ]
    ranking_expr = f"struct(bround(val_mae, {TIE_DECIMALS}), model_name, val_windows, val_mae, test_windows, test_mae)"
    return (
        models.scaled_losses(error_sums, ["station", "model_name", "split"])
        .groupBy("station", "model_name")
        .agg(*to_columns(*agg_exprs))
        .filter("val_windows > 0")
        .groupBy("station")
        .agg(*to_columns(f"min({ranking_expr}) AS best", "INT(count(*)) AS candidates"))
        .select("station", "candidates", "best.*")
        .select(
            "station",
            "model_name",
            "candidates",
            "val_windows",
            "val_mae",
            "test_windows",
            "test_mae",
        )
    )


def multi_target_trace(
    spark: SparkSession,
    source: str,
    model_name: str = "four_12h",
    start: int = 100,
    stop: int = 103,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each target's unscaled history, actuals and forecasts for test windows ``start`` to ``stop - 1``."""
    model, plan = saved.resolve_model(spark, source, model_name, model_dir)
    return models.forecast_trace(model, plan.dataset, start, stop)


def forecast_trace(
    spark: SparkSession,
    source: str,
    model_name: str = "air_12h",
    start: int = 0,
    stop: int = 3,
    model_dir: str | None = None,
) -> DataFrame:
    """Return air temperature history, actuals and forecasts on one axis for test windows ``start`` to ``stop - 1``."""
    trace = multi_target_trace(
        spark, source, model_name, start, stop, model_dir
    ).filter("target = 'air_temp'")
    return trace.drop("target").withColumnRenamed("physical", "air_temp")


def humidity_trace(
    spark: SparkSession,
    source: str,
    model_name: str = "humidity_12h",
    start: int = 150,
    stop: int = 153,
    model_dir: str | None = None,
) -> DataFrame:
    """Return humidity history, actuals and the saved model's forecasts for the long-format readings, in percent."""
    model, plan = saved.resolve_model(
        spark, source, model_name, model_dir, ReadingsPlan
    )
    return models.forecast_trace(model, plan.dataset, start, stop)


def latest_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_name: str = "soil_air_12h",
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast the 12 hours after each station's latest observation.

    Writes ``latest_forecast``, and ``stations_without_forecast`` with the reason each station was skipped.
    """
    (model, plan), folder = saved.resolve_model(
        spark, source, model_name, model_dir
    ), output_folder(spark, output)
    future_forecasts = models.forecast_ahead(
        model, plan.features, plan.scaler, numbered=True
    )
    forecasts = (folder / "latest_forecast").write(future_forecasts)
    reason = F.expr(
        f"IF(n_rows < {model.spec.history}, 'too_few_rows', 'null_feature') AS reason"
    )
    skipped_stations = op.tail_rows(plan.filled, 1, numbered=True).join(
        forecasts, "station", "left_anti"
    )
    (folder / "stations_without_forecast").write(
        skipped_stations.select("station", "n_rows", reason)
    )
    return forecasts
