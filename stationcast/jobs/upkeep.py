"""Jobs that retrain a saved forecaster and refresh its forecasts as new files correct and extend the export."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast import models
from stationcast import operators as op
from stationcast.functions import month_start
from stationcast.functions.sql import literal
from stationcast.jobs import forecasts
from stationcast.jobs.deliveries import (
    YEAR,
    hourly_by_year,
    merge_export_files,
    init_hourly_table,
)
from stationcast.networks import EXPORT_MEASURES, STATION
from stationcast.operators.lookup import Lookup
from stationcast.operators.ordering import (
    MONTH,
    month_edges,
    with_month_context,
    with_month,
)
from stationcast.operators.revision import find_months_to_recompute
from stationcast.plans import saved
from stationcast.plans.export import (
    INTERPOLATED_MEASURES,
    ExportPlan,
    add_features,
    clean_months,
)
from stationcast.sources.export import hourly_table, read_export
from stationcast.sources.files import read_deliveries
from stationcast.sources.maintained import MaintainedTable
from stationcast.storage import Folder, materialize, output_folder, short_lived_scratch

# Changes within REVISION_TOLERANCE are insignificant to consumers; those within ROUNDING_TOLERANCE are rounding noise.
REVISION_TOLERANCE = 1e-6
ROUNDING_TOLERANCE = 1e-10

_FORECAST_KEY = ["station", "issued_ts"]
_STATION_MONTH_KEY = ["station", MONTH]


def _update_hourly_table(
    spark: SparkSession, source: str, deliveries: str | None, folder: Folder
) -> MaintainedTable:
    """Load the export as version 0 if needed, then merge ``deliveries`` (default: the source's deliveries, if any)."""
    table = hourly_by_year(folder)
    if not table.has(0):
        init_hourly_table(table, hourly_table(read_export(spark, source)))
    if deliveries or (Folder(spark, source) / "delivered_files.parquet").exists():
        merge_export_files(table, read_deliveries(spark, deliveries or source))
    return table


def retrain_saved_forecaster(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_dir: str | None = None,
    deliveries: str | None = None,
    epochs: int = 15,
) -> DataFrame:
    """Fine-tune a saved forecaster on the export merged with its deliveries, and backtest both model versions.

    The model spec, weights and scaler are loaded from ``model_dir``, which is not modified. If it is
    omitted, an air temperature model is first trained on the base export and saved to ``first_run``.
    Writes the new ``model`` in the same format, the ``losses`` of the additional epochs and the
    ``forecasts``, which include a ``target`` column for multi-target models.
    """
    folder = saved.fine_tune_output_folder(spark, output, model_dir)
    if model_dir is None:
        model_dir = (folder / "first_run").path
        with short_lived_scratch():
            forecasts.forecast_air_temperature(spark, source, model_dir)
    initial_model, scaler = saved.load_model_for_plan(spark, model_dir, ExportPlan)
    dataset = ExportPlan(
        spark,
        _update_hourly_table(spark, source, deliveries, folder).read(),
        scaler=scaler,
    ).dataset
    learner = models.GradientLearner(
        initial_model.spec, epochs, level=initial_model.level, start=initial_model
    )
    fitted = models.fit_forecaster(dataset, learner, folder / "training")
    models.save_forecaster(
        folder, "retrained", "export", fitted.model, scaler, fitted.optimizer
    )
    (folder / "losses").write(models.loss_history(spark, fitted))

    model_versions = {"saved_prediction": initial_model, "prediction": fitted.model}
    backtest_df = models.backtest_together(model_versions, dataset.only("test")).drop(
        "split"
    )
    return (folder / "forecasts").write(
        backtest_df
        if len(initial_model.spec.targets) > 1
        else backtest_df.drop("target")
    )


def _forecast_from_hourly(
    model: models.Forecaster, scaler: op.Scaler, hourly_df: DataFrame
) -> DataFrame:
    return models.issue_forecasts(
        model,
        ExportPlan(hourly_df.sparkSession, hourly_df).features,
        scaler,
        numbered=True,
    )


def _predictions_differ(other_col: str, tolerance: float) -> str:
    return f"array_max(zip_with(predictions, {other_col}, (a, b) -> abs(a - b))) > {literal(tolerance)}"


def _compute_revisions(
    recomputed_df: DataFrame, initial_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return the change rows that update ``stored_df`` to match ``recomputed_df``.

    ``outcome`` is relative to ``initial_df``, the first archive version. Rows with null predictions are tombstones.
    """
    outcome_expr = f"CASE WHEN first IS NULL THEN 'new' WHEN {_predictions_differ('first', REVISION_TOLERANCE)} THEN 'revised' ELSE 'kept' END"
    joined_df = recomputed_df.join(
        initial_df.selectExpr(*_FORECAST_KEY, "predictions AS first"),
        _FORECAST_KEY,
        "left",
    )
    return (
        joined_df.withColumn("outcome", F.expr(outcome_expr))
        .join(
            stored_df.selectExpr(
                *_FORECAST_KEY, "predictions AS stored", "outcome AS stored_outcome"
            ),
            _FORECAST_KEY,
            "full",
        )
        .filter(
            f"NOT outcome <=> stored_outcome OR {_predictions_differ('stored', ROUNDING_TOLERANCE)}"
        )
        .select(*_FORECAST_KEY, "predictions", "outcome")
    )


def _compute_archive_changes(
    model: models.Forecaster,
    scaler: op.Scaler,
    hourly: MaintainedTable,
    archive: MaintainedTable,
    version: int,
) -> DataFrame:
    """Clean and forecast only the months affected by an hourly table version, using boundary summaries for the rest."""
    delivered_df = hourly.written_rows(version).filter("file_id IS NOT NULL")
    changed_months = Lookup(
        with_month(delivered_df)
        .selectExpr(*_STATION_MONTH_KEY, "true AS changed")
        .distinct(),
        _STATION_MONTH_KEY,
    )
    month_boundaries = month_edges(
        with_month(hourly.read(version, among=changed_months.by(STATION))),
        INTERPOLATED_MEASURES,
    )
    month_context = materialize(
        changed_months.join(with_month_context(month_boundaries))
    )
    required_months = Lookup(
        find_months_to_recompute(month_context, model.spec.history), _STATION_MONTH_KEY
    )
    revised_months = Lookup(required_months.table.filter("revised"), _STATION_MONTH_KEY)
    years = hourly.periods_of(required_months.table.withColumn(YEAR, F.year(MONTH)))

    def filter_to_revised_months(forecasts_df: DataFrame) -> DataFrame:
        return revised_months.restrict(
            forecasts_df.withColumn(MONTH, month_start("issued_ts"))
        ).drop(MONTH)

    hourly_df = required_months.restrict(
        with_month(
            hourly.read(version, years).select("station", "ts", *EXPORT_MEASURES)
        )
    )
    recomputed_df = models.issue_forecasts(
        model,
        add_features(clean_months(hourly_df, required_months.restrict(month_context))),
        scaler,
    )
    return _compute_revisions(
        *map(
            filter_to_revised_months,
            (recomputed_df, archive.read(0, years), archive.read(periods=years)),
        )
    )


def open_forecast_archive(folder: Folder) -> MaintainedTable:
    """Open the archive table that :func:`refresh_forecast_archive` maintains in its output folder."""
    keep_latest_revision = partial(
        op.keep_latest, keys=_FORECAST_KEY[::-1], order=["revision"]
    )
    return MaintainedTable(
        folder / "archive",
        YEAR,
        keep_latest_revision,
        patch=["station", "trunc(DATE(issued_ts), 'week')"],
    )


def refresh_forecast_archive(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_dir: str | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Maintain an archive of the forecasts issued at every observed hour, updating it as new files arrive.

    The model and scaler are loaded from ``model_dir``. If it is omitted, the source's ``air_12h`` model is
    first saved with a scaler fitted on the export. The ``archive`` is initialised from the export; after that,
    only the months affected by a new delivery are recomputed. ``outcome`` marks each row as ``new``,
    ``revised`` or ``kept`` relative to the initial version. An output folder cannot be reused with another model.
    """
    folder = output_folder(spark, output)
    if model_dir is None:
        model_dir = (model_folder := folder / "saved_model").path
        if not models.is_saved(model_folder):
            with short_lived_scratch():
                model, plan = saved.resolve_model(spark, source, "air_12h", None)
                models.save_forecaster(
                    model_folder, "air_12h", "export", model, plan.scaler
                )
    model, scaler = saved.load_model_for_plan(spark, model_dir, ExportPlan)
    folder.claim("archive", model=repr(model), scaler=scaler.identity())

    hourly = _update_hourly_table(spark, source, deliveries, folder)
    archive = open_forecast_archive(folder)
    for version in range(archive.version() + 1, hourly.version() + 1):
        with short_lived_scratch():
            if version == 0:
                changes_df = _forecast_from_hourly(
                    model, scaler, hourly.read(0)
                ).withColumn("outcome", F.lit("kept"))
            else:
                changes_df = _compute_archive_changes(
                    model, scaler, hourly, archive, version
                )
            versioned_df = changes_df.withColumns(
                {"revision": F.lit(version), YEAR: F.year("issued_ts")}
            )
            archive.merge(version, versioned_df, ready=version == 0)
    return (
        archive.read()
        .filter("predictions IS NOT NULL")
        .select(*_FORECAST_KEY, "predictions", "outcome")
    )
