"""Jobs that refresh the streaming views by replaying a stored table in micro-batches.

A rerun with the same ``output`` folder resumes from its checkpoint and processes the files added
to the table since the last run. To consume a live stream instead, pass it and the view's ``update``
method to :func:`stationcast.streaming.start_foreach_batch`.
"""

from pyspark.sql import DataFrame, SparkSession

from stationcast import models
from stationcast.operators.ordering import MONTH, with_month
from stationcast.plans.export import ExportPlan
from stationcast.sources.maintained import MaintainedTable
from stationcast.sources.replay import replay_table
from stationcast.storage import Folder, output_folder
from stationcast.streaming import View, start_foreach_batch
from stationcast.streaming.export import (
    CleanedView,
    ForecastErrorView,
    HourlyView,
    LatestForecastView,
)
from stationcast.streaming.readings import (
    DailyCountView,
    StatisticsView,
    WideSeriesView,
    running_statistics,
)

DEFAULT_BATCHES = 3


def _replay_as_stream(
    source: str, table: str, folder: Folder, batches: int
) -> DataFrame:
    return replay_table(folder.spark, source, table, folder / "landing", batches)


def _refresh_view(view: View, stream: DataFrame, folder: Folder) -> DataFrame:
    start_foreach_batch(stream, view.update, folder / "progress").awaitTermination()
    return view.read()


def stream_export_upserts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert streaming export records and their corrections into the typed hourly table."""
    folder = output_folder(spark, output)
    return _refresh_view(
        HourlyView(folder),
        _replay_as_stream(source, "station_export", folder, batches),
        folder,
    )


def stream_gap_filling(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the cleaned series, recomputing imputed values when a gap closes or receives a late record."""
    folder = output_folder(spark, output)
    return _refresh_view(
        CleanedView(folder),
        _replay_as_stream(source, "station_export", folder, batches),
        folder,
    )


def stream_latest_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    model_name: str = "air_12h",
) -> DataFrame:
    """Maintain the latest temperature forecast per export station. The model and scaler are pinned on the first run."""
    folder = output_folder(spark, output)
    if not models.is_saved(folder):
        model = models.load_saved_model(spark, source, model_name)
        models.save_forecaster(
            folder, model_name, "export", model, ExportPlan(spark, source).scaler
        )
    view = LatestForecastView(folder, *models.load_forecaster(spark, folder.path))
    forecasts = _refresh_view(
        view, _replay_as_stream(source, "station_export", folder, batches), folder
    )
    return forecasts.filter("target = 'air_temp'").drop("target")


def stream_forecast_errors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
    model_name: str = "air_12h",
) -> DataFrame:
    """Evaluate the stored temperature backtest against streaming observations, per station and lead time."""
    folder = output_folder(spark, output)
    forecast_table = MaintainedTable(folder / "forecasts", MONTH)
    if not forecast_table.has(0):
        model = models.load_saved_model(spark, source, model_name)
        forecasts = models.backtest(
            model, ExportPlan(spark, source).dataset.only("test")
        ).filter("target = 'air_temp'")
        forecast_table.merge(
            0, with_month(forecasts.select("station", "step", "ts", "prediction"))
        )
    return _refresh_view(
        ForecastErrorView(folder, forecast_table),
        _replay_as_stream(source, "station_export", folder, batches),
        folder,
    )


def stream_reading_pivot(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Pivot streaming readings into wide rows, updating each row as more readings arrive."""
    folder = output_folder(spark, output)
    return _refresh_view(
        WideSeriesView(folder),
        _replay_as_stream(source, "station_readings", folder, batches),
        folder,
    )


def stream_daily_missing_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Monitor sensor health on the readings stream with daily counts of rows, missing values and hours covered."""
    folder = output_folder(spark, output)
    return _refresh_view(
        DailyCountView(folder),
        _replay_as_stream(source, "station_readings", folder, batches),
        folder,
    )


def stream_running_statistics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the count, mean, standard deviation and range per station and measure."""
    folder = output_folder(spark, output)
    statistics = running_statistics(
        _replay_as_stream(source, "station_readings", folder, batches)
    )
    return _refresh_view(StatisticsView(folder), statistics, folder)
