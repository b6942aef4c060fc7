"""Jobs that clean the time series and derive the model features."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stationcast import operators as op
from stationcast.networks import (
    EXPORT_FEATURES,
    EXPORT_MEASURES,
    READING_DERIVED,
    READING_MEASURES,
    READING_SIGNALS,
    WIND,
)
from stationcast.plans import export, readings
from stationcast.plans.export import ExportPlan
from stationcast.plans.readings import ReadingsPlan
from stationcast.storage import Folder, output_folder, short_lived_scratch


def _write_series(
    folder: Folder, build_series: Callable[[], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Build and write a series, then release the scratch data created by gap filling."""
    with short_lived_scratch():
        return folder.write(build_series().select("station", "ts", *columns))


def clean_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the hourly series: zero-fill missing snow, interpolate other gaps by time, replace sunshine 1.2 with 1.

    Writes ``cleaned``.
    """
    hourly_df = ExportPlan(spark, source).hourly
    folder = output_folder(spark, output)
    return _write_series(
        folder / "cleaned", lambda: export.clean(hourly_df), EXPORT_MEASURES
    )


def export_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Derive the export's twelve features: eight measures, the wind vector, the daily and yearly sine.

    Writes ``features``.
    """
    hourly_df = ExportPlan(spark, source).hourly
    folder = output_folder(spark, output)
    return _write_series(
        folder / "features",
        lambda: export.add_features(export.clean(hourly_df)),
        EXPORT_FEATURES,
    )


def reading_features(
    spark: SparkSession, source: str | Sequence[str], output: str | None = None
) -> DataFrame:
    """Interpolate gaps in the multi-year series and add the wind vector and calendar features.

    Writes ``features``.
    """

    def build_series() -> DataFrame:
        return readings.add_features(
            op.interpolate_time(ReadingsPlan(spark, source).combined, READING_MEASURES)
        )

    return _write_series(
        output_folder(spark, output) / "features",
        build_series,
        [*READING_MEASURES, *READING_DERIVED],
    )


def regular_hourly_series(
    spark: SparkSession, source: str | Sequence[str], output: str | None = None
) -> DataFrame:
    """Resample each station's readings to a regular grid with exactly one row per hour.

    Readings are averaged per hour, with wind averaged as a vector. Nulls are interpolated by time,
    and ``filled`` counts the interpolated values in each row. Writes ``hourly_series``.
    """

    def build_series() -> DataFrame:
        hourly_df = op.resample_hourly(
            op.wind_vector(ReadingsPlan(spark, source).combined), READING_SIGNALS
        )
        null_count_expr = " + ".join(f"INT({col} IS NULL)" for col in READING_SIGNALS)
        filled_df = op.interpolate_time(
            hourly_df.selectExpr("*", f"{null_count_expr} AS blanks"), READING_SIGNALS
        )
        return filled_df.selectExpr("*", f"blanks - ({null_count_expr}) AS filled")

    return _write_series(
        output_folder(spark, output) / "hourly_series",
        build_series,
        ["source_rows", *READING_SIGNALS, "filled"],
    )


def interpolate_within_splits(spark: SparkSession, source: str) -> DataFrame:
    """Clean each split of the export independently, so that later values cannot leak into an earlier split."""
    columns = ["station", "ts", "split", *EXPORT_MEASURES]
    split_df = op.split_chronological(ExportPlan(spark, source).hourly).select(*columns)
    return export.clean(split_df, keys=["station", "split"]).select(*columns)


def interpolate_wind_as_vector(spark: SparkSession, source: str) -> DataFrame:
    """Interpolate the wind vector components and compare the result with interpolating speed and direction.

    Direction wraps around: interpolating halfway from 350 to 10 degrees gives 180. The vector avoids this.
    """
    wind_df = op.wind_vector(ExportPlan(spark, source, WIND).hourly).selectExpr(
        "*", "wind_x IS NOT NULL AS measured"
    )
    filled_df = op.wind_vector(
        op.interpolate_time(wind_df, [*WIND, "wind_x", "wind_y"]), name="usual"
    )
    distance_expr = "hypot(wind_x - usual_x, wind_y - usual_y) AS distance"
    return filled_df.selectExpr(
        "station", "ts", "measured", "wind_x", "wind_y", distance_expr
    )


def sensor_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List every run of consecutive missing values in the export, to show how much data is imputed."""
    return op.find_gaps(ExportPlan(spark, source).hourly, export.INTERPOLATED_MEASURES)
