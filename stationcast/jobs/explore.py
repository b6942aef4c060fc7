"""Exploratory profiling jobs: tables for summary statistics, histograms, spectra, heat maps and box plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stationcast import operators as op
from stationcast.functions.cycles import SPECTRUM_HOURS_PER_YEAR
from stationcast.networks import (
    EXPORT_FEATURES,
    EXPORT_MEASURES,
    READING_DERIVED,
    READING_FEATURES,
    READING_MEASURES,
    READING_SIGNALS,
    STATION,
    WIND,
)
from stationcast.plans import export, readings, reports
from stationcast.plans.export import ExportPlan
from stationcast.plans.readings import ReadingsPlan
from stationcast.sources.export import hourly_table, read_export
from stationcast.sources.readings import (
    accepted_readings,
    read_readings,
    series_by_label,
)

CYCLE_ROWS = {"day": 24, "year": SPECTRUM_HOURS_PER_YEAR}


def export_missing_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each station's nulls per measure and its missing hours, before cleaning."""
    return op.null_counts(hourly_table(read_export(spark, source)), EXPORT_MEASURES)


def export_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each station's measures after gap filling, before invalid values are corrected."""
    return op.describe_measures(ExportPlan(spark, source).filled, EXPORT_MEASURES)


def reading_profile(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Report each station's missing readings before gap filling and its summary statistics after."""
    return reports.readings_profile(ReadingsPlan(spark, source).filled)


def approx_network_summary(
    spark: SparkSession, source: str | Sequence[str]
) -> DataFrame:
    """Summarise the long-format readings by parameter and unit across all stations, with approximate quartiles."""
    non_null_df = accepted_readings(read_readings(spark, source)).filter(
        "reading IS NOT NULL AND unit IS NOT NULL"
    )
    return op.describe_measures(
        non_null_df, ["reading"], keys=["param", "unit"], approximate=True
    ).drop("measure")


def first_year_traces(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot each station's first 8,760 cleaned rows into one trace per measure."""
    return reports.first_year(
        export.fix_sunshine(
            export.fill_gaps(ExportPlan(spark, source).hourly, positions=True)
        )
    )


def reading_traces(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Unpivot each station's full readings series into one trace per measure, leaving gaps as nulls."""
    return op.melt_series(
        series_by_label(read_readings(spark, source)), READING_MEASURES
    )


def wind_polar_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 50 by 50 histogram of hourly wind direction and speed for each export station."""
    return reports.polar_histogram(ExportPlan(spark, source, WIND).filled)


def wind_vector_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a 50 by 50 histogram of hourly wind vector components for each export station."""
    return reports.vector_histogram(ExportPlan(spark, source, WIND).filled)


def temperature_spectrum(spark: SparkSession, source: str) -> DataFrame:
    """Compute the full amplitude spectrum of each export station's air temperature."""
    return reports.temperature_spectrum(ExportPlan(spark, source, ["air_temp"]).filled)


def reading_wind_polar_histogram(
    spark: SparkSession, source: str | Sequence[str]
) -> DataFrame:
    """Compute a 50 by 50 histogram of wind direction and speed from each station's gap-filled readings."""
    return reports.polar_histogram(ReadingsPlan(spark, source, measures=WIND).filled)


def reading_wind_vector_histogram(
    spark: SparkSession, source: str | Sequence[str]
) -> DataFrame:
    """Compute a 50 by 50 histogram of wind vector components from each station's gap-filled readings."""
    return reports.vector_histogram(ReadingsPlan(spark, source, measures=WIND).filled)


def reading_temperature_spectrum(
    spark: SparkSession, source: str | Sequence[str]
) -> DataFrame:
    """Compute the full amplitude spectrum of each station's air temperature in the long-format readings."""
    return reports.temperature_spectrum(
        ReadingsPlan(spark, source, measures=["air_temp"]).filled
    )


def daily_and_yearly_amplitude(
    spark: SparkSession, source: str | Sequence[str]
) -> DataFrame:
    """Compute the daily and yearly cycle amplitudes of the readings without computing the full spectrum."""
    return op.cycle_amplitudes(
        ReadingsPlan(spark, source).features, READING_SIGNALS, CYCLE_ROWS, numbered=True
    )


def feature_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the correlation matrix of the twelve export features, per station."""
    return op.corr_matrix(
        export.add_features(export.clean(ExportPlan(spark, source).hourly)),
        EXPORT_FEATURES,
    )


def _reading_correlation(
    spark: SparkSession, source: str | Sequence[str], keys: Sequence[str]
) -> DataFrame:
    features = readings.add_features(
        op.interpolate_time(ReadingsPlan(spark, source).combined, READING_MEASURES)
    )
    return op.corr_matrix(features, [*READING_MEASURES, *READING_DERIVED], keys=keys)


def reading_correlation(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Compute the correlation matrix of all sixteen columns of the readings series, per station."""
    return _reading_correlation(spark, source, STATION)


def network_correlation(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Compute the correlation matrix of all sixteen columns of the readings series, pooled across stations."""
    return _reading_correlation(spark, source, keys=())


def scaled_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute box-plot statistics for each export station's scaled training features."""
    return reports.train_boxes(ExportPlan(spark, source).scaled, EXPORT_FEATURES)


def reading_box_stats(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Compute box-plot statistics for each station's scaled training features in the long-format readings."""
    return reports.train_boxes(ReadingsPlan(spark, source).scaled, READING_FEATURES)


def approx_network_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute box-plot statistics for scaled training features across export stations, with approximate quartiles."""
    train_df = ExportPlan(spark, source).scaled.filter("split = 'train'")
    return op.box_stats(train_df, EXPORT_FEATURES, keys=(), approximate=True)


def scaled_outliers(spark: SparkSession, source: str) -> DataFrame:
    """List the training values beyond the box-plot whiskers, with their timestamps and unscaled values."""
    plan = ExportPlan(spark, source)
    train_df = plan.features.filter("split = 'train'")
    unscaled_cols = {f"{col}_physical": train_df[col] for col in EXPORT_FEATURES}
    scaled_df = op.standardize(train_df.withColumns(unscaled_cols), plan.scaler)
    outliers = op.box_outliers(
        scaled_df, EXPORT_FEATURES, originals=list(unscaled_cols)
    )
    return outliers.withColumnsRenamed({"value": "scaled", "original": "physical"})


def split_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure the feature drift of each station's validation and test splits relative to its training split."""
    return op.drift_from_train(ExportPlan(spark, source).scaled, EXPORT_FEATURES)
