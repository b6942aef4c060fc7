"""Pipelines that transform long-format readings into scaled model features and raw next-hour model inputs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stationcast import operators as op
from stationcast.functions import month_of, seconds_since
from stationcast.models import Dataset
from stationcast.networks import (
    READING_FEATURES,
    READING_MEASURES,
    READING_ORIGIN,
    STATION,
)
from stationcast.operators.gaps import mark_nulls
from stationcast.plans.base import SeriesPlan
from stationcast.plans.specs import NEXT_HOUR_VALIDATION
from stationcast.sources.readings import (
    read_readings,
    series_by_label,
    series_by_parameter,
)
from stationcast.storage import Folder

POLAR_WIND = ("wind_dir", "wind_speed", "wind_speed_v")


def add_features(filled: DataFrame) -> DataFrame:
    """Add the calendar features and, if the series has wind data, the wind vector."""
    df = op.wind_vector(filled) if "wind_dir" in filled.columns else filled
    df = df.withColumns(
        {"sec": seconds_since("ts", READING_ORIGIN), "month_no": month_of("ts")}
    )
    return op.year_cycle(op.day_cycle(df, READING_ORIGIN), READING_ORIGIN)


def holdout_series(readings: DataFrame) -> DataFrame:
    """Pivot by parameter, convert wind to a vector and hold out the last 10%, without gap filling or scaling."""
    return op.split_holdout(
        op.drop_columns(op.wind_vector(series_by_parameter(readings)), POLAR_WIND)
    )


def holdout_dataset(readings: DataFrame) -> Dataset:
    return Dataset(
        holdout_series(readings), validation_tail=NEXT_HOUR_VALIDATION
    ).derived_from(readings)


class ReadingsPlan(SeriesPlan):
    """Preprocessing pipeline for the readings of one or all stations, from input paths or a wide-format DataFrame.

    If ``keys`` is empty, all readings form a single series. Pass a subset of ``measures`` to skip
    processing the others.
    """

    model_features = READING_FEATURES

    def __init__(
        self,
        spark: SparkSession,
        source: str | Sequence[str] | DataFrame,
        station: str | None = None,
        measures: Sequence[str] = READING_MEASURES,
        workspace: Folder | None = None,
        scaler: op.Scaler | None = None,
        keys: Sequence[str] = STATION,
    ):
        super().__init__(keys, workspace, scaler)
        self._spark = spark
        self._source = source
        self._station = station
        self._measures = measures

    @cached_property
    def readings(self) -> DataFrame:
        """The input rows in their source format: long if read from a path, otherwise wide."""
        df = (
            self._source
            if isinstance(self._source, DataFrame)
            else read_readings(self._spark, self._source)
        )
        return op.filter_station(df, self._station)

    @cached_property
    def combined(self) -> DataFrame:
        """One wide-format row per series and timestamp across all years, before gap filling."""
        wide = (
            self.readings
            if isinstance(self._source, DataFrame)
            else series_by_label(self.readings, self.keys)
        )
        return wide.select(*self.keys, "ts", *self._measures)

    def _fill(self, reused: bool) -> DataFrame:
        flagged = mark_nulls(self.combined, READING_MEASURES)
        return op.interpolate_time(
            flagged, self._measures, self.keys, positions=True, reused=reused
        )

    def _add_features(self, filled: DataFrame) -> DataFrame:
        return add_features(filled)

    @cached_property
    def dataset(self) -> Dataset:
        dataset = Dataset(self.features, self.scaler)
        return (
            dataset.derived_from(self.readings) if self._workspace is None else dataset
        )
