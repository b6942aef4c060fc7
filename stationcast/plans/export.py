"""Pipeline that transforms raw export lines into scaled model features."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stationcast import operators as op
from stationcast.models import Dataset
from stationcast.networks import (
    EXPORT_FEATURES,
    EXPORT_MEASURES,
    EXPORT_ORIGIN,
    STATION,
)
from stationcast.operators.gaps import interpolate_months, mark_nulls
from stationcast.plans.base import SeriesPlan
from stationcast.sources.export import hourly_table, read_export
from stationcast.storage import Folder

# Stations leave snow depth blank when there is no snow, and a faulty sensor logs 1.2 hours of sunshine in an hour.
NO_SNOW = 0.0
IMPOSSIBLE_SUNSHINE, FULL_SUNSHINE = 1.2, 1.0
INTERPOLATED_MEASURES = tuple(
    measure for measure in EXPORT_MEASURES if measure != "snow"
)


def _fill_missing_snow(hourly: DataFrame) -> DataFrame:
    flagged = mark_nulls(hourly, EXPORT_MEASURES)
    return (
        op.fill_constant(flagged, {"snow": NO_SNOW})
        if "snow" in flagged.columns
        else flagged
    )


def fill_gaps(
    hourly: DataFrame, keys: Sequence[str] = STATION, **options: bool
) -> DataFrame:
    """Flag nulls, fill missing snow depth with zero and interpolate the other measures present in ``hourly``."""
    cols = [col for col in INTERPOLATED_MEASURES if col in hourly.columns]
    return op.interpolate_time(_fill_missing_snow(hourly), cols, keys, **options)


def fix_sunshine(filled: DataFrame) -> DataFrame:
    return op.replace_value(filled, "sunshine", IMPOSSIBLE_SUNSHINE, FULL_SUNSHINE)


def clean(hourly: DataFrame, keys: Sequence[str] = STATION) -> DataFrame:
    return fix_sunshine(fill_gaps(hourly, keys))


def clean_months(hourly: DataFrame, boundary_values: DataFrame) -> DataFrame:
    """Clean a subset of months, using ``boundary_values`` from the surrounding data for ``INTERPOLATED_MEASURES``."""
    return fix_sunshine(
        interpolate_months(
            _fill_missing_snow(hourly), INTERPOLATED_MEASURES, boundary_values
        )
    )


def add_features(cleaned: DataFrame) -> DataFrame:
    """Add the wind vector and the daily and yearly sine features."""
    df = op.day_cycle(op.wind_vector(cleaned), EXPORT_ORIGIN, cosine=False)
    return op.year_cycle(df, EXPORT_ORIGIN, cosine=False)


class ExportPlan(SeriesPlan):
    """Preprocessing pipeline for the export. The source is a path to raw lines or an hourly DataFrame.

    Pass a subset of ``measures`` to skip processing the others.
    """

    model_features = EXPORT_FEATURES

    def __init__(
        self,
        spark: SparkSession,
        source: str | DataFrame,
        measures: Sequence[str] = EXPORT_MEASURES,
        workspace: Folder | None = None,
        scaler: op.Scaler | None = None,
    ):
        super().__init__(STATION, workspace, scaler)
        self._spark = spark
        self._source = source
        self._measures = measures

    @cached_property
    def lines(self) -> DataFrame:
        return read_export(self._spark, self._source)

    @cached_property
    def hourly(self) -> DataFrame:
        """The latest valid record for each station and hour, typed but not yet cleaned."""
        table = (
            self._source
            if isinstance(self._source, DataFrame)
            else hourly_table(self.lines)
        )
        return table.select("station", "ts", *self._measures)

    def _fill(self, reused: bool) -> DataFrame:
        return fill_gaps(self.hourly, positions=True, reused=reused)

    def _add_features(self, filled: DataFrame) -> DataFrame:
        return add_features(fix_sunshine(filled))

    @cached_property
    def dataset(self) -> Dataset:
        return Dataset(self.features, self.scaler)
