"""Derived model features: wind vector components and cyclical encodings of time of day and year."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions import cycle_angle, to_radians
from stationcast.functions.cycles import SECONDS_PER_DAY, SECONDS_PER_YEAR


def wind_vector(
    df: DataFrame,
    speed: str = "wind_speed",
    direction: str = "wind_dir",
    name: str = "wind",
) -> DataFrame:
    """Add ``<name>_x`` and ``<name>_y``, treating the direction as a mathematical angle in degrees."""
    angle = to_radians(direction)
    magnitude = df[speed]
    return df.withColumns(
        {f"{name}_x": magnitude * F.cos(angle), f"{name}_y": magnitude * F.sin(angle)}
    )


def _add_cyclical_features(
    df: DataFrame, name: str, origin: datetime, period_seconds: float, cosine: bool
) -> DataFrame:
    angle = cycle_angle("ts", origin, period_seconds)
    feature_cols = {f"{name}_sin": F.sin(angle)}
    if cosine:
        feature_cols[f"{name}_cos"] = F.cos(angle)
    return df.withColumns(feature_cols)


def day_cycle(df: DataFrame, origin: datetime, cosine: bool = True) -> DataFrame:
    """Encode the time of day as ``day_sin`` and, optionally, ``day_cos``."""
    return _add_cyclical_features(df, "day", origin, SECONDS_PER_DAY, cosine)


def year_cycle(df: DataFrame, origin: datetime, cosine: bool = True) -> DataFrame:
    """Encode the time of year as ``year_sin`` and, optionally, ``year_cos``."""
    return _add_cyclical_features(df, "year", origin, SECONDS_PER_YEAR, cosine)
