"""Scalar functions. Each takes column names and returns a native ``Column``."""

from stationcast.functions.arrays import has_prediction, reshape_forecast
from stationcast.functions.cycles import (
    cycle_angle,
    cycles_per_year,
    month_of,
    month_start,
    seconds_since,
    to_radians,
)
from stationcast.functions.text import (
    TimeFormat,
    measure_label,
    parse_compact_hour,
    parse_wall_clock,
)

__all__ = [
    "TimeFormat",
    "cycle_angle",
    "cycles_per_year",
    "has_prediction",
    "measure_label",
    "month_of",
    "month_start",
    "parse_compact_hour",
    "parse_wall_clock",
    "reshape_forecast",
    "seconds_since",
    "to_radians",
]
