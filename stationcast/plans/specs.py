"""Window specifications for the standard forecasts."""

from dataclasses import replace

from stationcast.networks import EXPORT_FEATURES
from stationcast.operators import WindowSpec

# Wide-format export: five days of history for all twelve features, with a twelve-hour horizon.
AIR = WindowSpec(EXPORT_FEATURES, ("air_temp",), history=120, horizon=12)
FOUR = replace(AIR, targets=("pressure", "rain", "humidity", "sunshine"))
SOIL_AIR = replace(AIR, targets=("soil_temp", "air_temp"))
RAIN_SUNSHINE = replace(AIR, targets=("rain", "sunshine"))

# Long-format readings.
TEMPERATURE = WindowSpec(
    ("air_temp", "pressure", "humidity", "rain_duration"),
    ("air_temp",),
    history=10,
    horizon=12,
)
HUMIDITY = WindowSpec(
    (
        "air_temp",
        "pressure",
        "humidity",
        "rain_duration",
        "day_sin",
        "year_sin",
        "wind_x",
        "wind_y",
        "radiation",
    ),
    ("humidity",),
    history=300,
    horizon=12,
)
NEXT_HOUR = WindowSpec(
    ("humidity", "rain_duration", "radiation", "pressure", "wind_x", "wind_y"),
    ("air_temp",),
    history=24,
    label="next",
)
NEXT_HOUR_VALIDATION = 0.1
