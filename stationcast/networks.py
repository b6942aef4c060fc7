"""Source schemas of the two station networks: the wide-format export and the long-format readings."""

from datetime import datetime

STATION = ("station",)
SPLITS = ("train", "val", "test")
WIND = ("wind_speed", "wind_dir")

# The export's station header, its ten measures in file order, and its missing-value markers.
EXPORT_STATION_HEADER = "stn"
EXPORT_MEASURES = (
    "soil_temp",
    "radiation",
    "pressure",
    "air_temp",
    "snow",
    "rain",
    "humidity",
    "sunshine",
    "wind_speed",
    "wind_dir",
)
EXPORT_MISSING = ("", "-", "NaN")
EXPORT_FEATURES = (*EXPORT_MEASURES[:8], "wind_x", "wind_y", "day_sin", "year_sin")
EXPORT_ORIGIN = datetime(2021, 1, 1)

# The source header of each column in a readings file, and the (parameter, unit) pair that identifies each measure.
READING_HEADERS = {
    "time_text": "Datum",
    "station": "Standort",
    "param": "Parameter",
    "unit": "Einheit",
    "reading": "Wert",
}
READING_LABELS = {
    "air_temp": ("T", "°C"),
    "pressure": ("p", "hPa"),
    "humidity": ("Hr", "%Hr"),
    "rain_duration": ("RainDur", "min"),
    "radiation": ("StrGlo", "W/m2"),
    "wind_dir": ("WD", "°"),
    "wind_speed": ("WVs", "m/s"),
    "wind_speed_v": ("WVv", "m/s"),
}
READING_MISSING = ("", "NaN")
READING_MEASURES = tuple(READING_LABELS)
READING_DERIVED = (
    "wind_x",
    "wind_y",
    "sec",
    "month_no",
    "day_sin",
    "day_cos",
    "year_sin",
    "year_cos",
)
READING_FEATURES = (*READING_MEASURES[:5], *READING_DERIVED)
# Measures that can be averaged over time. Wind can only be averaged as a vector.
READING_SIGNALS = READING_FEATURES[:7]
READING_ORIGIN = datetime(2020, 1, 1)
