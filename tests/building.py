"""Test data builders. All stations, values and corrupted cells are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stationcast.networks import EXPORT_MEASURES, READING_LABELS
from stationcast.session import arrow_schema
from stationcast.sources.tables import SCHEMAS

START = datetime(2020, 3, 20)


def hour(offset: float) -> datetime:
    return START + timedelta(hours=float(offset))


def to_spark(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert to a Spark DataFrame with rows in random order, NaN as null and timezone-naive timestamps."""
    spark_types = {"f": "double", "i": "long", "M": "timestamp_ntz", "O": "string"}
    ddl = ", ".join(
        f"`{name}` {spark_types[dtype.kind]}" for name, dtype in pdf.dtypes.items()
    )
    shuffled = pdf.sample(frac=1, random_state=0)
    return spark.createDataFrame(
        pa.Table.from_pandas(shuffled, arrow_schema(ddl), preserve_index=False), ddl
    )


def to_pandas(df: DataFrame, *order: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas(coerce_temporal_nanoseconds=True)
        .sort_values(list(order), ignore_index=True)
    )


def hourly(station: str = "a", **columns) -> pd.DataFrame:
    """Build an hourly time series for one station from the given columns."""
    pdf = pd.DataFrame(columns, dtype=float)
    pdf.insert(0, "ts", pd.date_range(START, periods=len(pdf), freq="h"))
    pdf.insert(0, "station", station)
    return pdf


def weather(station: str, hours: int, seed: int) -> pd.DataFrame:
    """Generate hourly weather data with daily and yearly seasonality and autocorrelated noise."""
    rng = np.random.default_rng(seed)
    t = np.arange(hours)
    daily_cycle = np.sin(2 * np.pi * (t - 8) / 24)
    yearly_cycle = np.sin(2 * np.pi * t / 8766)

    def sample_noise(scale: float) -> np.ndarray:
        return (
            scale
            * np.convolve(rng.normal(size=hours + 99), 0.97 ** np.arange(100), "valid")
            / 4
        )

    air_temp = 9 + 8 * yearly_cycle + 4 * daily_cycle + sample_noise(2)
    rain = np.maximum(sample_noise(1) - 1, 0)
    wind_speed = np.abs(2 + sample_noise(1))
    return hourly(
        station,
        soil_temp=0.5 * air_temp + 3 * yearly_cycle + sample_noise(0.3),
        radiation=np.maximum(400 * daily_cycle + sample_noise(60), 0),
        pressure=950 + sample_noise(6),
        air_temp=air_temp,
        snow=np.maximum(sample_noise(4) - 3, 0),
        rain=rain,
        humidity=70 - 12 * daily_cycle + sample_noise(5),
        sunshine=np.clip(2 * daily_cycle + sample_noise(0.5), 0, 1),
        wind_speed=wind_speed,
        wind_dir=(200 + sample_noise(80)) % 360,
        rain_duration=np.minimum(60 * rain, 60),
        wind_speed_v=0.9 * wind_speed,
    ).round(dict.fromkeys([*EXPORT_MEASURES, *READING_LABELS], 1))


def make_export_line(
    line_id: int,
    station: str | None,
    time: datetime | str | None,
    **overrides: str | None,
) -> dict:
    time_text = time.strftime("%Y%m%d%H") if isinstance(time, datetime) else time
    return (
        {"line_id": line_id, "station": station, "time_text": time_text}
        | dict.fromkeys(EXPORT_MEASURES, "1")
        | overrides
    )


def as_export(pdf: pd.DataFrame) -> list[dict]:
    records = (
        pdf[list(EXPORT_MEASURES)].astype(str).replace("nan", "-").to_dict("records")
    )
    return [
        make_export_line(i, station, ts, **records[i])
        for i, (station, ts) in enumerate(zip(pdf.station, pdf.ts))
    ]


def as_readings(pdf: pd.DataFrame) -> list[dict]:
    return [
        {
            "time_text": f"{row['ts']:%Y-%m-%dT%H:%M}+0100",
            "station": row["station"],
            "param": param,
            "unit": unit,
            "reading": row[measure],
        }
        for row in pdf.to_dict("records")
        for measure, (param, unit) in READING_LABELS.items()
    ]


def write_table(path: Path, table_name: str, rows: list[dict]) -> str:
    """Write rows as Parquet using the schema of ``table_name``. ``path`` can be a file or a data directory."""
    target = path if path.suffix == ".parquet" else path / f"{table_name}.parquet"
    target.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[table_name])), target
    )
    return str(path)


def reference_windows(
    values: np.ndarray, labels: np.ndarray, history: int, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build all sliding windows for one split, as a naive reference implementation."""
    starts = range(len(values) - history - horizon)
    x = [values[start : start + history] for start in starts]
    y = [labels[start + history : start + history + horizon] for start in starts]
    return np.array(x), np.array(y)


def corrupt_other_buckets(root: Path, intact_bucket: int) -> int:
    """Corrupt the Parquet files in every station bucket except ``intact_bucket``, so that reading them fails."""
    other_files = [
        file
        for file in root.rglob("station_bucket=*/*.parquet")
        if file.parent.name != f"station_bucket={intact_bucket}"
    ]
    for file in other_files:
        file.write_bytes(b"not a Parquet file")
    return len(other_files)
