"""Compare jobs on long-format readings with pandas equivalents. The readings and their defects are synthetic."""

import numpy as np
import pandas as pd
import pytest

from stationcast import models
from stationcast import operators as op
from stationcast.functions import parse_wall_clock
from stationcast.jobs import explore, repair, scoring
from stationcast.models.kinds import to_record
from stationcast.networks import READING_MEASURES, READING_SIGNALS
from tests.building import (
    as_readings,
    hour,
    reference_windows,
    to_pandas,
    to_spark,
    weather,
    write_table,
)
from tests.comparing import assert_same_rows

MEASURES = list(READING_MEASURES)
SPEC = op.WindowSpec(
    ("humidity", "wind_x", "air_temp"), ("humidity",), history=5, horizon=3
)
MODEL = models.LinearForecaster(
    SPEC, np.arange(3.0), np.random.default_rng(0).normal(size=(3, 15))
)


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Build two station series: hourly with a 400-day gap, and every 25 minutes with some duplicate timestamps."""
    regular = weather("a", 300, seed=1)
    irregular = weather("b", 200, seed=2)
    regular.loc[150:, "ts"] += pd.Timedelta(days=400)
    regular.loc[[0, 1, 40, 41, 285, 299], ["humidity", "wind_dir"]] = np.nan
    irregular["ts"] = [
        hour(0) + pd.Timedelta(minutes=25 * (i - i % 7 // 6)) for i in range(200)
    ]
    return pd.concat([regular, irregular.assign(pressure=np.nan)], ignore_index=True)


@pytest.fixture(scope="module")
def source(spark, frame, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("readings")
    write_table(
        path, "saved_models", [{"model_name": "humidity_12h"} | to_record(MODEL)]
    )
    return write_table(path, "station_readings", as_readings(frame))


def with_wind_components(pdf: pd.DataFrame) -> pd.DataFrame:
    angle = np.radians(pdf.wind_dir)
    return pdf.assign(
        wind_x=pdf.wind_speed * np.cos(angle), wind_y=pdf.wind_speed * np.sin(angle)
    )


def test_single_series_backtest_without_station_key_matches_pandas(
    spark, frame, source, folder
):
    wide_pdf = frame.groupby("ts")[MEASURES].mean()
    series = with_wind_components(wide_pdf.interpolate(method="time"))[[*SPEC.features]]
    train = series[: int(len(series) * 0.7)]
    test = series[int(len(series) * 0.9) :]
    x, y = reference_windows(
        ((test - train.mean()) / train.std()).to_numpy(), test.humidity.to_numpy(), 5, 3
    )
    expected = MODEL.predict(x) * train.humidity.std() + train.humidity.mean()

    backtest_df = scoring.backtest_single_series(spark, source, (folder / "out").path)
    result = to_pandas(backtest_df, "window_id", "step")
    assert (
        result.window_id.tolist() == np.repeat(range(len(x)), 3).tolist()
        and result.ts[0] == test.index[5]
    )
    np.testing.assert_allclose(
        result[["actual", "prediction"]].T, [y.ravel(), expected.ravel()], atol=1e-8
    )
    assert not any(
        "station" in (folder / "out" / name).read().columns
        for name in ("scaled", "scaler", "backtest")
    )

    (folder / "wide").write(to_spark(spark, wide_pdf.reset_index()))
    assert_same_rows(
        scoring.backtest_single_series(spark, source, series=(folder / "wide").path),
        backtest_df,
    )


def test_hourly_series_matches_pandas_resample(spark, frame, source):
    result = to_pandas(repair.regular_hourly_series(spark, source), "station", "ts")
    for station, group in frame.groupby("station"):
        resampler = with_wind_components(group.groupby("ts")[MEASURES].mean())[
            [*READING_SIGNALS]
        ].resample("h")
        means = resampler.mean()
        actual = result[result.station == station]
        assert (
            actual.ts.tolist() == means.index.tolist()
            and actual.source_rows.tolist() == resampler.size().tolist()
        )
        np.testing.assert_allclose(
            actual[[*READING_SIGNALS]], means.interpolate(), atol=1e-9
        )
        assert (
            actual.filled.tolist()
            == (means.interpolate().count(axis=1) - means.count(axis=1)).tolist()
        )


def test_per_station_correlations_match_pandas(spark, frame, source):
    result = to_pandas(explore.reading_correlation(spark, source), "station")
    assert len(result) == 2 * 256
    for station, group in frame.groupby("station"):
        expected = with_wind_components(
            group.groupby("ts")[MEASURES].mean().interpolate(method="time")
        ).corr()
        matrix = result[result.station == station].pivot(
            index="feature_a", columns="feature_b", values="correlation"
        )
        np.testing.assert_allclose(
            matrix.loc[expected.index, expected.columns], expected, atol=1e-9
        )
