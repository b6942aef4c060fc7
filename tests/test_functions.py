from datetime import datetime
from math import pi

import pytest

from stationcast import functions as fn
from stationcast.session import create_small_df


def evaluate_column(spark, column, values, data_type="string") -> list:
    return [
        row[0]
        for row in create_small_df(
            spark, [(value,) for value in values], f"c {data_type}"
        )
        .select(column)
        .collect()
    ]


def test_parse_compact_hour_parses_year_first_and_returns_null_if_invalid(spark):
    cases = {
        "2021010205": datetime(2021, 1, 2, 5),
        "202101020540": datetime(2021, 1, 2, 5),
        "2020022923 and more": datetime(2020, 2, 29, 23),
        "2020032902": datetime(2020, 3, 29, 2),
    }
    cases |= dict.fromkeys(
        [
            "2021022900",
            "2021010224",
            "20210102",
            " 2021010205",
            "２０２１010205",
            "0000010100",
            "",
            None,
        ]
    )
    assert evaluate_column(spark, fn.parse_compact_hour("c"), cases) == list(
        cases.values()
    )


def test_parse_wall_clock_drops_utc_offset_without_applying_it(spark):
    cases = {
        "2020-10-25T02:00+0200": datetime(2020, 10, 25, 2),
        "2020-10-25T02:00+0100": datetime(2020, 10, 25, 2),
        "2020-03-29T02:30-0930": datetime(2020, 3, 29, 2, 30),
    }
    cases |= dict.fromkeys(
        [
            "2020-01-01T24:00+0100",
            "2020-02-30T00:00+0100",
            "2020-01-01T00:60+0100",
            "",
            None,
        ]
    )
    cases |= dict.fromkeys(
        [
            "2020-01-01 00:00+0100",
            "2020-01-01T00:00",
            "2020-01-01T00:00+01:00",
            "2020-01-01T00:00+0100\n",
        ]
    )
    assert evaluate_column(spark, fn.parse_wall_clock("c"), cases) == list(
        cases.values()
    )


def test_seconds_since_ignores_dst_and_can_be_negative(spark):
    timestamps = [
        datetime(2020, 3, 29, 2, 30),
        datetime(2020, 3, 30),
        datetime(2020, 3, 28),
    ]
    seconds = evaluate_column(
        spark, fn.seconds_since("c", datetime(2020, 3, 29)), timestamps, "timestamp_ntz"
    )
    assert seconds == [9000, 86400, -86400]
    assert evaluate_column(
        spark, fn.month_of("c"), [datetime(2020, 12, 31, 23, 59)], "timestamp_ntz"
    ) == [12]


def test_measure_label_and_unit_conversions(spark):
    df = create_small_df(
        spark,
        [("T", "°C", 90.0, 2, 48)],
        "param string, unit string, degrees double, k long, n long",
    )
    label, angle, cycles = df.select(
        fn.measure_label("param", "unit"),
        fn.to_radians("degrees"),
        fn.cycles_per_year("k", "n"),
    ).first()
    assert (label, angle, cycles) == (
        "T (°C)",
        pytest.approx(pi / 2),
        pytest.approx(365.2524),
    )


def test_reshape_forecast_and_has_prediction(spark):
    reshaped = evaluate_column(
        spark, fn.reshape_forecast("c", 3, 2), [[1, 2, 3, 4, 5, 6]], "array<double>"
    )
    assert reshaped == [[[1, 2], [3, 4], [5, 6]]]
    forecasts = [[[0, 0], [0, 0]], [[0, 0], [0, -0.1]]]
    assert evaluate_column(
        spark, fn.has_prediction("c"), forecasts, "array<array<double>>"
    ) == [False, True]
