import pytest

from stationcast import operators as op
from stationcast.operators.reshape import most_common_measures
from stationcast.session import create_small_df
from tests.building import START, hour, hourly, to_spark


def test_sentinels_match_exactly_and_invalid_numbers_raise_only_in_strict_mode(spark):
    raw_df = create_small_df(
        spark, [("-",), ("-3.5",), ("NaN",), (None,), ("3,4",)], "v string"
    )
    cleaned_df = op.sentinel_to_null(raw_df, ["v"])
    assert [
        row.v for row in op.cast_measures(cleaned_df, ["v"], strict=False).collect()
    ] == [None, -3.5, None, None, None]
    with pytest.raises(Exception, match="v is not a number: 3,4"):
        op.cast_measures(cleaned_df, ["v"]).collect()


def test_fill_constant_fills_nulls_and_replace_value_does_not_clamp(spark):
    df = to_spark(spark, hourly(sun=[1.1, 1.2, 1.3, None]))
    result_df = op.replace_value(op.fill_constant(df, {"sun": 0.0}), "sun", 1.2, 1.0)
    assert [row.sun for row in op.sort_by_time(result_df).collect()] == [
        1.1,
        1.0,
        1.3,
        0.0,
    ]


def test_column_names_are_validated(spark):
    df = to_spark(spark, hourly(v=[1]))
    assert op.rename_positional(df, ["s", "t", "T (°C)"]).columns == [
        "s",
        "t",
        "T (°C)",
    ]
    assert op.drop_columns(df, ["v"]).columns == ["station", "ts"]
    for operator in (
        op.drop_columns,
        op.rename_positional,
        op.select_features,
        op.select_targets,
    ):
        with pytest.raises(ValueError):
            operator(df, ["absent"])


@pytest.mark.parametrize(
    "odd_row", [(2.0, hour(0), "a"), (2.0, None, "a"), (2.0, hour(1), None)]
)
def test_as_series_requires_unique_non_null_key_timestamp_pairs(spark, odd_row):
    schema = "v double, time timestamp_ntz, station string"
    rows = [(1.0, hour(0), "a"), (1.0, hour(0), "A")]
    assert op.as_series(
        create_small_df(spark, rows, schema), "time", check=True
    ).columns == ["station", "ts", "v"]
    with pytest.raises(ValueError, match="do not identify a row"):
        op.as_series(
            create_small_df(spark, [*rows, odd_row], schema), "time", check=True
        )


def test_filter_station_uses_exact_match(spark):
    df = create_small_df(
        spark, [("it's",), ("It's",), ("it's ",), (None,)], "station string"
    )
    assert [
        op.filter_station(df, name).count() for name in ("it's", "other", None)
    ] == [1, 0, 4]


def test_pivots_average_duplicates_and_drop_all_null_rows(spark):
    readings = [
        ("a", hour(0), "T", "°C", 1.0),
        ("a", hour(0), "T", "°C", 3.0),
        ("a", hour(0), "T", "°F", 50.0),
        ("a", hour(1), "T", "°C", None),
        ("a", hour(2), "Tdew", "°C", 5.0),
    ]
    df = create_small_df(
        spark,
        readings,
        "station string, ts timestamp_ntz, param string, unit string, reading double",
    )
    assert op.pivot_mean(df, {"air": "T", "p": "p"}).collect() == [
        ("a", hour(0), 18.0, None)
    ]
    assert op.pivot_mean_units(df, {"c": ("T", "°C"), "f": ("T", "°F")}).collect() == [
        ("a", hour(0), 2.0, 50.0)
    ]


def test_periods_union_by_name_and_melt_preserves_nulls(spark):
    combined_df = op.union_periods(
        [to_spark(spark, hourly(u=[1])), to_spark(spark, hourly("b", v=[2], u=[3]))]
    )
    readings = {
        (row.station, row.measure): row.reading
        for row in op.melt_series(combined_df, ["u", "v"]).collect()
    }
    assert readings == {("a", "u"): 1, ("a", "v"): None, ("b", "u"): 3, ("b", "v"): 2}


def test_wind_and_cycle_features(spark):
    df = to_spark(
        spark, hourly(wind_speed=[2] * 7, wind_dir=[0, 90, 180, None, 0, 0, 0])
    )
    rows = op.sort_by_time(
        op.year_cycle(op.day_cycle(op.wind_vector(df), START), START, cosine=False)
    ).collect()
    assert [row.wind_x for row in rows[:4]] == pytest.approx([2, 0, -2, None])
    assert [row.wind_y for row in rows[:4]] == pytest.approx([0, 2, 0, None])
    assert (
        rows[0].day_sin,
        rows[0].day_cos,
        rows[6].day_sin,
        rows[0].year_sin,
    ) == pytest.approx((0, 1, 1, 0))
    assert "year_cos" not in rows[0]


def test_pivoting_common_measures_separately_gives_same_result(spark):
    readings = [
        (0, "T", 1.0),
        (0, "T", 2.0),
        (0, "t", 5.0),
        (1, "t", 6.0),
        (2, "T", 7.0),
        (3, "T", None),
        (4, "x", 8.0),
    ]
    rows = [("a", hour(offset), param, "C", value) for offset, param, value in readings]
    long_df = create_small_df(
        spark,
        rows,
        "station string, ts timestamp_ntz, param string, unit string, reading double",
    )
    measures_by_column = {"usual": ("T", "C"), "rare": ("t", "C")}
    common_measures = most_common_measures(long_df)
    assert common_measures == [("T", "C"), ("t", "C"), ("x", "C")]
    for count in (0, 1, 3):
        wide_df = op.pivot_many(
            long_df, measures_by_column, common=common_measures[:count]
        )
        expected = [
            ("a", hour(0), 1.5, 5.0),
            ("a", hour(1), None, 6.0),
            ("a", hour(2), 7.0, None),
        ]
        assert sorted(wide_df.collect()) == expected and wide_df.schema[
            "usual"
        ].metadata == {"param": "T", "unit": "C"}
