from itertools import accumulate, groupby

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationcast import operators as op
from stationcast.operators.gaps import mark_nulls, restore_nulls
from stationcast.operators.totals import with_exclusive_prefix_sum
from tests.building import hour, hourly, to_pandas, to_spark

MEASURES = ["dense", "sparse", "outage", "T (°C)"]


@pytest.fixture(scope="module")
def series() -> pd.DataFrame:
    """Build two years of irregularly spaced records with short gaps, multi-month gaps and an all-null measure."""
    rng, station_pdfs = np.random.default_rng(1), []
    for station, length in {"long": 1500, "thin": 30, "single": 1}.items():
        pdf = hourly(station, **{name: rng.normal(size=length) for name in MEASURES})
        pdf["ts"] = [
            hour(i / 4) for i in np.sort(rng.choice(70_000, length, replace=False))
        ]
        pdf.loc[rng.random(length) < 0.1, "dense"] = np.nan
        pdf.loc[rng.random(length) < 0.99, "sparse"] = np.nan
        pdf.loc[np.arange(length) // 300 % 2 == 0, "outage"] = np.nan
        station_pdfs.append(pdf.assign(**{"T (°C)": np.nan}))
    return pd.concat(station_pdfs).sort_values(["station", "ts"], ignore_index=True)


def interpolate_with_pandas(pdf: pd.DataFrame, cols: list[str]) -> np.ndarray:
    return np.vstack(
        [
            group.set_index("ts")[cols].interpolate(method="time")
            for _, group in pdf.groupby("station")
        ]
    )


def test_interpolation_and_positions_match_pandas(spark, series, either_join):
    filled = to_pandas(
        op.interpolate_time(to_spark(spark, series), MEASURES, positions=True),
        "station",
        "ts",
    )
    np.testing.assert_allclose(
        filled[MEASURES], interpolate_with_pandas(series, MEASURES), atol=1e-9
    )
    assert filled.pos.tolist() == series.groupby("station").cumcount().tolist()
    assert (
        filled.n_rows.tolist()
        == series.groupby("station").ts.transform("size").tolist()
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("ab"), st.integers(0, 4000)),
        st.none() | st.floats(-50, 50),
        min_size=8,
    )
)
def test_interpolation_matches_pandas_on_generated_series(spark, readings):
    rows = [
        (station, hour(offset), value)
        for (station, offset), value in sorted(readings.items())
    ]
    pdf = pd.DataFrame(rows, columns=["station", "ts", "v"]).astype({"v": float})
    filled = to_pandas(
        op.interpolate_time(to_spark(spark, pdf), ["v"]), "station", "ts"
    )
    np.testing.assert_allclose(
        filled[["v"]], interpolate_with_pandas(pdf, ["v"]), atol=1e-9
    )


def test_interpolation_is_time_weighted_and_reversible(spark):
    pdf = hourly(v=[None, 1, None, 0, 0, 5, None]).drop(index=[3, 4])
    filled_df = op.sort_by_time(
        op.interpolate_time(mark_nulls(to_spark(spark, pdf), ["v"]), ["v"])
    )
    assert [row.v for row in filled_df.collect()] == [None, 1, 2, 5, 5]
    assert [row.v for row in restore_nulls(filled_df, ["v"]).collect()] == [
        None,
        1,
        None,
        5,
        None,
    ]


def test_find_gaps_returns_runs_of_consecutive_nulls(spark, series):
    expected = set()
    for station, group in series.groupby("station"):
        times = group.ts.tolist()
        for measure in MEASURES:
            for is_null, run in groupby(
                enumerate(group[measure].isna()), key=lambda item: item[1]
            ):
                positions = [i for i, _ in run]
                first, last = positions[0], positions[-1]
                gap_type = [["inner", "trailing"], ["leading", "whole"]][first == 0][
                    last == len(times) - 1
                ]
                span_hours = (
                    (times[last + 1] - times[first - 1]) // pd.Timedelta(hours=1)
                    if gap_type == "inner"
                    else None
                )
                if is_null:
                    expected.add(
                        (
                            station,
                            measure,
                            times[first],
                            times[last],
                            len(positions),
                            gap_type,
                            span_hours,
                        )
                    )
    assert sorted(
        map(tuple, op.find_gaps(to_spark(spark, series), MEASURES).collect())
    ) == sorted(expected)


def test_head_and_tail_rows_match_pandas(spark, series):
    numbered_df = op.with_position(to_spark(spark, series))
    heads, tails = (
        to_pandas(take_rows(numbered_df, 40), "station", "ts")
        for take_rows in (op.head_rows, op.tail_rows)
    )
    assert heads.ts.tolist() == series.groupby("station").head(40).ts.tolist()
    assert tails.ts.tolist() == series.groupby("station").tail(40).ts.tolist()


def test_rows_are_renumbered_after_a_filter(spark):
    filled_df = op.interpolate_time(
        to_spark(spark, hourly(v=range(100))), ["v"], positions=True, reused=True
    )
    split_df = op.split_chronological(filled_df.where("v >= 50"))
    assert dict(split_df.groupBy("split").count().collect()) == {
        "train": 35,
        "val": 10,
        "test": 5,
    }
    first_window = (
        op.make_windows(split_df, ["v"], "v", 2, 1)
        .where("split = 'train'")
        .orderBy("window_id")
        .first()
    )
    assert (first_window.window_id, first_window.x) == (0, [[50], [51]])


def test_prefix_sum_spans_range_partitions_of_skewed_key(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(900).selectExpr(
        "IF(id < 800, 'large', 'small') AS kind", "-id AS place", "id % 7 AS amount"
    )
    rows = (
        with_exclusive_prefix_sum(df, ["kind"], ["place"], "amount")
        .orderBy("place")
        .collect()
    )
    for kind in ("large", "small"):
        group = [row for row in rows if row.kind == kind]
        assert [row.before + row.amount for row in group] == list(
            accumulate(row.amount for row in group)
        )


def test_interpolating_empty_series_returns_no_rows(spark, series):
    assert op.interpolate_time(to_spark(spark, series).limit(0), MEASURES).count() == 0
