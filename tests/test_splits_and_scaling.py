import numpy as np
import pandas as pd
import pytest

from stationcast import operators as op
from tests.building import hourly, to_pandas, to_spark
from tests.comparing import assert_same_rows


def sizes(split_df) -> dict:
    groups = to_pandas(split_df, "station", "ts").groupby(["station", "split"])
    for _, rows in groups:
        assert rows.split_pos.tolist() == list(range(len(rows))) and set(
            rows.split_rows
        ) == {len(rows)}
    return groups.size().to_dict()


def test_split_boundaries_truncate_floating_point_product(spark):
    df = to_spark(
        spark, pd.concat([hourly(str(n), v=range(n)) for n in (1, 10, 90, 720)])
    )
    expected = {
        "1": (0, 0, 1),
        "10": (7, 2, 1),
        "90": (62, 19, 9),
        "720": (503, 145, 72),
    }
    actual = sizes(op.split_chronological(df))
    assert {
        n: tuple(actual.get((n, split), 0) for split in ("train", "val", "test"))
        for n in expected
    } == expected


def test_holdout_split_uses_actual_or_fixed_row_count(spark):
    df = op.with_position(to_spark(spark, hourly(v=range(100))))
    assert sizes(op.split_holdout(df)) == {("a", "train"): 90, ("a", "test"): 10}
    assert sizes(op.split_holdout(df, n=50)) == {("a", "train"): 45, ("a", "test"): 55}
    assert sizes(op.split_holdout(df, n=8763)) == {("a", "train"): 100}
    with pytest.raises(ValueError):
        op.split_chronological(df, cuts=(0.9, 0.7))


def test_subset_of_split_dataframe_can_be_resplit(spark):
    holdout_df = op.split_holdout(to_spark(spark, hourly(v=range(100))))
    resplit_df = op.split_chronological(holdout_df.where("split = 'train'"))
    assert sorted(resplit_df.columns) == sorted(holdout_df.columns)
    assert sizes(resplit_df) == {("a", "train"): 62, ("a", "val"): 19, ("a", "test"): 9}
    assert sizes(op.split_holdout(resplit_df, 0.5, numbered=True)) == {
        ("a", "train"): 45,
        ("a", "test"): 45,
    }


def test_scaling_uses_train_rows_only_and_round_trips(spark, either_join):
    values = np.concatenate([np.arange(7.0), [1e6, -1e6, np.nan]])
    pdf = pd.concat(
        [hourly("a", v=values, flat=[0.1] * 10), hourly("b", v=[5], flat=[1])]
    )
    split_df = op.split_chronological(to_spark(spark, pdf))
    scaler = op.fit_scaler(split_df, ["v", "flat"])
    stats = {
        (row.station, row.feature): (row.n, row.mean, row.std)
        for row in scaler.table().collect()
    }
    assert stats["a", "v"] == pytest.approx((7, 3, values[:7].std(ddof=1)))
    assert stats["a", "flat"] == pytest.approx((7, 0.1, 0)) and stats["b", "v"] == (
        0,
        None,
        None,
    )

    scaled_df = op.standardize(split_df, scaler)
    rows = to_pandas(scaled_df, "station", "ts")
    assert rows.flat.isna().all() and (
        rows.v[:7].mean(),
        rows.v[:7].std(),
    ) == pytest.approx((0, 1))
    np.testing.assert_allclose(
        to_pandas(op.destandardize(scaled_df, scaler), "station", "ts").v[:10],
        values,
        atol=1e-9,
    )
    assert_same_rows(
        op.Scaler.from_table(scaler.table(), ["flat", "v"]).table(), scaler.table()
    )
    with pytest.raises(ValueError, match="no statistics"):
        op.standardize(split_df, scaler, ["pos"])
