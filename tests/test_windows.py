import numpy as np
import pandas as pd
import pytest

from stationcast import operators as op
from tests.building import hour, hourly, reference_windows, to_pandas, to_spark


@pytest.fixture(scope="module")
def digits(spark):
    """Return the values 0 to 9 as a single train split."""
    return op.split_holdout(
        to_spark(spark, hourly(v=range(10), w=range(10, 20))), fraction=1
    )


@pytest.mark.parametrize(
    ("cut", "sizes", "count", "first", "last"),
    [
        (
            op.make_windows,
            (4, 3),
            3,
            ([0, 1, 2, 3], [4, 5, 6]),
            ([2, 3, 4, 5], [6, 7, 8]),
        ),
        (op.point_windows, (4, 3), 3, ([0, 1, 2, 3], 7), ([2, 3, 4, 5], 9)),
        (op.strided_windows, (4, 3, 2), 3, ([0, 2], [4, 6]), ([2, 4], [6, 8])),
        (op.next_step_windows, (4,), 6, ([0, 1, 2, 3], 4), ([5, 6, 7, 8], 9)),
        (op.start_label_windows, (4,), 6, ([0, 1, 2, 3], 0), ([5, 6, 7, 8], 5)),
    ],
)
def test_each_window_type_returns_expected_inputs_and_labels(
    digits, cut, sizes, count, first, last
):
    rows = cut(digits, ["v"], "v", *sizes).orderBy("window_id").collect()
    assert [row.window_id for row in rows] == list(range(count))
    assert [
        ([timestep[0] for timestep in row.x], row.y) for row in (rows[0], rows[-1])
    ] == [first, last]


def test_window_slice_explode_and_validation_split(digits):
    windows_df = op.multi_target_windows(digits, ["v"], ["w", "v"], 2, 2)
    labels_df = op.explode_window(op.slice_windows(windows_df, 1, 2), "y", ["w", "v"])
    assert sorted(labels_df.select("step", "target", "value").collect()) == [
        (0, "v", 3),
        (0, "w", 13),
        (1, "v", 4),
        (1, "w", 14),
    ]
    resplit_df = op.validation_tail(windows_df, 0.25).orderBy("window_id")
    assert [row.split for row in resplit_df.collect()] == ["train"] * 4 + ["val"] * 2


def test_latest_window_requires_full_history(digits):
    latest_df = op.latest_windows(digits, op.WindowSpec(("w", "v"), ("v",), 2))
    assert latest_df.collect() == [("a", hour(9), [[18, 8], [19, 9]])]
    assert op.latest_windows(digits, op.WindowSpec(("v",), ("v",), 11)).count() == 0


@pytest.fixture(scope="module")
def uneven(spark):
    rng = np.random.default_rng(4)
    pdf = pd.concat(
        [
            hourly(f"n{n}", u=rng.normal(size=n), v=rng.normal(size=n))
            for n in (1, 12, 13, 300)
        ],
        ignore_index=True,
    )
    pdf.loc[rng.random(len(pdf)) < 0.04, "u"] = np.nan
    return op.split_chronological(to_spark(spark, pdf.drop(index=[100, 101, 250])))


@pytest.mark.parametrize("size", [1, 11, 2048])
def test_windows_are_independent_of_segment_size(uneven, size):
    spec = op.WindowSpec(("v", "u"), ("u",), history=5, horizon=3)
    sort_cols = ("station", "split", "window_id")
    windows_df = op.cut_windows(uneven, spec, size=size)
    index_df = op.index_windows(uneven, spec, size=size)
    actual = list(
        zip(
            windows_df.orderBy(*sort_cols).collect(),
            index_df.orderBy(*sort_cols).collect(),
            strict=True,
        )
    )
    expected = [
        (key, window_id, x, y, group.ts.tolist()[window_id : window_id + 8])
        for key, group in to_pandas(uneven, "ts").groupby(["station", "split"])
        for window_id, (x, y) in enumerate(
            zip(
                *reference_windows(
                    group[["v", "u"]].to_numpy(), group[["u"]].to_numpy(), 5, 3
                )
            )
        )
    ]
    for (window, index_row), (key, window_id, x, y, times) in zip(
        actual, expected, strict=True
    ):
        np.testing.assert_array_equal(np.array(window.x, float), x)
        np.testing.assert_array_equal(np.array(window.y, float), y)
        assert window[:3] == (*key, window_id) and window.x_ts + window.y_ts == times
        missing_hours = (times[-1] - times[0]) // pd.Timedelta(hours=1) - 7
        assert index_row == (
            *key,
            window_id,
            times[0],
            times[5],
            times[-1],
            missing_hours,
            not np.isnan(x.sum() + y.sum()),
        )


def test_dataset_shape_includes_empty_splits(uneven):
    shape_df = op.dataset_shape(
        uneven.where("station = 'n1'"), op.WindowSpec(("v",), ("v",), 5, 3)
    )
    empty_stats = (0, None, None, 0, 0, 0)
    assert {row.split: row[2:] for row in shape_df.collect()} == {
        "train": empty_stats,
        "val": empty_stats,
        "test": (1, hour(0), hour(0), 1, 0, 0),
    }


def test_window_spec_rejects_zero_history():
    with pytest.raises(ValueError):
        op.WindowSpec(("v",), ("v",), history=0)
