"""Test that tensor packing is lossless and that stored tensors can be decoded with NumPy alone."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stationcast import operators as op
from stationcast.jobs import datasets
from stationcast.networks import SPLITS
from stationcast.operators.tensors import NULL_BITS, pack_row, unpack_row
from stationcast.plans.export import ExportPlan
from stationcast.plans.specs import FOUR
from tests.building import (
    as_export,
    hourly,
    reference_windows,
    to_pandas,
    to_spark,
    weather,
    write_table,
)
from tests.comparing import assert_same_rows


def test_packing_is_bit_exact_and_distinguishes_null_from_nan(spark):
    powers = np.ldexp(1.0, np.arange(-1074, 1024))
    random_values = (
        np.random.default_rng(0).integers(0, 0x7FF << 52, 20_000).view(float)
    )
    extremes = [np.finfo(float).max, np.inf]
    magnitudes = np.concatenate(
        [
            powers,
            np.nextafter(powers, 0),
            np.nextafter(powers, np.inf),
            random_values,
            extremes,
        ]
    )
    values = np.concatenate([magnitudes, -magnitudes, [np.nan]])
    df = spark.createDataFrame(
        pa.table({"at": range(len(values) + 1), "v": [*values, None]})
    )
    packed = df.selectExpr("at", f"{pack_row(['v'])} AS packed").toArrow().sort_by("at")
    assert b"".join(packed["packed"].to_pylist()) == values.astype(
        ">f8"
    ).tobytes() + NULL_BITS.to_bytes(8)

    unpacked_df = spark.createDataFrame(packed).selectExpr(
        "at", f"{unpack_row('packed', 1)}[0] AS v"
    )
    *numbers, null_value = unpacked_df.toArrow().sort_by("at")["v"].to_pylist()
    assert null_value is None and np.array(numbers).tobytes() == values.tobytes()


@pytest.mark.parametrize(("stride", "size"), [(1, 11), (2, 2048)])
def test_packed_windows_match_nested_windows(spark, stride, size):
    pdf = hourly(u=np.random.default_rng(1).normal(size=120), v=range(120))
    pdf.loc[::7, "u"] = np.nan
    df = op.split_chronological(to_spark(spark, pdf))
    spec = op.WindowSpec(("v", "u"), ("u",), 5, 3, stride)
    nested, packed = (
        op.cut_windows(df, spec, size=size, packed=is_packed)
        .orderBy("split", "window_id")
        .collect()
        for is_packed in (False, True)
    )
    assert len(packed) == 120 - 3 * spec.reach
    for expected, actual in zip(nested, packed, strict=True):
        x = np.where(
            np.frombuffer(actual.x, ">i8") == NULL_BITS,
            None,
            np.frombuffer(actual.x, ">f8"),
        )
        assert actual.asDict() | {"x": x.reshape(-1, 2).tolist()} == expected.asDict()


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    """Write two synthetic stations. One has a leading gap and no snow, so its tensors contain nulls."""
    sparse_pdf = weather("bare", 700, seed=2).assign(snow=0.0)
    sparse_pdf.loc[:125, "pressure"] = np.nan
    lines = as_export(
        pd.concat([weather("long", 3200, seed=1), sparse_pdf], ignore_index=True)
    )
    return write_table(tmp_path_factory.mktemp("export"), "station_export", lines)


def test_each_input_tensor_is_stored_as_single_binary_value(spark, export, folder):
    datasets.multi_target_windows(spark, export, folder.path)
    scaled_pdf = to_pandas(ExportPlan(spark, export).scaled, "station", "ts")
    for split in SPLITS:
        split_folder = folder / "windows" / f"split={split}"
        table = pq.read_table(split_folder.path).sort_by(
            [("station", "ascending"), ("window_id", "ascending")]
        )
        assert table.schema.field("x").type == pa.binary()
        layout = split_folder.read().schema["x"].metadata
        assert layout == {
            "dtype": ">f8",
            "shape": [120, 12],
            "columns": list(FOUR.features),
        }
        expected = [
            reference_windows(
                group[list(FOUR.features)].to_numpy(),
                group[list(FOUR.targets)].to_numpy(),
                120,
                12,
            )
            for _, group in scaled_pdf[scaled_pdf.split == split].groupby("station")
            if len(group) > FOUR.reach
        ]
        x, y = map(np.concatenate, zip(*expected))
        actual = np.frombuffer(
            b"".join(table["x"].to_pylist()), layout["dtype"]
        ).reshape(-1, *layout["shape"])
        np.testing.assert_allclose(actual, x, rtol=0, atol=1e-9)
        np.testing.assert_allclose(
            np.array(table["y"].to_pylist(), float), y, rtol=0, atol=1e-9
        )


def test_nested_and_packed_formats_return_same_rows(spark, export, folder):
    options = {"features": ["snow", "pressure", "rain"], "targets": ["pressure"]}
    nested_df = datasets.multi_target_windows(
        spark, export, folder.path, nested=True, **options
    )
    packed_df = datasets.multi_target_windows(spark, export, **options)
    assert dict((folder / "windows").read().dtypes)["x"] == "array<array<double>>"
    assert packed_df.dtypes == nested_df.dtypes
    assert_same_rows(packed_df.toArrow(), nested_df.toArrow())
    snow_null_flags_df = packed_df.selectExpr(
        "station", "x_first[0] IS NULL", "x_last[0] IS NULL"
    ).distinct()
    assert sorted(snow_null_flags_df.collect()) == [
        ("bare", True, True),
        ("long", False, False),
    ]
