"""Check the scoring and repair jobs against hand-computed results on simple synthetic series."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from stationcast import models
from stationcast import operators as op
from stationcast.jobs import repair, scoring, streams
from stationcast.models.kinds import to_record
from stationcast.plans.export import ExportPlan
from stationcast.plans.specs import FOUR
from tests.building import (
    make_export_line,
    hour,
    reference_windows,
    to_pandas,
    write_table,
)
from tests.comparing import run_reference_query

# Station "ramp" has 50 hourly rows where air_temp is the hour index and rain is ten times that. Its
# test split is rows 45 to 49, so its test windows (history=2, horizon=1) have labels 47 and 48.
SPEC = op.WindowSpec(("air_temp", "rain"), ("air_temp", "rain"), history=2, horizon=1)
LAST_VALUE_MODEL = models.LinearForecaster(SPEC, np.zeros(2), np.eye(4)[2:])
UNTRAINED_MODEL = models.LinearForecaster(SPEC, np.zeros(2), np.zeros((2, 4)))
TRAIN_MEAN = 17
TRAIN_STD = np.arange(35).std(ddof=1)


def write_models(path, **models_by_name: models.LinearForecaster) -> None:
    rows = [
        {"model_name": name, "network": "export"} | to_record(model)
        for name, model in models_by_name.items()
    ]
    write_table(path, "saved_models", rows)


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    rounded = (
        tuple(round(x, 9) if isinstance(x, float) else x for x in row)
        for row in df.select(*columns).collect()
    )
    return sorted(rounded)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    """Write the test models and three stations: a ramp (air_temp missing at hour 48), single-row and constant."""
    lines = [
        make_export_line(i, "ramp", hour(i), air_temp=f"{i}", rain=f"{i}0")
        for i in range(50)
    ]
    lines[48]["air_temp"] = "-"
    lines += [
        make_export_line(99, "single", hour(0)),
        *(make_export_line(100 + i, "flat", hour(i)) for i in range(50)),
    ]
    path = tmp_path_factory.mktemp("ramp")
    write_models(path, last=LAST_VALUE_MODEL, zero=UNTRAINED_MODEL)
    return write_table(path, "station_export", lines)


def test_interpolated_actuals_are_backtested_but_excluded_from_error_metrics(
    spark, source
):
    backtest_df = scoring.backtest_air_temperature(spark, source, model_name="last")
    assert collect_sorted_rows(
        backtest_df, "window_id", "ts", "prediction", "actual", "measured", "residual"
    ) == [
        (0, hour(47), 46, 47, True, -1),
        (1, hour(48), 47, 48, False, -1),
    ]
    errors_df = scoring.error_by_month_and_hour(spark, source, model_name="last")
    assert collect_sorted_rows(errors_df, "*") == [(3, 23, 1, 1, 1, 1, -1)]


def test_all_zero_model_predicts_train_mean_and_reports_zero_windows(spark, source):
    losses = {
        row[:2]: row for row in scoring.saved_model_losses(spark, source).collect()
    }
    assert [(row.windows, row.zero_windows) for _, row in sorted(losses.items())] == [
        (2, 0),
        (7, 0),
        (2, 2),
        (7, 7),
    ]
    assert losses["last", "val"].mae == pytest.approx(1 / TRAIN_STD)
    assert losses["zero", "test"].mse == pytest.approx(
        (30**2 + 31**2) / 2 / TRAIN_STD**2
    )

    assert collect_sorted_rows(
        scoring.error_by_lead_time(spark, source),
        "model_name",
        "target",
        "mean_error",
        "naive_mae",
    ) == [
        ("last", "air_temp", -1, 1),
        ("last", "rain", -10, 10),
        ("zero", "air_temp", TRAIN_MEAN - 47.5, 1),
        ("zero", "rain", 10 * (TRAIN_MEAN - 47.5), 10),
    ]
    errors_df = scoring.window_table_errors(spark, source, model_name="zero")
    assert (
        collect_sorted_rows(errors_df, "n", "zero_windows", "mae")
        == [(2, 2, pytest.approx(30.5 / TRAIN_STD))] * 2
    )


def test_traces_align_history_actuals_and_forecast_on_time_axis(spark, source):
    expected = [
        ("forecast", 0, 48, 47),
        ("history", -2, 46, 46),
        ("history", -1, 47, 47),
        ("truth", 0, 48, 48),
    ]
    trace_df = scoring.forecast_trace(spark, source, "last", start=1, stop=5)
    assert collect_sorted_rows(trace_df, "kind", "row_offset", "ts", "air_temp") == [
        (k, o, hour(t), v) for k, o, t, v in expected
    ]
    rain_df = scoring.multi_target_trace(spark, source, "last", start=1, stop=5).where(
        "target = 'rain'"
    )
    assert collect_sorted_rows(rain_df, "kind", "row_offset", "physical") == [
        (k, o, 10 * v) for k, o, _, v in expected
    ]


def test_latest_forecast_reports_skipped_stations_with_reason(spark, source, folder):
    latest_df = scoring.latest_forecast(spark, source, folder.path, "last")
    assert collect_sorted_rows(latest_df, "station", "ts", "prediction") == [
        ("ramp", hour(50), 49),
        ("ramp", hour(50), 490),
    ]
    skipped_df = (folder / "stations_without_forecast").read()
    assert collect_sorted_rows(skipped_df, "*") == [
        ("flat", 50, "null_feature"),
        ("single", 1, "too_few_rows"),
    ]


def test_saved_model_scores_text_files_with_saved_scaler(
    spark, source, folder, tmp_path
):
    models.save_forecaster(
        folder / "saved",
        "zero",
        "export",
        UNTRAINED_MODEL,
        ExportPlan(spark, source).scaler,
    )
    lines = [
        f"{name};{hour(i):%Y%m%d%H}{f';{i + 100}' * 10}"
        for i in range(50)
        for name in ("ramp", "unknown")
    ]
    (tmp_path / "export.txt").write_text("\n".join([f"stn;time{';x' * 10}", *lines]))
    backtest_df = scoring.backtest_air_temperature(
        spark, str(tmp_path / "export.txt"), model_dir=(folder / "saved").path
    )
    assert collect_sorted_rows(backtest_df, "station", "actual", "prediction") == [
        ("ramp", actual, TRAIN_MEAN) for actual in (147, 148)
    ]


def test_best_model_breaks_ties_by_name(spark, tmp_path):
    spec = op.WindowSpec(("air_temp",), ("air_temp",), history=1, horizon=12)
    last_value_model, zero_model = (
        models.LinearForecaster(spec, np.zeros(12), np.full((12, 1), weight))
        for weight in (1.0, 0.0)
    )
    write_models(
        tmp_path, c_last=last_value_model, b_last=last_value_model, a_zero=zero_model
    )
    lines = [make_export_line(i, "ramp", hour(i), air_temp=str(i)) for i in range(200)]
    best_df = scoring.best_model_per_station(
        spark, write_table(tmp_path, "station_export", lines)
    )
    mae = pytest.approx(6.5 / np.arange(140).std(ddof=1))
    assert collect_sorted_rows(best_df, "*") == [
        ("ramp", "b_last", 3, 40 - 13, mae, 20 - 13, mae)
    ]


def test_wind_from_350_to_10_degrees_is_interpolated_through_north(spark, tmp_path):
    lines = [
        make_export_line(i, "a", hour(i), wind_speed="2", wind_dir=d)
        for i, d in enumerate(["350", "-", "10"])
    ]
    filled_df = repair.interpolate_wind_as_vector(
        spark, write_table(tmp_path, "station_export", lines)
    )
    expected_wind_x = 2 * np.cos(np.radians(10))
    (row,) = filled_df.where("NOT measured").collect()
    assert (row.wind_x, row.wind_y, row.distance) == pytest.approx(
        (expected_wind_x, 0, expected_wind_x + 2)
    )


def test_interpolation_does_not_leak_across_split_boundaries(spark, tmp_path):
    lines = [
        make_export_line(i, "a", hour(i), rain="-" if i in (2, 6, 7) else str(i))
        for i in range(10)
    ]
    filled_df = repair.interpolate_within_splits(
        spark, write_table(tmp_path, "station_export", lines)
    )
    assert [row.rain for row in filled_df.orderBy("ts").collect()] == [
        0,
        1,
        2,
        3,
        4,
        5,
        5,
        None,
        8,
        9,
    ]


def test_daily_counts_include_all_rows_but_only_distinct_hours(spark, tmp_path):
    readings = [
        ("01T05:00", 1.0),
        ("01T05:30", 2.0),
        ("01T06:00", None),
        ("01T05:00", 1.0),
        ("02T00:00", np.nan),
    ]
    rows = [
        {
            "time_text": f"2020-01-{day_time}+0100",
            "station": "a",
            "param": "T",
            "reading": x,
        }
        for day_time, x in readings
    ]
    counts_df = streams.stream_daily_missing_counts(
        spark, write_table(tmp_path, "station_readings", rows)
    )
    assert collect_sorted_rows(counts_df, "n_rows", "missing", "hours_covered") == [
        (1, 1, 0),
        (4, 1, 1),
    ]


def test_saved_network_scores_match_onnxruntime_on_reference_windows(
    spark, data_dir, tmp_path
):
    onnxruntime = pytest.importorskip("onnxruntime")
    networks = {
        row["model_name"]: row
        for row in pq.read_table(f"{data_dir}/saved_networks.parquet").to_pylist()
    }
    network = networks["air_5h_dense"]
    session = onnxruntime.InferenceSession(network["model_file"])
    scaler = (
        run_reference_query(data_dir, "fit_scaler")
        .to_pandas()
        .query("feature == 'air_temp'")
        .set_index("station")
    )
    scaled = (
        run_reference_query(data_dir, "standardize_export")
        .to_pandas()
        .query("split == 'test'")
        .sort_values("ts")
    )
    expected = []
    for station, group in scaled.groupby("station"):
        values = group[network["features"]].to_numpy(np.float32)
        for x in reference_windows(
            values, values, network["history_rows"], network["horizon"]
        )[0]:
            if pd.notna(x).all():
                forecast = session.run(None, {"x": x[None]})[0].ravel()
                expected += [
                    *forecast * scaler["std"][station] + scaler["mean"][station]
                ]
    scored_df = scoring.score_external_network(spark, data_dir, network="air_5h_dense")
    assert expected
    np.testing.assert_allclose(
        to_pandas(scored_df, "station", "window_id", "step").prediction,
        expected,
        atol=1e-4,
    )

    (tmp_path / "network.onnx").write_bytes(
        networks["soil_air_12h_recurrent"]["model_file"]
    )
    with pytest.raises(ValueError, match="values per window"):
        models.OnnxForecaster.from_file(
            spark, str(tmp_path / "network.onnx"), FOUR
        ).predict(np.zeros((1, 120, 12)))
