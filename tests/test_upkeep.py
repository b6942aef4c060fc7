"""Test retraining and the forecast archive on synthetic weather data that later deliveries correct and extend."""

import numpy as np
import pandas as pd
import pytest

from stationcast import models
from stationcast import operators as op
from stationcast.jobs import upkeep
from stationcast.networks import EXPORT_MEASURES
from stationcast.plans import specs
from stationcast.session import create_small_df
from tests.building import as_export, reference_windows, to_pandas, weather, write_table
from tests.comparing import assert_same_rows

SPEC = op.WindowSpec(("air_temp", "humidity"), ("air_temp",), history=6, horizon=2)
MODEL = models.LinearForecaster(
    SPEC, np.array([0.1, 0.2]), np.random.default_rng(0).normal(size=(2, 12)) / 4
)
MEAN = np.array([5.0, 60.0])
STD = np.array([2.0, 10.0])


def format_as_csv(pdf: pd.DataFrame) -> str:
    export_pdf = pdf.assign(ts=pdf.ts.dt.strftime("%Y%m%d%H"))[
        ["station", "ts", *EXPORT_MEASURES]
    ]
    return export_pdf.rename(columns={"station": "stn"}).to_csv(
        sep=";", index=False, na_rep="-"
    )


@pytest.fixture
def model_dir(spark, folder) -> str:
    stats = [
        (station, name, 9, MEAN[i], STD[i])
        for station in "abc"
        for i, name in enumerate(SPEC.features)
    ]
    stats_df = create_small_df(
        spark, stats, "station string, feature string, n long, mean double, std double"
    )
    models.save_forecaster(
        folder / "saved",
        "small",
        "export",
        MODEL,
        op.Scaler.from_table(stats_df, SPEC.features),
    )
    return (folder / "saved").path


def build_expected_archive(pdf: pd.DataFrame) -> dict:
    archive = {}
    for station, rows in (
        pdf.drop_duplicates(["station", "ts"], keep="last")
        .sort_values("ts")
        .groupby("station")
    ):
        scaled = (
            rows.set_index("ts")[[*SPEC.features]].interpolate(method="time") - MEAN
        ) / STD
        for stop in range(6, len(scaled) + 1):
            if station in "abc" and (history := scaled[stop - 6 : stop]).notna().all(
                axis=None
            ):
                archive[station, history.index[-1]] = (
                    MODEL.predict(history.to_numpy()[None])[0] * STD[0] + MEAN[0]
                )
    return archive


def test_archive_inserts_updates_and_deletes_rows_regardless_of_batching(
    spark, folder, tmp_path, model_dir
):
    a = weather("a", 2110, seed=1)
    b = weather("b", 30, seed=2)
    a.loc[2097:2099, "air_temp"] = np.nan
    base_pdf = pd.concat(
        [a[:2100], b, weather("c", 30, seed=3), weather("unscaled", 30, seed=4)],
        ignore_index=True,
    )
    deliveries = [
        a[2100:],
        pd.concat([b[:2].assign(humidity=np.nan), b[20:21].assign(air_temp=40.0)]),
    ]
    source = write_table(tmp_path / "in", "station_export", as_export(base_pdf))
    for i, rows in enumerate(deliveries):
        (tmp_path / "files" / f"{i}").mkdir(parents=True)
        (tmp_path / "files" / f"{i}" / "delivery.txt").write_text(format_as_csv(rows))

    def refresh(delivery_dir: str):
        return upkeep.refresh_forecast_archive(
            spark, source, f"{tmp_path}/out", model_dir, f"{tmp_path}/{delivery_dir}"
        )

    refresh("files/1")
    actual = {(row.station, row.issued_ts): row for row in refresh("files").collect()}
    initial = build_expected_archive(base_pdf)
    final = build_expected_archive(pd.concat([base_pdf, *deliveries]))
    assert actual.keys() == final.keys() and len(initial.keys() - final.keys()) == 2
    for key, row in actual.items():
        assert row.predictions == pytest.approx(final[key])
        unchanged = key in initial and np.allclose(initial[key], final[key])
        assert row.outcome == (
            "kept" if unchanged else "revised" if key in initial else "new"
        )
    written = (
        upkeep.open_forecast_archive(folder / "out")
        .written_rows(2)
        .groupBy("station", "outcome")
        .count()
        .collect()
    )
    assert sorted(written) == [("a", "new", 10), ("a", "revised", 3)]


def test_refresh_recomputes_only_months_affected_by_delivery(
    spark, folder, tmp_path, model_dir, monkeypatch
):
    daily = weather("a", 900, seed=1).assign(
        ts=pd.date_range("2018-01-01", periods=900)
    )
    daily.loc[(daily.ts > "2018-02-10") & (daily.ts < "2018-05-10"), "humidity"] = (
        np.nan
    )
    corrections = daily[
        daily.ts.isin(pd.to_datetime(["2018-05-10", "2019-12-31"]))
    ].assign(humidity=5.0)
    source = write_table(tmp_path / "in", "station_export", as_export(daily))
    delivery = {
        "file_id": 1,
        "layout": "wide",
        "received_at": daily.ts[899],
        "file_text": format_as_csv(corrections),
    }
    write_table(tmp_path / "in", "delivered_files", [delivery])
    input_row_counts = []
    original_issue_forecasts = models.issue_forecasts

    def issue_forecasts_spy(model, series, *args, **kwargs):
        input_row_counts.append(series.count())
        return original_issue_forecasts(model, series, *args, **kwargs)

    monkeypatch.setattr(models, "issue_forecasts", issue_forecasts_spy)
    expected = build_expected_archive(pd.concat([daily, corrections]))
    for _ in range(2):
        actual = upkeep.refresh_forecast_archive(
            spark, source, (folder / "out").path, model_dir
        ).collect()
        assert len(actual) == len(expected) and all(
            row.predictions == pytest.approx(expected[row[:2]]) for row in actual
        )
    # The delivery reprocesses January to June 2018 and November 2019 to January 2020; the rerun issues no forecasts.
    assert (
        input_row_counts == [900, 181 + 92]
        and upkeep.open_forecast_archive(folder / "out").version() == 1
    )


def test_retraining_reuses_saved_scaler(spark, folder, tmp_path, model_dir):
    pdf = weather("a", 1000, seed=1)
    source = write_table(tmp_path / "in", "station_export", as_export(pdf[:800]))
    delivery = {
        "file_id": 1,
        "layout": "wide",
        "received_at": pdf.ts[999],
        "file_text": format_as_csv(pdf[800:]),
    }
    write_table(tmp_path / "in", "delivered_files", [delivery])
    result_df = upkeep.retrain_saved_forecaster(
        spark, source, (folder / "out").path, model_dir
    )

    result_pdf = to_pandas(result_df, "window_id", "step")
    original, old_scaler = models.load_forecaster(spark, model_dir)
    retrained, scaler = models.load_forecaster(spark, (folder / "out").path)
    x, y = reference_windows(
        (pdf[[*SPEC.features]].to_numpy()[900:] - MEAN) / STD,
        pdf.air_temp.to_numpy()[900:],
        6,
        2,
    )
    expected = [
        y.ravel(),
        *(model.predict(x).ravel() * STD[0] + MEAN[0] for model in (MODEL, retrained)),
    ]
    np.testing.assert_allclose(
        result_pdf[["actual", "saved_prediction", "prediction"]].T, expected, atol=1e-8
    )
    assert (result_pdf.prediction - result_pdf.actual).abs().mean() < (
        result_pdf.saved_prediction - result_pdf.actual
    ).abs().mean() / 2
    assert (
        repr(original) == repr(MODEL)
        and (folder / "out" / "losses").read().count() == 15
    )
    assert_same_rows(scaler.table(), old_scaler.table(), tolerance=0)


def test_retraining_rejects_missing_or_incompatible_model_and_in_place_output(
    spark, data_dir, folder, model_dir
):
    humidity_model = models.LinearForecaster(
        specs.HUMIDITY, np.zeros(12), np.zeros((12, 2700))
    )
    models.save_forecaster(
        folder / "other", "humidity", "readings", humidity_model, None
    )
    with pytest.raises(FileNotFoundError, match="no completely saved"):
        upkeep.retrain_saved_forecaster(
            spark, data_dir, model_dir=(folder / "absent").path
        )
    with pytest.raises(ValueError, match="rain_duration"):
        upkeep.retrain_saved_forecaster(
            spark, data_dir, model_dir=(folder / "other").path
        )
    with pytest.raises(ValueError, match="folder of its own"):
        upkeep.retrain_saved_forecaster(
            spark, data_dir, f"file://{model_dir}/", model_dir
        )


def test_archive_deduplicates_only_revised_weeks(spark, folder, monkeypatch):
    input_row_counts = []
    original_keep_latest = op.keep_latest

    def keep_latest_spy(input_df, *args, **kwargs):
        input_row_counts.append(input_df.count())
        return original_keep_latest(input_df, *args, **kwargs)

    monkeypatch.setattr(op, "keep_latest", keep_latest_spy)
    archive = upkeep.open_forecast_archive(folder)
    ts_expr = "TIMESTAMP_NTZ'2020-01-06' + make_dt_interval(INT(id DIV 2))"
    df = spark.range(140).selectExpr(
        "STRING(id % 2) AS station", f"{ts_expr} AS issued_ts", f"2020 AS {upkeep.YEAR}"
    )
    archive.merge(0, df.selectExpr("*", "0 AS revision"), ready=True)
    archive.merge(
        1,
        df.where("station = '1' AND dayofyear(issued_ts) = 20").selectExpr(
            "*", "1 AS revision"
        ),
    )
    assert sorted(archive.read().groupBy("revision").count().collect()) == [
        (0, 139),
        (1, 1),
    ]
    assert input_row_counts == [1, 7 + 1]
