"""Compare streaming views with batch results after each micro-batch and across restarts. Invalid lines are synthetic."""

import shutil

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from stationcast import operators as op
from stationcast.jobs import streams
from stationcast.models import LinearForecaster
from stationcast.operators.lookup import Lookup
from stationcast.operators.ordering import MONTH, with_month
from stationcast.session import create_small_df
from stationcast.sources.maintained import BUCKETS_SETTING, MaintainedTable
from stationcast.sources.replay import replay_table
from stationcast.sources.tables import SCHEMAS
from stationcast.streaming import start_foreach_batch
from stationcast.streaming.export import (
    CleanedView,
    ForecastErrorView,
    HourlyView,
    LatestForecastView,
)
from stationcast.streaming.readings import (
    StatisticsView,
    WideSeriesView,
    running_statistics,
)
from tests.building import (
    as_readings,
    make_export_line,
    hour,
    corrupt_other_buckets,
    weather,
    write_table,
)
from tests.comparing import assert_same_rows, run_reference_query


def lines(spark, rows):
    return create_small_df(spark, rows, SCHEMAS["station_export"])


def test_gap_filling_applies_late_data_and_corrections_across_months(
    spark, folder, tmp_path
):
    month_hours = 31 * 24
    batches = [
        [
            make_export_line(
                10 + i,
                "a",
                hour(i * month_hours),
                air_temp="-" if i > 1 else "0",
                soil_temp="-",
            )
            for i in range(5)
        ],
        [
            make_export_line(
                20, "a", hour(6 * month_hours), air_temp="10", soil_temp="-"
            ),
            make_export_line(21, "a", "no time"),
        ],
        [
            make_export_line(
                30, "a", hour(6 * month_hours), air_temp="-", sunshine="1.2"
            ),
            make_export_line(1, "a", hour(month_hours), air_temp="99"),
        ],
    ]
    view = CleanedView(folder / "view")
    ingested_rows = []
    for batch_id, batch in enumerate(batches):
        view.update(lines(spark, batch), batch_id)
        ingested_rows += batch
        assert_same_rows(
            view.read(),
            run_reference_query(
                write_table(tmp_path, "station_export", ingested_rows),
                "stream_gap_filling",
            ),
        )
    assert view.table.written_periods(1) == [
        "2020-05-01",
        "2020-06-01",
        "2020-07-01",
        "2020-09-01",
    ]


def test_late_record_reads_one_station_and_writes_only_changed_rows(
    spark, folder, capsys
):
    history = [
        make_export_line(
            100 * station + i, f"s{station}", hour(i), rain="-" if i in (5, 6) else "1"
        )
        for station in range(200)
        for i in range(48)
    ]
    view = CleanedView(folder)
    view.update(lines(spark, history), 0)
    view.update(lines(spark, [make_export_line(10**6, "s7", hour(7), rain="4")]), 1)
    written = {
        name: (folder / name / "version=1").read().collect()
        for name in ("hourly", "month_edges", "cleaned")
    }
    assert {row.station for rows in written.values() for row in rows} == {"s7"}
    assert len(written["hourly"]) == 1 and sorted(
        row.rain for row in written["cleaned"]
    ) == [2, 3, 4]
    assert view.read().count() == len(history)
    HourlyView(folder).touched(1)[1].explain("formatted")
    assert "EqualTo(station,s7)" in capsys.readouterr().out


def test_late_record_reads_one_bucket_of_rows_and_month_summaries(
    spark, folder, tmp_path, setting
):
    setting(BUCKETS_SETTING, "8")
    history = [
        make_export_line(
            100 * station + i, f"s{station}", hour(i), rain="-" if i in (1, 2) else "1"
        )
        for station in range(100)
        for i in range(4)
    ]
    view = CleanedView(folder)
    late_df = lines(spark, [make_export_line(10**6, "s7", hour(3), rain="4")])
    view.update(lines(spark, history), 0)
    lookup = Lookup(late_df.select("station"))
    assert corrupt_other_buckets(tmp_path, *lookup.buckets(8)) == 3 * 7
    view.update(late_df, 1)
    assert [
        row.rain for row in view.table.read(among=lookup).orderBy("ts").collect()
    ] == [1, 2, 3, 4]


@pytest.mark.parametrize("first_files", [1, 2, 3])
def test_files_added_between_runs_are_ingested_exactly_once(
    spark, folder, tmp_path, first_files
):
    rows = as_readings(weather("a", 6, seed=1)) * 2
    table_dir = tmp_path / "in" / "station_readings.parquet"
    for parts in (range(first_files), range(first_files, 4), ()):
        for part in parts:
            write_table(
                table_dir / f"{part}.parquet",
                "station_readings",
                rows[24 * part : 24 * (part + 1)],
            )
        result = streams.stream_reading_pivot(
            spark, str(table_dir.parent), (folder / "out").path, batches=2
        )
    reference_dir = write_table(tmp_path / "whole", "station_readings", rows)
    assert_same_rows(result, run_reference_query(reference_dir, "stream_reading_pivot"))
    assert WideSeriesView(folder / "out").table.version() == 3

    write_table(table_dir / "0.parquet", "station_readings", rows[:5])
    with pytest.raises(ValueError, match="changed after it was taken up"):
        streams.stream_reading_pivot(
            spark, str(table_dir.parent), (folder / "out").path
        )


def test_replay_deduplicates_files_across_paths_and_rejects_same_size_rewrite(
    spark, folder, tmp_path
):
    def replay_and_count(source: str) -> int:
        replay_table(
            spark, str(tmp_path / source), "station_export", folder / "landing"
        )
        return (folder / "landing" / "rows/*").read().count()

    file = tmp_path / "in" / "station_export.parquet" / "day 1.parquet"
    write_table(file, "station_export", [make_export_line(1, "a", hour(0), rain="2")])
    (tmp_path / "link").symlink_to(tmp_path / "in")
    shutil.copytree(
        file.parent, tmp_path / "a copy" / "renamed.parquet", copy_function=shutil.copy
    )
    assert [
        replay_and_count(source) for source in ("in", "link", "a copy/renamed.parquet")
    ] == [1, 1, 1]
    original_size = file.stat().st_size
    write_table(file, "station_export", [make_export_line(1, "a", hour(0), rain="3")])
    assert file.stat().st_size == original_size
    with pytest.raises(ValueError, match="changed after it was taken up"):
        replay_and_count("in")


def test_forecast_is_updated_or_deleted_when_station_data_changes(spark, folder):
    spec = op.WindowSpec(("air_temp",), ("air_temp",), history=2, horizon=1)
    stats_df = create_small_df(
        spark,
        [(s, "air_temp", 2, 0, 1) for s in "abc"],
        "station string, feature string, n long, mean double, std double",
    )
    view = LatestForecastView(
        folder,
        LinearForecaster(spec, np.zeros(1), np.ones((1, 2))),
        op.Scaler.from_table(stats_df, spec.features),
    )
    view.update(
        lines(
            spark,
            [
                make_export_line(i, "abc"[i % 3], hour(i * 400), air_temp=str(i))
                for i in range(6)
            ],
        ),
        0,
    )
    assert {row.station: row.prediction for row in view.read().collect()} == {
        "a": 3,
        "b": 5,
        "c": 7,
    }
    view.update(
        lines(
            spark,
            [
                make_export_line(7, "a", hour(0), air_temp="-"),
                make_export_line(8, "b", hour(9000), air_temp="-"),
            ],
        ),
        1,
    )
    updated_forecasts = {
        row.station: (row.ts, row.prediction) for row in view.read().collect()
    }
    assert updated_forecasts == {"b": (hour(9001), 8), "c": (hour(2001), 7)}


def test_correction_updates_or_deletes_forecast_error(spark, folder):
    forecast_table = MaintainedTable(folder / "forecasts", MONTH)
    forecasts = [("a", 0, hour(0), 5), ("a", 0, hour(1000), 5), ("a", 1, hour(1), 5)]
    forecast_table.merge(
        0,
        with_month(
            create_small_df(
                spark,
                forecasts,
                "station string, step int, ts timestamp_ntz, prediction double",
            )
        ),
    )
    view = ForecastErrorView(folder, forecast_table)
    view.update(
        lines(
            spark,
            [make_export_line(i, "a", hour(i), air_temp="4") for i in (0, 1, 1000)],
        ),
        0,
    )
    view.update(
        lines(
            spark,
            [
                make_export_line(2000, "a", hour(0), air_temp="8"),
                make_export_line(2001, "a", hour(1), air_temp="-"),
            ],
        ),
        1,
    )
    assert view.read().collect() == [("a", 0, 2, 2, 5)]


@pytest.mark.parametrize(
    ("make_view", "prepare", "table", "statement"),
    [
        (HourlyView, None, "station_export", "stream_export_upserts"),
        (WideSeriesView, None, "station_readings", "stream_reading_pivot"),
        (
            StatisticsView,
            running_statistics,
            "station_readings",
            "stream_running_statistics",
        ),
    ],
)
def test_batch_replay_after_restart_is_idempotent(
    spark, folder, tmp_path, make_view, prepare, table, statement
):
    rows = {
        "station_export": [
            make_export_line(i, "a" if i % 4 else "", hour(i % 5), rain=str(i))
            for i in range(12)
        ],
        "station_readings": as_readings(weather("a", 4, seed=1))
        + as_readings(weather("a", 2, seed=2)),
    }[table]
    for part in range(3):
        write_table(
            tmp_path / "in" / f"{table}.parquet" / f"{part}.parquet",
            table,
            rows[part::3],
        )
    view, batch_ids = make_view(folder / "view"), []

    def update_and_fail_once(batch_df, batch_id):
        view.update(batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise InterruptedError

    def run_stream():
        stream = replay_table(spark, str(tmp_path / "in"), table, folder / "landing")
        start_foreach_batch(
            prepare(stream) if prepare else stream,
            update_and_fail_once,
            folder / "progress",
        ).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    assert batch_ids == [0, 1, 1, 2]
    assert_same_rows(
        view.read(),
        run_reference_query(write_table(tmp_path / "whole", table, rows), statement),
    )
    if make_view is HourlyView:
        assert sorted(
            row.line_id for row in (folder / "view" / "quarantine").read().collect()
        ) == [0, 4, 8]
