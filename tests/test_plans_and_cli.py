"""Tests for the CLI and for physical plan properties that matter at scale."""

import re

import pytest

from stationcast import cli
from stationcast import operators as op
from stationcast.jobs import datasets, explore
from stationcast.sources.export import hourly_table, read_export
from stationcast.sources.readings import read_readings, series_by_label
from stationcast.storage import Folder


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.debug.maxToStringFields", "1000")
    setting("spark.sql.maxMetadataStringLength", "1000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_station_filter_is_pushed_down_to_scan(spark, data_dir, plan_of):
    plan = plan_of(
        series_by_label(op.filter_station(read_readings(spark, data_dir), "north"))
    )
    assert "EqualTo(station,north)" in plan and plan.count("Exchange") == 1


def test_hourly_rows_are_partially_deduplicated_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(hourly_table(read_export(spark, data_dir)))
    assert re.search(
        r"Exchange hashpartitioning\(ts.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    "job",
    [datasets.window_index, datasets.temperature_windows, explore.scaled_box_stats],
)
def test_no_stage_shuffles_entire_station_into_one_partition(
    spark, data_dir, plan_of, monkeypatch, job
):
    plans, original_write = [], Folder.write

    def capture_plan_and_write(folder, df, **options):
        plans.append(plan_of(df))
        return original_write(folder, df, **options)

    monkeypatch.setattr(Folder, "write", capture_plan_and_write)
    plans.append(plan_of(job(spark, data_dir)))
    for plan in plans:
        assert not re.search(
            "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
        )
        for window_spec in re.findall(
            r"windowspecdefinition\((.*?)specifiedwindowframe", plan
        ):
            is_per_station_feature = (
                window_spec.startswith("station") and "feature" in window_spec
            )
            assert is_per_station_feature or re.search(
                "^ts#|obs_month|first_window", window_spec
            )


def test_cli_runs_job_and_writes_result(spark, data_dir, folder):
    cli.main(
        [
            "final_epoch_losses",
            data_dir,
            "--cluster",
            "--result",
            (folder / "rows").path,
        ]
    )
    assert (folder / "rows").read().count() == spark.read.parquet(
        f"{data_dir}/training_runs.parquet"
    ).count()


def test_unknown_tensor_columns_are_rejected(spark, data_dir):
    with pytest.raises(ValueError, match="wind_dir"):
        datasets.multi_target_windows(spark, data_dir, targets=["wind_dir"])
