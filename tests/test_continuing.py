"""Tests for resuming training when the initial epochs are trained in the same run."""

from stationcast.jobs import resuming
from stationcast.plans.readings import ReadingsPlan
from tests.building import as_readings, weather, write_table


def test_readings_are_prepared_once_for_initial_and_resumed_training(
    spark, tmp_path, monkeypatch
):
    source = write_table(
        tmp_path, "station_readings", as_readings(weather("a", 600, seed=1))
    )
    fill_calls, original_fill = [], ReadingsPlan._fill
    monkeypatch.setattr(
        ReadingsPlan,
        "_fill",
        lambda plan, reused: fill_calls.append(plan) or original_fill(plan, reused),
    )
    losses = resuming.continue_saved_training(spark, source, epochs=1).collect()
    assert len(fill_calls) == 1
    assert [(row.epoch_no, row.train_windows) for row in losses] == [
        (resuming.FIRST_EPOCHS, 420 - 312)
    ]
