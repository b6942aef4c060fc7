import pytest

from stationcast import operators as op
from stationcast.session import create_small_df
from stationcast.sources.tables import SCHEMAS
from tests.building import hour

OVERFITTED, RESTARTED, DIVERGED, SILENT, UNKNOWN = range(5)


@pytest.fixture(scope="module")
def epochs(spark):
    log_rows = [
        (OVERFITTED, 0, 0.5, 0.3, hour(0)),
        (OVERFITTED, 1, 0.4, 0.3, hour(1)),
        (OVERFITTED, 2, 0.2, 0.4, hour(2)),
        (OVERFITTED, 2, 0.2, 0.4, hour(2)),
        (RESTARTED, 0, 0.9, 0.1, hour(0)),
        (RESTARTED, 1, 0.4, 0.6, hour(1)),
        (RESTARTED, 0, 0.8, 0.7, hour(5)),
        (DIVERGED, 0, 0.5, 0.5, hour(0)),
        (DIVERGED, 1, float("nan"), float("inf"), hour(1)),
        (UNKNOWN, 0, 0.1, 0.1, hour(0)),
    ]
    return op.standing_epochs(create_small_df(spark, log_rows, SCHEMAS["epoch_losses"]))


@pytest.fixture(scope="module")
def finals(spark, epochs):
    runs = [
        (run_id, "a", "air_temp", 120, 12, None if run_id < SILENT else 32, hour(0))
        for run_id in range(UNKNOWN)
    ]
    return op.final_epoch(
        create_small_df(spark, runs, SCHEMAS["training_runs"]), epochs
    )


def test_final_epoch_is_highest_regardless_of_log_order(finals):
    assert {
        row.run_id: (row.epochs, row.final_epoch, row.loss, row.val_loss)
        for row in finals.collect()
    } == {
        OVERFITTED: (3, 2, 0.2, 0.4),
        RESTARTED: (2, 1, 0.4, 0.6),
        DIVERGED: (2, 1, None, None),
        SILENT: (0, None, None, None),
    }


def test_compare_settings_scores_only_runs_with_both_losses(finals):
    stats_by_units = {
        row.units: row[4:] for row in op.compare_settings(finals).collect()
    }
    assert stats_by_units == {
        None: pytest.approx((3, 1, 2, 0.3, 0.5, 0.4)),
        32: (1, 1, 0, None, None, None),
    }


def test_find_overfitting_uses_deduplicated_log_and_earliest_best_epoch(epochs):
    assert op.find_overfitting(epochs).collect() == [(OVERFITTED, 0, 2, 0.3, 0.4)]
