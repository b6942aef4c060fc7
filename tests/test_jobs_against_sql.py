"""Check jobs on the shared tables against reference SQL, or by brute force where SQL cannot express them."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import numpy as np
import pytest

from stationcast.cli import all_jobs
from stationcast.jobs import explore, sql
from tests.building import to_pandas
from tests.comparing import run_reference_query

JOBS = all_jobs()


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield futures for each selected job's output and reference result, run concurrently as small jobs mostly wait."""

    def run_job_and_reference(name: str) -> tuple:
        return JOBS[name](spark, data_dir).toArrow(), run_reference_query(
            data_dir, name
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job_and_reference, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("job", "series"),
    [
        (explore.temperature_spectrum, "clean_export"),
        (explore.reading_temperature_spectrum, "reading_features"),
    ],
)
def test_spectra_match_numpy(spark, data_dir, job, series):
    pdf = (
        run_reference_query(data_dir, series)
        .to_pandas()
        .dropna(subset="air_temp")
        .sort_values("ts")
    )
    expected = np.concatenate(
        [np.abs(np.fft.rfft(group.air_temp)) for _, group in pdf.groupby("station")]
    )
    np.testing.assert_allclose(
        to_pandas(job(spark, data_dir), "station", "k").amplitude, expected, atol=1e-7
    )


def assert_approximate_quartiles(row, values: np.ndarray) -> None:
    assert row.n == len(values)
    for probability, quartile in zip((0.25, 0.5, 0.75), (row.q1, row.q2, row.q3)):
        assert (values < quartile - 1e-9).sum() <= (probability + 0.001) * row.n + 1
        assert (values <= quartile + 1e-9).sum() >= (probability - 0.001) * row.n - 1


def test_network_box_stats_are_consistent_with_approximate_quartiles(spark, data_dir):
    groups = dict(
        iter(
            run_reference_query(data_dir, "fenced_train_values")
            .to_pandas()
            .groupby("feature")
            .scaled
        )
    )
    rows = explore.approx_network_box_stats(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = groups[row.feature]
        fence_margin = 1.5 * (row.q3 - row.q1) + 1e-9
        assert_approximate_quartiles(row, values)
        is_low_outlier = values < row.q1 - fence_margin
        is_high_outlier = values > row.q3 + fence_margin
        whiskers = min(values[~is_low_outlier].min(), row.q1), max(
            values[~is_high_outlier].max(), row.q3
        )
        assert row[5:] == pytest.approx(
            (*whiskers, is_low_outlier.sum(), is_high_outlier.sum())
        )
