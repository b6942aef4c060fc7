"""Tests for the size of the Arrow batches in which a Python task receives its partition."""

import pyarrow as pa
import pytest

from stationcast import operators as op
from stationcast.models import Dataset
from stationcast.session import BATCH_BYTES, BATCH_BYTES_SETTING

SPEC = op.WindowSpec(("value",), ("value",), history=24, label="next")
ROWS = 400_000


@pytest.fixture
def largest_batch(spark, setting):
    setting(BATCH_BYTES_SETTING, "1")
    spark.conf.unset(BATCH_BYTES_SETTING)
    columns = (
        "id AS ts",
        "DOUBLE(id) AS value",
        "'train' AS split",
        "id AS split_pos",
        f"{ROWS}L AS split_rows",
    )
    dataset = Dataset(spark.range(ROWS).selectExpr(*columns))

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    return lambda: max(
        dataset.segments([SPEC], partitions=1)
        .mapInArrow(get_batch_sizes, "size long")
        .collect()
    ).size


def test_large_partition_is_split_into_small_arrow_batches(largest_batch):
    assert largest_batch() < 1.1 * BATCH_BYTES


def test_session_batch_size_override_is_respected(largest_batch, setting):
    setting(BATCH_BYTES_SETTING, "200000")
    assert largest_batch() < 300_000
