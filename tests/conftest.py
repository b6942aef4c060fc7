import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stationcast.operators.lookup import BROADCAST_LIMIT_SETTING
from stationcast.session import local_session
from stationcast.storage import Folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores=4, shuffle_partitions=4, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    # Use a time zone with DST to expose unintended conversions of wall-clock timestamps.
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def setting(spark) -> Iterator:
    """Override Spark session config for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, setting) -> None:
    """Run a test twice: with per-station lookups broadcast, and with the shuffle join used for large lookups."""
    if request.param == "shuffle":
        setting(BROADCAST_LIMIT_SETTING, "0")
