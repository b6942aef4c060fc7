"""SparkSession utilities."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONCURRENT_ACTIONS = 4
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20
METHOD_BYTES_SETTING = "spark.sql.codegen.hugeMethodLimit"
METHOD_BYTES = 8000


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """Get or create a local SparkSession. On a cluster, pass your own session: no job relies on these settings."""
    settings = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        # Split small files into enough partitions to use every core.
        "spark.sql.files.openCostInBytes": "512k",
        # Short batch jobs spend much of their time on query planning, compilation and garbage collection.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:InitialRAMPercentage=10",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("stationcast")
        .config(map=settings)
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], object],
    max_workers: int = CONCURRENT_ACTIONS,
) -> list:
    """Run independent actions concurrently, so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size for large rows such as segments, unless the session already sets a limit.

    Otherwise one batch holds most of a partition. The setting is not restored because plans are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Skip whole-stage codegen for methods too large to JIT-compile, unless the session already sets a limit.

    The JVM interprets methods over ``METHOD_BYTES``. The setting is not restored because plans are evaluated lazily.
    """
    if spark.conf.get(METHOD_BYTES_SETTING, None) is None:
        spark.conf.set(METHOD_BYTES_SETTING, METHOD_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence | dict], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as losses or one model."""
    schema = arrow_schema(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema), StructType.fromDDL(ddl)
    ).coalesce(1)
