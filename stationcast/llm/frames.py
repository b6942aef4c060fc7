"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.batches import CHUNK_BYTES, chunk_text_batches
from stationcast.storage import materialize, create_scratch_folder, short_lived_scratch

ROW_KEY = ["id", "version"]
BATCH_BYTES = 2 * CHUNK_BYTES
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and let Spark clean up its shuffle files.

    Also use this on an aggregate before joining it back to its source rows. Spark's skew join optimization only
    splits a hot key if both sides read directly from a shuffle, which an unmaterialized aggregate does not.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and clean up its intermediate tables."""
    output_dir = create_scratch_folder(spark) / "rows"
    with short_lived_scratch(), _shuffle_cleanup_enabled(spark):
        return output_dir.write(build())


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES``, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and a worker retains that memory for its next task. Rows are
    never split. The setting is not restored, because the plans that operators return are evaluated lazily.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_key() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, which distinguish different texts that share a document id."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
        F.hash("text").alias("version"),
    ]


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def map_texts(
    text_col: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column in chunks of about 1 MB. Invalid UTF-8 is first replaced with U+FFFD."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in chunk_text_batches([pa.record_batch({"text": batch})])
            ]
        )

    limit_arrow_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply, return_type)(F.make_valid_utf8(text_col))


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2.0**52


def bounded_sample(
    df: DataFrame, max_rows: int, key_cols: Sequence[str], stratum: str | None = None
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, allocated equally across ``stratum`` values.

    Rows are filtered during the scan by a hash of ``key_cols``, so only about ``max_rows`` are shuffled.
    ``stratum`` must be a non-null class label: one count per distinct value is collected to the driver.
    """
    label = F.col(stratum) if stratum else F.lit("all")
    counts = df.groupBy(label).count().collect()
    if not counts:
        return df
    fractions = F.create_map(
        *(
            F.lit(x)
            for value, count in counts
            for x in (value, max_rows / len(counts) / count)
        )
    )
    priority = uniform(*key_cols) / fractions[label]
    return df.filter(priority <= 1).orderBy(priority).limit(max_rows)
