"""Distributed prefix sums for data too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.storage import materialize


def _preceding_sum(value_col: str, keys: Sequence[str], order: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def with_exclusive_prefix_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over preceding rows with the same keys. Keys must be non-null.

    Rows are range-partitioned into evenly sized shuffle partitions. Each partition is summed
    independently and then offset by the totals of the preceding partitions, so a hot key is
    distributed across many tasks.
    """
    ranged_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    totals_df = ranged_df.groupBy(*keys, "_range").agg(F.sum(value_col).alias("_total"))
    offsets_df = totals_df.select(
        *keys, "_range", _preceding_sum("_total", keys, ["_range"]).alias("_offset")
    )
    prefix_sum = F.col("_offset") + _preceding_sum(value_col, [*keys, "_range"], order)
    return ranged_df.join(offsets_df, [*keys, "_range"]).select(
        *df.columns, prefix_sum.alias("before")
    )
