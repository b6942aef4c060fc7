"""Resampling of irregular time series onto a continuous hourly grid."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from stationcast.functions.sql import to_columns, hours_between, literal
from stationcast.networks import STATION
from stationcast.operators.columns import require_columns
from stationcast.storage import materialize

GRID_BLOCK_HOURS = 8192


def resample_hourly(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str] = STATION
) -> DataFrame:
    """Resample each series, from its first hour to its last, to hourly means of ``cols`` and a ``source_rows`` count.

    Timestamps are truncated to the hour, and hours without values get null means. The grid is
    generated in blocks so that a long series is distributed across many tasks.
    """
    require_columns(df, cols)
    origin = literal(datetime.min)
    block_size = GRID_BLOCK_HOURS
    means_df = materialize(
        df.groupBy(*keys, *to_columns(f"{hours_between(origin, 'ts')} AS _hour")).agg(
            *to_columns(
                "count(*) AS source_rows", *(f"avg(`{col}`) AS `{col}`" for col in cols)
            )
        )
    )
    grid_df = (
        means_df.groupBy(*keys)
        .agg(*to_columns("min(_hour) AS _first", "max(_hour) AS _last"))
        .selectExpr("*", f"explode(sequence(_first, _last, {block_size})) AS _block")
        .repartition(df.sparkSession.sparkContext.defaultParallelism, *keys, "_block")
        .select(
            *keys,
            *to_columns(
                f"explode(sequence(_block, least(_block + {block_size - 1}, _last))) AS _hour"
            ),
        )
    )
    ts_expr = f"{origin} + make_dt_interval(INT(_hour DIV 24), INT(_hour % 24)) AS ts"
    hourly_df = grid_df.join(means_df.hint("merge"), [*keys, "_hour"], "left")
    return hourly_df.select(
        *keys, *to_columns(ts_expr, "coalesce(source_rows, 0) AS source_rows"), *cols
    )
