"""Time ordering without sorting an entire series in a single task.

Each series is partitioned by calendar month, and window functions run within a month. Cross-month
context (the number of preceding rows and the nearest non-null values on either side) comes from a
monthly summary. Only that summary is sorted per series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationcast.functions import month_start
from stationcast.functions.sql import to_columns, names, null_bitmask
from stationcast.networks import STATION
from stationcast.operators.columns import require_columns
from stationcast.operators.lookup import Lookup
from stationcast.storage import materialize

MONTH = "obs_month"


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, month_start("ts"))


def month_partition_sql(keys: Sequence[str]) -> str:
    """Return the PARTITION BY clause for a series and month. The leading hash short-circuits most sort comparisons."""
    partition_cols = names([*keys, MONTH])
    return f"PARTITION BY xxhash64({partition_cols}), {partition_cols}"


def month_edges(
    monthly_df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = STATION,
    size: str = "count(*)",
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Return the first and last non-null value per series, month and measure (``slot`` is its index in ``cols``).

    A month is ``open`` for a measure if that measure is null in its first or last row. ``size`` is the
    SQL aggregate for the month's row count, and ``extra_aggs`` lists any additional aggregates.
    """
    long_df = monthly_df.selectExpr(
        "*",
        f"posexplode_outer(CAST(array({names(cols)}) AS ARRAY<DOUBLE>)) AS (slot, _value)",
    ).selectExpr("*", "IF(_value IS NULL, NULL, ts) AS _known")
    return long_df.groupBy(*keys, MONTH, "slot").agg(
        *to_columns(
            f"BIGINT({size}) AS month_rows",
            "NOT (min(_known) <=> min(ts) AND max(_known) <=> max(ts)) AS open",
            "min(_known) AS first_ts",
            "min_by(_value, _known) AS first_value",
            "max(_known) AS last_ts",
            "max_by(_value, _known) AS last_value",
            *extra_aggs,
        )
    )


def with_month_context(edges_df: DataFrame, keys: Sequence[str] = STATION) -> DataFrame:
    """Add the row counts and nearest observations of earlier (``t0``, ``v0``) and later (``t1``, ``v1``) months."""
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partition_cols = names([*keys, "slot"])
    preceding = f"OVER (PARTITION BY {partition_cols} ORDER BY {MONTH} {window_frame})"
    following = (
        f"OVER (PARTITION BY {partition_cols} ORDER BY {MONTH} DESC {window_frame})"
    )
    return edges_df.selectExpr(
        "*",
        f"coalesce(sum(month_rows) {preceding}, 0) AS rows_before",
        f"max(last_ts) {preceding} AS t0",
        f"last(last_value, true) {preceding} AS v0",
        f"coalesce(sum(month_rows) {following}, 0) AS rows_after",
        f"min(first_ts) {following} AS t1",
        f"last(first_value, true) {following} AS v1",
    )


def position_exprs(row_in_month: str) -> list[str]:
    """Return SQL for ``pos`` and ``n_rows``, based on the row number within the month and the month context."""
    return [
        f"rows_before + {row_in_month} - 1 AS pos",
        "rows_before + month_rows + rows_after AS n_rows",
    ]


class OrderedSeries:
    """A materialized series, sorted within each month, with metadata for processing gaps in ``cols``.

    ``rows`` contains ``columns`` (the input columns plus ``pos`` and ``n_rows``), the month, ``_nulls``
    (a null bitmask over ``cols``), ``_hopeless`` (a bitmask of measures that are all null through the end
    of the month) and ``_border`` (the row starts or ends a month, or has a value adjacent to a gap).
    ``surroundings`` holds the context of open months. ``shuffles`` is true if the monthly summary is too
    large to broadcast, in which case each use of ``rows`` triggers a shuffle.
    """

    def __init__(self, df: DataFrame, cols: Sequence[str], keys: Sequence[str]):
        input_cols = [col for col in df.columns if col not in ("pos", "n_rows")]
        window = f"OVER ({month_partition_sql(keys)} ORDER BY ts)"
        is_border = f"coalesce((lag(_nulls) {window} | lead(_nulls) {window}) & ~_nulls <> 0, true)"
        numbered_df = materialize(
            with_month(df.select(*input_cols))
            .selectExpr("*", f"{null_bitmask(cols)} AS _nulls")
            .selectExpr(
                "*", f"row_number() {window} AS _number", f"{is_border} AS _border"
            )
        )
        edges_df = month_edges(
            numbered_df.filter("_border"), cols, keys, size="max(_number)"
        )
        edges_df = edges_df.repartition(*keys) if keys else edges_df
        month_aggs = to_columns(
            *(
                f"max({col}) AS {col}"
                for col in ("rows_before", "month_rows", "rows_after")
            ),
            "bit_or(IF(first_ts IS NULL AND t0 IS NULL, shiftleft(1L, slot), 0)) AS _hopeless",
            "collect_list(struct(slot, open, t0, v0, t1, v1)) FILTER (WHERE open) AS _open",
        )
        lookup = Lookup(
            with_month_context(edges_df, keys).groupBy(*keys, MONTH).agg(*month_aggs),
            [*keys, MONTH],
        )

        self.columns = [*input_cols, "pos", "n_rows"]
        self.shuffles = not lookup.is_small
        self.surroundings = lookup.table.select(
            *keys, MONTH, *to_columns("inline(_open)")
        )
        self.rows = lookup.join(numbered_df).selectExpr(
            "* EXCEPT (_number, _open, rows_before, month_rows, rows_after)",
            *position_exprs("_number"),
        )


def with_position(
    df: DataFrame, keys: Sequence[str] = STATION, numbered: bool = False
) -> DataFrame:
    """Add ``pos``, the zero-based row index in time order, and ``n_rows``, the series length.

    Existing columns with those names are replaced. Pass ``numbered``, here or to operators built on this
    one, to reuse them and skip the sort. That is only safe if no rows have since been added or removed.
    """
    if numbered:
        require_columns(df, ["pos", "n_rows"])
        return df
    ordered = OrderedSeries(df, (), keys)
    return ordered.rows.select(*ordered.columns)


def head_rows(
    df: DataFrame, n: int, keys: Sequence[str] = STATION, numbered: bool = False
) -> DataFrame:
    """Return the first ``n`` rows of each series, with their positions."""
    return with_position(df, keys, numbered).filter(f"pos < {n:d}")


def tail_rows(
    df: DataFrame, n: int, keys: Sequence[str] = STATION, numbered: bool = False
) -> DataFrame:
    """Return the last ``n`` rows of each series, with their positions."""
    return with_position(df, keys, numbered).filter(f"pos >= n_rows - {n:d}")


def sort_by_time(df: DataFrame, keys: Sequence[str] = STATION) -> DataFrame:
    """Sort by keys and time for output; range partitioning preserves the order across files."""
    return df.orderBy(*keys, "ts")
