"""Detection and interpolation of gaps (runs of consecutive nulls)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.sql import (
    to_columns,
    hours_between,
    literal,
    null_bitmask,
    seconds_between,
)
from stationcast.networks import STATION
from stationcast.operators.columns import require_columns
from stationcast.operators.ordering import MONTH, OrderedSeries, month_partition_sql
from stationcast.storage import materialize


def _with_neighbours(
    monthly_df: DataFrame,
    cols: Sequence[str],
    context_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Add the nearest observation at or before each row (``<col>_t0``, ``_v0``) and at or after it (``_t1``, ``_v1``).

    The nearest non-null values from other months are unioned in as padding rows and dropped after windowing.
    """
    measure_exprs = (
        f"IF(slot = {slot}, v, NULL) AS `{col}`" for slot, col in enumerate(cols)
    )
    padding_df = (
        context_df.filter("open")
        .selectExpr(
            "*",
            "inline(array(struct(t0 AS ts, v0 AS v), struct(t1 AS ts, v1 AS v)))",
            "true AS _borrowed",
        )
        .select(*keys, MONTH, "ts", "_borrowed", *to_columns(*measure_exprs))
    )
    # Sort descending to look ahead, because a window frame ending at UNBOUNDED FOLLOWING takes quadratic time.
    following = (
        f"OVER ({month_partition_sql(keys)} ORDER BY ts DESC ROWS UNBOUNDED PRECEDING)"
    )
    preceding = (
        f"OVER ({month_partition_sql(keys)} ORDER BY ts ROWS UNBOUNDED PRECEDING)"
    )
    neighbour_exprs = []
    for col in cols:
        observed_ts = f"IF(`{col}` IS NULL, NULL, ts)"
        neighbour_exprs += [
            f"min({observed_ts}) {following} AS `{col}_t1`",
            f"last(`{col}`, true) {following} AS `{col}_v1`",
            f"max({observed_ts}) {preceding} AS `{col}_t0`",
            f"last(`{col}`, true) {preceding} AS `{col}_v0`",
        ]
    padded_df = monthly_df.unionByName(padding_df, allowMissingColumns=True)
    return padded_df.selectExpr("*", *neighbour_exprs).filter("_borrowed IS NULL")


def _interpolation_sql(col: str) -> str:
    t0, v0, t1, v1 = (f"`{col}_{suffix}`" for suffix in ("t0", "v0", "t1", "v1"))
    interpolated = f"{v0} + ({v1} - {v0}) * {seconds_between(t0, 'ts')} / {seconds_between(t0, t1)}"
    return f"coalesce(`{col}`, {interpolated}, {v0}) AS `{col}`"


def interpolate_months(
    monthly_df: DataFrame,
    cols: Sequence[str],
    context_df: DataFrame,
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Interpolate a subset of months like :func:`interpolate_time`, given their ``with_month_context`` rows."""
    return _with_neighbours(monthly_df, cols, context_df, keys).selectExpr(
        *(
            _interpolation_sql(col) if col in cols else f"`{col}`"
            for col in monthly_df.columns
        )
    )


def interpolate_time(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = STATION,
    positions: bool = False,
    reused: bool = False,
) -> DataFrame:
    """Fill nulls by linear interpolation over elapsed time, with no limit on gap length.

    Leading nulls are kept, trailing nulls are forward-filled, and no rows are added. Only rows in
    and around gaps go through the expensive window functions. Set ``reused`` to materialize those
    rows; all rows are materialized if each use of the result would otherwise shuffle them again.
    Set ``positions`` to also return ``pos`` and ``n_rows``, which are computed as a by-product.
    """
    require_columns(df, cols)
    ordered = OrderedSeries(df, cols, keys)
    output_cols = ordered.columns if positions else df.columns
    gap_filter = "(_border OR _nulls & ~_hopeless <> 0)"
    ordered_df = (
        materialize(ordered.rows) if reused and ordered.shuffles else ordered.rows
    )
    gap_rows_df = ordered_df.filter(gap_filter).select(
        *dict.fromkeys([*output_cols, MONTH])
    )
    filled_df = interpolate_months(
        gap_rows_df, cols, ordered.surroundings, keys
    ).select(*output_cols)
    passthrough_df = ordered_df.filter(f"{gap_filter} IS NOT TRUE").select(*output_cols)
    return passthrough_df.unionByName(materialize(filled_df) if reused else filled_df)


def find_gaps(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str] = STATION
) -> DataFrame:
    """Return one row per maximal run of consecutive nulls in each measure.

    ``kind`` indicates whether there are non-null values on both sides (``inner``), only after (``leading``),
    only before (``trailing``) or on neither side (``whole``); ``bridged_hours`` is the span of an inner gap.
    """
    ordered = OrderedSeries(df.select(*keys, "ts", *cols), cols, keys)
    structs = ", ".join(
        f"struct({literal(col)} AS measure, `{col}` IS NULL AS missing, `{col}_t0` AS t0, `{col}_t1` AS t1)"
        for col in cols
    )
    gaps_df = (
        _with_neighbours(
            ordered.rows.filter("_border OR _nulls <> 0"),
            cols,
            ordered.surroundings,
            keys,
        )
        .select(*keys, "ts", F.expr(f"inline(array({structs}))"))
        .filter("missing")
        .groupBy(*keys, "measure", "t0", "t1")
        .agg(
            *to_columns(
                "min(ts) AS first_ts", "max(ts) AS last_ts", "count(*) AS n_rows"
            )
        )
    )
    return gaps_df.selectExpr(
        "* EXCEPT (t0, t1)",
        """CASE WHEN t0 IS NULL AND t1 IS NULL THEN 'whole'
                WHEN t0 IS NULL THEN 'leading'
                WHEN t1 IS NULL THEN 'trailing'
                ELSE 'inner' END AS kind""",
        f"{hours_between('t0', 't1')} AS bridged_hours",
    )


def mark_nulls(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``blanks``, a bitmask recording which ``measures`` were null before gap filling."""
    return df.selectExpr("*", f"{null_bitmask(measures, df.columns)} AS blanks")


def was_measured(measure: str, measures: Sequence[str]) -> Column:
    """Return a predicate for rows where ``measure`` was non-null when :func:`mark_nulls` was applied."""
    return F.expr(f"bit_get(blanks, {measures.index(measure)}) = 0")


def restore_nulls(filled_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Reset imputed values to null using the ``blanks`` bitmask."""
    return filled_df.withColumns(
        {col: F.when(was_measured(col, measures), F.col(col)) for col in measures}
    )
