"""Finding the months of an interpolated series affected by a change, using only the monthly summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stationcast.functions.sql import to_columns, names
from stationcast.networks import STATION
from stationcast.operators.ordering import MONTH


def _running_window_sql(partition_cols: Sequence[str], direction: str) -> str:
    return f"OVER (PARTITION BY {names(partition_cols)} ORDER BY {MONTH} {direction} ROWS UNBOUNDED PRECEDING)"


def find_months_to_recompute(
    context_df: DataFrame, history_rows: int, keys: Sequence[str] = STATION
) -> DataFrame:
    """Return the months that must be read to recompute all affected history windows.

    ``context_df`` is the output of ``with_month_context`` plus a ``changed`` flag. A month is re-interpolated if it
    changed or one of its gaps depends on a month that did. It is ``revised`` if any window of ``history_rows`` rows
    ending in it overlaps a re-interpolated month. The other returned months only supply lookback rows.
    """
    measure_keys = [*keys, "slot"]
    changed_month = f"IF(changed, {MONTH}, NULL)"
    before = f"max({changed_month}) {_running_window_sql(measure_keys, 'ASC')}"
    after = f"min({changed_month}) {_running_window_sql(measure_keys, 'DESC')}"
    is_stale = f"{before} >= coalesce(trunc(t0, 'month'), {before}) OR {after} <= coalesce(trunc(t1, 'month'), {after})"
    months_df = (
        context_df.selectExpr("*", f"changed OR (open AND ({is_stale})) AS refilled")
        .groupBy(*keys, MONTH, "rows_before", "month_rows")
        .agg(
            *to_columns(
                "bool_or(refilled) AS refilled",
                "rows_before + month_rows - 1 AS last_row",
            )
        )
    )
    last_refilled_pos = (
        f"max(IF(refilled, last_row, NULL)) {_running_window_sql(keys, 'ASC')}"
    )
    next_revised_pos = (
        f"min(IF(revised, rows_before, NULL)) {_running_window_sql(keys, 'DESC')}"
    )
    return (
        months_df.selectExpr(
            "*",
            f"coalesce(rows_before - {last_refilled_pos} < {history_rows:d}, false) AS revised",
        )
        .selectExpr("*", f"{next_revised_pos} - last_row < {history_rows:d} AS needed")
        .filter("needed")
        .select(*keys, MONTH, "revised")
    )
