"""Spark SQL string builders for expressions that are repeated over many columns.

A ``selectExpr`` is sent to the JVM in a single call, whereas building the same expression from
``Column`` operators costs milliseconds per operator.
"""

from collections.abc import Container, Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | float | datetime) -> str:
    """Format ``value`` as a SQL literal. Floats are typed as double, never as decimal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    return f"{float(value)!r}D"


def sql_literals(values: Iterable[str | float]) -> str:
    return ", ".join(map(literal, values))


def names(cols: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(f"`{col}`" for col in cols)


def to_columns(*exprs: str) -> list[Column]:
    return [F.expr(expr) for expr in exprs]


def null_bitmask(
    cols: Sequence[str], present_cols: Container[str] | None = None
) -> str:
    """Return SQL for a bitmask in which bit ``i`` is set if ``cols[i]`` is null.

    If ``present_cols`` is given, columns not in it are treated as non-null.
    """
    if len(cols) > 63:
        raise ValueError(f"at most 63 columns can be tracked at once, not {len(cols)}")
    bits = (
        f"IF(`{col}` IS NULL, {1 << i}L, 0L)"
        for i, col in enumerate(cols)
        if present_cols is None or col in present_cols
    )
    return f"({' | '.join(['0L', *bits])})"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the wall-clock difference in whole seconds.

    Avoids ``timestampdiff``, which would apply daylight saving time in the session time zone.
    """
    return f"CAST({end} - {start} AS BIGINT)"


def hours_between(start: str, end: str) -> str:
    return f"({seconds_between(start, end)} DIV 3600)"
