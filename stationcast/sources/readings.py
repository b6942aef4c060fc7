"""Read, validate and pivot long-format readings (one value per row), delivered in yearly files."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions import parse_wall_clock
from stationcast.functions.sql import sql_literals
from stationcast.functions.text import drop_utc_offset, parse_minute, is_invalid_number
from stationcast.networks import READING_LABELS, READING_MISSING, STATION
from stationcast.operators.columns import (
    as_series,
    cast_measures,
    evaluate_once,
    sentinel_to_null,
)
from stationcast.operators.reshape import (
    pivot_mean,
    pivot_mean_units,
    pivot_totals,
    union_periods,
)
from stationcast.sources.files import LONG, delivery_lines, read_text_lines
from stationcast.sources.tables import find_table, read_table

_STATION_CLOCK_KEY = ("station", "clock")


def _cast_readings(lines: DataFrame) -> DataFrame:
    fault_sql = f"coalesce(fault, IF({is_invalid_number('reading', READING_MISSING)}, 'bad_number', NULL))"
    flagged_df = sentinel_to_null(
        lines.withColumn("fault", F.expr(fault_sql)), ["reading"], READING_MISSING
    )
    return cast_measures(flagged_df, ["reading"], strict=False)


def read_long_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read long-format CSV files, resolving the five columns from each file's own header."""
    return _cast_readings(read_text_lines(spark, paths, LONG))


def delivered_readings(deliveries: DataFrame, with_status: bool = False) -> DataFrame:
    return _cast_readings(delivery_lines(deliveries, LONG, with_status))


def read_readings(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Load unvalidated readings from the ``station_readings`` table, CSV files, or a list of either."""
    if not isinstance(source, str):
        return union_periods([read_readings(spark, path) for path in source])
    if find_table(spark, source, "station_readings"):
        return read_table(spark, source, "station_readings")
    return read_long_csv(spark, source)


def _rejection_reason_sql(readings: DataFrame, time_col: str) -> str:
    fault_clause = (
        "WHEN fault IS NOT NULL THEN fault" if "fault" in readings.columns else ""
    )
    return f"""CASE {fault_clause}
                    WHEN station IS NULL OR station = '' THEN 'no_station'
                    WHEN param IS NULL OR param = '' THEN 'no_param'
                    WHEN {time_col} IS NULL THEN 'bad_time' END"""


def _normalize_readings(readings: DataFrame) -> DataFrame:
    finite_reading_sql = "IF(abs(reading) < DOUBLE('inf'), reading, NULL) AS reading"
    return readings.selectExpr(
        "* EXCEPT (unit, reading)",
        "IF(unit = '', NULL, unit) AS unit",
        finite_reading_sql,
    )


def validate_readings(
    readings: DataFrame, formats: Sequence[str] | None = None
) -> DataFrame:
    """Add the wall-clock timestamp ``ts`` and a rejection ``reason``, which is null for valid rows.

    If ``formats`` is given, a timestamp may use any of them, and ``time_format`` records the first match.
    """
    if formats is None:
        parsed_df = evaluate_once(readings, "ts", parse_wall_clock("time_text"))
    else:
        candidates = F.array(
            *(parse_wall_clock("time_text", fmt) for fmt in formats)
        ).cast("array<timestamp_ntz>")
        parsed_df = evaluate_once(readings, "_times", candidates).selectExpr(
            "*", "get(array_compact(_times), 0) AS ts"
        )
        format_sql = f"STRING(get(array({sql_literals(formats)}), INT(array_position(_times, ts)) - 1)) AS time_format"
        parsed_df = parsed_df.selectExpr("* EXCEPT (_times)", format_sql)
    return parsed_df.selectExpr(
        "*", f"{_rejection_reason_sql(readings, 'ts')} AS reason"
    ).drop("fault")


def accepted_readings(
    readings: DataFrame, formats: Sequence[str] | None = None
) -> DataFrame:
    """Return valid rows with their wall-clock ``ts``. Empty units and non-finite readings become null."""
    return _normalize_readings(
        validate_readings(readings, formats).filter("reason IS NULL")
    ).drop("time_text", "line", "reason")


def rejected_readings(
    readings: DataFrame, formats: Sequence[str] | None = None
) -> DataFrame:
    """Return invalid rows as delivered, with their rejection ``reason``."""
    return (
        validate_readings(readings, formats)
        .filter("reason IS NOT NULL")
        .drop("ts", "time_format")
    )


def _pivot_by_time(
    readings: DataFrame,
    pivot: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Pivot by the timestamp string, then parse it once per wide row instead of once per reading."""
    valid_df = _normalize_readings(
        readings.filter(f"{_rejection_reason_sql(readings, 'time_text')} IS NULL")
    )
    wide_df = pivot(valid_df.withColumn("clock", drop_utc_offset("time_text")))
    return as_series(
        evaluate_once(wide_df, "ts", parse_minute("clock"))
        .filter("ts IS NOT NULL")
        .drop("clock"),
        keys=keys,
    )


def series_by_parameter(readings: DataFrame) -> DataFrame:
    """Pivot to the eight measures per station and timestamp, averaging readings regardless of unit."""
    parameters = {measure: param for measure, (param, _) in READING_LABELS.items()}
    return _pivot_by_time(
        readings, lambda df: pivot_mean(df, parameters, index=_STATION_CLOCK_KEY)
    )


def series_by_label(readings: DataFrame, keys: Sequence[str] = STATION) -> DataFrame:
    """Pivot to the eight measures per series and timestamp, averaging readings in their expected units."""
    return _pivot_by_time(
        readings,
        lambda df: pivot_mean_units(df, READING_LABELS, index=[*keys, "clock"]),
        keys,
    )


def totals_by_label(readings: DataFrame) -> DataFrame:
    """Return the sums and counts underlying :func:`series_by_label`, for incremental aggregation."""
    return _pivot_by_time(
        readings,
        lambda df: pivot_totals(
            df, READING_LABELS, ["param", "unit"], index=_STATION_CLOCK_KEY
        ),
    )
