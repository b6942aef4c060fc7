"""Ingest the wide-format export: one line per station and hour, with frequent duplicates and late corrections."""

from pyspark.sql import DataFrame, SparkSession

from stationcast.functions import parse_compact_hour
from stationcast.functions.text import all_plain_numbers, is_invalid_number
from stationcast.networks import EXPORT_MEASURES, EXPORT_MISSING
from stationcast.operators.columns import (
    cast_measures,
    evaluate_once,
    keep_latest,
    sentinel_to_null,
)
from stationcast.sources.files import WIDE, read_text_lines
from stationcast.sources.tables import (
    find_table,
    read_table,
    repartition_for_parallelism,
)


class RejectedLinesError(ValueError):
    """Raised when lines fail validation and no rejections are allowed."""


def read_wide_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read semicolon-delimited files, resolving the station column by header name and the others by position."""
    return read_text_lines(spark, paths, WIDE)


def read_export(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw export lines from the ``station_export`` table, falling back to files."""
    if not find_table(spark, source, "station_export"):
        return read_wide_csv(spark, source)
    # Validating and sorting a line costs far more than shuffling it.
    return repartition_for_parallelism(
        read_table(spark, source, "station_export"), "line_id"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed hour ``ts`` and a rejection ``reason``, which is null for valid lines."""
    invalid_cases = " ".join(
        f"WHEN {is_invalid_number(measure, EXPORT_MISSING)} THEN '{measure}'"
        for measure in EXPORT_MEASURES
    )
    parse_error_case = (
        "WHEN fault IS NOT NULL THEN fault" if "fault" in lines.columns else ""
    )
    reason = f"""CASE {parse_error_case}
                      WHEN station IS NULL OR station = '' THEN 'no_station'
                      WHEN ts IS NULL THEN 'bad_time'
                      WHEN first_bad IS NOT NULL THEN 'bad_number' END AS reason"""
    with_ts = evaluate_once(lines, "ts", parse_compact_hour("time_text"))
    flagged = with_ts.selectExpr(
        "*",
        f"CASE WHEN {all_plain_numbers(EXPORT_MEASURES)} THEN NULL {invalid_cases} END AS first_bad",
    )
    return flagged.selectExpr("*", reason).drop("fault")


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines with typed ``ts`` and measures, without deduplicating."""
    valid = (
        validate_lines(lines)
        .filter("reason IS NULL")
        .drop("time_text", "line", "first_bad", "reason")
    )
    return cast_measures(
        sentinel_to_null(valid, EXPORT_MEASURES, EXPORT_MISSING),
        EXPORT_MEASURES,
        strict=False,
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw invalid lines with the first rejection ``reason`` and, for a bad number, its column and value."""
    value_cases = " ".join(
        f"WHEN '{measure}' THEN {measure}" for measure in EXPORT_MEASURES
    )
    return (
        validate_lines(lines)
        .filter("reason IS NOT NULL")
        .selectExpr(
            "* EXCEPT (ts, first_bad)",
            "IF(reason = 'bad_number', first_bad, NULL) AS bad_column",
        )
        .selectExpr("*", f"CASE bad_column {value_cases} END AS bad_text")
    )


def latest_lines(accepted: DataFrame) -> DataFrame:
    """Deduplicate by station and hour, keeping the line with the highest ``line_id`` even if it contains nulls."""
    return keep_latest(accepted, ["ts", "station"], ["line_id"])


def hourly_table(lines: DataFrame) -> DataFrame:
    return latest_lines(accepted_lines(lines)).select("station", "ts", *EXPORT_MEASURES)
