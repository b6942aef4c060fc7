"""Jobs that parse incremental file deliveries and merge them into the stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast import operators as op
from stationcast.functions.sql import to_columns
from stationcast.networks import EXPORT_MEASURES, READING_LABELS, READING_MEASURES
from stationcast.operators.reshape import (
    merge_totals,
    pivot_totals,
    reading_count_sql,
    totals_to_means,
)
from stationcast.sources.export import (
    accepted_lines,
    validate_lines,
    hourly_table,
    read_export,
    rejected_lines,
)
from stationcast.sources.files import (
    LONG,
    WIDE,
    Layout,
    delivery_lines,
    delivery_status,
    read_deliveries,
)
from stationcast.sources.maintained import MaintainedTable
from stationcast.sources.readings import (
    accepted_readings,
    validate_readings,
    delivered_readings,
    read_readings,
    rejected_readings,
    totals_by_label,
)
from stationcast.storage import Folder, output_folder

YEAR = "obs_year"
_DELIVERY_ORDER = ("received_at", "file_id", "line_no")


def _quarantine(
    folder: Folder, deliveries: DataFrame, layout: Layout, lines: DataFrame
) -> None:
    """Write rejected lines to ``quarantine``, plus a row with a null ``line`` for each unreadable file."""
    bad_files = (
        delivery_status(deliveries, layout)
        .filter("status <> 'read'")
        .selectExpr("file_id", "status AS reason")
    )
    (folder / "quarantine").write(
        op.union_periods(
            [lines.select("file_id", "line_no", "line", "reason"), bad_files]
        )
    )


def read_wide_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse delivered export files from a table or directory into typed rows. Writes ``quarantine``."""
    deliveries = read_deliveries(spark, source, WIDE)
    lines = delivery_lines(deliveries, WIDE)
    _quarantine(output_folder(spark, output), deliveries, WIDE, rejected_lines(lines))
    return accepted_lines(lines).select(
        "file_id", "line_no", "station", "ts", *EXPORT_MEASURES
    )


def read_long_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse delivered reading files from a table or directory into typed rows. Writes ``quarantine``."""
    deliveries = read_deliveries(spark, source, LONG)
    readings = delivered_readings(deliveries)
    _quarantine(
        output_folder(spark, output), deliveries, LONG, rejected_readings(readings)
    )
    return accepted_readings(readings).select(
        "file_id", "line_no", "station", "ts", "param", "unit", "reading"
    )


def audit_delivered_files(spark: SparkSession, source: str) -> DataFrame:
    """Report each delivered file's read status, line counts and the time range of its accepted lines."""
    deliveries = read_deliveries(spark, source)
    validated_by_layout = {
        WIDE: validate_lines(delivery_lines(deliveries, WIDE, with_status=True)),
        LONG: validate_readings(delivered_readings(deliveries, with_status=True)),
    }
    agg_exprs = to_columns(
        "count(line) AS data_lines",
        "count_if(reason IS NULL) AS accepted",
        "count(line) - count_if(reason IS NULL) AS rejected",
        "min(IF(reason IS NULL, ts, NULL)) AS first_ts",
        "max(IF(reason IS NULL, ts, NULL)) AS last_ts",
    )
    audits = (
        lines.groupBy("file_id", F.lit(layout.name).alias("layout"), "status").agg(
            *agg_exprs
        )
        for layout, lines in validated_by_layout.items()
    )
    return op.union_periods(list(audits))


def _with_year_column(df: DataFrame) -> DataFrame:
    return df.withColumn(YEAR, F.year("ts"))


def _deduplicate_by_latest_delivery(df: DataFrame) -> DataFrame:
    return op.keep_latest(df, ["ts", "station"], _DELIVERY_ORDER)


def hourly_by_year(folder: Folder) -> MaintainedTable:
    """Return the hourly table in a job's output directory.

    Rows carry lineage columns and are deduplicated by station and timestamp, keeping the latest delivery.
    """
    in_export = F.expr("bool_or(in_export) OVER (PARTITION BY ts, station)")
    return MaintainedTable(
        folder / "hourly_by_year",
        YEAR,
        lambda df: _deduplicate_by_latest_delivery(
            df.withColumn("in_export", in_export)
        ),
    )


def init_hourly_table(table: MaintainedTable, hourly: DataFrame) -> None:
    """Initialize the table from ``hourly``, with null lineage columns so that any delivery takes precedence."""
    lineage_exprs = (
        "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
        "BIGINT(NULL) AS file_id",
        "INT(NULL) AS line_no",
    )
    table.merge(
        0,
        _with_year_column(hourly).selectExpr("*", *lineage_exprs, "true AS in_export"),
    )


def _merge_new_files(
    table: MaintainedTable,
    deliveries: DataFrame,
    layout: Layout,
    build_updates: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``build_updates`` to the unprocessed deliveries, if any, and merge the result as a new table version.

    A version's file manifest is written first and takes effect only once that version is committed.
    """
    version = table.version() + 1
    manifest_dir = table.folder / "applied_files"
    manifest_paths = [
        (manifest_dir / name).path
        for name in manifest_dir.names()
        if int(name) < version
    ]
    applied_files = deliveries.sparkSession.read.schema("file_id long").parquet(
        *manifest_paths
    )
    new_files = deliveries.filter(F.col("layout") == layout.name).join(
        applied_files, "file_id", "left_anti"
    )
    if not (manifest_dir / f"{version}").write(new_files.select("file_id")).isEmpty():
        table.merge(version, _with_year_column(build_updates(new_files)))


def merge_export_files(table: MaintainedTable, deliveries: DataFrame) -> None:
    """Upsert unprocessed wide-format deliveries. The result does not depend on the order files are merged in."""

    def get_latest_records(new_files: DataFrame) -> DataFrame:
        return _deduplicate_by_latest_delivery(
            accepted_lines(delivery_lines(new_files, WIDE))
        ).selectExpr("*", "false AS in_export")

    _merge_new_files(table, deliveries, WIDE, get_latest_records)


def upsert_export_deliveries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Upsert new export files into the stored hourly table, updating existing hours and inserting new ones.

    The table is stored in ``hourly_by_year`` and is initialized from the export only if it does not exist yet.
    ``deliveries`` is an optional table or directory of files to merge instead of the deliveries in ``source``.
    """
    table = hourly_by_year(output_folder(spark, output))
    if not table.has(0):
        init_hourly_table(table, hourly_table(read_export(spark, source)))
    merge_export_files(table, read_deliveries(spark, deliveries or source))
    outcome = "CASE WHEN file_id IS NULL THEN 'kept' WHEN in_export THEN 'updated' ELSE 'inserted' END AS outcome"
    return table.read().selectExpr(
        "station", "ts", *EXPORT_MEASURES, outcome, "file_id"
    )


def series_by_year(folder: Folder) -> MaintainedTable:
    """Return the wide series table in a job's output directory, stored as sums and counts for incremental updates."""
    return MaintainedTable(
        folder / "series_by_year",
        YEAR,
        lambda df: merge_totals(df, ["station", "ts", YEAR]),
    )


def init_readings_table(table: MaintainedTable, readings: DataFrame) -> None:
    """Initialize the table with the sums and counts of the existing readings."""
    table.merge(
        0,
        _with_year_column(totals_by_label(readings)).selectExpr(
            "*", "0L AS new_readings"
        ),
    )


def merge_reading_files(table: MaintainedTable, deliveries: DataFrame) -> None:
    """Add unprocessed long-format deliveries to the table's sums and counts."""

    def aggregate_readings(new_files: DataFrame) -> DataFrame:
        totals = pivot_totals(
            accepted_readings(delivered_readings(new_files)),
            READING_LABELS,
            ["param", "unit"],
        )
        return totals.selectExpr(
            "*", f"{reading_count_sql(READING_MEASURES)} AS new_readings"
        )

    _merge_new_files(table, deliveries, LONG, aggregate_readings)


def append_reading_deliveries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Append each new reading file to the stored series exactly once, without rewriting existing data.

    The table is stored in ``series_by_year`` and is initialized from the readings only if it does not exist yet.
    ``deliveries`` is an optional table or directory of files to merge instead of the deliveries in ``source``.
    """
    table = series_by_year(output_folder(spark, output))
    if not table.has(0):
        init_readings_table(table, read_readings(spark, source))
    merge_reading_files(table, read_deliveries(spark, deliveries or source))
    totals = table.read().selectExpr(
        "*", f"{reading_count_sql(READING_MEASURES)} AS readings"
    )
    means = totals_to_means(totals, READING_MEASURES)
    return means.select("station", "ts", *READING_MEASURES, "readings", "new_readings")
