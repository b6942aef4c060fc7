"""Materialized views over a stream of export lines, deduplicated to the highest ``line_id`` per station and hour."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from stationcast import models
from stationcast.functions.sql import to_columns, names
from stationcast.networks import EXPORT_MEASURES, STATION
from stationcast.operators import Scaler
from stationcast.operators.lookup import Lookup
from stationcast.operators.ordering import (
    MONTH,
    month_edges,
    with_month_context,
    position_exprs,
    with_month,
    month_partition_sql,
)
from stationcast.plans.export import INTERPOLATED_MEASURES, add_features, clean_months
from stationcast.session import run_concurrently
from stationcast.sources.export import accepted_lines, latest_lines, rejected_lines
from stationcast.sources.maintained import MaintainedTable
from stationcast.storage import Folder, short_lived_scratch

STATION_MONTH = ["station", MONTH]


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.selectExpr("*", f"{batch_id}L AS batch_id")


def _keep_latest_batch(group: Sequence[str], rows: DataFrame) -> DataFrame:
    rank_sql = (
        f"rank() OVER (PARTITION BY {names(group)} ORDER BY batch_id DESC) AS _rank"
    )
    return rows.selectExpr("*", rank_sql).filter("_rank = 1").drop("_rank")


def _create_upsert_table(
    folder: Folder, group: Sequence[str], period: str | None = None
) -> MaintainedTable:
    """Create a table where a batch replaces all earlier rows with the same ``group`` key; null rows are tombstones."""
    return MaintainedTable(folder, period, partial(_keep_latest_batch, group))


class HourlyView:
    """The typed hourly table. Rejected lines are written to ``quarantine``, partitioned by batch ID."""

    def __init__(self, folder: Folder, measures: Sequence[str] = EXPORT_MEASURES):
        self.table = MaintainedTable(folder / "hourly", MONTH, latest_lines)
        self._quarantine = folder / "quarantine"
        self._columns = ["station", "ts", "line_id", *measures]

    def merge(self, lines: DataFrame, batch_id: int) -> None:
        """Upsert the valid lines into the hourly table."""
        self.table.merge(
            batch_id,
            with_month(
                _with_batch_id(accepted_lines(lines).select(*self._columns), batch_id)
            ),
        )

    def touched(self, batch_id: int) -> tuple[Lookup, DataFrame]:
        """Return the station-months updated by a batch, and all rows in those station-months."""
        batch_df = self.table.written_rows(batch_id).filter(f"batch_id = {batch_id}")
        updated_months = Lookup(
            batch_df.select(*STATION_MONTH).distinct(), STATION_MONTH
        )
        return updated_months, self.table.read(
            batch_id, self.table.written_periods(batch_id), updated_months
        )

    def update(self, lines: DataFrame, batch_id: int) -> None:
        quarantine = self._quarantine / f"batch_id={batch_id}"
        run_concurrently(
            quarantine.spark,
            lambda: self.merge(lines, batch_id),
            lambda: quarantine.put_table(rejected_lines(lines)),
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*self._columns)


class _FillableSeries:
    """The hourly table plus each month's first and last values, so that any month can be cleaned independently."""

    def __init__(self, folder: Folder):
        self._hourly = HourlyView(folder)
        self._edges = _create_upsert_table(folder / "month_edges", STATION_MONTH)

    def update(self, lines: DataFrame, batch_id: int) -> Lookup:
        """Apply a batch and return the station-months it updated."""
        self._hourly.merge(lines, batch_id)
        updated_months, hourly_df = self._hourly.touched(batch_id)
        edges_df = month_edges(
            hourly_df.repartition(*STATION_MONTH), INTERPOLATED_MEASURES
        )
        self._edges.merge(batch_id, _with_batch_id(edges_df, batch_id), reduced=True)
        return updated_months

    def surroundings(self, batch_id: int, updated_months: Lookup) -> DataFrame:
        """Return the interpolation context and row offsets for every month of the updated stations, as of a batch."""
        return with_month_context(
            self._edges.read(batch_id, among=updated_months.by(STATION)).drop(
                "batch_id"
            )
        )

    def rows(self, batch_id: int, station_months: Lookup) -> tuple[set[str], DataFrame]:
        """Return the month partitions covering ``station_months``, and the hourly rows for those keys."""
        periods = self._hourly.table.periods_of(station_months.table)
        return periods, self._hourly.table.read(batch_id, periods, station_months).drop(
            "line_id", "batch_id"
        )


class CleanedView:
    """The cleaned series. Each batch re-interpolates the months it updated and any whose gaps depend on changed values.

    Only changed rows are written.
    """

    def __init__(self, folder: Folder):
        self.table = _create_upsert_table(folder / "cleaned", ["ts", "station"], MONTH)
        self._series = _FillableSeries(folder)

    @short_lived_scratch()
    def update(self, lines: DataFrame, batch_id: int) -> None:
        affected_months = updated_months = self._series.update(lines, batch_id)
        context_df = self._series.surroundings(batch_id, updated_months)
        if batch_id > 0:
            boundary_cols = [*STATION_MONTH, "slot", "t0", "v0", "t1", "v1"]
            prev_context_df = self._series.surroundings(batch_id - 1, updated_months)
            changed_df = (
                context_df.filter("open")
                .select(*boundary_cols)
                .subtract(prev_context_df.select(*boundary_cols))
            )
            affected_months = Lookup(
                updated_months.table.union(
                    changed_df.select(*STATION_MONTH)
                ).distinct(),
                STATION_MONTH,
            )
        periods, hourly_df = self._series.rows(batch_id, affected_months)
        null_count_sql = " + ".join(
            f"INT({measure} IS NULL)" for measure in EXPORT_MEASURES
        )
        cleaned_df = clean_months(
            hourly_df, affected_months.join(context_df, "semi")
        ).selectExpr(
            "station",
            "ts",
            *EXPORT_MEASURES,
            f"bit_count(blanks) - ({null_count_sql}) AS filled",
            MONTH,
        )
        if batch_id > 0:
            cleaned_df = cleaned_df.exceptAll(
                self.table.read(batch_id - 1, periods, affected_months).select(
                    *cleaned_df.columns
                )
            )
        self.table.merge(batch_id, _with_batch_id(cleaned_df, batch_id), reduced=True)

    def read(self) -> DataFrame:
        return self.table.read().drop(MONTH, "batch_id")


class LatestForecastView:
    """Each station's latest forecast, refreshed when its data changes by reading only its most recent months."""

    def __init__(self, folder: Folder, model: models.Forecaster, scaler: Scaler):
        self.table = _create_upsert_table(folder / "latest_forecast", STATION)
        self._series = _FillableSeries(folder)
        self._model, self._scaler = model, scaler

    @short_lived_scratch()
    def update(self, lines: DataFrame, batch_id: int) -> None:
        updated_months = self._series.update(lines, batch_id)
        context_df = self._series.surroundings(batch_id, updated_months).filter(
            f"rows_after < {self._model.spec.history}"
        )
        row_counts_df = context_df.filter("slot = 0").select(
            *STATION_MONTH, "rows_before", "month_rows", "rows_after"
        )
        recent_months = Lookup(row_counts_df, STATION_MONTH)
        recent_df = clean_months(
            recent_months.join(self._series.rows(batch_id, recent_months)[1]),
            context_df,
        )
        numbered_df = recent_df.selectExpr(
            "*",
            *position_exprs(
                f"row_number() OVER ({month_partition_sql(STATION)} ORDER BY ts)"
            ),
        )
        forecasts_df = models.forecast_ahead(
            self._model, add_features(numbered_df), self._scaler, numbered=True
        )
        updates_df = (
            updated_months.table.select("station")
            .distinct()
            .join(forecasts_df, "station", "left")
        )
        self.table.merge(batch_id, _with_batch_id(updates_df, batch_id))

    def read(self) -> DataFrame:
        return self.table.read().filter("step IS NOT NULL").drop("batch_id")


class ForecastErrorView:
    """Error metrics per station and step, comparing stored air temperature ``forecasts`` with observations.

    Errors are summed per station and month. Each updated month is fully recomputed, so
    corrected or retracted observations leave no stale values in the totals.
    """

    def __init__(self, folder: Folder, forecasts: MaintainedTable):
        self.table = _create_upsert_table(folder / "errors", STATION)
        self._monthly = _create_upsert_table(folder / "monthly_errors", STATION_MONTH)
        self._hourly = HourlyView(folder, ["air_temp"])
        self._forecasts = forecasts

    @short_lived_scratch()
    def update(self, lines: DataFrame, batch_id: int) -> None:
        self._hourly.merge(lines, batch_id)
        updated_months, observed_df = self._hourly.touched(batch_id)
        error_sums_df = (
            self._forecasts.read(
                periods=self._hourly.table.written_periods(batch_id),
                among=updated_months,
            )
            .join(observed_df.filter("air_temp IS NOT NULL"), [*STATION_MONTH, "ts"])
            .selectExpr("*", "prediction - air_temp AS error")
            .groupBy(*STATION_MONTH, "step")
            .agg(
                *to_columns(
                    "count(*) AS n",
                    "sum(abs(error)) AS absolute",
                    "sum(error * error) AS square",
                )
            )
        )
        self._monthly.merge(
            batch_id,
            _with_batch_id(
                error_sums_df.unionByName(
                    updated_months.table, allowMissingColumns=True
                ),
                batch_id,
            ),
        )
        agg_exprs = to_columns(
            "sum(n) AS n",
            "sum(absolute) / sum(n) AS mae",
            "sum(square) / sum(n) AS mse",
        )
        monthly_df = self._monthly.read(batch_id, among=updated_months.by(STATION))
        self.table.merge(
            batch_id,
            _with_batch_id(
                monthly_df.groupBy("station", "step").agg(*agg_exprs), batch_id
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("step IS NOT NULL").drop("batch_id")
