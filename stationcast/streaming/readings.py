"""Materialized views over a stream of long-format readings. Rows are not deduplicated."""

from pyspark.sql import DataFrame

from stationcast.functions.sql import to_columns
from stationcast.networks import READING_MEASURES
from stationcast.operators import keep_latest
from stationcast.operators.ordering import MONTH, with_month
from stationcast.operators.reshape import (
    merge_totals,
    reading_count_sql,
    totals_to_means,
)
from stationcast.sources.maintained import MaintainedTable
from stationcast.sources.readings import accepted_readings, totals_by_label
from stationcast.storage import Folder


class WideSeriesView:
    """One wide row per station and timestamp, stored as sums and counts so that late readings are weighted equally."""

    def __init__(self, folder: Folder):
        self.table = MaintainedTable(
            folder / "series",
            MONTH,
            lambda df: merge_totals(df, ["station", "ts", MONTH]),
        )

    def update(self, readings: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, with_month(totals_by_label(readings)))

    def read(self) -> DataFrame:
        totals_df = self.table.read().selectExpr(
            "*", f"{reading_count_sql(READING_MEASURES)} AS readings"
        )
        return totals_to_means(totals_df, READING_MEASURES).select(
            "station", "ts", *READING_MEASURES, "readings"
        )


class DailyCountView:
    """Row counts, null counts and hours covered per station, day and parameter. Hours are stored as a 24-bit mask."""

    def __init__(self, folder: Folder):
        self.table = MaintainedTable(folder / "daily_counts", MONTH, self._sum)

    @staticmethod
    def _sum(counts_df: DataFrame) -> DataFrame:
        agg_exprs = to_columns(
            "sum(n_rows) AS n_rows", "sum(missing) AS missing", "bit_or(hours) AS hours"
        )
        return counts_df.groupBy("station", MONTH, "obs_date", "param").agg(*agg_exprs)

    def update(self, readings: DataFrame, batch_id: int) -> None:
        counts_df = with_month(accepted_readings(readings)).selectExpr(
            "station",
            MONTH,
            "DATE(ts) AS obs_date",
            "param",
            "1 AS n_rows",
            "INT(reading IS NULL) AS missing",
            "IF(reading IS NULL, 0, shiftleft(1, hour(ts))) AS hours",
        )
        self.table.merge(batch_id, counts_df)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            f"* EXCEPT (hours, {MONTH})", "bit_count(hours) AS hours_covered"
        )


def running_statistics(readings: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min and max per station and measure. The state is small, so Spark manages it."""
    valid_df = accepted_readings(readings).filter(
        "reading IS NOT NULL AND unit IS NOT NULL"
    )
    return valid_df.groupBy("station", "param", "unit").agg(
        *to_columns(
            "count(*) AS n",
            "avg(reading) AS mean",
            "stddev(reading) AS std",
            "min(reading) AS minimum",
            "max(reading) AS maximum",
        )
    )


class StatisticsView:
    """A materialized view of :func:`running_statistics` that upserts the changed rows from each batch."""

    def __init__(self, folder: Folder):
        key_cols = ["station", "param", "unit"]
        self.table = MaintainedTable(
            folder / "statistics",
            None,
            lambda df: keep_latest(df, key_cols, ["batch_id"]),
        )

    def update(self, stats_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # Spark commits its state store while evaluating a batch, so a replayed batch must be evaluated again.
            stats_df.write.format("noop").mode("overwrite").save()
        self.table.merge(batch_id, stats_df.selectExpr("*", f"{batch_id}L AS batch_id"))

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")
