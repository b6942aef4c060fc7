"""Standardization of each series using the mean and standard deviation of its own training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.sql import to_columns, literal
from stationcast.networks import STATION
from stationcast.operators.columns import fingerprint, require_columns
from stationcast.operators.lookup import Lookup

# A standard deviation below this is treated as floating-point noise on a constant column.
MIN_STD = 1e-9
STATISTICS = ("n", "mean", "std")


class Scaler:
    """Per-series scaling statistics (``n``, ``mean`` and ``std``), always looked up by feature name.

    ``stats_df`` has one row per series and a ``<feature>_<statistic>`` column per feature and statistic.
    """

    def __init__(
        self,
        stats_df: DataFrame,
        features: Sequence[str],
        keys: Sequence[str] = STATION,
        fitted_on: str | None = None,
    ):
        self.features = tuple(features)
        self._fitted_on = fitted_on
        self._lookup = Lookup(stats_df, keys)

    @classmethod
    def from_table(
        cls, df: DataFrame, features: Sequence[str], keys: Sequence[str] = STATION
    ) -> Scaler:
        """Rebuild a scaler from the output of :meth:`table`."""
        agg_exprs = (
            f"max({stat}) FILTER (WHERE feature = {literal(feature)}) AS `{feature}_{stat}`"
            for feature in features
            for stat in STATISTICS
        )
        return cls(
            (
                df.groupBy(*keys).agg(*to_columns(*agg_exprs))
                if features
                else df.select(*keys)
            ),
            features,
            keys,
        )

    def table(self) -> DataFrame:
        """Return the statistics in long format, with one row per series and feature."""
        structs = ", ".join(
            f"struct({literal(name)} AS feature, `{name}_n` AS n, `{name}_mean` AS mean, `{name}_std` AS std)"
            for name in self.features
        )
        return self._lookup.table.select(
            *self._lookup.keys, F.expr(f"inline(array({structs}))")
        )

    def identity(self) -> str:
        """Identify this scaler among those for the same series by its fitted split, or else by a fingerprint."""
        return (
            f"fitted on {self._fitted_on}"
            if self._fitted_on
            else fingerprint(self._lookup.table)[1]
        )

    def attach(
        self, df: DataFrame, features: Sequence[str], spread: Column | None = None
    ) -> DataFrame:
        """Add ``<feature>_mean`` and ``<feature>_std`` to every row."""
        missing_features = [
            feature for feature in features if feature not in self.features
        ]
        if missing_features:
            raise ValueError(f"the scaler has no statistics for {missing_features}")
        stat_cols = [
            f"{feature}_{stat}" for feature in features for stat in ("mean", "std")
        ]
        return self._lookup.attach(df, spread).selectExpr(
            *(f"`{col}`" for col in df.columns + stat_cols)
        )


def fit_scaler(
    df: DataFrame,
    cols: Sequence[str],
    split: str = "train",
    keys: Sequence[str] = STATION,
) -> Scaler:
    """Fit a scaler for ``cols`` on ``split``; a series with no rows in that split gets a null mean and std."""
    require_columns(df, cols)
    masked_df = df.selectExpr("*", f"split = {literal(split)} AS _seen").selectExpr(
        *(f"`{key}`" for key in keys),
        *(f"IF(_seen, DOUBLE(`{col}`), NULL) AS `{col}`" for col in cols),
    )
    agg_exprs = []
    for col in cols:
        agg_exprs += [
            f"count(`{col}`) AS `{col}_n`",
            f"avg(`{col}`) AS `{col}_mean`",
            f"IF(stddev(`{col}`) < {literal(MIN_STD)}, 0D, stddev(`{col}`)) AS `{col}_std`",
        ]
    return Scaler(
        masked_df.groupBy(*keys).agg(*to_columns(*agg_exprs)),
        cols,
        keys,
        fitted_on=split,
    )


def _rescale(
    df: DataFrame, scaler: Scaler, cols: Sequence[str] | None, formula: str
) -> DataFrame:
    cols = scaler.features if cols is None else cols
    require_columns(df, cols)
    return scaler.attach(df, cols).selectExpr(
        *(
            f"{formula.format(col)} AS `{col}`" if col in cols else f"`{col}`"
            for col in df.columns
        )
    )


def standardize(
    df: DataFrame, scaler: Scaler, cols: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``cols`` (all features by default) with (value - mean) / std, or null if std is 0."""
    return _rescale(df, scaler, cols, "try_divide(`{0}` - `{0}_mean`, `{0}_std`)")


def destandardize(
    df: DataFrame, scaler: Scaler, cols: Sequence[str] | None = None
) -> DataFrame:
    """Convert standardized ``cols`` back to physical units."""
    return _rescale(df, scaler, cols, "`{0}` * `{0}_std` + `{0}_mean`")


def destandardize_by_name(
    df: DataFrame, scaler: Scaler, col: str, name_col: str, features: Sequence[str]
) -> DataFrame:
    """Destandardize ``col`` in a long table, where ``name_col`` identifies which of ``features`` each row holds."""
    cases = " ".join(
        f"WHEN {literal(feature)} THEN `{col}` * `{feature}_std` + `{feature}_mean`"
        for feature in features
    )
    return (
        scaler.attach(df, features)
        .withColumn(col, F.expr(f"CASE `{name_col}` {cases} END"))
        .select(*df.columns)
    )
