"""Pivoting and unpivoting between long and wide formats."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.sql import to_columns, literal
from stationcast.session import create_small_df

SERIES_INDEX = ("station", "ts")
MAX_COMMON_MEASURES = 12


def pivot_totals(
    df: DataFrame,
    labels: Mapping[str, Sequence[str]],
    label_cols: Sequence[str],
    value: str = "reading",
    index: Sequence[str] = SERIES_INDEX,
) -> DataFrame:
    """Pivot to one row per ``index``, with ``<measure>_sum`` and ``<measure>_n`` for each measure in ``labels``.

    ``labels`` maps each measure to its values in ``label_cols``. Unlike means, sums and counts can be
    merged exactly with later readings. Index values with no matching readings are dropped.
    """
    cases = " ".join(
        f"WHEN {' AND '.join(f'`{col}` = {literal(part)}' for col, part in zip(label_cols, label))} THEN {slot}"
        for slot, label in enumerate(labels.values())
    )
    agg_exprs = []
    for slot, measure in enumerate(labels):
        agg_exprs += [
            f"sum(`{value}`) FILTER (WHERE _slot = {slot}) AS `{measure}_sum`",
            f"count(`{value}`) FILTER (WHERE _slot = {slot}) AS `{measure}_n`",
        ]
    wide_df = (
        df.selectExpr("*", f"CASE {cases} END AS _slot")
        .groupBy(*index)
        .agg(*to_columns(*agg_exprs))
    )
    return wide_df.filter(f"{reading_count_sql(labels)} > 0")


def reading_count_sql(measures: Sequence[str]) -> str:
    """Return SQL for the number of readings in a row of totals."""
    return "(" + " + ".join(f"`{measure}_n`" for measure in measures) + ")"


def merge_totals(df: DataFrame, index: Sequence[str] = SERIES_INDEX) -> DataFrame:
    """Group by ``index`` and sum all remaining columns."""
    sum_exprs = (f"sum(`{col}`) AS `{col}`" for col in df.columns if col not in index)
    return df.groupBy(*index).agg(*to_columns(*sum_exprs))


def totals_to_means(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace each measure's sum and count with its mean."""
    means = (
        f"try_divide(`{measure}_sum`, `{measure}_n`) AS `{measure}`"
        for measure in measures
    )
    return df.selectExpr("*", *means).drop(
        *(f"{measure}_{suffix}" for measure in measures for suffix in ("sum", "n"))
    )


def pivot_mean(
    df: DataFrame,
    parameters: Mapping[str, str],
    parameter: str = "param",
    value: str = "reading",
    index: Sequence[str] = SERIES_INDEX,
) -> DataFrame:
    """Pivot on parameter only, averaging duplicates. The output includes every requested column."""
    labels = {measure: (name,) for measure, name in parameters.items()}
    return totals_to_means(
        pivot_totals(df, labels, [parameter], value, index), list(labels)
    )


def pivot_mean_units(
    df: DataFrame,
    pairs: Mapping[str, tuple[str, str]],
    parameter: str = "param",
    unit: str = "unit",
    value: str = "reading",
    index: Sequence[str] = SERIES_INDEX,
) -> DataFrame:
    """Pivot on parameter and unit, so that readings in different units are never averaged together."""
    return totals_to_means(
        pivot_totals(df, pairs, [parameter, unit], value, index), list(pairs)
    )


def find_measures(
    df: DataFrame, parameter: str = "param", unit: str = "unit"
) -> list[tuple[str, str]]:
    """Return the distinct (parameter, unit) pairs in a long table, in code-point order.

    Each pair becomes a pivot column, so raise ``ValueError`` if there are more than ``spark.sql.pivotMaxValues``.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    pairs = (
        df.select(parameter, unit).dropna().distinct().limit(max_values + 1).collect()
    )
    if len(pairs) > max_values:
        raise ValueError(
            f"there are over {max_values} measures; choose some, or raise spark.sql.pivotMaxValues"
        )
    return sorted(map(tuple, pairs))


def most_common_measures(
    df: DataFrame, parameter: str = "param", unit: str = "unit"
) -> list[tuple[str, str]]:
    """Return the most frequent (parameter, unit) pairs."""
    counts_df = df.select(parameter, unit).dropna().groupBy(parameter, unit).count()
    return [
        row[:2]
        for row in counts_df.orderBy(F.desc("count"), parameter, unit).head(
            MAX_COMMON_MEASURES
        )
    ]


def pivot_many(
    df: DataFrame,
    pairs: Mapping[str, tuple[str, str]],
    parameter: str = "param",
    unit: str = "unit",
    value: str = "reading",
    index: Sequence[str] = SERIES_INDEX,
    common: Collection[tuple[str, str]] = (),
) -> DataFrame:
    """Pivot many sparse measures like :func:`pivot_mean_units`, shuffling only non-null values.

    Pass the few dense pairs as ``common`` to pre-aggregate them into one row before the shuffle; this requires
    non-null ``index`` columns. Each measure column's metadata holds its parameter and unit.
    """
    slot_rows = [(slot, *pair) for slot, pair in enumerate(pairs.values())]
    dense_pairs = {name: pair for name, pair in pairs.items() if pair in common}
    conditions = [
        (F.col(parameter) == pair[0]) & (F.col(unit) == pair[1])
        for pair in dense_pairs.values()
    ]
    non_null_df = df.filter(F.col(value).isNotNull())
    is_dense = reduce(or_, conditions, F.lit(False))
    slots_df = create_small_df(
        df.sparkSession, slot_rows, f"_slot int, `{parameter}` string, `{unit}` string"
    )
    pivoted_df = (
        non_null_df.filter(~is_dense)
        .join(F.broadcast(slots_df), [parameter, unit])
        .groupBy(*index, "_slot")
        .agg(F.avg(value).alias("_mean"))
        .groupBy(*index)
        .agg(F.expr("map_from_entries(collect_list(struct(_slot, _mean))) AS _cells"))
    )
    if dense_pairs:
        means = (
            F.avg(F.when(condition, F.col(value))).alias(name)
            for name, condition in zip(dense_pairs, conditions)
        )
        dense_df = non_null_df.filter(is_dense).groupBy(*index).agg(*means)
        pivoted_df = dense_df.join(pivoted_df.hint("merge"), list(index), "full")
    measure_cols = (
        F.expr(f"`{name}`" if name in dense_pairs else f"_cells[{slot}]").alias(
            name, metadata={parameter: parameter_name, unit: unit_name}
        )
        for name, (slot, parameter_name, unit_name) in zip(pairs, slot_rows)
    )
    return pivoted_df.select(*index, *measure_cols)


def union_periods(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def melt_series(
    df: DataFrame,
    cols: Sequence[str],
    ids: Sequence[str] = SERIES_INDEX,
    name: str = "measure",
    value: str = "reading",
) -> DataFrame:
    """Unpivot ``cols`` to one row per input row and column, keeping nulls."""
    structs = ", ".join(
        f"struct({literal(col)} AS `{name}`, DOUBLE(`{col}`) AS `{value}`)"
        for col in cols
    )
    return df.select(*ids, *to_columns(f"inline(array({structs}))"))
