"""Row-level selection and cleaning, and time series validation."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.sql import literal, sql_literals, names
from stationcast.networks import STATION


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` lacks any of ``cols``; some Spark operators silently ignore missing columns."""
    missing_cols = [col for col in cols if col not in df.columns]
    if missing_cols:
        raise ValueError(f"unknown columns {missing_cols}; available are {df.columns}")


def filter_station(df: DataFrame, station: str | None) -> DataFrame:
    """Filter to one station by exact match, or return all rows if ``station`` is ``None``."""
    return df if station is None else df.filter(F.col("station") == station)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    require_columns(df, cols)
    return df.drop(*cols)


def rename_positional(df: DataFrame, new_names: Sequence[str]) -> DataFrame:
    if len(new_names) != len(df.columns):
        raise ValueError(f"{len(new_names)} names given for {len(df.columns)} columns")
    return df.toDF(*new_names)


def as_series(
    df: DataFrame, ts: str = "ts", keys: Sequence[str] = STATION, check: bool = False
) -> DataFrame:
    """Convert a DataFrame to the series schema: the keys, the wall-clock timestamp ``ts``, then the measures.

    If ``check`` is set, raise ``ValueError`` unless the keys and timestamp are non-null and uniquely identify a row.
    """
    require_columns(df, [*keys, ts])
    measures = [col for col in df.columns if col not in (*keys, ts)]
    series_df = df.select(
        *keys, F.expr(f"CAST(`{ts}` AS TIMESTAMP_NTZ) AS ts"), *measures
    )
    if check:
        any_null = " OR ".join(f"`{col}` IS NULL" for col in (*keys, "ts"))
        invalid_row = (
            series_df.groupBy(*keys, "ts")
            .count()
            .filter(f"count > 1 OR {any_null}")
            .first()
        )
        if invalid_row is not None:
            raise ValueError(
                f"keys and time do not identify a row: {invalid_row.asDict()}"
            )
    return series_df


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row by ``order``; nulls sort earliest.

    Spark also applies the rank filter before the shuffle, so heavily duplicated keys do not cause skew.
    The sort is fastest with the highest-cardinality key first.
    """
    order_by = ", ".join(f"`{col}` DESC" for col in order)
    rank = (
        f"row_number() OVER (PARTITION BY {names(keys)} ORDER BY {order_by}) AS _rank"
    )
    return df.selectExpr("*", rank).filter("_rank = 1").drop("_rank")


def sum_of_hashes(cols: Sequence[str]) -> str:
    """Return a SQL aggregate that computes an order-independent checksum of the rows."""
    hash_args = ", ".join(f"`{col}` IS NULL, `{col}`" for col in cols)
    # Split the hash into three parts that can be summed as longs, avoiding a decimal cast on every row.
    hashed = f"xxhash64({hash_args})"
    mask = (1 << 21) - 1
    parts = {
        0: f"{hashed} & {mask}",
        21: f"shiftright({hashed}, 21) & {mask}",
        42: f"shiftright({hashed}, 42)",
    }
    return f"({' + '.join(f'CAST(sum({part}) AS DECIMAL(19)) * {1 << shift}BD' for shift, part in parts.items())})"


def fingerprint(df: DataFrame) -> tuple[int, str]:
    """Return the row count and an order-independent checksum over all columns."""
    row_count, checksum = df.selectExpr("count(*)", sum_of_hashes(df.columns)).first()
    return row_count, f"{row_count}:{checksum}"


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column while preventing Catalyst from inlining its expensive expression into downstream filters."""
    return df.withColumn(name, F.explode(F.array(expr)))


def sentinel_to_null(
    df: DataFrame, cols: Sequence[str], sentinels: Sequence[str] = ("-",)
) -> DataFrame:
    """Replace sentinel values with null. Matching is exact, so ``-`` does not affect ``-3.5``."""
    return df.withColumns(
        {
            col: F.expr(f"IF(`{col}` IN ({sql_literals(sentinels)}), NULL, `{col}`)")
            for col in cols
        }
    )


def cast_measures(df: DataFrame, cols: Sequence[str], strict: bool = True) -> DataFrame:
    """Cast strings to doubles and NaN to null. Unparseable values raise if ``strict``, otherwise become null."""

    def cast_to_double(col: str) -> Column:
        cast_expr = f"try_cast(`{col}` AS DOUBLE)"
        if strict:
            error_expr = (
                f"raise_error(concat({literal(f'{col} is not a number: ')}, `{col}`))"
            )
            cast_expr = (
                f"IF(`{col}` IS NULL, NULL, coalesce({cast_expr}, {error_expr}))"
            )
        return F.expr(f"nanvl({cast_expr}, NULL)")

    return df.withColumns({col: cast_to_double(col) for col in cols})


def fill_constant(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Fill nulls with a constant per column."""
    require_columns(df, values)
    return df.fillna(dict(values))


def replace_value(df: DataFrame, col: str, old: float, new: float) -> DataFrame:
    """Replace exact matches of ``old`` with ``new``; no tolerance is applied."""
    return df.withColumn(
        col, F.expr(f"IF(`{col}` = {literal(old)}, {literal(new)}, `{col}`)")
    )


def select_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``x``, an array of the features in the given order."""
    require_columns(df, features)
    return df.withColumn("x", F.expr(f"array({names(features)})"))


def select_targets(df: DataFrame, targets: str | Sequence[str]) -> DataFrame:
    """Add ``y``: a scalar for a single target name, or an array for a list of names."""
    if isinstance(targets, str):
        require_columns(df, [targets])
        return df.withColumn("y", F.expr(names([targets])))
    require_columns(df, targets)
    return df.withColumn("y", F.expr(f"array({names(targets)})"))
