"""Chronological splits of each series. Boundaries floor a floating-point product: 720 rows at 0.7 give 503.

Existing split columns are replaced, so any subset of a split DataFrame can be split again.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.sql import literal
from stationcast.networks import SPLITS, STATION
from stationcast.operators.ordering import with_position


def _split(
    df: DataFrame, labels: Sequence[str], cuts: Sequence[float], length: str
) -> DataFrame:
    if len(cuts) != len(labels) - 1 or sorted([0, *cuts, 1]) != [0, *cuts, 1]:
        raise ValueError(
            f"expected {len(labels) - 1} rising cuts between 0 and 1, got {cuts}"
        )
    bounds = [
        "0",
        *(f"least(floor({length} * {literal(cut)}), n_rows)" for cut in cuts),
        "n_rows",
    ]
    split_ranges = list(zip(labels, bounds, bounds[1:]))

    def build_case_expr(template: str) -> str:
        cases = (
            f"WHEN pos < {stop} THEN {template.format(label=literal(label), start=start, stop=stop)}"
            for label, start, stop in split_ranges
        )
        return f"CASE {' '.join(cases)} END"

    return df.drop("split", "split_pos", "split_rows").selectExpr(
        "*",
        f"{build_case_expr('{label}')} AS split",
        f"{build_case_expr('pos - {start}')} AS split_pos",
        f"{build_case_expr('{stop} - {start}')} AS split_rows",
    )


def split_chronological(
    df: DataFrame,
    cuts: Sequence[float] = (0.7, 0.9),
    keys: Sequence[str] = STATION,
    numbered: bool = False,
) -> DataFrame:
    """Add ``split`` (train, val, test), ``split_pos`` (row index within the split) and ``split_rows`` (split size)."""
    return _split(with_position(df, keys, numbered), SPLITS, cuts, "n_rows")


def split_holdout(
    df: DataFrame,
    fraction: float = 0.9,
    n: int | None = None,
    keys: Sequence[str] = STATION,
    numbered: bool = False,
) -> DataFrame:
    """Split into train and test only, at ``fraction`` of each series' length or of a fixed ``n``."""
    length = "n_rows" if n is None else f"{n:d}"
    return _split(
        with_position(df, keys, numbered), ("train", "test"), [fraction], length
    )


def validation_tail(windows_df: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Relabel the last ``fraction`` of each series' training windows as ``val``; window IDs are unchanged."""
    is_validation = (
        f"split = 'train' AND window_id >= floor(n_windows * {literal(1 - fraction)})"
    )
    return windows_df.withColumn("split", F.expr(f"IF({is_validation}, 'val', split)"))
