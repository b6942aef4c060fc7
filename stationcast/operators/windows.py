"""Row-based sliding windows of history and labels. Windows never cross a dataset split boundary.

Each split is divided by row position into *segments* of bounded length. Each segment overlaps
the next by enough rows to complete its last window. Only rows are shuffled; the windows, which
are about ``history`` times larger, are sliced from the segments after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.functions.sql import to_columns, hours_between, sql_literals, names
from stationcast.networks import SPLITS, STATION
from stationcast.operators.columns import (
    require_columns,
    select_features,
    select_targets,
)
from stationcast.operators.ordering import tail_rows
from stationcast.operators.tensors import (
    pack_row,
    stack_rows,
    tensor_layout,
    tensor_rows,
)
from stationcast.session import limit_codegen_method_size

SEGMENT_WINDOWS = 2048


@dataclass(frozen=True)
class WindowSpec:
    """The rows and columns of a sliding window. Window ``w`` starts at row ``w`` of its split.

    ``label`` selects the label rows: the ``horizon`` rows after the history (``steps``), the row
    after the horizon (``point``), the row after the history (``next``) or the first row of the
    history (``start``). ``stride`` downsamples history and labels; windows still advance by one row.
    """

    features: tuple[str, ...]
    targets: tuple[str, ...]
    history: int
    horizon: int = 1
    stride: int = 1
    label: Literal["steps", "point", "next", "start"] = "steps"

    def __post_init__(self):
        if (
            min(
                len(self.features),
                len(self.targets),
                self.history,
                self.horizon,
                self.stride,
            )
            < 1
        ):
            raise ValueError(
                f"a window needs features, targets and sizes of at least 1: {self}"
            )
        if self.label not in ("steps", "point", "next", "start"):
            raise ValueError(f"unknown kind of label {self.label!r}")

    @property
    def reach(self) -> int:
        """Lookahead: window ``w`` exists if row ``w + reach`` does. ``steps`` leaves a split's last row unused."""
        return self.history + (self.horizon if self.label in ("steps", "point") else 0)

    @property
    def history_offsets(self) -> range:
        return range(0, self.history, self.stride)

    @property
    def label_offsets(self) -> range:
        if self.label == "steps":
            return range(self.history, self.reach, self.stride)
        offset = 0 if self.label == "start" else self.reach
        return range(offset, offset + 1)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.features + self.targets))

    @property
    def n_inputs(self) -> int:
        return len(self.history_offsets) * len(self.features)

    @property
    def n_outputs(self) -> int:
        return len(self.label_offsets) * len(self.targets)


def _assign_overlapping_segments(df: DataFrame, overlap: int, size: int) -> DataFrame:
    """Add the segment key ``first_window``, duplicating rows that belong to two segments."""
    size = max(size, overlap)
    segment_start = f"split_pos - split_pos % {size}"
    in_overlap = f"split_pos >= {size} AND split_pos % {size} < {overlap}"
    return df.selectExpr(
        "*",
        f"explode(IF({in_overlap}, array({segment_start} - {size}, {segment_start}), array({segment_start}))) AS first_window",
    )


def build_segments(
    df: DataFrame,
    cols: Sequence[str],
    overlap: int,
    keys: Sequence[str] = STATION,
    size: int = SEGMENT_WINDOWS,
    partitions: int | None = None,
) -> DataFrame:
    """Return one row per segment, with its timestamps and ``cols`` collected into the sorted array ``rows``.

    This takes a single shuffle, into ``partitions`` partitions if specified.
    """
    require_columns(df, cols)
    # Whole-stage codegen fuses feature derivation, splitting and segment assignment into one method.
    limit_codegen_method_size(df.sparkSession)
    rows = _assign_overlapping_segments(df, overlap, size)
    segment_keys = [*keys, "split", "split_rows", "first_window"]
    rows = rows if partitions is None else rows.repartition(partitions, *segment_keys)
    return rows.groupBy(*segment_keys).agg(
        F.expr(
            f"sort_array(collect_list(struct(split_pos, ts, {names(cols)}))) AS rows"
        )
    )


def _select_offsets(array: str, offsets: range) -> str:
    if offsets.step == 1:
        return f"slice({array}, start + {offsets.start + 1}, {len(offsets)})"
    return f"array({', '.join(f'{array}[start + {offset}]' for offset in offsets)})"


def _window_inputs(spec: WindowSpec, packed: bool) -> Column:
    """Slice a window's inputs ``x`` from its segment's ``xs``."""
    offsets = spec.history_offsets
    if not packed:
        return F.expr(f"{_select_offsets('xs', offsets)} AS x")
    runs = (
        [(0, len(offsets))]
        if offsets.step == 1
        else [(offset, 1) for offset in offsets]
    )
    slices = (
        tensor_rows("xs", len(spec.features), f"start + {first}", count)
        for first, count in runs
    )
    return F.expr(" || ".join(slices)).alias(
        "x", metadata=tensor_layout(len(offsets), spec.features)
    )


def cut_windows(
    df: DataFrame,
    spec: WindowSpec,
    keys: Sequence[str] = STATION,
    squeeze: bool = False,
    size: int = SEGMENT_WINDOWS,
    packed: bool = False,
) -> DataFrame:
    """Return one row per window with inputs ``x``, labels ``y`` and their timestamps. Nulls are preserved.

    ``y`` has one element per step, or is the element itself for a single-row label. Each element is an
    array of the targets or, with ``squeeze``, the single target's value. With ``packed``, ``x`` is a
    packed tensor instead of nested arrays, which is much faster to write.
    """
    rows = select_targets(
        select_features(df, spec.features), spec.targets[0] if squeeze else spec.targets
    )
    rows = rows.withColumn("x", F.expr(pack_row(spec.features))) if packed else rows
    labels = spec.label_offsets
    xs = stack_rows("rows.x") if packed else "rows.x"
    return (
        build_segments(rows, ["x", "y"], spec.reach, keys, size)
        .selectExpr(
            "*",
            "rows[0].split_pos AS origin",
            "rows.ts AS times",
            f"{xs} AS xs",
            "rows.y AS ys",
        )
        .filter(f"size(times) > {spec.reach}")
        .selectExpr(
            "*", f"explode(sequence(0, size(times) - {spec.reach + 1})) AS start"
        )
        .select(
            *keys,
            "split",
            *to_columns(
                "origin + start AS window_id",
                f"split_rows - {spec.reach} AS n_windows",
                f"times[start + {spec.history}] AS anchor_ts",
                f"times[start + {labels.start}] AS label_ts",
                f"{_select_offsets('times', spec.history_offsets)} AS x_ts",
                f"{_select_offsets('times', labels)} AS y_ts",
            ),
            _window_inputs(spec, packed),
            F.expr(
                f"{_select_offsets('ys', labels) if spec.label == 'steps' else f'ys[start + {labels.start}]'} AS y"
            ),
        )
    )


def _windows(
    df: DataFrame,
    features: Sequence[str],
    targets: str | Sequence[str],
    keys,
    packed: bool = False,
    **spec_kwargs,
) -> DataFrame:
    single_target = isinstance(targets, str)
    spec = WindowSpec(
        tuple(features), (targets,) if single_target else tuple(targets), **spec_kwargs
    )
    return cut_windows(df, spec, keys, squeeze=single_target, packed=packed).drop(
        "x_ts", "y_ts"
    )


def make_windows(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    history: int,
    horizon: int,
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Build windows labelled with the next ``horizon`` values of one target."""
    return _windows(df, features, target, keys, history=history, horizon=horizon)


def multi_target_windows(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    history: int,
    horizon: int,
    keys: Sequence[str] = STATION,
    packed: bool = False,
) -> DataFrame:
    """Build windows labelled with ``horizon`` rows of multiple targets, optionally with ``packed`` tensor inputs."""
    return _windows(
        df, features, tuple(targets), keys, packed, history=history, horizon=horizon
    )


def point_windows(
    df: DataFrame,
    features: Sequence[str],
    targets: str | Sequence[str],
    history: int,
    horizon: int,
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Build windows labelled with the first row after the horizon."""
    return _windows(
        df, features, targets, keys, history=history, horizon=horizon, label="point"
    )


def strided_windows(
    df: DataFrame,
    features: Sequence[str],
    targets: str | Sequence[str],
    history: int,
    horizon: int,
    stride: int,
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Build windows with history and labels downsampled to every ``stride``-th row."""
    return _windows(
        df, features, targets, keys, history=history, horizon=horizon, stride=stride
    )


def next_step_windows(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    history: int = 24,
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Build windows labelled with the first row after the history."""
    return _windows(df, features, target, keys, history=history, label="next")


def start_label_windows(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    history: int = 24,
    keys: Sequence[str] = STATION,
) -> DataFrame:
    """Build windows labelled with the first row of the history."""
    return _windows(df, features, target, keys, history=history, label="start")


def latest_windows(
    df: DataFrame,
    spec: WindowSpec,
    keys: Sequence[str] = STATION,
    numbered: bool = False,
) -> DataFrame:
    """Return the last ``history`` rows of each series as ``x``, with ``last_ts``. Shorter series are dropped."""
    tails = (
        select_features(tail_rows(df, spec.history, keys, numbered), spec.features)
        .groupBy(*keys)
        .agg(
            *to_columns(
                "max(ts) AS last_ts",
                "sort_array(collect_list(struct(pos, x))).x AS xs",
                "0 AS start",
            )
        )
        .filter(f"size(xs) = {spec.history}")
    )
    return tails.select(
        *keys, "last_ts", F.expr(f"{_select_offsets('xs', spec.history_offsets)} AS x")
    )


def slice_windows(windows: DataFrame, start: int, stop: int) -> DataFrame:
    """Filter to the windows with ``start <= window_id < stop`` in every series and split."""
    return windows.filter(f"window_id >= {start:d} AND window_id < {stop:d}")


def explode_window(
    windows: DataFrame, col: str, channels: Sequence[str], channel_col: str = "target"
) -> DataFrame:
    """Explode a nested array into one ``value`` row per ``step`` and channel (``channel_col``)."""
    return (
        windows.selectExpr(
            f"* EXCEPT (`{col}`)", f"posexplode(`{col}`) AS (step, _entry)"
        )
        .selectExpr("* EXCEPT (_entry)", "posexplode(_entry) AS (_channel, value)")
        .selectExpr(
            "* EXCEPT (_channel)",
            f"array({sql_literals(channels)})[_channel] AS `{channel_col}`",
        )
    )


def index_windows(
    df: DataFrame,
    spec: WindowSpec,
    keys: Sequence[str] = STATION,
    size: int = SEGMENT_WINDOWS,
) -> DataFrame:
    """Return only each window's metadata: timestamps, number of missing hours and whether it is free of nulls."""
    require_columns(df, spec.columns)
    any_null = " OR ".join(f"`{col}` IS NULL" for col in spec.columns)
    flagged = df.select(
        *keys,
        "split",
        "split_pos",
        "split_rows",
        "ts",
        F.expr(f"IF({any_null}, split_pos, -1) AS hole"),
    )
    over_clause = (
        f"PARTITION BY {names([*keys, 'split', 'first_window'])} ORDER BY split_pos"
    )
    window_bounds = _assign_overlapping_segments(flagged, spec.reach, size).select(
        *keys,
        "split",
        *to_columns(
            f"split_pos - {spec.reach} AS window_id",
            f"lag(ts, {spec.reach}) OVER ({over_clause}) AS first_ts",
            f"lag(ts, {spec.reach - spec.history}) OVER ({over_clause}) AS anchor_ts",
            f"lag(ts, 1) OVER ({over_clause}) AS last_ts",
            f"max(hole) OVER ({over_clause} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_hole",
        ),
    )
    return window_bounds.filter("first_ts IS NOT NULL").selectExpr(
        "* EXCEPT (last_hole)",
        f"{hours_between('first_ts', 'last_ts')} - {spec.reach - 1} AS absent_hours",
        "last_hole < window_id AS complete",
    )


def dataset_shape(
    df: DataFrame, spec: WindowSpec, keys: Sequence[str] = STATION
) -> DataFrame:
    """Return the time range and row, usable feature and window counts per series and split, including empty splits."""
    usable_count = " + ".join(f"INT(count(`{col}`) > 0)" for col in spec.features)
    row_stats = df.groupBy(*keys, "split").agg(
        *to_columns(
            "count(*) AS n_rows",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
            f"{usable_count} AS usable_features",
        )
    )
    padded = row_stats.selectExpr(
        "* EXCEPT (split)",
        f"explode(array({sql_literals(SPLITS)})) AS split",
        "split AS own_split",
    )
    window_stats = (
        index_windows(df, spec, keys)
        .groupBy(*keys, "split")
        .agg(
            *to_columns(
                "count(*) AS windows",
                "count_if(complete) AS complete_windows",
                "split AS own_split",
            )
        )
    )

    def select_stat(col: str, default: str) -> str:
        return (
            f"coalesce(max({col}) FILTER (WHERE split = own_split), {default}) AS {col}"
        )

    return (
        padded.unionByName(window_stats, allowMissingColumns=True)
        .groupBy(*keys, "split")
        .agg(
            *to_columns(
                select_stat("n_rows", "0"),
                select_stat("first_ts", "NULL"),
                select_stat("last_ts", "NULL"),
            ),
            *to_columns(
                select_stat("usable_features", "0"),
                select_stat("windows", "0"),
                select_stat("complete_windows", "0"),
            ),
        )
    )
