"""DataFrame transformations that operate on any number of time series at once.

A *series* DataFrame has key columns (``station`` by default; none for a single series), a wall-clock
timestamp ``ts`` in whole seconds, and measure columns. The keys and timestamp are non-null and together
uniquely identify a row, which ``as_series`` validates. No operator depends on row order or loads a
series of unchecked size into a single task.

Operators that read their input or an aggregate of it twice (ordering, gap filling, scaling, binning)
materialize it in scratch storage, so they trigger Spark jobs eagerly when called.
"""

from stationcast.operators.columns import (
    as_series,
    cast_measures,
    drop_columns,
    fill_constant,
    filter_station,
    keep_latest,
    rename_positional,
    replace_value,
    select_features,
    select_targets,
    sentinel_to_null,
)
from stationcast.operators.features import day_cycle, wind_vector, year_cycle
from stationcast.operators.gaps import find_gaps, interpolate_time
from stationcast.operators.lookup import attach_stats
from stationcast.operators.ordering import (
    head_rows,
    sort_by_time,
    tail_rows,
    with_position,
)
from stationcast.operators.resample import resample_hourly
from stationcast.operators.reshape import (
    find_measures,
    melt_series,
    pivot_many,
    pivot_mean,
    pivot_mean_units,
    union_periods,
)
from stationcast.operators.run_logs import (
    compare_settings,
    final_epoch,
    find_overfitting,
    standing_epochs,
)
from stationcast.operators.scaling import Scaler, destandardize, fit_scaler, standardize
from stationcast.operators.splits import (
    split_chronological,
    split_holdout,
    validation_tail,
)
from stationcast.operators.windows import (
    WindowSpec,
    cut_windows,
    dataset_shape,
    explode_window,
    index_windows,
    latest_windows,
    make_windows,
    multi_target_windows,
    next_step_windows,
    point_windows,
    slice_windows,
    start_label_windows,
    strided_windows,
)

__all__ = [
    "Scaler",
    "WindowSpec",
    "as_series",
    "attach_stats",
    "cast_measures",
    "compare_settings",
    "cut_windows",
    "dataset_shape",
    "day_cycle",
    "destandardize",
    "drop_columns",
    "explode_window",
    "fill_constant",
    "filter_station",
    "final_epoch",
    "find_gaps",
    "find_measures",
    "find_overfitting",
    "fit_scaler",
    "head_rows",
    "index_windows",
    "interpolate_time",
    "keep_latest",
    "latest_windows",
    "make_windows",
    "melt_series",
    "multi_target_windows",
    "next_step_windows",
    "pivot_many",
    "pivot_mean",
    "pivot_mean_units",
    "point_windows",
    "rename_positional",
    "replace_value",
    "resample_hourly",
    "select_features",
    "select_targets",
    "sentinel_to_null",
    "slice_windows",
    "sort_by_time",
    "split_chronological",
    "split_holdout",
    "standardize",
    "standing_epochs",
    "start_label_windows",
    "strided_windows",
    "tail_rows",
    "union_periods",
    "validation_tail",
    "wind_vector",
    "with_position",
    "year_cycle",
]
