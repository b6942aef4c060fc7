"""Feature importance by ablation: a forecaster's error when each feature is replaced with its training mean."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationcast.functions.sql import to_columns
from stationcast.models.base import Forecaster
from stationcast.models.dataset import Dataset, Windows, read_segments
from stationcast.operators import union_periods
from stationcast.session import arrow_schema, create_small_df

_KEY = ("model_name", "target", "feature")
_SUM_FIELDS = "model_name string, target string, feature string, windows long, error double, error_without double"


def _sum_window_mae(model: Forecaster, windows: Windows) -> np.ndarray:
    """Sum the per-window mean absolute error for each target."""
    return (
        np.abs(model.predict(windows.x).reshape(windows.y.shape) - windows.y)
        .mean(axis=1)
        .sum(axis=0)
    )


def _compute_ablations(
    name: str, model: Forecaster, windows: Windows
) -> Iterator[tuple]:
    spec = model.spec
    baseline = _sum_window_mae(model, windows)
    for feature in spec.features:
        ablated = _sum_window_mae(
            model,
            replace(
                windows, rows=windows.rows * [col != feature for col in spec.features]
            ),
        )
        for target, *errors in zip(spec.targets, baseline, ablated):
            yield name, target, feature, len(windows), *errors


def _sum_ablation_batches(
    models: Mapping[str, Forecaster],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for segment in read_segments(batches):
        parts = (
            (name, model, part)
            for name, model in models.items()
            for part in segment.windows(model.spec)
        )
        rows = (
            row
            for name, model, part in parts
            if len(part)
            for row in _compute_ablations(name, model, part)
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )


def feature_importance(
    dataset: Dataset, batches: Iterable[Mapping[str, Forecaster]]
) -> DataFrame:
    """Compute the scaled ``mae``, the ablated ``mae_without`` and their difference per model, target and feature.

    Both metrics use the same complete ``windows`` and are null if there are none. Models are not retrained and labels
    are unchanged. One pass per batch covers all its models, of any kind, and all features, shuffling only partial sums.
    """
    spark = dataset.series.sparkSession
    partial_dfs = [create_small_df(spark, [], _SUM_FIELDS)]
    for models in batches:
        specs = [model.spec for model in models.values()]
        keys = (
            key
            for name, spec in zip(models, specs)
            for key in product([name], spec.targets, spec.features)
        )
        sum_errors = partial(
            _sum_ablation_batches, dict(models), arrow_schema(_SUM_FIELDS)
        )
        partial_dfs.append(
            create_small_df(spark, [(*key, 0, 0.0, 0.0) for key in keys], _SUM_FIELDS)
        )
        partial_dfs.append(dataset.segments(specs).mapInArrow(sum_errors, _SUM_FIELDS))
    mae_exprs = (
        f"try_divide(sum(error{suffix}), sum(windows)) AS mae{suffix}"
        for suffix in ("", "_without")
    )
    mae_df = (
        union_periods(partial_dfs)
        .groupBy(*_KEY)
        .agg(*to_columns("sum(windows) AS windows", *mae_exprs))
    )
    return mae_df.selectExpr("*", "mae_without - mae AS importance")
