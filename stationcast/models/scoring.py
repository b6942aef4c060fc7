"""Batch inference over the windows of a dataset or the rows of a window table."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions import reshape_forecast
from stationcast.functions.sql import sql_literals
from stationcast.models.base import Forecaster, JvmForecaster
from stationcast.models.dataset import Dataset, read_segments
from stationcast.operators import Scaler, WindowSpec, with_position
from stationcast.operators.columns import evaluate_once
from stationcast.operators.windows import build_segments


def _to_list_array(values: np.ndarray | pa.Array, count: int) -> pa.ListArray:
    """Split ``values`` into an Arrow array of ``count`` equal-length lists."""
    flat = (
        pa.array(values.ravel(), pa.float64(), from_pandas=True)
        if isinstance(values, np.ndarray)
        else values
    )
    return pa.ListArray.from_arrays(
        np.arange(count + 1, dtype=np.int32) * (len(flat) // count), flat
    )


def window_fields(segments: DataFrame, carry: Sequence[str] = ()) -> str:
    """Return the DDL schema of a forecast window.

    The ``ts`` and ``carry`` arrays have one element per step; the other arrays have one per step and target.
    """
    row_schema = segments.schema["rows"].dataType.elementType
    return ", ".join(
        [
            "station string, split string, window_id long, window_mae double, window_mse double",
            "scaled array<double>, prediction array<double>, actual array<double>",
            *(
                f"`{col}` array<{row_schema[col].dataType.simpleString()}>"
                for col in ("ts", *carry)
            ),
        ]
    )


def forecast_batches(
    model: Forecaster,
    carry: Sequence[str],
    labelled: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each segment's windows on an executor, yielding batches with the :func:`window_fields` schema."""
    spec = model.spec
    for segment in read_segments(batches):
        for windows in filter(len, segment.windows(spec, labelled)):
            count, label_indices = len(windows), windows.starts[:, None] + np.array(
                spec.label_offsets
            )
            scaled, (mean, std) = model.predict(windows.x).reshape(
                windows.y.shape
            ), segment.scale(spec.targets)
            yield pa.record_batch(
                {
                    "station": pa.repeat(segment["station"], count),
                    "split": pa.repeat(windows.split, count),
                    "window_id": windows.first_window + windows.starts,
                    "window_mae": np.abs(scaled - windows.y).mean(axis=(1, 2)),
                    "window_mse": np.square(scaled - windows.y).mean(axis=(1, 2)),
                    "scaled": _to_list_array(scaled, count),
                    "prediction": _to_list_array(scaled * std + mean, count),
                    "actual": _to_list_array(
                        segment.physical(spec.targets)[label_indices], count
                    ),
                    **{
                        col: _to_list_array(
                            segment.cells.field(col).take(label_indices.ravel()), count
                        )
                        for col in ("ts", *carry)
                    },
                }
            )


def _forecast_windows(
    model: Forecaster, dataset: Dataset, carry: Sequence[str], labelled: bool
) -> DataFrame:
    if isinstance(model, JvmForecaster):
        return model.transform(dataset, carry, labelled)
    segments = dataset.segments([model.spec], carry)
    return segments.mapInArrow(
        partial(forecast_batches, model, carry, labelled),
        window_fields(segments, carry),
    )


def _explode_outputs(windows: DataFrame, targets_expr: str) -> DataFrame:
    return windows.selectExpr(
        "* EXCEPT (actual)", "posexplode(actual) AS (output, actual)"
    ).selectExpr(
        "*",
        f"INT(output DIV size({targets_expr})) AS step",
        f"{targets_expr}[output % size({targets_expr})] AS target",
    )


def explode_forecasts(
    windows: DataFrame,
    targets_expr: str,
    id_cols: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Explode each window into one row per step and target.

    ``targets_expr`` is a SQL expression for the row's array of target names.
    """
    return _explode_outputs(windows, targets_expr).selectExpr(
        *id_cols,
        "split",
        "window_id",
        "step",
        "target",
        "ts[0] AS anchor_ts",
        *(f"`{col}`[step] AS `{col}`" for col in ("ts", *carry)),
        "actual",
        "prediction[output] AS prediction",
        "scaled[output] AS scaled_prediction",
        "nanvl(window_mae, NULL) AS window_mae",
        "nanvl(window_mse, NULL) AS window_mse",
    )


def backtest(
    model: Forecaster,
    dataset: Dataset,
    carry: Sequence[str] = (),
    labelled: bool = False,
    window_transform: Callable[[DataFrame], DataFrame] = lambda windows: windows,
) -> DataFrame:
    """Return one row per window, step and target, with ``prediction`` and ``actual`` in physical units.

    Windows with a null in their history or, if ``labelled``, in their labels are dropped. The
    ``carry`` columns are passed through from each step's row of the series. ``window_mae`` and
    ``window_mse`` are the scaled losses over the whole window. Tree models are scored in the JVM.
    ``window_transform`` can observe or filter the per-window forecasts before they are exploded.
    """
    windows = window_transform(_forecast_windows(model, dataset, carry, labelled))
    return explode_forecasts(
        windows, f"array({sql_literals(model.spec.targets)})", dataset.keys, carry
    )


def _common_spec(models: Iterable[Forecaster]) -> WindowSpec:
    if len(specs := {model.spec for model in models}) != 1:
        raise ValueError(f"models of one shape are needed, not {specs}")
    return specs.pop()


def _explode_named_forecasts(
    windows: DataFrame,
    spec: WindowSpec,
    key_cols: Sequence[str],
    model_names: Iterable[str],
) -> DataFrame:
    return _explode_outputs(windows, f"array({sql_literals(spec.targets)})").selectExpr(
        *key_cols,
        "step",
        "target",
        "ts[step] AS ts",
        "actual",
        *(f"`{name}`[output] AS `{name}`" for name in model_names),
    )


def backtest_side_by_side(
    models: Mapping[str, tuple[Forecaster, Dataset]], how: str = "inner"
) -> DataFrame:
    """Return one row per complete window, step and target, with ``actual`` and a forecast column named after each model.

    The models must share a window spec, and their datasets must have the same rows. Windows are joined before
    they are exploded. If ``how`` is ``left``, all of the first model's windows are kept, with nulls for any model
    that has no matching window.
    """
    spec = _common_spec(model for model, _ in models.values())
    joined = None
    join_keys = [*next(iter(models.values()))[1].keys, "split", "window_id"]
    for name, (model, dataset) in models.items():
        windows = _forecast_windows(model, dataset, (), True)
        prediction_col = F.col("prediction").alias(name)
        if joined is None:
            joined = windows.select(*join_keys, "ts", "actual", prediction_col)
        else:
            joined = joined.join(
                windows.select(*join_keys, prediction_col).hint("merge"), join_keys, how
            )
    return _explode_named_forecasts(joined, spec, join_keys, models)


def _multi_model_forecast_batches(
    models: Mapping[str, Forecaster], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for forecasts in zip(
            *(forecast_batches(model, (), True, [batch]) for model in models.values()),
            strict=True,
        ):
            shared_cols = {
                col: forecasts[0][col]
                for col in ("station", "split", "window_id", "ts", "actual")
            }
            yield pa.record_batch(
                shared_cols
                | {
                    name: windows["prediction"]
                    for name, windows in zip(models, forecasts)
                }
            )


def backtest_together(models: Mapping[str, Forecaster], dataset: Dataset) -> DataFrame:
    """Like :func:`backtest_side_by_side`, but for a single dataset, which is segmented once and needs no join."""
    spec = _common_spec(models.values())
    shared_fields = f"station string, split string, window_id long, ts array<{dict(dataset.series.dtypes)['ts']}>"
    fields = ", ".join(
        [shared_fields, *(f"`{name}` array<double>" for name in ("actual", *models))]
    )
    windows = dataset.segments([spec]).mapInArrow(
        partial(_multi_model_forecast_batches, dict(models)), fields
    )
    return _explode_named_forecasts(
        windows, spec, [*dataset.keys, "split", "window_id"], models
    )


def _issue_forecast_batches(
    model: Forecaster, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    spec = model.spec
    for segment in read_segments(batches):
        x, is_complete = segment.histories(spec)
        if count := int(is_complete.sum()):
            mean, std = segment.scale(spec.targets)
            scaled = model.predict(x)[is_complete].reshape(count, -1, len(spec.targets))
            yield pa.record_batch(
                {
                    "station": pa.repeat(segment["station"], count),
                    "issued_ts": segment.cells.field("ts")[spec.history - 1 :].filter(
                        is_complete
                    ),
                    "predictions": _to_list_array(scaled * std + mean, count),
                }
            )


def issue_forecasts(
    model: Forecaster, series: DataFrame, scaler: Scaler, numbered: bool = False
) -> DataFrame:
    """Issue a forecast at every row that ends a null-free history, regardless of splits and later rows.

    ``predictions`` are in physical units, ordered by step and then by target.
    """
    spec = model.spec
    single_split_cols = {
        "split": F.lit("all"),
        "split_pos": F.col("pos"),
        "split_rows": F.col("n_rows"),
    }
    indexed_df = with_position(series, numbered=numbered).withColumns(single_split_cols)
    segments = build_segments(indexed_df, spec.features, spec.history - 1).where(
        f"size(rows) >= {spec.history}"
    )
    return scaler.attach(segments, spec.columns, F.col("first_window")).mapInArrow(
        partial(_issue_forecast_batches, model),
        "station string, issued_ts timestamp_ntz, predictions array<double>",
    )


def predict_windows(model: Forecaster, windows: DataFrame) -> DataFrame:
    """Add a scaled ``forecast`` column, indexed by step and target, and drop windows with a null in ``x``."""
    spec = model.spec

    @F.arrow_udf("array<double>")
    def predict(x: pa.Array) -> pa.Array:
        values = x.flatten().flatten().to_numpy(zero_copy_only=False)
        inputs = values.reshape(len(x), len(spec.history_offsets), len(spec.features))
        forecast = model.predict(np.nan_to_num(inputs))
        return pc.if_else(
            np.isfinite(inputs).all(axis=(1, 2)), _to_list_array(forecast, len(x)), None
        )

    # Filtering nulls first with a higher-order function would disable codegen for the stage that builds the windows.
    return (
        evaluate_once(windows, "forecast", predict("x"))
        .where("forecast IS NOT NULL")
        .withColumn(
            "forecast",
            reshape_forecast("forecast", len(spec.label_offsets), len(spec.targets)),
        )
    )
