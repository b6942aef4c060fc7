"""Jobs that split, scale and window time series into training datasets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationcast import operators as op
from stationcast.networks import EXPORT_FEATURES, READING_FEATURES, SPLITS
from stationcast.operators.tensors import tensor_length, tensor_rows, unpack_row
from stationcast.plans.export import ExportPlan
from stationcast.plans.readings import ReadingsPlan, holdout_series
from stationcast.plans.specs import (
    AIR,
    FOUR,
    NEXT_HOUR,
    NEXT_HOUR_VALIDATION,
    TEMPERATURE,
)
from stationcast.session import run_concurrently
from stationcast.sources.readings import read_readings
from stationcast.storage import Folder, output_folder

WINDOW_KEY = ("station", "split", "window_id")

# Adjacent windows overlap, so zstd compresses them well in plain-encoded pages. The rows are wide,
# so small row groups limit the size of a reader's batches.
_TENSOR_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled#x": "false",
    "parquet.column.statistics.enabled#x.list.element.list.element": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.block.row.count.limit": "1024",
}


def split_chronological(spark: SparkSession, source: str) -> DataFrame:
    """Number each export station's rows chronologically and split them 70/20/10."""
    return op.split_chronological(ExportPlan(spark, source, measures=()).hourly).select(
        "station", "ts", "pos", "split"
    )


def split_holdout(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Prepare the next-hour dataset: pivot without imputation, add the wind vector and hold out the last 10%."""
    series = holdout_series(read_readings(spark, source))
    return series.select(
        "station", "ts", "pos", "split", *NEXT_HOUR.targets, *NEXT_HOUR.features
    )


def split_within_holdout(spark: SparkSession, source: str) -> DataFrame:
    """Exclude each export station's last 10% as a holdout set, and split the rest 70/20/10 for tuning."""
    outer_split = op.split_holdout(ExportPlan(spark, source, measures=()).hourly)
    inner_split = op.split_chronological(outer_split.filter("split = 'train'"))
    return inner_split.select("station", "ts", "split", "split_pos", "split_rows")


def fit_scaler(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the training-set mean and standard deviation per export station and feature. Writes ``scaler``."""
    return (output_folder(spark, output) / "scaler").write(
        ExportPlan(spark, source).scaler.table()
    )


def _write_scaled(
    plan: ExportPlan | ReadingsPlan, features: Sequence[str], folder: Folder
) -> DataFrame:
    scaled = plan.scaled.select("station", "ts", "split", *features)
    written_df, _ = run_concurrently(
        folder.spark,
        lambda: (folder / "scaled").write(scaled),
        lambda: (folder / "scaler").write(plan.scaler.table()),
    )
    return written_df


def standardize_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Standardize the export features in all splits using training statistics. Writes ``scaled`` and ``scaler``."""
    return _write_scaled(
        ExportPlan(spark, source), EXPORT_FEATURES, output_folder(spark, output)
    )


def standardize_readings(
    spark: SparkSession, source: str | Sequence[str], output: str | None = None
) -> DataFrame:
    """Split the readings series 70/20/10 and standardize its 13 model features. Writes ``scaled`` and ``scaler``."""
    return _write_scaled(
        ReadingsPlan(spark, source), READING_FEATURES, output_folder(spark, output)
    )


def window_index(spark: SparkSession, source: str) -> DataFrame:
    """Index the export's windows (120 history + 12 horizon rows), flagging those with nulls or missing hours."""
    return op.index_windows(ExportPlan(spark, source).scaled, AIR)


def window_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each export station's rows, usable features and windows per split."""
    return op.dataset_shape(ExportPlan(spark, source).scaled, AIR)


def multi_target_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    features: Sequence[str] = FOUR.features,
    targets: Sequence[str] = FOUR.targets,
    nested: bool = False,
) -> DataFrame:
    """Write the export's full training tensors to ``windows``, partitioned by split, for use with any trainer.

    ``x`` is packed as big-endian doubles in row-major order, with nulls encoded as NaN. With ``nested``,
    it is an array of rows like ``y``, which is much slower.

    Returns the windows read back from storage, with each input summarized by its length and its first and last rows.
    """
    unknown_features = [
        name for name in (*features, *targets) if name not in EXPORT_FEATURES
    ]
    if unknown_features:
        raise ValueError(
            f"unknown features {unknown_features}; the export has {list(EXPORT_FEATURES)}"
        )
    scaled = ExportPlan(spark, source).scaled
    windows = op.multi_target_windows(
        scaled, features, targets, FOUR.history, FOUR.horizon, packed=not nested
    )
    windows = windows.select(*WINDOW_KEY, "anchor_ts", "x", "y")
    folder = output_folder(spark, output) / "windows"

    # Write each split separately, because a partitioned write would sort the assembled tensors.
    def write_split(split: str) -> None:
        (folder / f"split={split}").write(
            windows.filter(windows.split == split).drop("split"),
            **_TENSOR_WRITE_OPTIONS,
        )

    run_concurrently(spark, *(partial(write_split, split) for split in SPLITS))
    if nested:
        length, first_row, last_row = "size(x)", "element_at(x, 1)", "element_at(x, -1)"
    else:
        width = len(features)
        length = tensor_length("x", width)
        first_row, last_row = (
            unpack_row(tensor_rows("x", width, index), width)
            for index in ("0", f"{length} - 1")
        )
    return (
        spark.read.schema(windows.schema)
        .parquet(folder.path)
        .selectExpr(
            *WINDOW_KEY,
            "anchor_ts",
            f"{length} AS x_rows",
            f"{first_row} AS x_first",
            f"{last_row} AS x_last",
            "y",
        )
    )


def _temperature_inputs(spark: SparkSession, source: str | Sequence[str]) -> tuple:
    scaled = ReadingsPlan(spark, source, measures=TEMPERATURE.features).scaled
    return (
        scaled,
        TEMPERATURE.features,
        "air_temp",
        TEMPERATURE.history,
        TEMPERATURE.horizon,
    )


def temperature_windows(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Build windows of 10 history rows and the next 12 temperatures from the scaled readings series."""
    return op.make_windows(*_temperature_inputs(spark, source)).select(
        *WINDOW_KEY, "anchor_ts", "x", "y"
    )


def point_windows(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Build windows of 10 history rows, labelled with the first temperature after the 12-step horizon."""
    return op.point_windows(*_temperature_inputs(spark, source)).select(
        *WINDOW_KEY, "label_ts", "x", "y"
    )


def strided_windows(
    spark: SparkSession, source: str | Sequence[str], stride: int = 2
) -> DataFrame:
    """Build downsampled windows that keep every ``stride``-th row of the history and labels."""
    return op.strided_windows(*_temperature_inputs(spark, source), stride).select(
        *WINDOW_KEY, "anchor_ts", "x", "y"
    )


def next_step_windows(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Build unscaled 24-row windows labelled with the next temperature, using the last 10% of train for validation."""
    series = holdout_series(read_readings(spark, source))
    windows = op.next_step_windows(
        series, NEXT_HOUR.features, "air_temp", NEXT_HOUR.history
    )
    return op.validation_tail(windows, NEXT_HOUR_VALIDATION).select(
        *WINDOW_KEY, "label_ts", "x", "y"
    )


def start_label_windows(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Build unscaled 24-row windows, each labelled with the temperature of its first row."""
    series = holdout_series(read_readings(spark, source))
    windows = op.start_label_windows(
        series, NEXT_HOUR.features, "air_temp", NEXT_HOUR.history
    )
    return windows.select(*WINDOW_KEY, "label_ts", "x", "y")
