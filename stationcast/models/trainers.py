"""Per-station training with a custom trainer that takes all of a station's windows and returns a serialized model."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from hashlib import sha256
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.models.dataset import Dataset, Windows, read_segments
from stationcast.models.kinds import MODEL_FIELDS, to_record
from stationcast.operators import WindowSpec
from stationcast.session import arrow_schema
from stationcast.storage import materialize

MAX_MODEL_BYTES = 256 << 20

_TRAINED_FIELDS = f"station string, train_windows long, {MODEL_FIELDS}"


@dataclass(frozen=True)
class BytesForecaster:
    """A model stored as opaque bytes that only its ``predictor`` can deserialize."""

    spec: WindowSpec
    kind: str
    content: bytes
    predictor: Callable[[bytes, np.ndarray], np.ndarray]

    def __repr__(self) -> str:
        return f"BytesForecaster({self.spec}, {self.kind!r}, checksum={sha256(self.content).hexdigest()[:16]})"

    def to_record(self) -> dict:
        return {"kind": self.kind, "content": self.content}

    def predict(self, x: np.ndarray) -> np.ndarray:
        forecast = np.asarray(self.predictor(self.content, x), float)
        if forecast.size != len(x) * self.spec.n_outputs:
            raise ValueError(
                f"{self.kind} gave {forecast.shape} for {len(x)} windows of {self.spec.n_outputs} outputs"
            )
        return forecast.reshape(len(x), -1)


@dataclass(frozen=True)
class Trainer:
    """A custom learning algorithm, defined by two functions that run on the executors and should be deterministic.

    ``train(x, y)`` receives all complete training windows of one station, scaled and in time order. ``x`` has shape
    (windows, rows, features) and ``y`` has shape (windows, steps, targets); both may be read-only views. It returns
    the model as bytes, which ``predict(content, x)`` uses to produce forecasts shaped like ``y``. All of a station's
    windows are loaded into one task, so ``most_windows`` limits their number, counting incomplete windows too.
    """

    kind: str
    spec: WindowSpec
    train: Callable[[np.ndarray, np.ndarray], bytes]
    predict: Callable[[bytes, np.ndarray], np.ndarray]
    most_windows: int = 1 << 18

    def load(self, spec: WindowSpec, record: dict) -> BytesForecaster:
        """Load a model from its record. Use this as the loader for ``register_kind`` or ``backtest_per_series``."""
        return BytesForecaster(spec, self.kind, bytes(record["content"]), self.predict)


def _concat_windows(parts: Iterable[Windows]) -> Windows | None:
    """Concatenate the segments' windows over a single copy of their rows. They remain views if no window is missing."""
    parts = sorted(filter(len, parts), key=lambda part: part.first_window)
    if not parts:
        return None
    first = parts[0]
    n_rows = parts[-1].first_window + len(parts[-1].rows)
    rows = np.zeros((n_rows, first.rows.shape[1]))
    label_rows = np.zeros((n_rows, first.label_rows.shape[1]))
    for part in parts:
        row_slice = slice(part.first_window, part.first_window + len(part.rows))
        rows[row_slice], label_rows[row_slice] = part.rows, part.label_rows
    starts = np.concatenate([part.first_window + part.starts for part in parts])
    return replace(
        first, first_window=0, rows=rows, label_rows=label_rows, starts=starts
    )


def _train_station(trainer: Trainer, segments: pa.Table) -> list[dict]:
    parts = (
        part
        for segment in read_segments(segments.to_batches())
        for part in segment.windows(trainer.spec)
    )
    windows = _concat_windows(part for part in parts if part.split == "train")
    if windows is None:
        return []
    try:
        content = trainer.train(windows.x, windows.y)
        if not isinstance(content, bytes) or len(content) > MAX_MODEL_BYTES:
            raise ValueError(
                f"a trainer must return bytes, at most {MAX_MODEL_BYTES} of them"
            )
    except Exception as error:
        error.add_note(
            f"while {trainer.kind} was trained on station {windows.station!r}"
        )
        raise
    model = trainer.load(trainer.spec, {"content": content})
    return [
        {"station": windows.station, "train_windows": len(windows), **to_record(model)}
    ]


def train_per_series(
    dataset: Dataset, trainer: Trainer, oversized: Literal["fail", "report"] = "fail"
) -> DataFrame:
    """Return one row per station with its count of complete ``train_windows`` and its model, or the ``reason`` it has none.

    Station data is never truncated. A station that exceeds the trainer's window limit fails the whole call before
    training starts or, with ``oversized="report"``, gets the reason ``too_many_windows``. Such a station can still
    be fitted with distributed training, using ``fit_per_series`` or ``fit_trees``.
    """
    if oversized not in ("fail", "report"):
        raise ValueError(
            f"an oversized station can 'fail' or be a 'report', not {oversized!r}"
        )
    n_windows = F.when(
        F.col("split") == "train", F.col("split_rows") - trainer.spec.reach
    )
    window_counts = materialize(
        dataset.series.filter("split_pos = 0")
        .groupBy("station")
        .agg(F.max(n_windows).alias("size"))
    )
    is_oversized = F.col("size") > trainer.most_windows
    if oversized == "fail" and (
        largest := window_counts.filter(is_oversized)
        .orderBy(F.desc("size"), "station")
        .first()
    ):
        raise ValueError(
            f"station {largest.station!r} has {largest.size} train windows, but {trainer.kind} takes {trainer.most_windows}"
        )
    schema = arrow_schema(_TRAINED_FIELDS)
    models = (
        replace(
            dataset, series=dataset.series.filter(n_windows <= trainer.most_windows)
        )
        .segments([trainer.spec])
        .groupBy("station")
        .applyInArrow(
            lambda segments: pa.Table.from_pylist(
                _train_station(trainer, segments), schema
            ),
            _TRAINED_FIELDS,
        )
    )
    reason = F.when(is_oversized, "too_many_windows").when(
        F.col("kind").isNull(), "no_complete_train_window"
    )
    return (
        window_counts.join(models, "station", "left")
        .withColumn("reason", reason)
        .drop("size")
        .fillna({"train_windows": 0})
    )
