"""Model input for a split time series: Spark groups it into segments, and tasks read those as sliding windows.

Windows overlap almost entirely, so they are never shuffled, stored or even copied; they are
strided NumPy views of a segment's rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationcast.functions.sql import literal, sql_literals
from stationcast.networks import STATION
from stationcast.operators import Scaler, WindowSpec
from stationcast.operators.columns import fingerprint
from stationcast.operators.windows import SEGMENT_WINDOWS, build_segments
from stationcast.session import limit_arrow_batches


@dataclass(frozen=True)
class Dataset:
    """A split ``series`` in physical units, and the ``scaler`` that standardizes it for models.

    Without a ``station`` column, the data is treated as a single series. If there is no validation split,
    the last ``validation_tail`` fraction of the training windows can be held out instead.
    """

    series: DataFrame
    scaler: Scaler | None = None
    validation_tail: float = 0.0
    segment_windows: int = SEGMENT_WINDOWS
    derivation: tuple[DataFrame, DataFrame] | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        return STATION if "station" in self.series.columns else ()

    def only(self, *splits: str) -> Dataset:
        return replace(
            self, series=self.series.filter(f"split IN ({sql_literals(splits)})")
        )

    def derived_from(self, source_df: DataFrame) -> Dataset:
        """Fingerprint this exact series by its source rows, since floating-point means vary slightly between runs."""
        return replace(self, derivation=(self.series, source_df))

    def size_and_identity(self, columns: Sequence[str]) -> tuple[int, str]:
        """Return the row count and a fingerprint that changes whenever the input to a model of ``columns`` does."""
        if self.derivation is not None and self.derivation[0] is self.series:
            n_rows = self.series.count()
            digest = fingerprint(self.derivation[1])[1]
        else:
            n_rows, digest = fingerprint(
                self.series.select(*self.keys, "ts", "split", *columns)
            )
        return (
            n_rows,
            f"{digest} {self.scaler and self.scaler.identity()} {self.validation_tail} {self.segment_windows}",
        )

    def segments(
        self,
        specs: Sequence[WindowSpec],
        carry: Sequence[str] = (),
        partitions: int | None = None,
    ) -> DataFrame:
        """Build segments covering all ``specs``, with per-station scaling statistics and the ``carry`` columns."""
        limit_arrow_batches(self.series.sparkSession)
        columns = list(dict.fromkeys(col for spec in specs for col in spec.columns))
        reaches = [spec.reach for spec in specs]
        size = max(self.segment_windows, *reaches)
        retained_fraction = (
            f"IF(split = 'train', {literal(1 - self.validation_tail)}, 1D)"
        )
        null_station = [] if self.keys else ["STRING(NULL) AS station"]
        segments = (
            build_segments(
                self.series,
                [*columns, *carry],
                max(reaches),
                self.keys,
                size,
                partitions,
            )
            .filter(f"first_window + {min(reaches)} < split_rows")
            .selectExpr(
                "*",
                f"{size} AS max_windows",
                f"{retained_fraction} AS kept_share",
                *null_station,
            )
        )
        return (
            segments
            if self.scaler is None
            else self.scaler.attach(segments, columns, F.col("first_window"))
        )


def _sliding_windows(rows: np.ndarray, offsets: range) -> np.ndarray:
    """Return a view of the rows at ``offsets`` from every possible start, with shape (start, offset, column)."""
    spans = sliding_window_view(
        rows[offsets.start :], offsets.stop - offsets.start, axis=0
    )
    return spans.swapaxes(1, 2)[:, :: offsets.step]


def _non_null_window_mask(rows: np.ndarray, offsets: range, count: int) -> np.ndarray:
    is_finite = np.isfinite(rows).all(axis=1, keepdims=True)
    return (
        np.ones(count, bool)
        if is_finite.all()
        else _sliding_windows(is_finite, offsets)[:count].all(axis=(1, 2))
    )


@dataclass(frozen=True)
class Windows:
    """The valid windows of one segment, in scaled units.

    ``rows`` and ``label_rows`` hold the segment's features and targets, one row per timestamp. ``starts``
    holds the start index of each valid window, and ``dropped`` counts the windows excluded for nulls.
    Learners use ``notes`` to cache results computed for these specific windows.
    """

    spec: WindowSpec
    station: str | None
    split: str
    first_window: int
    rows: np.ndarray
    label_rows: np.ndarray
    starts: np.ndarray
    dropped: int
    notes: dict[str, np.ndarray] = field(default_factory=dict, init=False, repr=False)

    def __len__(self) -> int:
        return len(self.starts)

    @classmethod
    def joined(cls, parts: Sequence[Windows]) -> Windows:
        """Concatenate the windows of several segments from the same split into one segment with no station."""
        included = [*filter(len, parts)] or parts[:1]
        dropped = sum(part.dropped for part in parts)
        offsets = np.cumsum([0, *(len(part.rows) for part in included)])
        starts = np.concatenate(
            [part.starts + offset for part, offset in zip(included, offsets)]
        )
        rows = np.vstack([part.rows for part in included])
        labels = np.vstack([part.label_rows for part in included])
        return cls(
            parts[0].spec, None, parts[0].split, 0, rows, labels, starts, dropped
        )

    def plain(self) -> dict:
        """Return the fields as a dict, omitting the spec, and also the labels if every target is a feature."""
        omitted = (
            ("spec", "label_rows")
            if set(self.spec.targets) <= set(self.spec.features)
            else ("spec",)
        )
        return {
            name: value for name, value in vars(self).items() if name not in omitted
        }

    @classmethod
    def from_plain(
        cls, spec: WindowSpec, notes: dict[str, np.ndarray], **fields
    ) -> Windows:
        if "label_rows" not in fields:
            fields["label_rows"] = fields["rows"][
                :, [spec.features.index(target) for target in spec.targets]
            ]
        windows = cls(spec, **fields)
        windows.notes.update(notes)
        return windows

    @property
    def _usable(self) -> slice | np.ndarray:
        """``starts`` as an index. Consecutive starts become a slice to avoid a copy."""
        is_contiguous = (
            len(self) > 0 and self.starts[-1] - self.starts[0] == len(self) - 1
        )
        return (
            slice(self.starts[0], self.starts[-1] + 1) if is_contiguous else self.starts
        )

    @property
    def x(self) -> np.ndarray:
        """The inputs, with shape (window, history row, feature)."""
        return _sliding_windows(
            np.ascontiguousarray(self.rows), self.spec.history_offsets
        )[self._usable]

    @property
    def y(self) -> np.ndarray:
        """The labels, with shape (window, step, target)."""
        return _sliding_windows(self.label_rows, self.spec.label_offsets)[self._usable]

    def naive(self) -> np.ndarray:
        """Return the persistence forecast: each target's last history value, or NaN if it is not a feature."""
        last_rows = self.starts + self.spec.history_offsets[-1]
        forecast = np.full((len(self), 1, len(self.spec.targets)), np.nan)
        for target_index, target in enumerate(self.spec.targets):
            if target in self.spec.features:
                forecast[:, 0, target_index] = self.rows[
                    last_rows, self.spec.features.index(target)
                ]
        return forecast


class Segment:
    """An executor-side view of one row of :meth:`Dataset.segments`."""

    def __init__(self, batch: pa.RecordBatch, index: int):
        self._batch, self._index = batch, index
        self.cells: pa.StructArray = self["rows"].values

    def __getitem__(self, column: str) -> pa.Scalar:
        return self._batch[column][self._index]

    def physical(self, names: Sequence[str]) -> np.ndarray:
        columns = [
            self.cells.field(name).to_numpy(zero_copy_only=False) for name in names
        ]
        return np.array(columns, float).T

    def scale(self, names: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return means and standard deviations: NaN where the station has none, 0 and 1 if the dataset is unscaled."""
        if f"{names[0]}_mean" not in self._batch.column_names:
            return np.zeros(len(names)), np.ones(len(names))
        means = [self[f"{name}_mean"].as_py() for name in names]
        stds = [self[f"{name}_std"].as_py() or None for name in names]
        return np.array(means, float), np.array(stds, float)

    def scaled(self, names: Sequence[str]) -> np.ndarray:
        mean, std = self.scale(names)
        return (self.physical(names) - mean) / std

    def histories(self, spec: WindowSpec) -> tuple[np.ndarray, np.ndarray]:
        """Return every input window in the segment, labelled or not, and a mask of those without nulls."""
        rows = self.scaled(spec.features)
        x = _sliding_windows(
            np.nan_to_num(np.ascontiguousarray(rows)), spec.history_offsets
        )
        return x, _non_null_window_mask(rows, spec.history_offsets, len(x))

    def windows(
        self, spec: WindowSpec, require_labels: bool = True
    ) -> Iterator[Windows]:
        """Yield windows grouped by split, dropping those with null inputs or, if ``require_labels``, null labels."""
        count = min(self["max_windows"].as_py(), len(self.cells) - spec.reach)
        if count <= 0:
            return
        starts = np.arange(count)
        rows = self.scaled(spec.features)
        label_rows = self.scaled(spec.targets)
        is_valid = _non_null_window_mask(rows, spec.history_offsets, count)
        if require_labels:
            is_valid &= _non_null_window_mask(label_rows, spec.label_offsets, count)
        rows[~np.isfinite(rows)] = 0

        station = self["station"].as_py()
        first_window = self["first_window"].as_py()
        held_out = first_window + starts >= int(
            (self["split_rows"].as_py() - spec.reach) * self["kept_share"].as_py()
        )
        for split, in_split in ((self["split"].as_py(), ~held_out), ("val", held_out)):
            if in_split.any():
                mask = in_split & is_valid
                dropped = int(in_split.sum() - mask.sum())
                yield Windows(
                    spec,
                    station,
                    split,
                    first_window,
                    rows,
                    label_rows,
                    starts[mask],
                    dropped,
                )


def read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[Segment]:
    return (Segment(batch, index) for batch in batches for index in range(len(batch)))
