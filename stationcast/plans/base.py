"""Time series preprocessing stages shared by both station networks."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from stationcast import operators as op
from stationcast.storage import Folder, short_lived_scratch


class SeriesPlan(ABC):
    """Base pipeline for gap filling, feature engineering, splitting and scaling. Stages are built lazily.

    With a ``workspace``, the filled series and the scaler are checkpointed there and reused after
    a restart. If a ``scaler`` is provided, it is used as is and fitting is skipped.
    """

    model_features: Sequence[str]

    def __init__(
        self, keys: Sequence[str], workspace: Folder | None, scaler: op.Scaler | None
    ):
        self.keys = keys
        self._workspace = workspace
        self._given_scaler = scaler

    @abstractmethod
    def _fill(self, reused: bool) -> DataFrame:
        """Return the series with gaps filled and row positions assigned."""

    @abstractmethod
    def _add_features(self, filled: DataFrame) -> DataFrame:
        """Add the features that can be derived from the available measures."""

    @cached_property
    def filled(self) -> DataFrame:
        """The gap-filled series with row positions, before out-of-range values are corrected."""
        if self._workspace is None:
            return self._fill(reused=True)
        with short_lived_scratch():
            return (self._workspace / "filled").write_once(
                lambda: self._fill(reused=False)
            )

    @cached_property
    def features(self) -> DataFrame:
        """The cleaned series with all features in physical units, split chronologically."""
        return op.split_chronological(
            self._add_features(self.filled), keys=self.keys, numbered=True
        )

    @cached_property
    def scaler(self) -> op.Scaler:
        if self._given_scaler is not None:
            return self._given_scaler
        cols = [col for col in self.model_features if col in self.features.columns]
        if self._workspace is None:
            return op.fit_scaler(self.features, cols, keys=self.keys)
        scaler_folder = self._workspace / "scaler"
        table = scaler_folder.write_once(
            lambda: op.fit_scaler(self.features, cols, keys=self.keys).table()
        )
        return op.Scaler.from_table(table, cols, self.keys)

    @cached_property
    def scaled(self) -> DataFrame:
        return op.standardize(self.features, self.scaler)
