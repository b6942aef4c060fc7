"""Non-linear per-station analogue trainer that forecasts from past windows with a similar previous-day change.

It needs exact medians over all of a station's windows, so unlike a ``Learner`` it cannot sum per-segment results.
It also serves as an example of a custom trainer.
"""

from functools import partial

import numpy as np

from stationcast.models.inputs import ROWS_PER_DAY
from stationcast.models.kinds import register_kind
from stationcast.models.trainers import BytesForecaster, Trainer
from stationcast.operators import WindowSpec
from stationcast.packing import pack, unpack

KIND = "analogue_medians"


def _bin_lagged_changes(
    x: np.ndarray, step: int, feature: int, period: int, bins_per_unit: int
) -> np.ndarray:
    return np.floor(
        bins_per_unit * (x[:, step - period, feature] - x[:, -1 - period, feature])
        + 0.5
    )


def _train(settings: tuple[int, int, int], x: np.ndarray, y: np.ndarray) -> bytes:
    tables = {"settings": np.array(settings)}
    last_values = x[:, -1, settings[0]]
    for step in range(y.shape[1]):
        bins = _bin_lagged_changes(x, step, *settings)
        changes = y[:, step, 0] - last_values
        order = np.lexsort([changes, bins])
        known_bins, starts, counts = np.unique(
            bins[order], return_index=True, return_counts=True
        )
        middle_values = (
            changes[order[starts + (counts - 1) // 2]],
            changes[order[starts + counts // 2]],
        )
        tables[f"step_{step}"] = np.array([known_bins, sum(middle_values) / 2])
    return pack(tables)


def _predict(content: bytes, x: np.ndarray) -> np.ndarray:
    (settings, *tables), changes = unpack(content).values(), []
    for step, (known_bins, medians) in enumerate(tables):
        bins = _bin_lagged_changes(x, step, *settings)
        bin_idx = np.searchsorted(known_bins, bins).clip(max=len(known_bins) - 1)
        changes.append(np.where(known_bins[bin_idx] == bins, medians[bin_idx], 0))
    return np.column_stack(changes) + x[:, -1, settings[:1]]


register_kind(
    KIND,
    lambda spec, record: BytesForecaster(
        spec, KIND, bytes(record["content"]), _predict
    ),
)


def analogue_trainer(
    spec: WindowSpec, period: int = ROWS_PER_DAY, bins_per_unit: int = 4
) -> Trainer:
    """Create a trainer that bins windows, per step, by the target's change over the same rows one ``period`` earlier.

    The change is rounded to ``1 / bins_per_unit`` of a scaled unit. The forecast is the last value plus the median
    change among training windows for that step and bin. Unseen bins fall back to the last value.
    """
    is_supported = (
        len(spec.targets) == 1
        and spec.targets[0] in spec.features
        and (spec.stride, spec.label) == (1, "steps")
    )
    if not is_supported or not spec.horizon <= period < spec.history:
        raise ValueError(
            f"analogues need one target among the features and a history beyond {period} rows: {spec}"
        )
    settings = spec.features.index(spec.targets[0]), period, bins_per_unit
    return Trainer(KIND, spec, partial(_train, settings), _predict)
