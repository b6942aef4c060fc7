"""FFT-based loss and gradient sums for linear models with long histories, without materializing the windows.

The errors are the rows filtered by the model's weights, and the gradient is the cross-correlation of the rows with
the loss derivatives. In the frequency domain, the cost of both per window is nearly independent of history length.
"""

from collections.abc import Callable, Iterator
from itertools import batched, pairwise, product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stationcast.models.base import Arrays
from stationcast.models.dataset import Windows
from stationcast.operators import WindowSpec

# Number of row blocks per FFT batch, small enough to fit in the CPU cache.
_FFT_BLOCKS = 7


def _non_feature_targets(spec: WindowSpec) -> list[str]:
    return [target for target in spec.targets if target not in spec.features]


def _spectra(signals: np.ndarray) -> np.ndarray:
    """Return the real FFT along the last axis, with frequency as the first axis."""
    spectra = np.empty((signals.shape[-1] // 2 + 1, *signals.shape[:-1]), complex)
    np.fft.rfft(signals, out=spectra.transpose(1, 2, 0))
    return spectra


def error_filters(
    spec: WindowSpec, bias: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Build filters, shaped (frequency, output, channel), that map :func:`_stretches` channels to model errors."""
    width = len(spec.features)
    names = [*spec.features, *_non_feature_targets(spec)]
    steps = spec.n_outputs // len(bias)
    lag_weights = (
        np.tile(weights, (steps, 1)).reshape(spec.n_outputs, -1, width).swapaxes(1, 2)
    )
    taps = np.zeros(
        (spec.n_outputs, 1 + len(names), 1 << (3 * spec.reach).bit_length())
    )
    taps[:, 0, 0], taps[:, 1 : 1 + width, : spec.history : spec.stride] = (
        np.tile(bias, steps),
        lag_weights,
    )
    for output, (offset, target) in enumerate(
        product(spec.label_offsets, spec.targets)
    ):
        taps[output, 1 + names.index(target), offset] -= 1
    return _spectra(taps).conj()


def _stretches(windows: Windows, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield overlapping blocks shaped (channel, block, row), with a mask of the window starts assigned to each block.

    The channels are a constant for the bias, the features, and the non-feature targets.
    """
    spec, n_rows = windows.spec, len(windows.rows)
    extra_target_idx = [
        spec.targets.index(target) for target in _non_feature_targets(spec)
    ]
    channels = np.zeros((1 + len(spec.features) + len(extra_target_idx), n_rows + size))
    width = 1 + len(spec.features)
    channels[0], channels[1:width, :n_rows] = 1, windows.rows.T
    channels[width:, :n_rows] = np.nan_to_num(
        windows.label_rows.T[extra_target_idx], posinf=0, neginf=0
    )

    step = size - spec.reach
    blocks, (block_idx, offsets) = sliding_window_view(channels, size, axis=1)[
        :, ::step
    ], divmod(windows.starts, step)
    start_mask = np.zeros(blocks.shape[1:])
    start_mask[block_idx, offsets] = 1
    for batch_idx in map(
        list, batched(np.flatnonzero(start_mask.any(axis=1)), _FFT_BLOCKS)
    ):
        yield blocks[:, batch_idx], start_mask[batch_idx]


def _gram_matrix(
    windows: Windows, pooling: np.ndarray, products: np.ndarray
) -> np.ndarray:
    """Compute the pooled inputs' Gram matrix from the summed ``products`` of each window's first row with all its rows.

    The sums are updated incrementally: shifting by one row changes only the terms at the boundaries of each run of
    consecutive windows.
    """
    (n_groups, n_rows), width, stride = (
        pooling.shape,
        len(products),
        windows.spec.stride,
    )
    delta = np.bincount(windows.starts + stride)
    delta[windows.starts] -= 1
    boundaries = np.flatnonzero(delta)
    boundary_rows = np.minimum(
        boundaries[:, None] + stride * np.arange(n_rows), len(windows.rows) - 1
    )
    histories = windows.rows[boundary_rows].reshape(len(boundaries), -1)
    signed_histories = histories.T * delta[boundaries]
    products = products.reshape(width, -1)

    upper = np.zeros((n_groups, width, n_rows * width))
    for offset, group in zip(range(0, n_rows * width, width), pooling.argmax(axis=0)):
        upper[group, :, offset:] += products
        upper[group, :, offset : offset + width] -= products[:, :width] / 2
        products = (
            products[:, :-width]
            + signed_histories[offset : offset + width] @ histories[:, offset:-width]
        )
    pooled_upper = (pooling @ upper.reshape(-1, n_rows, width)).reshape(
        n_groups * width, -1
    )
    return pooled_upper + pooled_upper.T


def measure(
    windows: Windows,
    filters: np.ndarray,
    edges: np.ndarray,
    loss_derivative: Callable,
    normal_equations: bool,
) -> Arrays:
    """Return each output's summed loss, keyed by split name, plus the ``gradient`` for training windows.

    The gradient is shaped (input, output). Inputs are the bias, then the features of each group of history rows
    delimited by ``edges``. ``filters`` may stack the outputs of several models. If ``normal_equations`` is set,
    the result for training windows also includes ``gram`` and ``moment``.
    """
    spec = windows.spec
    width = len(windows.spec.features)
    fft_size = 2 * (len(filters) - 1)
    loss, sums = np.zeros(filters.shape[1]), {}
    for channels, start_mask in _stretches(windows, fft_size):
        spectra = _spectra(channels)
        error = np.empty((len(loss), *start_mask.shape))
        np.fft.irfft((filters @ spectra).transpose(1, 2, 0), out=error)
        error *= start_mask
        signals = {"gradient": loss_derivative(error)}
        loss += np.vecdot(signals["gradient"], error).sum(axis=1)
        if windows.split != "train":
            continue
        if normal_equations:
            signals |= {"moment": error, "gram": channels[: 1 + width] * start_mask}
        conj_spectra = spectra.conj().swapaxes(1, 2)
        for name, signal in signals.items():
            cross_spectrum = _spectra(signal) @ conj_spectra
            sums[name] = (
                np.add(sums[name], cross_spectrum, out=sums[name])
                if name in sums
                else cross_spectrum
            )

    def correlate(name: str) -> np.ndarray:
        """Return the summed products of a signal with each history value, shaped (signal, row, feature)."""
        lags = np.fft.irfft(sums[name][:, :, 1 : 1 + width].conj(), axis=0)
        return lags[: spec.history : spec.stride].swapaxes(0, 1)

    def pool_inputs(name: str, lag_sums: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                sums[name][0, :, 0].real / fft_size,
                (pooling @ lag_sums).reshape(len(lag_sums), -1).T,
            ]
        )

    pooling = np.eye(len(edges) - 1).repeat(np.diff(edges), axis=1)
    totals = {windows.split: loss} | {
        name: pool_inputs(name, correlate(name)) for name in sums.keys() - {"gram"}
    }
    if "gram" in sums:
        lag_sums = correlate("gram")
        bias_column = pool_inputs("gram", lag_sums)[:, :1]
        totals["gram"] = np.block(
            [
                [bias_column.T],
                [bias_column[1:], _gram_matrix(windows, pooling, lag_sums[1:])],
            ]
        )
    return totals


def coarsen_pooling(
    total: np.ndarray, edges: np.ndarray, coarse_edges: np.ndarray
) -> np.ndarray:
    """Roll up per-input totals from the groups delimited by ``edges`` to those of its subset ``coarse_edges``."""
    if len(coarse_edges) == len(edges):
        return total
    by_group = total[1:].reshape(len(edges) - 1, -1, total.shape[1])
    merged = (
        by_group[start:stop].sum(axis=0)
        for start, stop in pairwise(np.searchsorted(edges, coarse_edges))
    )
    return np.vstack([total[:1], *merged])
