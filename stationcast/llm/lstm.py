"""A bidirectional LSTM that processes a batch of variable-length sequences and outputs one logit per row."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from stationcast.llm.fitting import sigmoid

_DIRECTIONS = np.arange(2)[:, None]


def _iter_timestep_rows(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the forward and backward row indices of the sequences still active at each timestep."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    lengths = np.diff(offsets)[order]
    endpoints = np.stack([offsets[:-1][order], offsets[1:][order] - 1])
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        yield endpoints[:, :num_active] + [[step], [-step]]


@dataclass(frozen=True)
class BiLstm:
    """Bidirectional LSTM with weights stacked by direction and gates ordered as input, forget, output, candidate.

    There are no bias terms, so the inputs should include a constant feature. ``direct`` is a skip connection from
    each row's inputs to its logit.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    direct: np.ndarray

    @staticmethod
    def untrained(num_features: int, units: int, rng: np.random.Generator) -> "BiLstm":
        shapes = [
            (2, num_features, 4 * units),
            (2, units, 4 * units),
            (2, units, 1),
            (num_features, 1),
        ]
        return BiLstm(
            *(
                rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)
                for shape in shapes
            )
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.readout, self.direct]

    def _unroll(
        self, x: np.ndarray, offsets: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return hidden states by direction and row, appending activations to ``tape`` (if given) for backpropagation."""
        units = self.recurrent.shape[1]
        input_proj = x @ self.inputs
        outputs = np.empty((2, len(x), units), x.dtype)
        hidden = cell = np.zeros((2, len(offsets) - 1, units), x.dtype)
        for rows in _iter_timestep_rows(offsets):
            prev_hidden = hidden[:, : rows.shape[1]]
            prev_cell = cell[:, : rows.shape[1]]
            preact = input_proj[_DIRECTIONS, rows] + prev_hidden @ self.recurrent
            gates = sigmoid(preact[..., : 3 * units])
            candidate = np.tanh(preact[..., 3 * units :])
            cell = (
                gates[..., :units] * candidate
                + gates[..., units : 2 * units] * prev_cell
            )
            tanh_cell = np.tanh(cell)
            outputs[_DIRECTIONS, rows] = hidden = gates[..., 2 * units :] * tanh_cell
            if tape is not None:
                tape.append((rows, prev_hidden, prev_cell, gates, candidate, tanh_cell))
        return outputs

    def _read(self, x: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        return ((outputs @ self.readout).sum(axis=0) + x @ self.direct)[:, 0]

    def logits(self, x: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one logit per row of ``x``, where sequence ``i`` is ``x[offsets[i]:offsets[i + 1]]``."""
        return self._read(x, self._unroll(x, offsets))

    def gradients(
        self, x: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss, in the same order as ``parameters``."""
        tape, units = [], self.recurrent.shape[1]
        outputs = self._unroll(x, offsets, tape)
        d_logits = ((sigmoid(self._read(x, outputs)) - labels) / len(x))[:, None]
        d_outputs = d_logits * self.readout.mT
        d_preacts = np.empty((2, len(x), 4 * units), x.dtype)
        prev_hiddens = np.empty_like(outputs)
        d_hidden_next, d_cell_next = np.zeros((2, 2, len(offsets) - 1, units), x.dtype)
        for rows, prev_hidden, prev_cell, gates, candidate, tanh_cell in reversed(tape):
            active = slice(rows.shape[1])
            d_hidden = d_outputs[_DIRECTIONS, rows] + d_hidden_next[:, active]
            d_cell = (
                d_hidden * gates[..., 2 * units :] * (1 - tanh_cell**2)
                + d_cell_next[:, active]
            )
            d_gates = np.concatenate(
                [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell], axis=2
            )
            d_candidate = d_cell * gates[..., :units] * (1 - candidate**2)
            d_preact = np.concatenate(
                [d_gates * gates * (1 - gates), d_candidate], axis=2
            )
            d_preacts[_DIRECTIONS, rows], prev_hiddens[_DIRECTIONS, rows] = (
                d_preact,
                prev_hidden,
            )
            d_hidden_next[:, active] = d_preact @ self.recurrent.mT
            d_cell_next[:, active] = d_cell * gates[..., units : 2 * units]
        return [
            x.T @ d_preacts,
            prev_hiddens.mT @ d_preacts,
            outputs.mT @ d_logits,
            x.T @ d_logits,
        ]
