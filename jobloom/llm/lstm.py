"""A bidirectional LSTM layer for batches of variable-length sequences, with backpropagation through time."""

import numpy as np

from jobloom.llm.batches import (
    sizes_to_offsets,
    sizes_to_run_ids,
    sizes_to_run_positions,
)
from jobloom.llm.fitting import sigmoid

# Clip the cell state so that it cannot drift, over thousands of steps, to values never seen in training.
CELL_CLIP = 3.0


class BidirectionalPass:
    """Forward pass over the sequences concatenated in `inputs`; `states` holds both directions' hidden states per row.

    `entering` and `recurrent` are the input and recurrent weights. Axis 0 of each is the direction, and the columns
    are the input, forget and output gates followed by the cell candidate. Internally the sequences are packed: rows
    are ordered by time step, longest sequence first. The sequences active at each step are then a prefix of those
    at the previous step, so no padding is needed.
    """

    def __init__(
        self,
        inputs: np.ndarray,
        lengths: np.ndarray,
        entering: np.ndarray,
        recurrent: np.ndarray,
    ) -> None:
        length_order = (-lengths).argsort(kind="stable")
        offsets = sizes_to_offsets(lengths)
        batch_sizes = (-lengths[length_order]).searchsorted(
            -np.arange(lengths.max(initial=0))
        )
        time_idx = sizes_to_run_ids(batch_sizes)
        sequence_idx = length_order[sizes_to_run_positions(batch_sizes)]
        self._steps = list(
            map(slice, sizes_to_offsets(batch_sizes), np.cumsum(batch_sizes))
        )
        self._order = np.array(
            [offsets[sequence_idx] + time_idx, offsets[sequence_idx + 1] - 1 - time_idx]
        )
        self._inputs = inputs[self._order]
        self._entering = entering
        self._recurrent = recurrent

        self._gates = self._inputs @ entering
        shape = (2, len(inputs), recurrent.shape[1])
        dtype = self._gates.dtype
        self._cells, self._cells_before, self._states_before, states = (
            np.zeros(shape, dtype) for _ in range(4)
        )
        state = cell = np.zeros(shape, dtype)
        for step, batch_size in zip(self._steps, batch_sizes, strict=True):
            self._states_before[:, step], self._cells_before[:, step] = state, cell = (
                state[:, :batch_size],
                cell[:, :batch_size],
            )
            self._gates[:, step] = sigmoid(self._gates[:, step] + state @ recurrent)
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                self._gates[:, step]
            )
            self._cells[:, step] = cell = (
                forget_gate * cell + input_gate * (2 * candidate - 1)
            ).clip(-CELL_CLIP, CELL_CLIP)
            states[:, step] = state = output_gate * np.tanh(cell)
        self.states = np.hstack(self._in_input_order(states))

    def backward(
        self, grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate the loss gradient for `states` to the inputs, the input weights and the recurrent weights."""
        grad_states = np.array(
            [
                grad[order]
                for grad, order in zip(
                    np.hsplit(grad_states, 2), self._order, strict=True
                )
            ]
        )
        input_gate, forget_gate, output_gate, candidate = _split_gates(self._gates)
        tanh_cells = np.tanh(self._cells)
        is_unclipped = np.abs(self._cells) < CELL_CLIP
        dstate_dcell = output_gate * (1 - tanh_cells**2)
        grad_gates = np.concatenate(
            [2 * candidate - 1, self._cells_before, tanh_cells, 2 * input_gate], axis=2
        )
        grad_gates *= self._gates * (1 - self._gates)

        grad_state_next = grad_cell_next = grad_states[:, :0]
        for step in reversed(self._steps):
            active_next = slice(grad_state_next.shape[1])
            grad_state = grad_states[:, step]
            grad_state[:, active_next] += grad_state_next
            grad_cell = grad_state * dstate_dcell[:, step]
            grad_cell[:, active_next] += grad_cell_next
            grad_cell *= is_unclipped[:, step]
            grad_gates[:, step] *= np.concatenate(
                [grad_cell, grad_cell, grad_state, grad_cell], axis=2
            )
            grad_state_next = grad_gates[:, step] @ self._recurrent.mT
            grad_cell_next = grad_cell * forget_gate[:, step]
        grad_inputs = sum(self._in_input_order(grad_gates @ self._entering.mT))
        return (
            grad_inputs,
            self._inputs.mT @ grad_gates,
            self._states_before.mT @ grad_gates,
        )

    def _in_input_order(self, packed: np.ndarray) -> list[np.ndarray]:
        return [
            values[order.argsort()]
            for values, order in zip(packed, self._order, strict=True)
        ]


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_size = gates.shape[-1] // 4
    return [
        gates[..., start : start + hidden_size]
        for start in range(0, 4 * hidden_size, hidden_size)
    ]
