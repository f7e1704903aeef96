"""A gated recurrent layer and its training step in numpy.

Arrays run as (time, features, batch), so that one step over many sequences is a
few operations on contiguous blocks. A bidirectional layer is two of these, the
second one over reversed time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def softmax(values: np.ndarray, axis: int) -> np.ndarray:
    powers = np.exp(values - values.max(axis=axis, keepdims=True))
    return powers / powers.sum(axis=axis, keepdims=True)


def step(gates: np.ndarray, recurrent: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One time step: ``(new state, update and reset gates, candidate, its recurrent part)``."""
    size = len(state)
    own = recurrent @ state
    control = sigmoid(gates[: 2 * size] + own[: 2 * size])
    candidate = np.tanh(gates[2 * size :] + control[size:] * own[2 * size :])
    return candidate + control[:size] * (state - candidate), control, candidate, own[2 * size :]


def gate_table(gates: np.ndarray) -> np.ndarray:
    """Rows of 3 * size gate inputs, one for every code, as ``scan`` reads them: (3, codes, size)."""
    rows = gates.reshape(len(gates), 3, -1).transpose(1, 0, 2)
    return np.multiply(rows, np.array([0.5, 0.5, 1.0], dtype=np.float32)[:, None, None], out=np.empty(rows.shape, dtype=np.float32))


def scan(table: np.ndarray, recurrent: np.ndarray, codes: np.ndarray) -> Iterator[np.ndarray]:
    """The state (batch, size) after each time step, for scoring only.

    ``codes`` (time, batch) picks gate inputs from a ``gate_table``. The same array is
    changed and returned at every step. The layout keeps gathered rows and all
    element-wise work contiguous, and the halves of
    ``sigmoid(x) = tanh(x / 2) / 2 + 1 / 2`` are folded into the weights.
    """
    size = recurrent.shape[1]
    weights = np.ascontiguousarray(recurrent.reshape(3, size, size).transpose(0, 2, 1)) * np.float32(0.5)
    state = np.zeros((codes.shape[1], size), dtype=np.float32)
    inputs, own = (np.empty((3, *state.shape), dtype=np.float32) for _ in range(2))
    for now in codes:
        table.take(now.astype(np.intp), axis=1, out=inputs, mode="clip")
        np.matmul(state, weights, out=own)
        control = own[:2]
        control += inputs[:2]
        np.tanh(control, out=control)
        control += 1
        candidate = own[2]
        candidate *= control[1]
        candidate += inputs[2]
        np.tanh(candidate, out=candidate)
        state -= candidate
        control[0] *= 0.5
        state *= control[0]
        state += candidate
        yield state


class Trace:
    """A forward pass over ``gates`` (time, 3 * size, batch) that remembers what its gradient needs."""

    def __init__(self, gates: np.ndarray, recurrent: np.ndarray):
        self.recurrent, size = recurrent, recurrent.shape[1]
        self.states, self.kept = [np.zeros((size, gates.shape[2]), dtype=np.float32)], []
        for now in gates:
            state, *kept = step(now, recurrent, self.states[-1])
            self.states.append(state)
            self.kept.append(kept)

    @property
    def outputs(self) -> np.ndarray:
        return np.stack(self.states[1:])

    def gradients(self, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the gates and of the recurrent weights, given those of the outputs."""
        size = self.recurrent.shape[1]
        gates = np.empty((len(outputs), 3 * size, outputs.shape[2]), dtype=np.float32)
        weights, carried = np.zeros_like(self.recurrent), np.zeros_like(self.states[0])
        for t in range(len(outputs) - 1, -1, -1):
            control, candidate, own = self.kept[t]
            update, reset, before = control[:size], control[size:], self.states[t]
            total = carried + outputs[t]
            inner = total * (1 - update) * (1 - candidate * candidate)
            gates[t, :size] = total * (before - candidate) * update * (1 - update)
            gates[t, size : 2 * size] = inner * own * reset * (1 - reset)
            gates[t, 2 * size :] = inner
            through = np.concatenate((gates[t, : 2 * size], inner * reset))
            weights += through @ before.T
            carried = total * update + self.recurrent.T @ through
        return gates, weights


class Adam:
    """Adaptive steps for a dictionary of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.count = weights, rate, 0
        self.means = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}

    def apply(self, gradients: dict[str, np.ndarray]) -> None:
        self.count += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in gradients.values()))
        scale = 1 / max(1.0, norm)
        for name, gradient in gradients.items():
            first, second = self.means[name]
            first += 0.1 * (gradient * scale - first)
            second += 0.01 * ((gradient * scale) ** 2 - second)
            unbiased = first / (1 - 0.9**self.count), second / (1 - 0.99**self.count)
            self.weights[name] -= self.rate * unbiased[0] / (np.sqrt(unbiased[1]) + 1e-6)


def initial(random: np.random.Generator, *shape: int) -> np.ndarray:
    return (random.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)
