"""A bidirectional gated recurrent layer in numpy, with backpropagation through time.

Inputs are whole batches of equally long sequences laid out as (time, batch,
features), so each time step is one matrix product for all sequences.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_layer(rng: np.random.Generator, inputs: int, hidden: int) -> Parameters:
    """Weights of both directions; the three gates lie side by side (update, reset, candidate)."""
    out = {}
    for way in ("forward", "backward"):
        out[f"{way}.w"] = (rng.standard_normal((inputs, 3 * hidden)) / np.sqrt(inputs)).astype(np.float32)
        out[f"{way}.u"] = (rng.standard_normal((hidden, 3 * hidden)) / np.sqrt(hidden)).astype(np.float32)
        out[f"{way}.b"] = np.zeros(3 * hidden, np.float32)
    return out


def _scan(gates: np.ndarray, u: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Run one direction over its input gates (time, batch, 3 * hidden)."""
    steps, batch, width = gates.shape
    h = width // 3
    u_gates, u_candidate = np.ascontiguousarray(u[:, : 2 * h]), np.ascontiguousarray(u[:, 2 * h :])
    state = np.zeros((batch, h), np.float32)
    states, kept = np.empty((steps, batch, h), np.float32), []
    for t in range(steps):
        both = sigmoid(gates[t, :, : 2 * h] + state @ u_gates)
        update, reset = both[:, :h], both[:, h:]
        candidate = np.tanh(gates[t, :, 2 * h :] + (reset * state) @ u_candidate)
        if keep:
            kept.append((state, update, reset, candidate))
        state = state + update * (candidate - state)
        states[t] = state
    return states, kept


def forward(layer: Parameters, gates: dict[str, np.ndarray], keep: bool = False) -> tuple[np.ndarray, dict]:
    """States (time, batch, 2 * hidden) from the input gates of both directions."""
    ahead, kept_ahead = _scan(gates["forward"], layer["forward.u"], keep)
    back, kept_back = _scan(gates["backward"][::-1], layer["backward.u"], keep)
    return np.concatenate([ahead, back[::-1]], axis=2), {"forward": kept_ahead, "backward": kept_back}


def _unroll(u: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's input gates and recurrent weights."""
    h = u.shape[0]
    d_gates = np.empty((*d_states.shape[:2], 3 * h), np.float32)
    d_u = np.zeros_like(u)
    carried = np.zeros(d_states.shape[1:], np.float32)
    for t in range(len(kept) - 1, -1, -1):
        state, update, reset, candidate = kept[t]
        d = d_states[t] + carried
        d_candidate = d * update * (1 - candidate * candidate)
        d_update = d * (candidate - state) * update * (1 - update)
        d_mixed = d_candidate @ u[:, 2 * h :].T
        d_reset = d_mixed * state * reset * (1 - reset)
        d_gates[t, :, :h], d_gates[t, :, h : 2 * h], d_gates[t, :, 2 * h :] = d_update, d_reset, d_candidate
        d_u[:, : 2 * h] += state.T @ d_gates[t, :, : 2 * h]
        d_u[:, 2 * h :] += (reset * state).T @ d_candidate
        carried = d * (1 - update) + d_mixed * reset + d_gates[t, :, : 2 * h] @ u[:, : 2 * h].T
    return d_gates, d_u


def backward(layer: Parameters, kept: dict, d_states: np.ndarray) -> tuple[dict[str, np.ndarray], Parameters]:
    """Gradients of the input gates of both directions, and of the recurrent weights."""
    h = d_states.shape[2] // 2
    ahead, u_ahead = _unroll(layer["forward.u"], kept["forward"], d_states[:, :, :h])
    back, u_back = _unroll(layer["backward.u"], kept["backward"], d_states[::-1, :, h:])
    return {"forward": ahead, "backward": back[::-1]}, {"forward.u": u_ahead, "backward.u": u_back}


class Adam:
    """Adam updates with clipped gradients."""

    def __init__(self, parameters: Parameters, rate: float, clip: float = 1.0):
        self.parameters, self.rate, self.clip, self.turn = parameters, rate, clip, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: Parameters, scale: float = 1.0) -> None:
        self.turn += 1
        norm = float(np.sqrt(sum(float((g * g).sum()) for g in gradients.values())))
        shrink = min(1.0, self.clip / (norm + 1e-9))
        rate = scale * self.rate * np.sqrt(1 - 0.999**self.turn) / (1 - 0.9**self.turn)
        for name, gradient in gradients.items():
            gradient = gradient * shrink
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.001 * (gradient * gradient - self.square[name])
            self.parameters[name] -= (rate * self.mean[name] / (np.sqrt(self.square[name]) + 1e-8)).astype(np.float32)


def run_codes(table: np.ndarray, u: np.ndarray, codes: np.ndarray, out: np.ndarray, readout: np.ndarray) -> None:
    """Add one direction's outputs for (time, batch) input codes to ``out`` (time, outputs, batch).

    ``table`` holds each code's input gates. The same recurrence as in training,
    laid out with the batch last and computed in place, since scoring a corpus
    spends nearly all its time here.
    """
    h, batch = u.shape[0], codes.shape[1]
    half = np.concatenate([np.full(2 * h, 0.5, np.float32), np.ones(h, np.float32)])
    inputs = np.ascontiguousarray((table * half).T)
    gate_weights = np.ascontiguousarray((u[:, : 2 * h] * 0.5).T)
    candidate_weights, weights = np.ascontiguousarray(u[:, 2 * h :].T), np.ascontiguousarray(readout.T)
    state, mixed = np.zeros((h, batch), np.float32), np.empty((h, batch), np.float32)
    gates, both = np.empty((3 * h, batch), np.float32), np.empty((2 * h, batch), np.float32)
    for t in range(codes.shape[0]):
        np.take(inputs, codes[t], axis=1, out=gates, mode="clip")
        np.matmul(gate_weights, state, out=both)
        both += gates[: 2 * h]
        np.tanh(both, out=both)
        both *= 0.5
        both += 0.5
        np.multiply(both[h:], state, out=mixed)
        candidate = candidate_weights @ mixed
        candidate += gates[2 * h :]
        np.tanh(candidate, out=candidate)
        candidate -= state
        candidate *= both[:h]
        state += candidate
        out[t] += weights @ state
