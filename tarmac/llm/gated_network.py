"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Network:
    """Scores windows of word vectors: ``inputs`` is (steps, windows, width), ``mask`` (steps, windows)."""

    def __init__(self, width: int, hidden: int = 8, seed: int = 1):
        draw = np.random.default_rng(seed)
        matrix = lambda a, b: (draw.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)
        self.hidden = hidden
        self.weights = {}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": matrix(width, 3 * hidden), f"{way}_state": matrix(hidden, 3 * hidden), f"{way}_bias": np.zeros(3 * hidden, np.float32)}
        self.weights |= {"attention": matrix(2 * hidden, 1), "out": matrix(2 * hidden, 1), "out_bias": np.full(1, -2, np.float32)}

    def _run(self, way: str, inputs: np.ndarray, mask: np.ndarray, trace: list | None) -> np.ndarray:
        w_in, w_state, bias = (self.weights[f"{way}_{k}"] for k in ("in", "state", "bias"))
        h = self.hidden
        state = np.zeros((inputs.shape[1], h), np.float32)
        states = np.empty((*inputs.shape[:2], h), np.float32)
        for t in range(len(inputs)) if way == "ahead" else reversed(range(len(inputs))):
            fed, kept = inputs[t] @ w_in + bias, state @ w_state
            gates = _sigmoid(fed[:, : 2 * h] + kept[:, : 2 * h])
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(fed[:, 2 * h :] + reset * kept[:, 2 * h :])
            if trace is not None:
                trace.append((t, state, update, reset, new, kept[:, 2 * h :]))
            state = state + mask[t][:, None] * update * (new - state)
            states[t] = state
        return states

    def logits(self, inputs: np.ndarray, mask: np.ndarray, trace: dict | None = None) -> np.ndarray:
        steps = [None if trace is None else [] for _ in range(2)]
        states = np.concatenate([self._run(way, inputs, mask, s) for way, s in zip(("ahead", "back"), steps)], axis=2)
        weight = np.exp((states @ self.weights["attention"])[:, :, 0]) * mask
        weight /= weight.sum(axis=0) + 1e-9
        pooled = (weight[:, :, None] * states).sum(axis=0)
        if trace is not None:
            trace |= {"states": states, "weight": weight, "pooled": pooled, "ahead": steps[0], "back": steps[1]}
        return (pooled @ self.weights["out"] + self.weights["out_bias"])[:, 0]

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by backpropagation through time."""
        trace: dict = {}
        error = ((_sigmoid(self.logits(inputs, mask, trace)) - labels) / len(labels)).astype(np.float32)[:, None]
        states, weight, pooled = trace["states"], trace["weight"], trace["pooled"]
        found = {"out": pooled.T @ error, "out_bias": error.sum(axis=0)}
        to_pooled = error @ self.weights["out"].T
        to_score = weight * ((states - pooled) * to_pooled).sum(axis=2)
        found["attention"] = np.einsum("twh,tw->h", states, to_score)[:, None]
        to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * self.weights["attention"][:, 0]
        h = self.hidden
        for way, part in (("ahead", slice(0, h)), ("back", slice(h, 2 * h))):
            w_state = self.weights[f"{way}_state"]
            g_in, g_state, g_bias = (np.zeros_like(self.weights[f"{way}_{k}"]) for k in ("in", "state", "bias"))
            carried = np.zeros((inputs.shape[1], h), np.float32)
            for t, state, update, reset, new, kept in reversed(trace[way]):
                carried = carried + to_states[t][:, part]
                moved = carried * mask[t][:, None]
                to_new = moved * update * (1 - new * new)
                to_gates = np.concatenate([moved * (new - state) * update * (1 - update), to_new * kept * reset * (1 - reset)], axis=1)
                to_fed, to_kept = np.concatenate([to_gates, to_new], axis=1), np.concatenate([to_gates, to_new * reset], axis=1)
                g_in += inputs[t].T @ to_fed
                g_bias += to_fed.sum(axis=0)
                g_state += state.T @ to_kept
                carried = carried - moved * update + to_kept @ w_state.T
            found |= {f"{way}_in": g_in, f"{way}_state": g_state, f"{way}_bias": g_bias}
        return found


class Adam:
    """Adaptive steps down the gradients."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean, square = self.mean[k] / (1 - 0.9**self.steps), self.square[k] / (1 - 0.999**self.steps)
            self.weights[k] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
