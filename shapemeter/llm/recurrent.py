"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Sequences come longest first, so that at every step the ones still running
are the first rows and no padding is computed.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x):
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class AttentiveGRU:
    """One logit for each sequence of feature vectors."""

    def __init__(self, features: int, hidden: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)

        def start(*shape):
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.hidden = hidden
        self.p = {"Wf": start(features, 3 * hidden), "Uf": start(hidden, 3 * hidden),
                  "Wb": start(features, 3 * hidden), "Ub": start(hidden, 3 * hidden),
                  "attend": start(2 * hidden, 1)[:, 0], "out": start(2 * hidden, 1)[:, 0],
                  "bias": np.zeros(1, np.float32)}

    def _run(self, x, running, way, states, keep):
        """Fill ``states`` (steps, rows, hidden) with one direction's states."""
        w, u, size = self.p["W" + way], self.p["U" + way], self.hidden
        steps = range(len(running)) if way == "f" else range(len(running) - 1, -1, -1)
        h = np.zeros((x.shape[1], size), np.float32)
        for t in steps:
            k = running[t]
            before = h[:k].copy()
            given, own = x[t, :k] @ w, before @ u
            gates = _sigmoid(given[:, :2 * size] + own[:, :2 * size])
            z, r = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size:] + r * own[:, 2 * size:])
            h[:k] = new + z * (before - new)
            states[t, :k] = h[:k]
            if keep is not None:
                keep[t] = before, z, r, new, own[:, 2 * size:]

    def forward(self, x: np.ndarray, lengths: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logits of the rows of ``x`` (steps, rows, features); ``lengths`` must not increase."""
        steps, rows, size = len(x), len(lengths), self.hidden
        running = np.searchsorted(-lengths, -np.arange(steps), "left")
        states = np.zeros((steps, rows, 2 * size), np.float32)
        kept = {"f": {}, "b": {}} if keep is not None else {"f": None, "b": None}
        self._run(x, running, "f", states[:, :, :size], kept["f"])
        self._run(x, running, "b", states[:, :, size:], kept["b"])
        weight = states @ self.p["attend"]
        weight[np.arange(steps)[:, None] >= lengths] = -np.inf
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tr,trh->rh", weight, states)
        if keep is not None:
            keep.update(running=running, states=states, weight=weight, pooled=pooled, kept=kept)
        return pooled @ self.p["out"] + self.p["bias"]

    def gradients(self, x, lengths, wanted) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss against the labels ``wanted``."""
        memory: dict = {}
        error = (_sigmoid(self.forward(x, lengths, memory)) - wanted).astype(np.float32) / len(wanted)
        states, weight, pooled = memory["states"], memory["weight"], memory["pooled"]
        grads = {"out": pooled.T @ error, "bias": np.array([error.sum()], np.float32)}
        d_pooled = error[:, None] * self.p["out"]
        d_weight = np.einsum("trh,rh->tr", states, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        grads["attend"] = np.einsum("tr,trh->h", d_score, states)
        d_states = weight[:, :, None] * d_pooled + d_score[:, :, None] * self.p["attend"]
        size, running = self.hidden, memory["running"]
        for way, part in (("f", slice(0, size)), ("b", slice(size, None))):
            w, u, kept = self.p["W" + way], self.p["U" + way], memory["kept"][way]
            dw, du = np.zeros_like(w), np.zeros_like(u)
            carried = np.zeros((len(lengths), size), np.float32)
            steps = range(len(running))
            for t in reversed(steps) if way == "f" else steps:
                k = running[t]
                before, z, r, new, own = kept[t]
                d = carried[:k] + d_states[t, :k, part]
                d_new = d * (1 - z) * (1 - new * new)
                d_gates = np.concatenate([d * (before - new) * z * (1 - z),
                                          d_new * own * r * (1 - r)], 1)
                d_own = np.concatenate([d_gates, d_new * r], 1)
                dw += x[t, :k].T @ np.concatenate([d_gates, d_new], 1)
                du += before.T @ d_own
                carried[:k] = d * z + d_own @ u.T
            grads["W" + way], grads["U" + way] = dw, du
        return grads

    def fit(self, draw, steps: int, rate: float = 0.02) -> None:
        """Adam over ``steps`` batches of (x, lengths, labels) from ``draw()``."""
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for i in range(1, steps + 1):
            for k, g in self.gradients(*draw()).items():
                g = np.clip(g, -1, 1)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] -= (rate * (1 - i / (steps + 1)) * (first[k] / (1 - 0.9 ** i))
                              / (np.sqrt(second[k] / (1 - 0.99 ** i)) + 1e-6)).astype(np.float32)
