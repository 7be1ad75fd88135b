"""Small multilayer perceptrons for one ticker's training set (a per-group helper).

Dense ReLU layers with dropout after the first, Glorot-uniform weights, Adam, mini-batches,
and early stopping on the validation loss that restores the best weights. Runs inside a grouped
pandas function, one ticker per call, seeded so reruns give the same network.
"""

from __future__ import annotations

import io
import math

import numpy as np


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


class MLP:
    """One network. ``layers`` are its weight matrices, each with the biases as last row."""

    def __init__(self, hidden: list[int], task: str, dropout: float = 0.2, lr: float = 1e-3,
                 max_epochs: int = 100, batch_size: int = 64, patience: int = 10, seed: int = 42):
        self.hidden, self.task, self.dropout, self.lr = hidden, task, dropout, lr
        self.max_epochs, self.batch_size, self.patience, self.seed = max_epochs, batch_size, patience, seed
        self.layers: list[np.ndarray] = []
        self.history: dict[str, list[float]] = {"loss": [], "metric": [], "val_loss": [], "val_metric": []}

    @property
    def params(self) -> list[np.ndarray]:
        """Weights and biases, layer by layer."""
        return [part for layer in self.layers for part in (layer[:-1], layer[-1])]

    def _init(self, n_in: int, rng: np.random.Generator) -> None:
        sizes = [n_in] + self.hidden + [1]
        self.layers = []
        for a, b in zip(sizes[:-1], sizes[1:]):
            limit = np.sqrt(6.0 / (a + b))
            self.layers.append(np.vstack([rng.uniform(-limit, limit, size=(a, b)), np.zeros(b)]).astype(np.float32))

    def _inputs(self, n: int) -> list[np.ndarray]:
        """Room for what each layer takes in from ``n`` rows; the last column is 1, for the biases."""
        return [np.ones((n, len(layer)), dtype=np.float32) for layer in self.layers]

    def _forward(self, acts: list[np.ndarray], factors: np.ndarray | None = None) -> np.ndarray:
        """Outputs for the rows in ``acts[0]``; fills in the other layers' inputs. ``factors`` drop out first-layer units."""
        for i, layer in enumerate(self.layers[:-1]):
            h = acts[i + 1]
            np.matmul(acts[i], layer, out=h[:, :-1])
            np.maximum(h, 0.0, out=h)
            if i == 0 and factors is not None:
                h *= factors
        out = (acts[-1] @ self.layers[-1])[:, 0]
        return _sigmoid(out) if self.task == "classification" else out

    def _loss(self, p: np.ndarray, y: np.ndarray) -> tuple[float, float]:
        p = p.astype(np.float64)
        if self.task == "classification":
            q = np.clip(p, 1e-7, 1 - 1e-7)
            loss = float(-np.mean(y * np.log(q) + (1 - y) * np.log(1 - q)))
            return loss, float(np.mean((p >= 0.5) == (y == 1)))
        return float(np.mean((p - y) ** 2)), float(np.mean(np.abs(p - y)))

    def _grads(self, acts: list[np.ndarray], y: np.ndarray, factors: np.ndarray | None, out: list[np.ndarray]) -> None:
        """Write the gradient of every layer into ``out``."""
        d = self._forward(acts, factors)
        d -= y
        d *= (1.0 if self.task == "classification" else 2.0) / len(y)
        d = d[:, None]
        for i in range(len(self.layers) - 1, -1, -1):
            np.matmul(acts[i].T, d, out=out[i])
            if i > 0:
                d = d @ self.layers[i][:-1].T
                d *= acts[i][:, :-1] > 0  # dropped units are 0 as well
        if factors is not None:
            out[0] *= 1.0 / (1.0 - self.dropout)

    def _dropout(self, n: int, rng: np.random.Generator) -> np.ndarray | None:
        """Factors for ``n`` rows: 0 for a dropped first-layer unit, and what makes up for it for the others."""
        if self.dropout <= 0:
            return None
        units = self.hidden[0]
        drawn = rng.bit_generator.random_raw(-(-n * units // 4)).view(np.uint16)[:n * units].reshape(n, units)
        factors = np.ones((n, units + 1), dtype=np.float32)
        np.multiply(drawn >= round(self.dropout * 65536), np.float32(1.0 / (1.0 - self.dropout)), out=factors[:, :-1])
        return factors

    def fit(self, X: np.ndarray, y: np.ndarray, Xv: np.ndarray, yv: np.ndarray) -> "MLP":
        """Fit on (X, y) in single precision.

        All parameters lie in one vector, so a step of Adam is a few operations in place. Its moments are kept without
        their constant factors, which go into the step size.
        """
        rng = np.random.default_rng(self.seed)
        self._init(X.shape[1], rng)
        theta = np.concatenate([layer.ravel() for layer in self.layers])
        grad, m, v, a = (np.zeros_like(theta) for _ in range(4))
        ends = np.cumsum([layer.size for layer in self.layers])

        def parts(vector: np.ndarray) -> list[np.ndarray]:
            return [vector[end - layer.size:end].reshape(layer.shape) for layer, end in zip(self.layers, ends)]

        grads, self.layers = parts(grad), parts(theta)
        b1, b2, eps, t = 0.9, 0.999, 1e-7, 0
        best, best_theta, wait = np.inf, theta.copy(), 0
        whole, checked, room = self._inputs(len(y)), self._inputs(len(yv)), self._inputs(min(self.batch_size, len(y)))
        whole[0][:, :-1], checked[0][:, :-1], y32 = X, Xv, y.astype(np.float32)
        for _ in range(self.max_epochs):
            perm = rng.permutation(len(y))
            Xp, yp, factors = whole[0][perm], y32[perm], self._dropout(len(y), rng)
            for s in range(0, len(y), self.batch_size):
                batch = slice(s, min(s + self.batch_size, len(y)))
                acts = [Xp[batch], *[h[:batch.stop - s] for h in room[1:]]]
                self._grads(acts, yp[batch], None if factors is None else factors[batch], grads)
                t += 1
                m *= b1
                m += grad
                v *= b2
                grad *= grad
                v += grad
                np.sqrt(v, out=a)
                scale = math.sqrt((1 - b2) / (1 - b2 ** t))
                a += eps / scale
                np.divide(m, a, out=a)
                a *= self.lr * (1 - b1) / (1 - b1 ** t) / scale
                theta -= a
            m[np.abs(m) < 1e-30] = 0.0  # of units that are never active; still smaller numbers are slow to compute with
            loss, metric = self._loss(self._forward(whole), y)
            val_loss, val_metric = (self._loss(self._forward(checked), yv) if len(yv) else (np.nan, np.nan))
            for key, val in zip(("loss", "metric", "val_loss", "val_metric"), (loss, metric, val_loss, val_metric)):
                self.history[key].append(float(val))
            monitor = val_loss if len(yv) else loss
            if monitor < best:
                best, best_theta, wait = monitor, theta.copy(), 0
            else:
                wait += 1
                if wait >= self.patience:
                    break
        self.layers = parts(best_theta)
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        acts = self._inputs(len(X))
        acts[0][:, :-1] = X
        return self._forward(acts).astype(np.float64)

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        np.savez_compressed(buf, *self.params)
        return buf.getvalue()
