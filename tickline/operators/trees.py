"""Gradient-boosted regression trees for the small training sets of some tickers.

Squared-error boosting with second-order leaf weights -G / (H + lambda), exact greedy splits,
depth-wise growth, Bernoulli row sampling and per-tree input sampling. Trees use a heap layout,
and each level is found for all nodes of all tickers at once with sorted cumulative sums and segment
reductions. So a few dozen vectorised NumPy calls serve one level of many trees, and no ticker's
trees depend on which others grow beside them.
"""

from __future__ import annotations

import io

import numpy as np

SIDE_BY_SIDE = 500  # sets whose trees grow together; the nodes of one level are numbered in 16 bits


class BoostedTrees:
    def __init__(self, n_trees: int = 500, learning_rate: float = 0.05, max_depth: int = 6,
                 subsample: float = 0.8, colsample: float = 0.8, reg_lambda: float = 1.0,
                 min_child_weight: float = 1.0, seed: int = 42):
        self.n_trees, self.eta, self.max_depth = n_trees, learning_rate, max_depth
        self.subsample, self.colsample, self.lam = subsample, colsample, reg_lambda
        self.mcw, self.seed = min_child_weight, seed
        self.base = 0.0
        self.trees: list[tuple[np.ndarray, ...]] = []

    def fit(self, X: np.ndarray, y: np.ndarray) -> "BoostedTrees":
        """Fit on (X, y)."""
        self._fit_all([self], [(X, y)])
        return self

    @classmethod
    def fit_each(cls, sets: list[tuple[np.ndarray, np.ndarray]], **choices) -> list["BoostedTrees"]:
        """One ensemble for each (X, y), the same as if it were fitted alone."""
        models = [cls(**choices) for _ in sets]
        for start in range(0, len(sets), SIDE_BY_SIDE):
            models[start]._fit_all(models[start:start + SIDE_BY_SIDE], sets[start:start + SIDE_BY_SIDE])
        return models

    def _fit_all(self, models: list["BoostedTrees"], sets: list[tuple[np.ndarray, np.ndarray]]) -> None:
        sizes = [len(y) for _, y in sets]
        of_set = np.repeat(np.arange(len(sets)), sizes)
        first_row = np.cumsum([0, *sizes])
        X, y = np.ascontiguousarray(np.vstack([X for X, _ in sets]).T), np.concatenate([y for _, y in sets])
        order = np.hstack([np.argsort(X[:, a:b], axis=1, kind="stable") + a for a, b in zip(first_row, first_row[1:])])
        for model, (_, own) in zip(models, sets):
            model.base = float(own.mean())
        pred = np.repeat([model.base for model in models], sizes)
        draws = [np.random.default_rng(self.seed) for _ in sets]
        p, every_row = len(X), np.arange(len(y))
        n_cols = max(1, int(self.colsample * p))
        for _ in range(self.n_trees):
            sampled, feats = np.empty(len(y), dtype=bool), np.empty((n_cols, len(sets)), dtype=np.int64)
            for i, rng in enumerate(draws):
                own = sampled[first_row[i]:first_row[i + 1]]
                np.less(rng.random(len(own)), self.subsample, out=own)
                if not own.any():
                    own[:] = True
                feats[:, i] = np.sort(rng.choice(p, size=n_cols, replace=False))
            lines = order[feats[:, of_set], every_row]
            lines = lines.take(np.flatnonzero(sampled.take(lines))).reshape(n_cols, -1)
            trees, step = self._trees(X, (pred - y) * sampled, sampled.astype(np.float64), feats, lines, of_set)
            for model, *tree in zip(models, *trees):
                model.trees.append(tuple(tree))
            pred += step

    def _trees(self, X: np.ndarray, g: np.ndarray, h: np.ndarray, feats: np.ndarray, lines: np.ndarray,
               of_set: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Grow one tree per set, level by level in heap layout (children of node i are 2i+1 and 2i+2).

        ``X`` has one line per input, ``feats`` the inputs that each set may use, and ``lines`` the numbers of the sampled
        rows by set and ascending value of each of these. Every level sorts them by node, which keeps a node's values
        ascending. Returns the trees and every row's value.
        """
        lam, mcw, n, sets = self.lam, self.mcw, X.shape[1], feats.shape[1]
        size = 2 ** (self.max_depth + 1) - 1
        feat, thr, value = np.full((sets, size), -1, dtype=np.int16), np.zeros((sets, size)), np.zeros((sets, size))
        step, flat, allowed = np.zeros(n), X.ravel(), np.array([-np.inf, np.inf])
        rows, node = np.arange(n), of_set  # rows that are in no leaf yet, and their nodes, numbered set by set
        xs = flat.take(lines + np.repeat(feats, np.bincount(of_set, h, sets).astype(np.int64), axis=1) * n)
        for depth in range(self.max_depth + 1):
            first, k = 2 ** depth - 1, 2 ** depth
            G, H = np.bincount(node, g.take(rows), sets * k), np.bincount(node, h.take(rows), sets * k)
            split = np.zeros(sets * k, dtype=bool)
            if depth < self.max_depth:
                present = np.flatnonzero(H)
                count = H[present].astype(np.int64)
                ends = np.cumsum(count)
                starts = ends - count
                sums = g.take(lines)
                set_ends = np.cumsum(H.reshape(sets, k).sum(axis=1)).astype(np.int64).tolist()
                for a, b in zip([0, *set_ends], set_ends):
                    np.cumsum(sums[:, a:b], axis=1, out=sums[:, a:b])
                opens_set = np.diff(present // k, prepend=-1) > 0
                left = sums - np.repeat(np.where(opens_set, 0.0, sums[:, starts - 1]), count, axis=1)
                right = np.repeat(G[present], count) - left
                n_left = np.arange(1.0, ends[-1] + 1) - np.repeat(starts, count)
                n_right = np.repeat(H[present], count) - n_left
                ok = np.broadcast_to((n_left >= mcw) & (n_right >= max(mcw, 1)), xs.shape).copy()
                ok[:, :-1] &= xs[:, 1:] > xs[:, :-1]
                left *= left
                left /= n_left + lam
                right *= right
                right /= n_right + lam
                left += right
                left -= np.repeat(G[present] * G[present] / (H[present] + lam), count)
                gain = np.minimum(left, allowed.take(ok.view(np.uint8)), out=left)
                of_node = np.maximum.reduceat(gain, starts, axis=1)
                line, best = of_node.argmax(axis=0), of_node.max(axis=0)
                good = best > 1e-12
                hits = np.flatnonzero(gain.ravel().take(np.repeat(line * gain.shape[1], count) + np.arange(ends[-1])) == np.repeat(best, count))
                line, pick, nodes = line[good], hits[np.searchsorted(hits, starts[good])], present[good]
                split[nodes] = True
            ended = np.flatnonzero(~split & (H > 0))
            values = np.zeros(sets * k)
            values[ended] = -G[ended] / (H[ended] + lam) * self.eta
            value[:, first:first + k] = values.reshape(sets, k)
            goes = split.take(node)
            stays, goes = np.flatnonzero(~goes), np.flatnonzero(goes)
            step[rows.take(stays)] = values.take(node.take(stays))
            rows, node = rows.take(goes), node.take(goes)
            if not len(rows):
                break
            # The threshold lies halfway to the next larger value in the node, be that row sampled or not.
            used, below, above = np.zeros(sets * k, dtype=np.int64), np.zeros(sets * k), np.full(sets * k, np.inf)
            used[nodes], below[nodes] = feats[line, nodes // k], xs[line, pick]
            x = flat.take(used.take(node) * n + rows)
            larger = np.flatnonzero(x > below.take(node))
            np.minimum.at(above, node.take(larger), x.take(larger))
            middle = (below + above) / 2.0
            feat[nodes // k, first + nodes % k], thr[nodes // k, first + nodes % k] = used[nodes], middle[nodes]
            node = 2 * node + (x >= middle.take(node))
            if depth + 1 < self.max_depth:
                place = np.full(n, 65535, dtype=np.uint16)  # rows in leaves come last and are left out
                place[rows] = node
                by_node = np.argsort(place.take(lines), axis=1, kind="stable")[:, :int(H[nodes].sum())]
                by_node += np.arange(len(lines))[:, None] * lines.shape[1]
                lines, xs = lines.take(by_node), xs.take(by_node)
        return (feat, thr, value), step

    def predict(self, X: np.ndarray) -> np.ndarray:
        """All trees are walked at once, for some rows at a time."""
        if not self.trees:
            return np.full(len(X), self.base)
        feat, thr, value = (np.stack(part).ravel() for part in zip(*self.trees))
        root = np.arange(len(self.trees))[:, None] * (len(feat) // len(self.trees))
        out = np.empty(len(X))
        for start in range(0, len(X), 256):
            rows = np.ascontiguousarray(X[start:start + 256])
            at, node = np.arange(len(rows)) * X.shape[1], np.zeros((len(self.trees), len(rows)), dtype=np.int64)
            for _ in range(self.max_depth):
                here = root + node
                f = feat.take(here)
                right = rows.ravel().take(at + np.maximum(f, 0)) >= thr.take(here)
                node = np.where(f >= 0, 2 * node + 1 + right, node)
            out[start:start + 256] = np.add.reduce(np.vstack([np.full(len(rows), self.base), value.take(root + node)]), axis=0)
        return out

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        arrays = {"base": np.array([self.base])}
        for i, (f, t, v) in enumerate(self.trees):
            arrays[f"t{i}"] = np.vstack([f.astype(np.float64), t, v])
        np.savez_compressed(buf, **arrays)
        return buf.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "BoostedTrees":
        z = np.load(io.BytesIO(data))
        model = cls()
        model.base = float(z["base"][0])
        n = len([k for k in z.files if k.startswith("t")])
        for i in range(n):
            a = z[f"t{i}"]
            model.trees.append((a[0].astype(np.int16), a[1], a[2]))
        return model
