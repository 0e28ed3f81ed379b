"""Gradient-boosted decision trees for small training sets, on numpy arrays."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Binary classifier: depth-limited trees fitted to the gradient of the logistic loss."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.3, least: float = 2.0):
        self.trees, self.depth, self.rate, self.least = trees, depth, rate, least
        self._fitted: list[dict] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        total = np.zeros(len(y))
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-total))
            tree = self._grow(x, y - p, p * (1 - p), self.depth)
            self._fitted.append(tree)
            total += _walk(tree, x)
        return self

    def _grow(self, x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> dict:
        leaf = {"value": self.rate * gradient.sum() / (weight.sum() + 1)}
        if not depth:
            return leaf
        best, whole = (1e-6, 0, 0.0), gradient.sum() ** 2 / (weight.sum() + 1)
        for column in range(x.shape[1]):
            order = np.argsort(x[:, column], kind="stable")
            v, g, w = x[order, column], np.cumsum(gradient[order]), np.cumsum(weight[order])
            gain = g**2 / (w + 1) + (g[-1] - g) ** 2 / (w[-1] - w + 1) - whole
            gain[(np.append(v[1:], v[-1]) == v) | (w < self.least / 4) | (w[-1] - w < self.least / 4)] = 0
            at = int(gain.argmax())
            if gain[at] > best[0]:
                best = gain[at], column, (v[at] + v[at + 1]) / 2
        if best[0] <= 1e-6:
            return leaf
        low = x[:, best[1]] <= best[2]
        return {"column": best[1], "cut": best[2], "low": self._grow(x[low], gradient[low], weight[low], depth - 1),
                "high": self._grow(x[~low], gradient[~low], weight[~low], depth - 1)}

    def chance(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-sum(_walk(tree, x) for tree in self._fitted)))


def _walk(tree: dict, x: np.ndarray) -> np.ndarray:
    if "value" in tree:
        return np.full(len(x), tree["value"])
    out, low = np.empty(len(x)), x[:, tree["column"]] <= tree["cut"]
    out[low], out[~low] = _walk(tree["low"], x[low]), _walk(tree["high"], x[~low])
    return out
