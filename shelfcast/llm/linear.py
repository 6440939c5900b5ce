"""Linear text classifiers over hashed character n-gram indicators.

Indicators are scaled by naive Bayes log-count ratios, and a linear hinge-loss
model is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.shingles import mix

BITS = 18
EPOCHS = 5
COST = 1.0
PIECE = 1 << 20
_PLACE = np.random.default_rng(23).integers(1, 2**63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def indicators(text: str | None, sizes: tuple[int, ...], lower: bool) -> np.ndarray:
    """Distinct hashed n-grams of a whole text's UTF-8 bytes, for each n in ``sizes``."""
    text = f" {text or ''} "
    raw = np.frombuffer((text.lower() if lower else text).encode("utf-8", "surrogatepass"), np.uint8)
    found = [np.empty(0, np.int32)]
    for start in range(0, len(raw), PIECE):
        data = raw[start : start + PIECE + max(sizes)].astype(np.uint64)
        for n in sizes:
            if len(data) >= n:
                total = np.full(len(data) - n + 1, n, np.uint64)
                for i in range(n):
                    total += data[i : i + len(total)] * _PLACE[i]
                hashed = np.sort((mix(total) >> np.uint64(64 - BITS)).astype(np.int32))
                found.append(hashed[np.concatenate(([True], hashed[1:] != hashed[:-1]))])
    return np.unique(np.concatenate(found)) if len(found) > 2 else found[-1]


@dataclass
class LinearModel:
    """Weights per hashed n-gram and per extra input, with a logistic curve that turns margins into probabilities."""

    weights: np.ndarray
    extra_weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, grams: np.ndarray, extra: np.ndarray) -> float:
        return float(self.weights[grams].sum() / np.sqrt(max(1, len(grams))) + self.extra_weights @ extra + self.bias)

    def probability(self, grams: np.ndarray, extra: np.ndarray) -> float:
        z = self.slope * self.margin(grams, extra) + self.shift
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def log_count_ratios(docs: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Naive Bayes weight of each n-gram: log of its share among positive over its share among negative documents."""
    counts = np.ones((2, 1 << BITS))
    for grams, label in zip(docs, labels, strict=True):
        counts[int(label), grams] += 1
    share = counts / (np.array([(labels == 0).sum(), (labels == 1).sum()])[:, None] + 2)
    return np.log(share[1] / share[0])


def fit_margins(docs: list[np.ndarray], extra: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit hinge loss by dual coordinate descent; both classes weigh the same in total."""
    ratios = log_count_ratios(docs, labels)
    inputs = [ratios[g] / np.sqrt(max(1, len(g))) for g in docs]
    signs = np.where(labels == 1, 1.0, -1.0)
    positives = max(1, (labels == 1).sum())
    limits = np.where(labels == 1, COST * np.sqrt(max(1, len(docs) - positives) / positives), COST)
    squares = np.array([x @ x for x in inputs]) + (extra**2).sum(axis=1) + 1
    weights, extra_weights, bias = np.zeros(1 << BITS), np.zeros(extra.shape[1]), 0.0
    dual = np.zeros(len(docs))
    order = np.random.default_rng(29)
    for _ in range(EPOCHS):
        for i in order.permutation(len(docs)):
            gradient = signs[i] * (weights[docs[i]] @ inputs[i] + extra_weights @ extra[i] + bias) - 1
            moved = min(max(dual[i] - gradient / squares[i], 0.0), limits[i])
            step, dual[i] = (moved - dual[i]) * signs[i], moved
            if step:
                weights[docs[i]] += step * inputs[i]
                extra_weights += step * extra[i]
                bias += step
    return LinearModel((weights * ratios).astype(np.float32), extra_weights, bias)


def fit_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through held-out margins (Newton's method)."""
    slope, shift = 1.0, 0.0
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        error, weight = p - labels, p * (1 - p) + 1e-6
        gradient = np.array([(error * margins).mean() + 1e-3 * slope, error.mean()])
        curvature = np.array([[(weight * margins**2).mean() + 1e-3, (weight * margins).mean()], [(weight * margins).mean(), weight.mean() + 1e-6]])
        step = np.linalg.solve(curvature, gradient)
        slope, shift = slope - np.clip(step[0], -5, 5), shift - np.clip(step[1], -5, 5)
    return float(slope), float(shift)


def fit(docs: list[np.ndarray], extra: np.ndarray, labels: np.ndarray, folds: int = 3) -> tuple[LinearModel, np.ndarray]:
    """A calibrated model, and for each training row a probability from a model that did not see it.

    With one class only, every probability is that class' smoothed share.
    """
    labels = np.asarray(labels)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        constant = LinearModel(np.zeros(1 << BITS, np.float32), np.zeros(extra.shape[1]), 0.0, 0.0, float(np.log(share / (1 - share))))
        return constant, np.full(len(labels), share)
    margins, fold = np.zeros(len(labels)), np.arange(len(labels)) % folds
    for k in range(folds):
        rest = np.flatnonzero(fold != k)
        model = fit_margins([docs[i] for i in rest], extra[rest], labels[rest])
        for i in np.flatnonzero(fold == k):
            margins[i] = model.margin(docs[i], extra[i])
    slope, shift = fit_curve(margins, labels)
    model = fit_margins(docs, extra, labels)
    model.slope, model.shift = slope, shift
    return model, 1 / (1 + np.exp(-np.clip(slope * margins + shift, -500, 500)))
