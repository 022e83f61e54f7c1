"""NBSVM: a linear classifier on naive Bayes features (Wang and Manning, 2012).

Indicator features are scaled by their class log-count ratios. A hinge-loss model is fitted on them
by dual coordinate descent (Hsieh et al., 2008), and its margins are calibrated to probabilities
with a sigmoid fitted on cross-validated margins (Platt, 1999).
"""

from dataclasses import dataclass, replace

import numpy as np

from dayledger.llm.arrays import RaggedArray

_FOLDS = 3
_MAX_EPOCHS = 50
_TOLERANCE = 0.05
_NEWTON_STEPS = 100


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class Model:
    """Per-feature log-count ratios and weights, with ``slope`` and ``shift`` for Platt scaling."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, features: RaggedArray) -> np.ndarray:
        scaled = self.ratios[features.values]
        norms = np.sqrt(features.like(scaled**2).sums())
        dot_products = features.like(scaled * self.weights[features.values]).sums()
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def probabilities(self, features: RaggedArray) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(features) + self.shift)


def log_count_ratios(
    rows: list[np.ndarray], labels: np.ndarray, size: int
) -> np.ndarray:
    """Compute each feature's log ratio of positive-class to negative-class frequency.

    Smoothing splits one pseudocount between the classes in proportion to their sizes, so an unseen
    feature has ratio 0 regardless of class imbalance.
    """
    counts = np.zeros((2, size))
    for features, label in zip(rows, labels.astype(int)):
        counts[label, features] += 1
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_negative, log_positive = np.log1p(counts / class_shares)
    return log_positive - log_negative


def dual_coordinate_descent(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Minimise ``|w|^2 / 2 + cost * hinge losses`` over rows scaled by ``ratios`` and L2-normalised.

    The bias is the weight of a constant feature. Each step solves for one row's dual variable.
    """
    weights, bias = np.zeros(len(ratios)), 0.0
    duals = [0.0] * len(rows)
    signs = np.where(labels, 1.0, -1.0).tolist()
    vectors = [ratios[features].astype(np.float32) for features in rows]
    for vector in vectors:
        vector /= np.linalg.norm(vector) or 1
    hessian_diag = [float(vector @ vector) + 1 for vector in vectors]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            gradient = signs[i] * (weights.take(rows[i]) @ vectors[i] + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[rows[i]] += step * vectors[i]
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < _TOLERANCE:
            break
    return weights, bias


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and shift that map ``margins`` to probabilities."""
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(~labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs, ridge = np.zeros(2), 1e-3 * np.eye(2)
    for _ in range(_NEWTON_STEPS):
        fitted = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * (fitted * (1 - fitted))) @ inputs + ridge
        step = np.linalg.solve(hessian, inputs.T @ (targets - fitted) - ridge @ coefs)
        coefs += step / max(np.abs(step).max(), 1)
    return float(coefs[0]), float(coefs[1])


def _fit_margins(
    rows: list[np.ndarray], labels: np.ndarray, size: int, cost: float
) -> Model:
    ratios = log_count_ratios(rows, labels, size)
    weights, bias = dual_coordinate_descent(rows, labels, ratios, cost)
    return Model(ratios.astype(np.float32), weights.astype(np.float32), bias)


def fit(
    rows: list[np.ndarray], labels: np.ndarray, size: int, cost: float = 1.0
) -> Model:
    """Fit a model on rows of distinct feature indices below ``size``, with boolean ``labels``.

    If either class has no examples, the model predicts the smoothed positive rate for every row.
    """
    n_positive = np.count_nonzero(labels)
    n_negative = np.count_nonzero(~labels)
    if not (n_positive and n_negative):
        zeros = np.zeros(size, dtype=np.float32)
        return Model(zeros, zeros, float(np.log((n_positive + 1) / (n_negative + 1))))
    folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    margins = np.zeros(len(rows))
    for held_out in (folds == fold for fold in range(_FOLDS)):
        train_rows = [
            row for row, is_held_out in zip(rows, held_out) if not is_held_out
        ]
        model = _fit_margins(train_rows, labels[~held_out], size, cost)
        for i in np.flatnonzero(held_out):
            (margins[i],) = model.margins(
                RaggedArray(rows[i], np.array([len(rows[i])]))
            )
    slope, shift = fit_sigmoid(margins, labels)
    model = _fit_margins(rows, labels, size, cost)
    # With very few examples the folds can disagree; uncalibrated margins are then more reliable.
    return replace(model, slope=slope, shift=shift) if slope > 0 else model
