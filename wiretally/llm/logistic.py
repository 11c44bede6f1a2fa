"""Logistic regression for training classifiers on bounded samples."""

import numpy as np

_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 30, 20, 1e-4


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, lasso: float = 0.0
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus `lasso * sum(|w|)`.

    Row `i` represents `counts[i]` examples with a positive rate of `targets[i]`. Each Newton step
    is solved by coordinate descent, which can shrink weights to exactly zero.
    """
    design = np.column_stack([np.ones(len(features)), features])
    sample_weights = counts / counts.sum()
    penalties = np.append(0.0, np.full(features.shape[1], lasso))

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return sample_weights @ (
            np.logaddexp(0, logits) - targets * logits
        ) + penalties @ abs(weights)

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (sample_weights * (probs - targets))
        active = np.flatnonzero((weights != 0) | (abs(gradient) > penalties))
        scaled = (
            design[:, active] * np.sqrt(sample_weights * probs * (1 - probs))[:, None]
        )
        step = np.zeros_like(weights)
        step[active] = _newton_step(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        while abs(step).max() > _TOLERANCE and loss(weights + step) > loss(weights):
            step /= 2
        if abs(step).max() <= _TOLERANCE:
            break
        weights += step
    return float(weights[0]), weights[1:]


def _newton_step(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    new_weights = weights.copy()
    new_gradient = gradient.copy()
    for _ in range(_SWEEPS):
        for i, curvature in enumerate(hessian.diagonal() + 1e-12):
            linear_term = curvature * new_weights[i] - new_gradient[i]
            optimum = (
                np.sign(linear_term)
                * max(abs(linear_term) - penalties[i], 0)
                / curvature
            )
            if optimum != new_weights[i]:
                new_gradient += (optimum - new_weights[i]) * hessian[i]
                new_weights[i] = optimum
    return new_weights - weights
