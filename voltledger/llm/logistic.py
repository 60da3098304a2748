"""Logistic scoring and a damped Newton optimiser for fitting the weights."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, tanh, zip_with


class Objective(NamedTuple):
    """A loss value with its gradient and a positive semi-definite curvature matrix."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def score_column(features: Column, weights: Sequence[float]) -> Column:
    """Return the logistic score of a feature array. ``weights[0]`` is the intercept."""
    intercept, *coefficients = map(float, weights)
    terms = zip_with(
        features, lit(coefficients), lambda x, weight: x.cast("double") * weight
    )
    return 0.5 + 0.5 * tanh(
        aggregate(terms, lit(intercept), lambda acc, x: acc + x) / 2
    )


def minimise(
    loss_fn: Callable[[np.ndarray], Objective],
    weights: np.ndarray,
    penalties: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise ``loss_fn`` plus an L2 penalty until the predicted decrease is below ``tolerance``."""

    def evaluate_objective(w: np.ndarray) -> Objective:
        loss, gradient, curvature = loss_fn(w)
        l2_gradient = penalties * w
        return Objective(
            loss + l2_gradient @ w / 2,
            gradient + l2_gradient,
            curvature + np.diag(penalties),
        )

    current = evaluate_objective(weights)
    damping = 1.0
    while True:
        step = damping * np.linalg.solve(current.curvature, current.gradient)
        if not current.gradient @ step >= tolerance:
            return weights
        candidate = evaluate_objective(weights - step)
        if candidate.value <= current.value - current.gradient @ step / 100:
            weights = weights - step
            current = candidate
            damping = min(2 * damping, 1.0)
        else:
            damping /= 2
