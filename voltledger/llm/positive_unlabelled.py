"""Positive-unlabelled (PU) learning: a linear classifier trained without labelled negatives.

Trusted rows are known positives, and unlabelled rows are a mix of both classes. Given the positive
class ``prior``, the risk on negatives is the risk on all rows minus the positives' contribution::

    risk = prior * E_trusted[1 - s] + max(0, E_all[s] - prior * E_trusted[s])

Here ``s`` is the sigmoid score. Without the ``max`` the estimate is unbiased, but overfitting can
drive it below zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator",
2017). The prior is estimated first, from a discriminator between trusted rows and all rows: where
its scores are high, the density ratio of all rows to trusted rows is about ``prior`` (Garg et al.,
"Mixture Proportion Estimation and PU Learning", 2021).

Training is full-batch: each iteration is one pass over all rows that returns a few hundred sums.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, count, count_if, floor, lit

from voltledger.llm.logistic import Objective, minimise, score_column, sigmoid

_SCORE_BINS = 200
# Keeps the weight of a constant feature at zero.
_MIN_VARIANCE = 1e-6


class Model(NamedTuple):
    """Fitted weights (the intercept, then one per feature) and the estimated positive prior."""

    weights: tuple[float, ...]
    prior: float


class _Means(NamedTuple):
    """Mean statistics over feature vectors ``x`` with a leading 1, where ``s = sigmoid(w . x)``."""

    n: int
    softplus: float
    s_x: np.ndarray
    slope_xx: np.ndarray


def fit(df: DataFrame, n_features: int, l2_penalty: float = 1e-4) -> Model:
    """Fit a model on a materialized DataFrame with ``features`` and ``trusted`` columns.

    All rows, including trusted ones, form the unlabelled set. Regularisation is stronger with fewer
    trusted rows, since a gap between sparse positives is not evidence of a negative. With no
    trusted rows, all weights are 0 and every score is 0.5.
    """
    initial_weights = np.zeros(n_features + 1)
    initial_trusted, initial_all = _compute_means(df, initial_weights)
    if not initial_trusted.n:
        return Model(tuple(initial_weights.tolist()), math.nan)
    # At zero weights every score is 1/2 and its derivative 1/4, so rescaling gives the raw moments.
    trusted_mean = 2 * initial_trusted.s_x
    overall_mean = 2 * initial_all.s_x
    variances = 4 * np.diag(initial_all.slope_xx) - overall_mean**2
    penalties = (l2_penalty + 1 / initial_trusted.n) * (variances + _MIN_VARIANCE)

    def compute_discriminator_loss(weights: np.ndarray) -> Objective:
        trusted_stats, all_stats = _compute_means(df, weights)
        return Objective(
            trusted_stats.softplus + all_stats.softplus - trusted_mean @ weights,
            trusted_stats.s_x + all_stats.s_x - trusted_mean,
            trusted_stats.slope_xx + all_stats.slope_xx,
        )

    weights = minimise(
        compute_discriminator_loss, initial_weights, penalties, tolerance=1e-3
    )
    prior, std_error = _estimate_prior(df, weights)
    # Bias the prior low: an overestimate leaves false positives unpenalised, while an underestimate
    # has little effect.
    risk_fn = _non_negative_risk(df, max(prior - 2 * std_error, prior * 0.75))
    return Model(
        tuple(minimise(risk_fn, weights, penalties, tolerance=2e-4).tolist()), prior
    )


def _non_negative_risk(
    df: DataFrame, prior: float
) -> Callable[[np.ndarray], Objective]:
    def compute_risk(weights: np.ndarray) -> Objective:
        trusted_stats, all_stats = _compute_means(df, weights)
        positive_risk = prior * (1 - trusted_stats.s_x[0])
        negative_risk = all_stats.s_x[0] - prior * trusted_stats.s_x[0]
        gradient = -prior * trusted_stats.slope_xx[0]
        if negative_risk > 0:
            gradient = (
                gradient + all_stats.slope_xx[0] - prior * trusted_stats.slope_xx[0]
            )
        # This loss is not convex, so use the Fisher information in place of the Hessian.
        return Objective(
            positive_risk + max(negative_risk, 0), gradient, all_stats.slope_xx
        )

    return compute_risk


def _estimate_prior(df: DataFrame, weights: Sequence[float]) -> tuple[float, float]:
    """Estimate the positive class prior and its standard error.

    The estimate is the fraction of all rows above a score threshold divided by the fraction of
    trusted rows above it, at the threshold that minimises an upper confidence bound on this ratio.
    """
    score_bin = floor(score_column(col("features"), weights) * _SCORE_BINS).alias("bin")
    histogram = df.groupBy(score_bin).agg(count_if("trusted"), count("*")).collect()
    cum_trusted, cum_all = (
        np.array(sorted(histogram, reverse=True))[:, 1:].cumsum(axis=0).T
    )
    n_trusted = cum_trusted[-1]
    trusted_frac = cum_trusted[cum_trusted > 0] / n_trusted
    all_frac = cum_all[cum_trusted > 0] / cum_all[-1]
    best_idx = np.argmin((all_frac + 2 / math.sqrt(n_trusted)) / trusted_frac)
    prior = min(float(all_frac[best_idx] / trusted_frac[best_idx]), 1.0)
    return prior, prior * math.sqrt(
        (1 - trusted_frac[best_idx] + 1 / n_trusted)
        / (trusted_frac[best_idx] * n_trusted)
    )


def _compute_means(df: DataFrame, weights: np.ndarray) -> tuple[_Means, _Means]:
    """Compute mean statistics for the trusted rows and for all rows in a single pass."""
    n_weights = len(weights)

    def compute_sums(x: np.ndarray) -> np.ndarray:
        s = sigmoid(x @ weights)
        loss = np.logaddexp(0, x @ weights).sum()
        curvature = (x.T * (s * (1 - s))) @ x
        return np.concatenate([[len(x), loss], s @ x, curvature.ravel()])

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.ones((len(batch), n_weights))
            x[:, 1:] = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), n_weights - 1)
            )
            x_trusted = x[batch["trusted"].to_numpy(zero_copy_only=False)]
            yield pa.record_batch(
                {"sums": [np.concatenate([compute_sums(x_trusted), compute_sums(x)])]}
            )

    zeros = array_repeat(lit(0.0), 2 * (2 + n_weights + n_weights**2)).alias("sums")
    partial_sums = df.mapInArrow(sum_batches, "sums array<double>")
    partial_sums = partial_sums.union(
        df.sparkSession.range(1, numPartitions=1).select(zeros)
    )
    totals = (
        partial_sums.agg(Summarizer.sum(array_to_vector("sums"))).first()[0].toArray()
    )

    def to_means(n: float, *sums: float) -> _Means:
        loss, s_x, curvature = np.split(np.array(sums) / max(n, 1), [1, 1 + n_weights])
        return _Means(round(n), loss[0], s_x, curvature.reshape(n_weights, n_weights))

    trusted_sums, all_sums = totals.reshape(2, -1)
    return to_means(*trusted_sums), to_means(*all_sums)
