"""Non-negative positive-unlabelled learning of a linear classifier with numpy.

Only positives are trusted. Unlabelled rows are a mix of both classes in which
positives make up the class prior, so the risk of the negatives is that of the
unlabelled rows less the positives' part of it. On a finite sample this difference can
fall below zero by more than chance (its standard error), which means over-fitting;
steps then undo it instead of following it.
"""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_nnpu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600,
             rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights, the last being the bias, that minimise the non-negative logistic risk.

    ``positive`` and ``unlabelled`` hold a row of features for each example. With no
    rows in one of them the weights only carry the prior.
    """
    prior = float(np.clip(prior, 1e-3, 1 - 1e-3))
    weights = np.zeros(positive.shape[1] + 1)
    weights[-1] = np.log(prior / (1 - prior))
    if not len(positive) or not len(unlabelled):
        return weights
    xp, xu = (np.hstack([x, np.ones((len(x), 1))], dtype=np.float64) for x in (positive, unlabelled))
    ones = xp.sum(axis=0)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        zp, zu = xp @ weights, xu @ weights
        # Gradients of log(1 + exp(-z)) on positives and log(1 + exp(z)) on negatives.
        likely = xp.T @ sigmoid(zp)
        as_positive = prior * (likely - ones) / len(xp)
        as_negative = (xu.T @ sigmoid(zu)) / len(xu) - prior * likely / len(xp)
        lu, lp = np.logaddexp(0, zu), prior * np.logaddexp(0, zp)
        negative_risk = lu.mean() - lp.mean()
        chance = np.sqrt(lu.var() / len(lu) + lp.var() / len(lp))
        slope = as_positive + as_negative if negative_risk >= -chance else -as_negative
        slope[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights
