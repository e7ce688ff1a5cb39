"""Logistic regression by maximum likelihood, from sums over all rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Newton steps allowed. Where classes separate, the estimates grow by a like amount each step
# without end; where they overlap, a handful of steps is enough.
MAX_STEPS = 40
# A step below this, on features scaled to unit variance, ends the search.
TOLERANCE = 1e-9
# Smallest eigenvalue of the mean information matrix (at most 1/4) that still counts as positive.
LEAST_INFORMATION = 1e-12


class LogisticFit(NamedTuple):
    """Estimates in log-odds, the intercept first, with their standard errors; None without a finite optimum."""

    rows: int
    coefficients: tuple[float, ...] | None
    std_errors: tuple[float, ...] | None


def fit_logistic(df: DataFrame, label: str, features: Sequence[str]) -> LogisticFit:
    """Fit ``P(label) = 1 / (1 + exp(-(b0 + b1 x1 + ...)))`` without penalty or weights.

    Each Newton step is one aggregate over ``df``: its log-likelihood, gradient and information
    matrix, a few numbers however many rows there are. ``df`` is read once per step, so store it
    first if it is costly. There is no finite and unique optimum if a class is missing, if the
    features separate the classes (even with ties on the border), or if they depend linearly
    on each other.

    Args:
        label: boolean column without nulls.
        features: numeric columns without null or NaN.
    """
    total = df.agg(F.count("*"), F.sum(F.col(label).cast("long")), *[f(c) for c in features for f in (F.avg, F.stddev_pop)]).first()
    rows, means, scales = total[0], np.array(total[2::2], float), np.array(total[3::2], float)
    none = LogisticFit(rows, None, None)
    if not rows or total[1] in (0, rows) or not (scales > 0).all():
        return none
    x = [F.lit(1.0), *((F.col(c) - m) / s for c, m, s in zip(features, means.tolist(), scales.tolist()))]
    size = len(x)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]

    def sums(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        score = sum(b * c for b, c in zip(at.tolist(), x))
        p = 1 / (1 + F.exp(-F.col("score")))
        signed = F.when(F.col(label), F.col("score")).otherwise(-F.col("score"))
        fit = F.least(signed, F.lit(0.0)) - F.log1p(F.exp(-F.abs("score")))
        row = df.select(label, score.alias("score"), *(c.alias(f"x{i}") for i, c in enumerate(x))).agg(
            F.sum(fit), *(F.sum((F.col(label).cast("double") - p) * F.col(f"x{i}")) for i in range(size)),
            *(F.sum(p * (1 - p) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs)).first()
        information = np.zeros((size, size))
        for (i, j), value in zip(pairs, row[1 + size:]):
            information[i, j] = information[j, i] = value
        return row[0], np.array(row[1:1 + size]), information

    at = np.zeros(size)
    likelihood, gradient, information = sums(at)
    for _ in range(MAX_STEPS):
        if np.linalg.eigvalsh(information / rows)[0] < LEAST_INFORMATION:
            return none
        step = np.linalg.solve(information, gradient)
        while (new := sums(at + step))[0] < likelihood - 1e-9 * abs(likelihood):
            step /= 2  # too far: the likelihood must not fall
        at, (likelihood, gradient, information) = at + step, new
        if np.abs(step).max() < TOLERANCE:
            break
    else:
        return none
    # Back to unscaled features: b = back @ at.
    back = np.diag([1.0, *(1 / scales)])
    back[0, 1:] = -means / scales
    errors = np.sqrt(np.diag(back @ np.linalg.inv(information) @ back.T))
    return LogisticFit(rows, tuple((back @ at).tolist()), tuple(errors.tolist()))
