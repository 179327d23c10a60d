"""Exact one-sided confidence bounds for a binomial proportion (Clopper and Pearson, 1934)."""

from __future__ import annotations

import math

import numpy as np

_BISECTION_STEPS = 50


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return the binomial CDF at ``successes``, for a ``rate`` strictly between 0 and 1."""
    if successes >= trials:
        return 1.0
    if successes > trials * rate:
        return 1 - binomial_cdf(trials - successes - 1, trials, 1 - rate)
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    pmf = math.exp(
        log_coefficient
        + successes * math.log(rate)
        + (trials - successes) * math.log1p(-rate)
    )
    # Truncate the tail: below the mean, terms decay faster than a normal density, so the rest cannot affect a double.
    tail_counts = np.arange(
        successes, max(successes - 12 * math.isqrt(successes) - 64, 0), -1
    )
    return pmf * (
        1
        + np.cumprod(tail_counts / (trials - tail_counts + 1) * (1 - rate) / rate).sum()
    )


def upper_confidence_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the rate above which observing at most ``successes`` has probability less than ``alpha``."""
    if successes >= trials:
        return 1.0
    low, high = successes / trials, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        if not low < mid < high:
            break
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high
