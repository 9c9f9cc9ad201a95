"""Exact confidence bounds for a binomial proportion."""

import math

import numpy as np

_BISECTION_STEPS = 50


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return the probability of at most ``successes`` in ``trials``, for a rate strictly between 0 and 1."""
    # Terms further than this from the largest term in the tail are negligible in double precision.
    half_width = 10 * math.isqrt(trials) + 50
    tail_mode = min(successes, int(trials * rate))
    k_min = max(tail_mode - half_width, 0)
    k_max = min(tail_mode + half_width, successes, trials)
    log_binom_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(k_min + 1)
        - math.lgamma(trials - k_min + 1)
    )
    log_first_term = (
        log_binom_coeff + k_min * math.log(rate) + (trials - k_min) * math.log1p(-rate)
    )
    counts = np.arange(k_min, k_max)
    log_ratios = np.log((trials - counts) / (counts + 1) * (rate / (1 - rate)))
    return min(
        float(
            np.exp(log_first_term + np.concatenate([[0], np.cumsum(log_ratios)])).sum()
        ),
        1.0,
    )


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the true rate at confidence level ``1 - alpha``."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS if successes < trials else 0):
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high
