"""Student t distribution for integer degrees of freedom, without SciPy.

The distribution function uses the finite series of Abramowitz and Stegun
26.7.3 (odd df) and 26.7.4 (even df); the quantile is found by bisection.
These apply to the handful of result rows of a fit, on the driver.
"""

from __future__ import annotations

import math

from denialkit.functions.fdist import regularized_beta


def _prob_within(t: float, df: int) -> float:
    """A(t|df) = P(|T| <= t) for t >= 0."""
    theta = math.atan2(t, math.sqrt(df))
    s, c = math.sin(theta), math.cos(theta)
    if df % 2 == 1:
        total = 0.0
        if df > 1:
            term = c
            total = term
            for k in range(3, df - 1, 2):
                term *= c * c * (k - 1) / k
                total += term
        return (2.0 / math.pi) * (theta + s * total)
    term = 1.0
    total = 1.0
    for k in range(2, df - 1, 2):
        term *= c * c * (k - 1) / k
        total += term
    return s * total


def t_cdf(t: float, df: int) -> float:
    """P(T <= t) for Student t with ``df`` degrees of freedom."""
    if df < 1:
        raise ValueError("degrees of freedom must be at least 1")
    if math.isnan(t):
        return math.nan
    if math.isinf(t):
        return 1.0 if t > 0 else 0.0
    a = _prob_within(abs(t), df)
    return 0.5 + 0.5 * a if t >= 0 else 0.5 - 0.5 * a


def two_sided_p(t: float | None, df: int) -> float | None:
    """Two-sided p-value of a t statistic; None when undefined."""
    if t is None or math.isnan(t) or df < 1:
        return None
    return regularized_beta(df / 2, 0.5, df / (df + t * t))


def t_quantile(q: float, df: int) -> float:
    """Value x with P(T <= x) = q, by bisection."""
    if not 0.0 < q < 1.0:
        raise ValueError("q must lie strictly between 0 and 1")
    if q == 0.5:
        return 0.0
    sign = 1.0 if q > 0.5 else -1.0
    target = q if q > 0.5 else 1.0 - q
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < target:
            lo = mid
        else:
            hi = mid
    return sign * 0.5 * (lo + hi)
