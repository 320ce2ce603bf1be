"""The chi-square distribution, which squared Gaussian distances follow."""

import math


def cdf(value: float, dof: int) -> float:
    """Return P(X <= value), using the incomplete gamma recurrence from one or two degrees of freedom."""
    if value <= 0 or math.isinf(value):
        return float(value > 0)
    half = value / 2
    probability = math.erf(math.sqrt(half)) if dof % 2 else -math.expm1(-half)
    for k in range(2 - dof % 2, dof, 2):
        probability -= math.exp(k / 2 * math.log(half) - half - math.lgamma(k / 2 + 1))
    return max(probability, 0.0)


def quantile(probability: float, dof: int) -> float:
    """Compute the inverse CDF by bisection. Returns infinity for a probability of 1."""
    if not 0 < probability <= 1:
        raise ValueError(
            f"a probability must be above 0 and at most 1, not {probability}"
        )
    if probability == 1:
        return math.inf
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-10:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid, dof) < probability else (low, mid)
    return high
