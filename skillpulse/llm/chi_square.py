"""The chi-square distribution with integer degrees of freedom."""

import math


def survival_function(statistic: float, dof: int) -> float:
    """Return the upper-tail probability P(X > `statistic`)."""
    if statistic <= 0:
        return 1.0
    half_statistic, parity = statistic / 2, dof % 2
    powers = (i + parity / 2 for i in range(dof // 2))
    series = sum(
        math.exp(
            power * math.log(half_statistic) - half_statistic - math.lgamma(power + 1)
        )
        for power in powers
    )
    return min(1.0, series + parity * math.erfc(math.sqrt(half_statistic)))


def quantile(probability: float, dof: int) -> float:
    """Compute the inverse CDF at `probability` by bisection."""
    if not 0 < probability < 1:
        raise ValueError("The probability must lie strictly between 0 and 1.")
    low, high = 0.0, float(dof)
    while survival_function(high, dof) > 1 - probability:
        high *= 2
    while high - low > 1e-12 * high:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if survival_function(mid, dof) > 1 - probability else (low, mid)
        )
    return high
