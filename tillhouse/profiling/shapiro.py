"""The Shapiro-Wilk normality test for a single small sample.

Follows Royston, "Approximating the Shapiro-Wilk W-test for non-normality" (1992), which is valid
for sample sizes from 3 to 5000.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from numpy.polynomial.polynomial import polyval

MAX_SAMPLE_SIZE = 5000

# Royston's polynomial coefficients, lowest degree first: corrections to the two outermost weights,
# then the bound (small n only), mean and log stddev of transformed W for 4 <= n <= 11 and n >= 12.
_TAIL_WEIGHT_COEFFS = (
    (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
_SMALL_N_BOUND_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STDDEV_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STDDEV_COEFFS = (-0.4803, -0.082676, 0.0030302)


def shapiro_wilk(sample: Sequence[float]) -> tuple[float | None, float | None]:
    """Return W and its p-value, or (None, None) for a constant sample or fewer than 3 values."""
    values = np.sort(np.asarray(sample, dtype=float))
    if len(values) < 3 or values[0] == values[-1]:
        return None, None
    scaled = (values - values[0]) / (values[-1] - values[0])
    statistic = min(
        float(np.corrcoef(_compute_weights(len(values)), scaled)[0, 1]) ** 2, 1.0
    )
    return statistic, _compute_p_value(statistic, len(values))


def _compute_weights(n: int) -> np.ndarray:
    if n == 3:
        return np.array([-1.0, 0.0, 1.0]) / math.sqrt(2)
    probabilities = (np.arange(1, n + 1) - 0.375) / (n + 0.25)
    weights = np.array(
        [NormalDist().inv_cdf(probability) for probability in probabilities]
    )
    weights /= np.linalg.norm(weights)
    tail_size = 2 if n > 5 else 1
    for i in range(tail_size):
        weights[i] -= polyval(n**-0.5, _TAIL_WEIGHT_COEFFS[i])
        weights[-1 - i] = -weights[i]
    inner_weights = weights[tail_size:-tail_size]
    inner_weights *= math.sqrt(
        1 - 2 * np.sum(weights[:tail_size] ** 2)
    ) / np.linalg.norm(inner_weights)
    return weights


def _compute_p_value(statistic: float, n: int) -> float:
    if statistic == 1:
        return 1.0
    if n == 3:
        return max(6 / math.pi * math.asin(math.sqrt(statistic)) - 2, 0.0)
    transformed_w = math.log1p(-statistic)
    if n < 12:
        transformed_w = -math.log(polyval(n, _SMALL_N_BOUND_COEFFS) - transformed_w)
        x = n
        mean_coeffs = _SMALL_N_MEAN_COEFFS
        log_stddev_coeffs = _SMALL_N_LOG_STDDEV_COEFFS
    else:
        x = math.log(n)
        mean_coeffs = _LARGE_N_MEAN_COEFFS
        log_stddev_coeffs = _LARGE_N_LOG_STDDEV_COEFFS
    return 1 - NormalDist(
        polyval(x, mean_coeffs), math.exp(polyval(x, log_stddev_coeffs))
    ).cdf(transformed_w)
