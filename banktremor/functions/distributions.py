"""Tail probabilities and quantiles that Spark lacks, vectorized over Arrow batches. Nulls are preserved."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-300

_CONTINUED_FRACTION_DEPTH = 100
_GAMMA_SHIFT = 20
_QUANTILE_TOLERANCE = 1e-6

# Above this, the t-distribution differs from the normal by less than the continued fraction's rounding error.
_MAX_DEGREES_OF_FREEDOM = 1e9


def student_p_value(t: Column | str, dof: Column | str) -> Column:
    """Return the two-sided p-value under Student's t-distribution, for any positive degrees of freedom."""
    return _apply_arrow_udf(
        lambda *values: np.maximum(student_two_sided_tail(*values), MIN_P_VALUE), t, dof
    )


def student_critical_value(dof: Column | str, alpha: float) -> Column:
    """Return the two-sided critical value of Student's t-distribution at significance level ``alpha``."""
    return _apply_arrow_udf(lambda values: student_quantile(values, alpha), dof)


def normal_p_value(z: Column | str) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""

    def compute_p_values(values: np.ndarray) -> np.ndarray:
        return np.maximum(
            np.fromiter(map(math.erfc, np.abs(values) / math.sqrt(2)), float),
            MIN_P_VALUE,
        )

    return _apply_arrow_udf(compute_p_values, z)


def student_two_sided_tail(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Compute the two-sided tail probability as the regularized incomplete beta function of ``dof / (dof + t^2)``.

    The tail is evaluated directly for large ``|t|`` and its complement for small ``|t|``, so tiny probabilities
    do not lose precision.
    """
    half_dof = np.minimum(dof, _MAX_DEGREES_OF_FREEDOM) / 2
    odds = t * t / (2 * half_dof)
    x, one_minus_x = 1 / (1 + odds), odds / (1 + odds)
    scale = np.exp(
        -half_dof * np.log1p(odds) - _log_beta_with_half(half_dof)
    ) * np.sqrt(one_minus_x)
    in_tail = one_minus_x > 1.5 / (half_dof + 2.5)
    a = np.where(in_tail, half_dof, 0.5)
    b = np.where(in_tail, 0.5, half_dof)
    probability = scale / (
        a * _beta_continued_fraction(a, b, np.where(in_tail, x, one_minus_x))
    )
    return np.where(in_tail, probability, 1 - probability)


def student_quantile(dof: np.ndarray, alpha: float) -> np.ndarray:
    """Invert ``student_two_sided_tail`` using Newton's method.

    The function is convex, so iterating from zero converges from below without overshooting.
    """
    t, step = np.zeros(len(dof)), np.ones(len(dof))
    peak_density = 2 * np.exp(-_log_beta_with_half(dof / 2)) / np.sqrt(dof)
    while (step > _QUANTILE_TOLERANCE * t).any():
        step = (student_two_sided_tail(t, dof) - alpha) / (
            peak_density * np.exp(-(dof + 1) / 2 * np.log1p(t * t / dof))
        )
        t = t + step
    return t


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) by backward recurrence."""
    value = np.ones(len(x))
    for m in range(_CONTINUED_FRACTION_DEPTH, -1, -1):
        value = 1 + (m + 1) * (b - m - 1) * x / (
            (a + 2 * m + 1) * (a + 2 * m + 2) * value
        )
        value = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1) * value)
    return value


def _log_beta_with_half(a: np.ndarray) -> np.ndarray:
    """Compute ``ln B(a, 1/2)`` using Stirling's series, since subtracting log-gammas loses precision for large ``a``."""
    z = a + _GAMMA_SHIFT
    series = (
        np.log(z) / 2
        - 1 / (8 * z)
        + 1 / (192 * z**3)
        - 1 / (640 * z**5)
        + 17 / (14336 * z**7)
    )
    return (
        math.lgamma(0.5)
        - series
        + sum(np.log1p(0.5 / (a + shift)) for shift in range(_GAMMA_SHIFT))
    )


def _apply_arrow_udf(
    function: Callable[..., np.ndarray], *columns: Column | str
) -> Column:
    def apply(*values: pa.Array) -> pa.Array:
        arrays = [
            array.cast(pa.float64()).to_numpy(zero_copy_only=False) for array in values
        ]
        return pa.array(function(*arrays), from_pandas=True)

    return F.arrow_udf(apply, "double")(*columns)
