"""Aggregates and test statistics that handle constant data exactly.

Merging partial moments can leave a variance of 1e-35 when the true variance is zero, and dividing by it produces
spuriously significant results. Constant data is therefore always detected by comparing the minimum and maximum.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Half-width of the normal 95% confidence interval, in standard errors.
Z_95 = 1.96


def has_variation(value: Column | str) -> Column:
    """Return whether the group has at least two distinct non-null values, or null if it has no non-null values."""
    return F.min(value) < F.max(value)


def exact_mean(value: Column | str) -> Column:
    """Return the group mean, with no rounding error when all values are equal."""
    return F.when(has_variation(value), F.avg(value)).otherwise(F.min(value))


def sum_of_squares(value: Column | str) -> Column:
    """Return the group's sum of squared deviations from the mean, which is exactly zero for constant values."""
    return F.when(has_variation(value), F.var_pop(value) * F.count(value)).otherwise(
        0.0
    )


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows in the group that satisfy the condition."""
    return F.try_divide(F.count_if(condition), F.count("*"))


class LinearFit(NamedTuple):
    """Aggregate expressions for a least-squares linear fit."""

    n_pairs: Column
    slope: Column
    intercept: Column
    correlation: Column


def fit_linear_regression(outcome: Column, predictor: Column) -> LinearFit:
    """Regress ``outcome`` on ``predictor`` over the group's rows where both are non-null.

    The slope and intercept are null if the predictor is constant. The correlation is null if either is constant.
    """
    x = F.when(outcome.isNotNull(), predictor)
    y = F.when(predictor.isNotNull(), outcome)
    covariance = F.when(has_variation(y), F.covar_pop(x, y)).otherwise(0.0)
    slope = F.when(has_variation(x), F.try_divide(covariance, F.var_pop(x)))
    correlation = F.try_divide(covariance, F.sqrt(F.var_pop(x)) * F.sqrt(F.var_pop(y)))
    return LinearFit(
        F.count(x),
        slope,
        F.avg(y) - slope * F.avg(x),
        F.when(has_variation(x) & has_variation(y), correlation),
    )


class SampleStats(NamedTuple):
    """A sample's size, mean and sum of squared deviations."""

    size: Column
    mean: Column
    squares: Column

    @property
    def variance_of_mean(self) -> Column:
        """The sample variance divided by the sample size, or null for fewer than two observations."""
        return F.when(self.size > 1, self.squares / (self.size - 1) / self.size)


class WelchTest(NamedTuple):
    """The result of Welch's t-test."""

    std_error: Column
    t: Column
    degrees_of_freedom: Column


def welch_test(a: SampleStats, b: SampleStats) -> WelchTest:
    """Run Welch's unequal-variance t-test on two means. The statistic is null if both samples are constant."""
    va, vb = a.variance_of_mean, b.variance_of_mean
    std_error = F.sqrt(va + vb)
    dof_denominator = F.try_divide(va**2, a.size - 1) + F.try_divide(vb**2, b.size - 1)
    return WelchTest(
        std_error,
        F.try_divide(a.mean - b.mean, std_error),
        F.try_divide((va + vb) ** 2, dof_denominator),
    )
