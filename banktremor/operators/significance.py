"""Significance testing: Student's t intervals, HAC standard errors and false discovery rate control."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from banktremor.functions.distributions import (
    normal_p_value,
    student_critical_value,
    student_p_value,
)
from banktremor.functions.numbers import clamp_non_negative
from banktremor.functions.statistics import Z_95, fit_linear_regression
from banktremor.operators.ranking import with_running_minima, with_rank
from banktremor.workspace import materialize

LEVEL = 0.05

# Above this absolute correlation, regression residuals are only rounding error.
_PERFECT_FIT_THRESHOLD = 0.999999

# Degrees of freedom of a Bartlett-kernel variance estimate, per kernel bandwidth in the series (Tukey 1950).
_DEGREES_PER_SPAN = 1.5


def with_student_test(
    df: DataFrame,
    estimate_col: str,
    std_error_col: str,
    dof_col: str,
    alpha: float = LEVEL,
) -> DataFrame:
    """Add a t-test's ``ci_low``, ``ci_high`` and two-sided ``p_value``; null if the degrees of freedom are null."""
    margin = student_critical_value(dof_col, alpha) * F.col(std_error_col)
    p_value = student_p_value(F.try_divide(estimate_col, std_error_col), dof_col)
    ci_bounds = {
        "ci_low": F.col(estimate_col) - F.col("_margin"),
        "ci_high": F.col(estimate_col) + F.col("_margin"),
    }
    return (
        df.withColumns({"_margin": margin, "p_value": p_value})
        .withColumns(ci_bounds)
        .drop("_margin")
    )


def with_q_values(
    tests: DataFrame, family_cols: Sequence[str], key_cols: Sequence[str]
) -> DataFrame:
    """Add ``q_value``, the ``p_value`` adjusted for the false discovery rate (Benjamini and Hochberg 1995).

    Tied p-values get equal q-values. Null p-values are excluded from the family size and get a null q-value.
    Both the ranking and the reverse cumulative minimum are distributed, so a family need not fit in one task.
    """
    tests = materialize(tests)
    p_value = F.col("p_value")
    rank = F.col("_rank")
    ranked_df = with_rank(
        tests.filter(p_value.isNotNull()), [p_value, *key_cols], family_cols, "_rank"
    )
    running_min_df = with_running_minima(
        ranked_df,
        family_cols,
        [rank.desc()],
        {"_least": p_value / rank, "_minus_size": -rank},
    )
    adjusted_df = running_min_df.select(
        *tests.columns, (-F.col("_minus_size") * F.col("_least")).alias("q_value")
    )
    return adjusted_df.unionByName(
        tests.filter(p_value.isNull()), allowMissingColumns=True
    )


def fit_newey_west(
    pairs: DataFrame, by: Sequence[str], order: str, max_lag: int
) -> DataFrame:
    """Regress ``y`` on ``x`` per group, with autocorrelation-robust standard errors (Newey and West 1987).

    Complete pairs are sorted by ``order``, ignoring gaps, and score autocovariances up to ``max_lag`` get Bartlett
    weights. Each group is processed in one task, so it should have one row per period. Every group is returned with
    ``n_pairs``; the standard error, t-value, normal interval and p-value are null if the fit is undefined or perfect.
    """
    group_window = Window.partitionBy(*by, "_complete")
    dx = F.col("_dx")
    dy = F.col("_dy")
    score = F.col("_score")
    slope = F.try_divide(
        F.sum(dx * dy).over(group_window), F.sum(dx * dx).over(group_window)
    )
    products_df = (
        pairs.withColumn("_complete", F.isnotnull("x") & F.isnotnull("y"))
        .withColumns(
            {f"_d{name}": F.col(name) - F.avg(name).over(group_window) for name in "xy"}
        )
        .withColumn("_score", (dy - slope * dx) * dx)
        .withColumn(
            "_product", _bartlett_product(score, group_window.orderBy(order), max_lag)
        )
    )
    fit = fit_linear_regression(F.col("y"), F.col("x"))
    sxx = F.sum(F.when(F.col("_complete"), dx * dx))
    std_error = F.try_divide(F.sqrt(clamp_non_negative(F.sum("_product"))), sxx)
    estimates = products_df.groupBy(*by).agg(
        fit.n_pairs.alias("n_pairs"),
        fit.slope.alias("slope"),
        F.when(F.abs(fit.correlation) <= _PERFECT_FIT_THRESHOLD, std_error).alias(
            "std_error"
        ),
    )
    t_value = F.try_divide("slope", "std_error")
    margin = Z_95 * F.col("std_error")
    ci_bounds = {"ci_low": F.col("slope") - margin, "ci_high": F.col("slope") + margin}
    return estimates.withColumns(
        {"t_value": t_value, **ci_bounds, "p_value": normal_p_value(t_value)}
    )


def fit_driscoll_kraay(
    pairs: DataFrame, by: Sequence[str], unit_col: str, period_col: str, max_lag: int
) -> DataFrame:
    """Regress ``y`` on ``x`` per group, with unit fixed effects and robust standard errors (Driscoll and Kraay 1998).

    Correlated units add little independent information, so scores are summed per period. ``std_error`` corrects for
    autocorrelation in those sums as in ``fit_newey_west``, and ``degrees`` is its equivalent degrees of freedom.
    ``naive_error`` assumes independent pairs. All three are null if the fit is undefined or perfect, or has at most
    ``max(max_lag, 2)`` periods. Groups without a complete pair are omitted.

    Each unit should have one row per period, so window size is bounded by the period count for any number of units.
    """
    unit_window = Window.partitionBy(*by, unit_col)
    group_window = Window.partitionBy(*by)

    def demean(col_name: str) -> Column:
        has_variance = F.min(col_name).over(unit_window) < F.max(col_name).over(
            unit_window
        )
        return (
            F.when(has_variance, F.col(col_name) - F.avg(col_name).over(unit_window))
            .otherwise(0.0)
            .alias(col_name)
        )

    is_first_period = (F.col(period_col) == F.min(period_col).over(unit_window)).alias(
        "opens"
    )
    demeaned_df = pairs.dropna(subset=["x", "y"]).select(
        *by, period_col, demean("x"), demean("y"), is_first_period
    )
    cross_products = [
        F.sum(F.col(a) * F.col(b)).alias(a + b) for a, b in ("xx", "xy", "yy")
    ]
    period_sums = demeaned_df.groupBy(*by, period_col).agg(
        F.count("*").alias("n"), F.count_if("opens").alias("opened"), *cross_products
    )
    score = F.col("xy") - F.try_divide(
        F.sum("xy").over(group_window), F.sum("xx").over(group_window)
    ) * F.col("xx")
    variance_term = _bartlett_product(
        F.col("score"), group_window.orderBy(period_col), max_lag
    )

    sxx, sxy, syy, n_pairs, n_units = map(F.sum, ("xx", "xy", "yy", "n", "opened"))
    slope = F.try_divide(sxy, sxx)
    n_periods = F.count("*")
    is_testable = (n_periods > max(max_lag, 2)) & (
        slope * sxy < _PERFECT_FIT_THRESHOLD**2 * syy
    )
    uncertainty_aggs = {
        "naive_error": F.sqrt(
            F.try_divide(syy - slope * sxy, (n_pairs - n_units - 1) * sxx)
        ),
        "std_error": F.try_divide(F.sqrt(clamp_non_negative(F.sum("product"))), sxx),
        "degrees": _DEGREES_PER_SPAN * n_periods / (max_lag + 1),
    }
    aggregates = {
        "n_units": n_units,
        "n_periods": n_periods,
        "n_pairs": n_pairs,
        "slope": slope,
    }
    aggregates |= {
        name: F.when(is_testable, value) for name, value in uncertainty_aggs.items()
    }
    scored_df = period_sums.withColumn("score", score).withColumn(
        "product", variance_term
    )
    return scored_df.groupBy(*by).agg(
        *[value.alias(name) for name, value in aggregates.items()]
    )


def _bartlett_product(score: Column, window: WindowSpec, max_lag: int) -> Column:
    """Return a row's contribution to the variance of the score sum: its square plus Bartlett-weighted lag products."""
    weighted_lag_sum = sum(
        (1 - lag / (max_lag + 1)) * F.lag(score, lag, 0).over(window)
        for lag in range(1, max_lag + 1)
    )
    return score * (score + 2 * weighted_lag_sum)
