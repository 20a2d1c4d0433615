"""Linear regression and statistical comparisons of group means and distributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.functions.numbers import clamp_non_negative
from banktremor.functions.statistics import (
    Z_95,
    SampleStats,
    exact_mean,
    fit_linear_regression,
    sum_of_squares,
    welch_test,
)
from banktremor.operators.joins import lookup
from banktremor.operators.ranking import with_running_totals, with_rank
from banktremor.operators.reshaping import unpivot_metrics
from banktremor.workspace import materialize

# Subtracting a group from the total sum of squares loses too much precision if less than this fraction remains.
_MIN_REMAINDER = 1e-6


def signal_pairs(
    df: DataFrame,
    signals: Sequence[str],
    outcomes: Sequence[str] | Mapping[str | int, str],
    keep: Sequence[str],
) -> DataFrame:
    """Unpivot each row into one row per ``signal`` and ``outcome``, with values ``x`` and ``y``. Nulls are kept."""
    outcomes_df = unpivot_metrics(
        df, [*keep, *signals], outcomes, "outcome", "y", list_all=not keep
    )
    return unpivot_metrics(outcomes_df, [*keep, "outcome", "y"], signals, "signal", "x")


def fit_trend_lines(
    df: DataFrame,
    signals: Sequence[str],
    outcomes: Sequence[str] | Mapping[str | int, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit a least-squares regression of each ``outcome`` on each ``signal``, per group, in a single pass.

    Returns a row for every combination, with ``n_pairs``, ``slope``, ``intercept`` and ``correlation``.
    """
    pairs = signal_pairs(df, signals, outcomes, by)
    regression = fit_linear_regression(F.col("y"), F.col("x"))
    return pairs.groupBy(*by, "signal", "outcome").agg(
        *[column.alias(name) for name, column in regression._asdict().items()]
    )


def _summarize_groups(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    return (
        df.dropna(subset=[group_col, value_col])
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n"),
            exact_mean(value_col).alias("mean"),
            sum_of_squares(value_col).alias("squares"),
        )
    )


def _sample_from_columns(suffix: str = "") -> SampleStats:
    return SampleStats(
        F.col(f"n{suffix}"), F.col(f"mean{suffix}"), F.col(f"squares{suffix}")
    )


def _pool_samples(samples: DataFrame) -> SampleStats:
    """Return the pooled statistics of all samples as literal columns."""
    stats = _sample_from_columns()
    size, total, min_mean, max_mean = samples.select(
        F.sum(stats.size),
        F.sum(stats.size * stats.mean),
        F.min(stats.mean),
        F.max(stats.mean),
    ).first()
    mean = F.lit(min_mean if min_mean == max_mean else total / size).cast("double")
    squares = samples.select(
        F.sum(stats.squares + stats.size * (stats.mean - mean) ** 2)
    ).first()[0]
    return SampleStats(F.lit(size or 0), mean, F.lit(squares or 0.0))


def compare_with_rest(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute each group's mean, 95% confidence interval and Welch's t-test against all other groups pooled.

    Statistics for the rest are derived by subtracting the group from the total, which avoids a self-join. For the
    one or two groups that may explain nearly all variance, that would cause catastrophic cancellation, so their
    rest is aggregated directly.
    """
    samples = materialize(_summarize_groups(df, group_col, value_col))
    stats = _sample_from_columns()
    pooled = _pool_samples(samples)
    rest_size = pooled.size - stats.size
    mean_shift = F.try_divide(stats.size * (stats.mean - pooled.mean), rest_size)
    rest_squares = (
        pooled.squares
        - stats.squares
        - pooled.size * mean_shift * (stats.mean - pooled.mean)
    )
    rest = SampleStats(
        rest_size, pooled.mean - mean_shift, clamp_non_negative(rest_squares)
    )
    for (dominant,) in (
        samples.filter(rest_squares < _MIN_REMAINDER * pooled.squares)
        .select(group_col)
        .collect()
    ):
        exact_rest = _pool_samples(samples.filter(F.col(group_col) != dominant))
        rest = SampleStats(
            *[
                F.when(F.col(group_col) == dominant, a).otherwise(b)
                for a, b in zip(exact_rest, rest)
            ]
        )

    paired = samples.withColumns(
        {"n_rest": rest.size, "mean_rest": rest.mean, "squares_rest": rest.squares}
    )
    margin = Z_95 * F.sqrt(stats.variance_of_mean)
    test = welch_test(stats, _sample_from_columns("_rest"))
    return paired.select(
        group_col,
        "n",
        "mean",
        (stats.mean - margin).alias("ci_low"),
        (stats.mean + margin).alias("ci_high"),
        F.col("mean_rest").alias("rest_mean"),
        test.std_error.alias("std_error"),
        test.t.alias("welch_t"),
        test.degrees_of_freedom.alias("welch_df"),
    )


def compare_group_means(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute Welch's t-test and the 95% confidence interval of the mean difference for each pair of groups.

    Rows are first aggregated per group, then each group is joined to those ranked before it. The group whose name
    sorts first gets the ``_a`` suffix.
    """
    samples = with_rank(_summarize_groups(df, group_col, value_col), [group_col])

    def suffix_columns(suffix: str) -> list[Column]:
        return [
            F.col(name).alias(name + suffix)
            for name in (group_col, "n", "mean", "squares")
        ]

    earlier_ranks = F.explode(F.sequence(F.lit(1), F.col("rank_no") - 1)).alias(
        "rank_no"
    )
    samples_b = samples.filter(F.col("rank_no") > 1).select(
        earlier_ranks, *suffix_columns("_b")
    )
    a = _sample_from_columns("_a")
    b = _sample_from_columns("_b")
    test = welch_test(a, b)
    return samples_b.join(
        samples.select("rank_no", *suffix_columns("_a")), "rank_no"
    ).select(
        *[
            name + suffix
            for name in (group_col, "n", "mean")
            for suffix in ("_a", "_b")
        ],
        test.std_error.alias("std_error"),
        (a.mean - b.mean - Z_95 * test.std_error).alias("ci_low"),
        (a.mean - b.mean + Z_95 * test.std_error).alias("ci_high"),
        test.t.alias("welch_t"),
        test.degrees_of_freedom.alias("welch_df"),
    )


def distribution_shift(
    df: DataFrame, by: Sequence[str], period: str = "year"
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the ``value`` distributions of consecutive periods.

    Nulls are dropped, as are comparisons where either period has no values. Duplicate values are pre-aggregated
    before the shuffle, and the cumulative sum over distinct values is distributed across the cluster.
    """
    group_keys, lag = [*by, period], F.col("_lag")
    exploded = df.dropna(subset="value").withColumn("_lag", F.explode(F.lit([0, 1])))
    counts = exploded.withColumn(period, F.col(period) + lag).groupBy(
        *group_keys, "value"
    )
    counts = materialize(
        counts.agg(
            F.count_if(lag == 0).alias("own"), F.count_if(lag == 1).alias("previous")
        )
    )
    sizes = counts.groupBy(*group_keys).agg(
        F.sum("own").alias("n_values"), F.sum("previous").alias("n_previous")
    )
    cumulative = with_running_totals(
        counts,
        group_keys,
        ["value"],
        {"own_so_far": F.col("own"), "previous_so_far": F.col("previous")},
    )
    cdf_diff = F.try_divide("own_so_far", "n_values") - F.try_divide(
        "previous_so_far", "n_previous"
    )
    joined = lookup(
        cumulative, sizes.filter("n_values > 0 AND n_previous > 0"), group_keys, "inner"
    )
    return joined.groupBy(*group_keys, "n_values", "n_previous").agg(
        F.max(F.abs(cdf_diff)).alias("ks_distance")
    )
