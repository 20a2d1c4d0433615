"""Online detection of downward level shifts across many time series.

Offline segmentation locates a change point well, but needs the full history. This module uses the window-limited
likelihood-ratio test (Lai 1995): at each period, it evaluates every split of the trailing window, with both means
unknown. It runs as window functions over each series, inside the JVM.
"""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = 12
FALSE_ALARM_RATE = 0.01

# Splits whose contrasts match to this many decimal places are treated as ties.
_TIE_DECIMALS = 9


def detect_drops(
    df: DataFrame,
    by: Sequence[str],
    period: str,
    value: str,
    weight: str,
    variance: str,
    span: int = SPAN,
    false_alarm_rate: float = FALSE_ALARM_RATE,
) -> DataFrame:
    """Add each row's most likely downward change point in its last ``span`` periods; ties go to the earliest.

    Each row holds the mean ``value`` of ``weight`` observations in an integer ``period``, which is unique per series.
    ``variance`` is the per-observation variance as of that period. The new level began ``periods_since`` periods ago.
    ``drop_score`` is ``level_before`` minus ``level_after`` in standard errors. Under Gaussian noise with a constant
    mean, a row has ``is_alarm`` with probability at most ``false_alarm_rate``. ``is_new_alarm`` flags the first of
    consecutive alarms.

    Rows without a value or a positive weight are dropped. A row that is the only one in its window has no split, and
    a row without a positive variance has a null score. Neither triggers an alarm.
    """
    if span < 2 or not 0 < false_alarm_rate < 0.5:
        raise ValueError(
            "Alarms need a span of two periods or more, and a false-alarm rate between 0 and 0.5"
        )
    window = Window.partitionBy(*by).orderBy(period)
    size = F.col(weight).cast("double")
    row_stats = {"size": size, "total": size * F.col(value)}
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = [
        F.coalesce(F.sum(expr).over(preceding), F.lit(0.0)).alias(name)
        for name, expr in row_stats.items()
    ]
    prefix = F.col("_opening")
    recent_prefixes = F.col("_recent")
    best_split = F.col("_best")

    def score_split(split: Column) -> Column:
        old_size, old_total = (
            split[name] - recent_prefixes[0][name] for name in row_stats
        )
        new_size, new_total = (
            prefix[name] - split[name] + expr for name, expr in row_stats.items()
        )
        old_mean = old_total / old_size
        new_mean = new_total / new_size
        contrast = (old_mean - new_mean) / F.sqrt(1 / old_size + 1 / new_size)
        age = (F.col(period) - split["period"]).alias("age")
        return F.struct(
            F.round(contrast, _TIE_DECIMALS),
            age,
            old_mean.alias("old"),
            new_mean.alias("new"),
            contrast.alias("gap"),
        )

    score = F.when(F.col(variance) > 0, best_split["gap"] / F.sqrt(variance))
    output_cols = {
        "periods_since": best_split["age"],
        "level_before": best_split["old"],
        "level_after": best_split["new"],
        "drop_score": score,
        "is_alarm": F.coalesce(
            score > -NormalDist().inv_cdf(false_alarm_rate / (span - 1)), F.lit(False)
        ),
    }
    return (
        df.filter(F.isnotnull(value) & (size > 0))
        .withColumn("_opening", F.struct(F.col(period).alias("period"), *prefix_sums))
        .withColumn(
            "_recent",
            F.sort_array(F.collect_list(prefix).over(window.rangeBetween(1 - span, 0))),
        )
        .withColumn(
            "_best",
            F.array_max(F.transform(F.slice(recent_prefixes, 2, span), score_split)),
        )
        .withColumns(output_cols)
        .withColumn(
            "is_new_alarm",
            F.col("is_alarm") & ~F.lag("is_alarm", 1, False).over(window),
        )
        .drop("_opening", "_recent", "_best")
    )


def expanding_variance(df: DataFrame, period: str, value: str) -> DataFrame:
    """Return the ``variance`` of all values up to and including each period, exactly zero while they are all equal.

    Rows are aggregated by period first, so the unpartitioned window is bounded by the number of periods.
    """
    x, window = F.col(value), Window.orderBy(period)
    aggs = {
        "n": F.count(x),
        "total": F.sum(x),
        "squares": F.sum(x * x),
        "low": F.min(x),
        "high": F.max(x),
    }
    non_null_df = df.dropna(subset=[period, value])
    period_stats = non_null_df.groupBy(period).agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    n, total, squares = (F.sum(name).over(window) for name in ("n", "total", "squares"))
    variance = F.when(
        F.min("low").over(window) < F.max("high").over(window),
        squares / n - (total / n) ** 2,
    )
    return period_stats.select(period, variance.otherwise(0.0).alias("variance"))
