"""Step-down tests and simultaneous confidence intervals for a family of gains (Romano and Wolf 2005, 2016).

Testing many gains inflates the chance of a false positive. Corrections that ignore the dependence structure are too
conservative for correlated gains, such as several metrics of one forecast. Shared bootstrap replicates capture that
dependence, so each gain is compared with the family's maximum studentized deviation in each replicate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banktremor.operators.bootstrap import ZERO_GAIN_TOLERANCE, gain_intervals
from banktremor.operators.significance import LEVEL
from banktremor.workspace import materialize


def joint_gain_tests(
    gains: DataFrame, by: Sequence[str], alpha: float = LEVEL
) -> DataFrame:
    """Test whether each ``by`` group's ``gain`` is positive, controlling the family-wise error rate at ``alpha``.

    ``gains`` has one row per group and ``replicate``, where replicate 0 is the original sample. ``p_single`` is the
    unadjusted one-sided p-value. ``p_adjusted`` steps down from the largest t-value, comparing each group only with
    those whose t-value is no larger; ties get the same result. ``band_low`` to ``band_high`` covers all true gains
    simultaneously with probability ``1 - alpha``. The band is two-sided, so it may include zero for a marginally
    significant gain. Null or constant gains are not tested and do not affect the other tests.

    The groups must be a fixed set of hypotheses, such as metrics and horizons, that does not grow with the data.
    """
    gains, by = materialize(gains), list(by)
    gain = F.col("gain")
    std_error = F.col("std_error")
    t_value = F.col("t_value")
    tests = gain_intervals(gains, by).select(*by, "n_rows", gain, std_error)
    tests = materialize(
        tests.withColumn(
            "t_value", F.when(std_error > ZERO_GAIN_TOLERANCE, gain / std_error)
        )
    )

    bootstrap_df = gains.filter(F.col("replicate") > 0).select(
        *by, "replicate", gain.alias("drawn")
    )
    bootstrap_t = (F.col("drawn") - gain) / std_error
    replicate_window = Window.partitionBy("replicate")
    null_distribution = bootstrap_df.join(
        tests.filter(t_value.isNotNull()), by
    ).withColumns(
        {
            "own": bootstrap_t,
            "among_weaker": F.max(bootstrap_t).over(replicate_window.orderBy(t_value)),
            "widest": F.max(F.abs(bootstrap_t)).over(replicate_window),
        }
    )

    def bootstrap_p_value(col_name: str) -> Column:
        return (1 + F.count_if(F.col(col_name) >= t_value)) / (1 + F.count(col_name))

    stepdown_df = null_distribution.groupBy(*by, "t_value").agg(
        bootstrap_p_value("own").alias("p_single"),
        F.greatest(bootstrap_p_value("own"), bootstrap_p_value("among_weaker")).alias(
            "p_step"
        ),
        F.percentile("widest", 1 - alpha).alias("critical"),
    )
    stepdown_df = stepdown_df.withColumn(
        "p_adjusted", F.max("p_step").over(Window.orderBy(t_value.desc()))
    ).drop("t_value")
    margin = F.col("critical") * std_error
    return tests.join(stepdown_df, by, "left").select(
        *tests.columns,
        (gain - margin).alias("band_low"),
        (gain + margin).alias("band_high"),
        "p_single",
        "p_adjusted",
        F.coalesce(F.col("p_adjusted") < alpha, F.lit(False)).alias("is_significant"),
    )
