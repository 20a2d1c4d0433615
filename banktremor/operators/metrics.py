"""Classification, regression and calibration metrics, computed for many groups at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banktremor.functions.statistics import sum_of_squares
from banktremor.operators.ranking import with_running_totals

# Each class is summarised by this many evenly spaced quantiles, each with a relative rank error of at most
# 1/_SKETCH_ACCURACY. Across both classes, this bounds the ROC AUC error by 1/500 + 2/2000 = 0.003.
_SKETCH_POINTS = 500
_SKETCH_ACCURACY = 2_000


def _class_counts(label_col: str, score_col: str) -> list[Column]:
    return [
        F.count(F.when(F.col(label_col) == 1, F.col(score_col))).alias("n_bad"),
        F.count(F.when(F.col(label_col) == 0, F.col(score_col))).alias("n_other"),
    ]


def _roc_area(n_pos: Column, n_neg: Column, cumulative_pos: Column) -> Column:
    """Aggregate ROC AUC over distinct scores, where ``cumulative_pos`` counts positives at or above each score."""
    u_statistic = F.sum(n_neg * (cumulative_pos - n_pos / 2))
    return F.try_divide(u_statistic, F.sum(n_pos).cast("double") * F.sum(n_neg))


def classification_metrics(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``roc_auc``, ``average_precision`` and ``brier`` of a score against a 0/1 label, per group.

    Ties count as half in the ROC AUC, which is null if only one class is present. Rows with a null score or label
    are ignored, but their group still appears in the output. Equal scores are pre-aggregated before any shuffle,
    and the cumulative sum over distinct scores is distributed across the cluster.
    """
    counts = df.groupBy(*by, score_col).agg(*_class_counts(label_col, score_col))
    n_pos = F.col("n_bad")
    n_neg = F.col("n_other")
    p = F.col(score_col)
    cumulative = with_running_totals(
        counts, by, [p.desc()], {"bad_so_far": n_pos, "rows_so_far": n_pos + n_neg}
    )
    precision = F.try_divide("bad_so_far", "rows_so_far")
    return cumulative.groupBy(*by).agg(
        F.sum(n_pos + n_neg).alias("n_rows"),
        F.sum(n_pos).alias("n_bad"),
        F.sum(n_neg).alias("n_other"),
        F.try_divide(
            F.sum(n_pos * (1 - p) ** 2 + n_neg * p**2), F.sum(n_pos + n_neg)
        ).alias("brier"),
        F.try_divide(F.sum(n_pos * precision), F.sum(n_pos)).alias("average_precision"),
        _roc_area(n_pos, n_neg, F.col("bad_so_far")).alias("roc_auc"),
    )


def sketch_roc_auc(
    df: DataFrame, label_col: str, score_col: str, by: Sequence[str]
) -> DataFrame:
    """Estimate ROC AUC per group as ``auc_estimate``, within 0.003, in a single pass that shuffles only sketches.

    Quantiles are rank-based, so the error bound also holds for heavy tails and frequent ties.
    """
    probabilities = F.lit(
        ",".join(str((i + 0.5) / _SKETCH_POINTS) for i in range(_SKETCH_POINTS))
    )
    quantiles = [
        F.percentile_approx(
            F.when(F.col(label_col) == label, F.col(score_col)),
            F.split(probabilities, ",").cast("array<double>"),
            _SKETCH_ACCURACY,
        )
        for label in (1, 0)
    ]
    sketches = df.groupBy(*by).agg(
        *_class_counts(label_col, score_col), F.concat(*quantiles).alias("points")
    )
    group_keys = [*by, "n_bad", "n_other"]
    is_positive = F.col("position") < _SKETCH_POINTS
    points = (
        sketches.select(
            *group_keys, F.posexplode_outer("points").alias("position", "point")
        )
        .groupBy(*group_keys, "point")
        .agg(
            F.count_if(is_positive).alias("bad"),
            F.count_if(~is_positive).alias("other"),
        )
        .withColumn(
            "bad_so_far",
            F.sum("bad").over(Window.partitionBy(*by).orderBy(F.desc("point"))),
        )
    )
    auc = _roc_area(F.col("bad"), F.col("other"), F.col("bad_so_far"))
    return points.groupBy(*group_keys).agg(auc.alias("auc_estimate"))


def r_squared(target: Column, prediction: Column) -> Column:
    """Return an aggregate for ``1 - SSE/SST``. The result may be negative, and is null for a constant target."""
    return 1 - F.try_divide(F.sum((target - prediction) ** 2), sum_of_squares(target))


def regression_metrics(
    df: DataFrame, target_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``sse``, ``sst`` and ``r2`` per group, ignoring rows missing the target or prediction."""
    actual = F.col(target_col)
    predicted = F.col(prediction_col)
    return (
        df.dropna(subset=[target_col, prediction_col])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum((actual - predicted) ** 2).alias("sse"),
            sum_of_squares(actual).alias("sst"),
            r_squared(actual, predicted).alias("r2"),
        )
    )


def calibration_table(
    df: DataFrame, label_col: str, probability_col: str, n_bins: int
) -> DataFrame:
    """Compare the mean predicted probability with the observed rate in each non-empty, equal-width bin."""
    bin_id = F.least(F.floor(F.col(probability_col) * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    return (
        df.dropna(subset=[label_col, probability_col])
        .groupBy(
            (bin_id + 1).alias("band_no"),
            (bin_id / n_bins).alias("p_from"),
            ((bin_id + 1) / n_bins).alias("p_to"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(probability_col).alias("mean_forecast"),
            F.avg(label_col).alias("observed_rate"),
        )
    )


def class_report(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Compute counts, ``precision`` and ``recall`` for each observed or predicted class."""
    confusion_matrix = (
        df.groupBy(label_col, prediction_col).count().toDF("actual", "guess", "n")
    )
    label = F.col("label")
    actual = F.col("actual")
    predicted = F.col("guess")
    conditions = {
        "n_test": actual == label,
        "n_predicted": predicted == label,
        "n_correct": actual == predicted,
    }
    rates = {
        "precision": F.try_divide("n_correct", "n_predicted"),
        "recall": F.try_divide("n_correct", "n_test"),
    }
    return (
        confusion_matrix.withColumn(
            "label", F.explode(F.array_distinct(F.array(actual, predicted)))
        )
        .groupBy("label")
        .agg(
            *[
                F.sum(F.col("n") * condition.cast("int")).alias(name)
                for name, condition in conditions.items()
            ]
        )
        .withColumns(rates)
    )
