"""Two-stage stress score: the probability of a bad period times the expected severity given a bad period."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.functions.numbers import clamp_non_negative
from banktremor.models.linear import FitSpec, LinearModel, fit_linear_models
from banktremor.operators.cleaning import all_not_null


class StressColumns(NamedTuple):
    """Column names for a two-stage model's two targets and three scores."""

    label: str = "bad_year"
    severity: str = "severity"
    probability: str = "p_bad_year"
    expected_severity: str = "sev_hat"
    score: str = "stress_score"


SAME_YEAR = StressColumns()
SAME_QUARTER = StressColumns(label="bad_quarter", probability="p_bad_quarter")
NEXT_YEAR = StressColumns(
    "bad_year_f1", "severity_f1", "p_bad_next", "sev_hat_next", "stress_next"
)
NEXT_QUARTER = NEXT_YEAR._replace(label="bad_quarter_f1")


def attach_scores(
    df: DataFrame, probability: Column, severity: Column, cols: StressColumns
) -> DataFrame:
    """Add the predicted probability, the predicted severity floored at zero, and their product, the expected loss."""
    predictions = {
        cols.probability: probability,
        cols.expected_severity: clamp_non_negative(severity),
    }
    return df.withColumns(predictions).withColumn(
        cols.score, F.col(cols.probability) * F.col(cols.expected_severity)
    )


def attach_no_scores(df: DataFrame, cols: StressColumns) -> DataFrame:
    """Add the three score columns as nulls, for use when there is no training data."""
    null_score = F.lit(None).cast("double")
    return attach_scores(df, null_score, null_score, cols)


def severity_fit_specs(
    features: Sequence[str], cols: StressColumns, is_train: Column
) -> list[FitSpec]:
    """Return fit specs for the severity model on the bad-period training rows and a fallback on all training rows."""
    is_bad_train = is_train & (F.col(cols.label) == 1)
    return [
        FitSpec("ridge", features, cols.severity, row_filter)
        for row_filter in (is_bad_train, is_train)
    ]


def severity_score(
    panel: DataFrame, features: Sequence[str], cols: StressColumns = SAME_YEAR
) -> DataFrame:
    """Return the complete rows scored by only the severity stage of ``two_stage_score``, which takes a single pass."""
    complete_df = panel.filter(all_not_null([*features, cols.severity]))
    severity_model, fallback_model = fit_linear_models(
        complete_df, severity_fit_specs(features, cols, F.lit(True))
    )
    severity = (
        (severity_model or fallback_model).margin()
        if fallback_model
        else F.lit(None).cast("double")
    )
    return complete_df.withColumn(cols.expected_severity, clamp_non_negative(severity))


def fit_two_stage_model(
    panel: DataFrame, features: Sequence[str], cols: StressColumns, is_train: Column
) -> tuple[LinearModel, LinearModel] | None:
    """Fit the classifier and the severity model on the complete training rows, or return None if there are none."""
    train_filter = all_not_null([*features, cols.severity]) & is_train
    specs = [
        FitSpec("logistic", features, cols.label, train_filter),
        *severity_fit_specs(features, cols, train_filter),
    ]
    classifier, severity_model, fallback_model = fit_linear_models(panel, specs)
    return (classifier, severity_model or fallback_model) if classifier else None


def two_stage_score(
    panel: DataFrame,
    features: Sequence[str],
    cols: StressColumns = SAME_YEAR,
    is_train: Column | None = None,
) -> DataFrame:
    """Fit a logistic model on the training rows and a ridge model on those labelled bad, then add the scores.

    Without ``is_train``, rows with non-null features and severity are used for both training and scoring,
    so the score is in-sample, not a forecast. Other rows get null scores. If no training row is labelled bad,
    the ridge model falls back to all training rows. Scores are column expressions, so no join is needed.
    """
    models = fit_two_stage_model(
        panel, features, cols, F.lit(True) if is_train is None else is_train
    )
    if models is None:
        return attach_no_scores(panel, cols)
    classifier, regressor = models
    is_scored = (
        all_not_null([*features, cols.severity]) if is_train is None else F.lit(True)
    )
    return attach_scores(
        panel,
        F.when(is_scored, classifier.probability()),
        F.when(is_scored, regressor.margin()),
        cols,
    )
