"""Significance tests for the improvement from adding news features to financial models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.functions.numbers import clamp_non_negative
from banktremor.models.evaluation import (
    gain_significance,
    paired_predictions,
    refitted_gain_significance,
    resampled_gains,
)
from banktremor.models.features import (
    CURRENT_FINANCIAL_FEATURES,
    FINANCIAL_FEATURES,
    REGIONAL_NEWS_FEATURES,
    SENTIMENT_FEATURES,
)
from banktremor.models.sentiment import SentimentModel
from banktremor.operators.bootstrap import RESAMPLES
from banktremor.operators.cleaning import available_columns, drop_null_rows
from banktremor.operators.significance import LEVEL
from banktremor.operators.simultaneous import joint_gain_tests
from banktremor.plans.forecast.signals import (
    HORIZON_TARGETS,
    build_features_and_outcomes,
)
from banktremor.plans.news.sentiment import with_sentiment_index
from banktremor.plans.stress.build import load_model_inputs
from banktremor.workspace import run_concurrently, materialize


def _predict_same_year(
    spark: SparkSession, data_dir: str, model: SentimentModel | None
) -> DataFrame:
    """Predict same-year outcomes with and without national sentiment, as in ``holdout_evaluation``."""
    features_df = with_sentiment_index(
        drop_null_rows(load_model_inputs(spark, data_dir), ["severity"]),
        data_dir,
        model,
        "inner",
    )
    targets = {"logistic": {0: "bad_year"}, "ridge": {0: "severity"}}
    predictions = paired_predictions(
        features_df,
        available_columns(features_df, FINANCIAL_FEATURES),
        SENTIMENT_FEATURES,
        targets,
    )
    return predictions.withColumn("predicted", clamp_non_negative(F.col("predicted")))


def _predict_future_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict future outcomes with and without regional news.

    Uses the same setup as ``bad_year_gain_by_horizon`` and ``nested_model_gain``.
    """
    labels = {horizon: f"bad_year_then_f{horizon}" for horizon in HORIZON_TARGETS}
    features_df = materialize(
        build_features_and_outcomes(
            spark, data_dir, [*labels.values(), *HORIZON_TARGETS.values()]
        )
    )
    targets = {"logistic": labels, "ridge": HORIZON_TARGETS}
    return paired_predictions(
        features_df,
        available_columns(features_df, CURRENT_FINANCIAL_FEATURES),
        REGIONAL_NEWS_FEATURES,
        targets,
    )


def _build_all_predictions(
    spark: SparkSession, data_dir: str, model: SentimentModel | None
) -> DataFrame:
    same_year_df, future_years_df = run_concurrently(
        spark,
        lambda: _predict_same_year(spark, data_dir, model),
        lambda: _predict_future_years(spark, data_dir),
    )
    return materialize(same_year_df.unionByName(future_years_df))


def news_gain_significance(
    spark: SparkSession,
    data_dir: str,
    model: SentimentModel | None = None,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap the test areas to get a confidence interval and p-value for each out-of-time gain from news.

    Returns one row per metric and horizon (0, 1 and 2 years). Models are not refitted, and horizons without training
    rows are omitted. A small p-value means that news improved the metric in nearly all resamples.
    """
    return gain_significance(
        _build_all_predictions(spark, data_dir, model), resamples, seed
    )


def news_gain_joint_tests(
    spark: SparkSession,
    data_dir: str,
    model: SentimentModel | None = None,
    resamples: int = RESAMPLES,
    seed: int = 0,
    level: float = LEVEL,
) -> DataFrame:
    """Test the gains from news, correcting for multiple comparisons across all metrics and horizons.

    Uses the same gains and resamples as ``news_gain_significance``. The family-wise error rate is controlled at
    ``level``, so the best result can be reported without further adjustment.
    """
    gains = resampled_gains(
        _build_all_predictions(spark, data_dir, model), resamples, seed
    )
    return joint_gain_tests(gains, ["horizon", "metric"], level).withColumnRenamed(
        "n_rows", "n_test"
    )


def refitted_news_gain(
    spark: SparkSession, data_dir: str, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Test the R-squared gain from news one and two years ahead, refitting both models on each resample of areas.

    The ``resampled`` column identifies the source of variance: 'both' simulates repeating the whole study, 'test'
    holds the fitted models fixed as in ``news_gain_significance``, and 'training' isolates the variance of the fits.
    """
    features_df = materialize(
        build_features_and_outcomes(spark, data_dir, list(HORIZON_TARGETS.values()))
    )
    base_features = available_columns(features_df, CURRENT_FINANCIAL_FEATURES)
    return refitted_gain_significance(
        features_df,
        base_features,
        REGIONAL_NEWS_FEATURES,
        HORIZON_TARGETS,
        resamples,
        seed,
    )
