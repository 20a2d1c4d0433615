"""Out-of-time evaluation of whether national news sentiment improves on financial features alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.models.evaluation import compare_feature_sets
from banktremor.models.features import (
    FINANCIAL_FEATURES,
    SENTIMENT_FEATURES,
    fit_feature_statistics,
    scale_unit_variance,
)
from banktremor.models.sentiment import SentimentModel
from banktremor.operators.cleaning import available_columns, drop_null_rows
from banktremor.operators.joins import broadcast_join_by_period
from banktremor.operators.periods import temporal_split
from banktremor.plans.news.headlines import yearly_news_counts
from banktremor.plans.news.sentiment import with_sentiment_index
from banktremor.plans.stress.build import load_model_inputs, read_or_build_panel
from banktremor.sources.outputs import Outputs
from banktremor.workspace import run_concurrently, materialize

# The feature sets to compare, keyed by the name used in the metrics output.
FEATURE_SETS = {
    "FDIC_only": FINANCIAL_FEATURES,
    "FDIC_plus_sentiment": FINANCIAL_FEATURES + SENTIMENT_FEATURES,
}

_MODEL_FREE_FEATURES = (*FINANCIAL_FEATURES, "news_count")


def _available_feature_sets(df: DataFrame) -> dict[str, list[str]]:
    return {
        name: available_columns(df, features) for name, features in FEATURE_SETS.items()
    }


def _load_labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_null_rows(load_model_inputs(spark, data_dir), ["severity"])


def _build_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    panel, news_counts = run_concurrently(
        spark,
        lambda: materialize(_load_labeled_features(spark, data_dir)),
        lambda: materialize(yearly_news_counts(spark, data_dir)),
    )
    return temporal_split(broadcast_join_by_period(panel, news_counts, "year", "inner"))


def _fit_training_statistics(df: DataFrame) -> DataFrame:
    return fit_feature_statistics(
        df.filter(F.col("split") == "train"),
        available_columns(df, _MODEL_FREE_FEATURES),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labeled rows with news coverage into a test set (their latest year) and a training set (earlier years)."""
    return _build_train_test_split(spark, data_dir).select(
        "stname", "year", "split", "news_count", "bad_year", "severity"
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputation medians and scaling divisors on the training set only."""
    return _fit_training_statistics(_build_train_test_split(spark, data_dir))


def prepared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test feature matrix, imputed and scaled with the training statistics."""
    split_df = _build_train_test_split(spark, data_dir)
    scaled_df = scale_unit_variance(split_df, _fit_training_statistics(split_df))
    return scaled_df.select(
        "stname",
        "year",
        "split",
        *available_columns(split_df, _MODEL_FREE_FEATURES),
        "bad_year",
        "severity"
    )


def evaluate_holdout(panel: DataFrame) -> DataFrame:
    """Evaluate both feature sets on the scored panel's latest year with sentiment and labels."""
    labeled_df = drop_null_rows(panel, ["sent_neg_share", "severity"])
    return compare_feature_sets(
        labeled_df, _available_feature_sets(labeled_df), last_year_only=True
    ).drop("average_precision", "brier")


def holdout_evaluation(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Compare the feature sets with and without sentiment on the stored panel's holdout year, and write the metrics."""
    metrics = materialize(
        evaluate_holdout(read_or_build_panel(spark, data_dir, outputs))
    ).orderBy("setup")
    (outputs or Outputs.scratch(spark, "metrics")).write_csv(
        metrics, "holdout_evaluation"
    )
    return metrics


def walk_forward_evaluation(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Compare both feature sets on each year, training on all preceding years."""
    labeled_df = with_sentiment_index(
        _load_labeled_features(spark, data_dir), data_dir, model, "inner"
    )
    return compare_feature_sets(
        labeled_df, _available_feature_sets(labeled_df), last_year_only=False
    ).drop("train_years")
