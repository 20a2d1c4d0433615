"""Model feature sets, and the training statistics used to impute and scale them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.functions.statistics import has_variation
from banktremor.operators.quantiles import exact_medians
from banktremor.operators.reshaping import unpivot_metrics

# Features used to explain the outcome in the same period.
FINANCIAL_FEATURES = ("roa_l1", "droa_l1", "dasset", "ddep", "dbanks", "nim")
SENTIMENT_FEATURES = ("sent_mean", "sent_neg_share", "news_count")
BANK_FEATURES = ("roa_l1", "droa_l1", "dasset", "ddep", "nim")

# Features used to forecast the outcome in a later period.
CURRENT_FINANCIAL_FEATURES = ("roa", "droa", "dasset", "ddep", "dbanks", "nim")
REGIONAL_NEWS_FEATURES = (
    "news_count",
    "tone_mean",
    "tone_neg_share",
    "tone_dispersion",
    "policy_news_share",
)
FORECAST_FEATURES = CURRENT_FINANCIAL_FEATURES + REGIONAL_NEWS_FEATURES


def compute_fill_medians(
    df: DataFrame,
    features: Sequence[str],
    conditions: Sequence[Column],
    n_rows: int | None = None,
) -> list[dict[str, float]]:
    """Return each feature's exact median per filter condition, or 0 if it has no non-null values in that subset."""
    columns = [F.col(name) for name in features]
    masked_cols = [
        F.when(condition, column) for condition in conditions for column in columns
    ]
    medians = iter(exact_medians(df, masked_cols, n_rows=n_rows))
    return [{name: next(medians) or 0.0 for name in features} for _ in conditions]


def fill_features(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace nulls in each feature with its fill value."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def impute_median(
    df: DataFrame, features: Sequence[str], is_train: Column
) -> DataFrame:
    """Impute null features in all rows with the medians of the training rows."""
    return fill_features(df, compute_fill_medians(df, features, [is_train])[0])


def fit_feature_statistics(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's median ``fill_value`` and the ``divisor`` that scales imputed values to unit variance."""
    (medians,) = compute_fill_medians(train_df, features, [F.lit(True)])
    fill_value = F.create_map(
        *[F.lit(item) for pair in medians.items() for item in pair]
    )[F.col("feature")]
    imputed = F.coalesce("value", "fill_value")
    return (
        unpivot_metrics(train_df, [], features, "feature")
        .withColumn("fill_value", fill_value)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_train"),
            F.count_if(F.isnull("value")).alias("n_missing"),
            F.max("fill_value").alias("fill_value"),
            F.when(has_variation(imputed), F.stddev_pop(imputed))
            .otherwise(1.0)
            .alias("divisor"),
        )
    )


def scale_unit_variance(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Impute and scale each feature using the output of ``fit_feature_statistics``, without centring."""
    return df.withColumns(
        {
            row.feature: F.coalesce(row.feature, F.lit(row.fill_value)) / row.divisor
            for row in stats_df.collect()
        }
    )
