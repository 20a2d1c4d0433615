"""Rule-based baselines for benchmarking the models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from banktremor.functions.numbers import downside_severity
from banktremor.models.features import FINANCIAL_FEATURES
from banktremor.operators.cleaning import available_columns
from banktremor.operators.metrics import classification_metrics, regression_metrics
from banktremor.operators.monitoring import (
    RULE_POLICIES,
    capture_at_k,
    select_top_k_by_policy,
)
from banktremor.operators.panel import AREA_YEAR
from banktremor.operators.reshaping import unpivot_metrics
from banktremor.plans.fundamentals.panel import labeled_panel
from banktremor.workspace import materialize


def indicator_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's exact ROC AUC for bad years. An AUC below 0.5 means low values indicate risk."""
    panel = labeled_panel(spark, data_dir).dropna(subset="droa")
    long_df = unpivot_metrics(
        panel,
        ["bad_year"],
        available_columns(panel, FINANCIAL_FEATURES),
        "feature",
        list_all=True,
    )
    metrics = classification_metrics(long_df, "bad_year", "value", ["feature"])
    return metrics.select("feature", "n_bad", "n_other", F.col("roc_auc").alias("auc"))


def naive_severity_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly R-squared of a persistence forecast that repeats each area's previous severity."""
    panel = labeled_panel(spark, data_dir).withColumn(
        "repeated", downside_severity(F.col("droa_l1"))
    )
    return regression_metrics(panel, "severity", "repeated", ["year"])


def base_rate_probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly Brier score, PR AUC and ROC AUC using each area's historical bad-year rate as the forecast."""
    prior_years_window = AREA_YEAR.history.rowsBetween(Window.unboundedPreceding, -1)
    panel = labeled_panel(spark, data_dir).dropna(subset="droa")
    forecasts = panel.withColumn(
        "p", F.avg("bad_year").over(prior_years_window)
    ).dropna(subset="p")
    return classification_metrics(forecasts, "bad_year", "p", ["year"]).drop("n_other")


def rule_watchlists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Select the top ``k`` areas per year under two rules: worst lagged ROA change and lowest lagged ROA."""
    return select_top_k_by_policy(labeled_panel(spark, data_dir), RULE_POLICIES, k)


def rule_capture_at_k(
    spark: SparkSession, data_dir: str, budgets: Sequence[int] = (5, 10, 100, 1000)
) -> DataFrame:
    """Measure the bad years and severity captured by the rule-based watchlists at each budget."""
    panel = labeled_panel(spark, data_dir).select(
        "stname", "year", "bad_year", "severity", "droa_l1", "roa_l1"
    )
    return capture_at_k(materialize(panel), RULE_POLICIES, budgets)
