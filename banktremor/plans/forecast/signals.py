"""Compare regional news and bank financials as early warning signals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.models.clustered import fit_clustered_regressions
from banktremor.models.evaluation import (
    compare_nested_classifiers,
    compare_nested_regressors,
)
from banktremor.models.features import (
    CURRENT_FINANCIAL_FEATURES,
    FORECAST_FEATURES,
    REGIONAL_NEWS_FEATURES,
)
from banktremor.operators.banks import failure_events
from banktremor.operators.cleaning import available_columns
from banktremor.operators.inference import fit_trend_lines
from banktremor.operators.panel import label_point_in_time, with_leads
from banktremor.operators.periods import event_window, filter_period_range
from banktremor.plans.fundamentals.panel import OUTCOMES, labeled_panel
from banktremor.plans.news.articles import yearly_area_tone
from banktremor.sources.tables import read_table
from banktremor.workspace import run_concurrently, materialize

HORIZON_TARGETS = {1: "droa_f1", 2: "droa_f2"}
_TARGETS = ("droa_f1", "bad_year_f1", "severity_f1", "droa_f2")


def _load_financials_and_targets(
    spark: SparkSession, data_dir: str, target_cols: Sequence[str]
) -> DataFrame:
    labeled_df = label_point_in_time(labeled_panel(spark, data_dir))
    labeled_df = labeled_df.withColumn(
        "bad_year_then", F.when(F.isnotnull("droa"), F.col("bad_year_then"))
    )
    panel_df = with_leads(
        labeled_df, [*OUTCOMES, "bad_year_then"], list(HORIZON_TARGETS)
    )
    return panel_df.select(
        "stname",
        "year",
        *available_columns(panel_df, CURRENT_FINANCIAL_FEATURES),
        *target_cols,
    )


def build_features_and_outcomes(
    spark: SparkSession, data_dir: str, target_cols: Sequence[str]
) -> DataFrame:
    """Build the forecast features and requested targets for the years covered by the article feed.

    ``bad_year_then_f<h>`` is the point-in-time label ``h`` years ahead, or null if that year's ROA change is missing.
    """
    tone_df, panel_df = run_concurrently(
        spark,
        lambda: materialize(yearly_area_tone(spark, data_dir)),
        lambda: _load_financials_and_targets(spark, data_dir, target_cols),
    )
    first_year, last_year = tone_df.select(F.min("year"), F.max("year")).first()
    features_df = filter_period_range(panel_df, first_year, last_year).join(
        tone_df, ["stname", "year"], "left"
    )
    return features_df.select(
        "stname",
        "year",
        *available_columns(features_df, FORECAST_FEATURES),
        *target_cols,
    ).fillna({"news_count": 0})


def forecast_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build financial and news features per area and year, with outcomes for the next two years as targets.

    The table is limited to the years covered by the article feed.
    """
    return build_features_and_outcomes(spark, data_dir, _TARGETS)


def lead_lag_signal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the ROA change one and two years ahead on each news and financial feature separately."""
    features_df = forecast_feature_table(spark, data_dir)
    trends_df = fit_trend_lines(
        features_df, available_columns(features_df, FORECAST_FEATURES), HORIZON_TARGETS
    )
    return trends_df.withColumnsRenamed({"signal": "feature", "outcome": "horizon"})


def nested_model_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the out-of-time R-squared gain from adding regional news to bank financials, one and two years ahead."""
    features_df = materialize(forecast_feature_table(spark, data_dir))
    return compare_nested_regressors(
        features_df,
        available_columns(features_df, CURRENT_FINANCIAL_FEATURES),
        REGIONAL_NEWS_FEATURES,
        HORIZON_TARGETS,
    )


def bad_year_gain_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the out-of-time gain in bad-year classification from adding regional news, one and two years ahead."""
    label_cols = {horizon: f"bad_year_then_f{horizon}" for horizon in HORIZON_TARGETS}
    features_df = materialize(
        build_features_and_outcomes(spark, data_dir, list(label_cols.values()))
    )
    return compare_nested_classifiers(
        features_df,
        available_columns(features_df, CURRENT_FINANCIAL_FEATURES),
        REGIONAL_NEWS_FEATURES,
        label_cols,
    )


def news_coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the significance of news features one and two years ahead, controlling for bank financials.

    Standard errors are clustered by area.
    """
    target_cols = [
        f"{name}_f{horizon}"
        for name in ("droa", "severity")
        for horizon in HORIZON_TARGETS
    ]
    features_df = materialize(build_features_and_outcomes(spark, data_dir, target_cols))
    tests_df = fit_clustered_regressions(
        features_df, available_columns(features_df, FORECAST_FEATURES), target_cols
    )
    parts = F.split("target", "_f")
    return tests_df.select(
        parts[0].alias("target"),
        parts[1].cast("int").alias("horizon"),
        *tests_df.columns[1:],
    )


def failure_event_window(
    spark: SparkSession, data_dir: str, reach: int = 3
) -> DataFrame:
    """Average news tone and bank outcomes by year offset, within ``reach`` years of a bank failure in the same area."""
    events_df = failure_events(
        read_table(spark, data_dir, "failures"),
        read_table(spark, data_dir, "boundaries"),
    )
    windows_df = event_window(
        labeled_panel(spark, data_dir), events_df, "stname", "year", reach, reach
    )
    return (
        windows_df.join(yearly_area_tone(spark, data_dir), ["stname", "year"], "left")
        .groupBy(F.col("offset").alias("year_offset"))
        .agg(
            F.count("stname").alias("n_observations"),
            F.avg("droa").alias("avg_droa"),
            F.avg("dnim").alias("avg_dnim"),
            F.avg("bad_year").alias("bad_year_share"),
            F.count("tone_mean").alias("n_with_news"),
            F.avg("tone_mean").alias("avg_tone"),
        )
    )
