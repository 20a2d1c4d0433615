"""Monitoring jobs based on stress scores. Each reads the panel from ``outputs`` if given, or scores a new one."""

from pyspark.sql import DataFrame, SparkSession

from banktremor.operators.monitoring import (
    RULE_POLICIES,
    SCORE_POLICIES,
    capture_at_k,
    build_watchlist,
    weighted_stress,
)
from banktremor.plans.stress.build import load_model_inputs, score_with_news
from banktremor.sources.outputs import Outputs, read_panel


def _read_or_score_panel(
    spark: SparkSession, data_dir: str, outputs: Outputs | None
) -> DataFrame:
    return (
        read_panel(outputs)
        if outputs
        else score_with_news(load_model_inputs(spark, data_dir, "asset"), data_dir)
    )


def asset_weighted_stress(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Weight each area's stress score by its share of the year's bank assets, a measure of systemic importance."""
    weighted_df = weighted_stress(_read_or_score_panel(spark, data_dir, outputs))
    return weighted_df.select(
        "stname", "year", "asset_share", "stress_score", "weighted_stress"
    )


def stress_watchlist(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` areas by stress score for each year."""
    watchlist = build_watchlist(
        _read_or_score_panel(spark, data_dir, outputs),
        SCORE_POLICIES["stress_score"],
        k,
    )
    return watchlist.select(
        "year",
        "rank_no",
        "n_candidates",
        "stname",
        "p_bad_year",
        "sev_hat",
        "stress_score",
        "bad_year",
        "severity",
    )


def monitoring_policy_comparison(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None, k: int = 10
) -> DataFrame:
    """Compare score-based and rule-based watchlists by recall and captured severity on the same scored areas."""
    candidates = weighted_stress(_read_or_score_panel(spark, data_dir, outputs)).dropna(
        subset="stress_score"
    )
    metrics = capture_at_k(candidates, SCORE_POLICIES | RULE_POLICIES, [k])
    return metrics.select(
        "policy", "year", "n_picked", "total_bad", "hits", "recall", "captured_severity"
    )
