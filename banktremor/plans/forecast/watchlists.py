"""Watchlist backtests: select areas using point-in-time data and evaluate against the next year's outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from banktremor.models.bandit import select_linucb_top_k
from banktremor.models.features import FORECAST_FEATURES
from banktremor.models.out_of_time import yearly_stress_forecasts
from banktremor.models.stress import NEXT_YEAR
from banktremor.operators.bootstrap import RESAMPLES
from banktremor.operators.cleaning import available_columns
from banktremor.operators.monitoring import (
    capture_curves,
    captured_amounts,
    resampled_policy_gains,
)
from banktremor.operators.simultaneous import joint_gain_tests
from banktremor.plans.forecast.signals import build_features_and_outcomes
from banktremor.sources.outputs import Outputs
from banktremor.workspace import materialize

BUDGET_SHARES = (0.05, 0.1, 0.2)


def _build_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = build_features_and_outcomes(
        spark, data_dir, ["bad_year_then_f1", "severity_f1"]
    )
    return materialize(features_df.withColumnRenamed("bad_year_then_f1", "bad_next"))


def rank_out_of_time(candidates: DataFrame) -> DataFrame:
    """Rank each year's candidates by forecast stress and by two baseline rules, and return the capture curves."""
    column_names = NEXT_YEAR._replace(label="bad_next")
    scored_df = yearly_stress_forecasts(
        candidates, available_columns(candidates, FORECAST_FEATURES), column_names
    )
    scored_df = materialize(
        scored_df.select(
            "stname", "year", "stress_next", "droa", "roa", "bad_next", "severity_f1"
        )
    )
    policies = {
        "stress_next": F.col("stress_next"),
        "worst_droa": 0 - F.col("droa"),
        "lowest_roa": 0 - F.col("roa"),
    }
    return capture_curves(scored_df, policies, "bad_next", "severity_f1")


def out_of_time_watchlists(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None, k: int = 10
) -> DataFrame:
    """Rank all areas each year by next year's forecast stress and by baseline rules, and write the top ``k`` to CSV."""
    ranked_df = materialize(rank_out_of_time(_build_candidates(spark, data_dir)))
    top_k_df = ranked_df.filter(F.col("rank_no") <= k).orderBy(
        "policy", "year", "rank_no"
    )
    (outputs or Outputs.scratch(spark, "watchlists")).write_csv(
        top_k_df, "out_of_time_watchlists"
    )
    return ranked_df


def watchlist_gain_significance(
    spark: SparkSession,
    data_dir: str,
    budgets: Sequence[float] = BUDGET_SHARES,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Test whether forecast-based watchlists capture significantly more bad years and severity than baseline rules.

    Uses the same rankings as ``out_of_time_watchlists``. Each budget is a fraction of the year's areas. Returns one
    row per rule, budget and metric, pooled across years, with p-values adjusted for multiple comparisons.
    """
    curves = rank_out_of_time(_build_candidates(spark, data_dir))
    gains = resampled_policy_gains(
        curves, "stress_next", "bad_next", "severity_f1", budgets, resamples, seed
    )
    return joint_gain_tests(gains, ["rival", "budget", "metric"]).withColumnRenamed(
        "n_rows", "n_area_years"
    )


def bandit_watchlists(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Select ``k`` areas per year with a LinUCB contextual bandit and compute cumulative capture by rank.

    The bandit observes rewards only for the areas it selects.
    """
    candidates = _build_candidates(spark, data_dir)
    selected_df = select_linucb_top_k(
        candidates, available_columns(candidates, FORECAST_FEATURES), "bad_next", k
    )
    cumulative_window = Window.partitionBy("year").orderBy("rank_no")
    capture_exprs = captured_amounts("bad_next", "severity_f1")
    running_totals = [
        F.sum(expr).over(cumulative_window).alias(name)
        for name, expr in capture_exprs.items()
    ]
    return selected_df.select(
        "year",
        "rank_no",
        "stname",
        "expected_reward",
        "bonus",
        "bad_next",
        "severity_f1",
        *running_totals
    )
