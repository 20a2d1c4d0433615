"""Dashboard queries. Each reads the panel from ``outputs``, or builds it first if ``outputs`` is None."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.models.features import FINANCIAL_FEATURES
from banktremor.operators.cleaning import all_not_null, available_columns
from banktremor.operators.dashboard import (
    MAP_METRICS,
    area_paths,
    index_trend,
    map_dataset,
    ranked_table,
    signal_outcome_points,
    year_controls,
)
from banktremor.operators.joins import broadcast_join_by_period
from banktremor.plans.fundamentals.panel import labeled_panel
from banktremor.plans.news.articles import yearly_area_tone
from banktremor.plans.news.headlines import yearly_news_counts
from banktremor.plans.stress.build import read_or_build_panel
from banktremor.sources.outputs import Outputs, read_panel
from banktremor.sources.tables import read_table
from banktremor.workspace import run_concurrently, materialize


def dashboard_year_controls(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Return the selectable years, their score coverage and the default year.

    Without a stored panel, coverage is derived from input completeness, so no model is fitted.
    """
    if outputs is not None:
        count_exprs = F.count("*").alias("n_rows"), F.count("stress_score").alias(
            "n_scored"
        )
        return year_controls(
            materialize(read_panel(outputs).groupBy("year").agg(*count_exprs))
        )
    panel = labeled_panel(spark, data_dir)
    is_complete = all_not_null(
        [*available_columns(panel, FINANCIAL_FEATURES), "severity"]
    )
    yearly_counts = panel.groupBy("year").agg(
        F.count("*").alias("n_rows"), F.count_if(is_complete).alias("n_complete")
    )
    n_scored = F.when(F.isnotnull("news_count"), F.col("n_complete")).otherwise(0)
    coverage = broadcast_join_by_period(
        yearly_counts, yearly_news_counts(spark, data_dir), "year"
    )
    return year_controls(
        materialize(coverage.select("year", "n_rows", n_scored.alias("n_scored")))
    )


def sentiment_outcome_points(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return scatter plot data for negative news sentiment against the change in return on assets."""
    return signal_outcome_points(read_or_build_panel(spark, data_dir, outputs), year)


def sentiment_index_trend(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return the data for the eleven-year sentiment index trend chart."""
    return index_trend(read_or_build_panel(spark, data_dir, outputs), year)


def stress_map_values(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    year: int | None = None,
    metrics: Sequence[str] = MAP_METRICS,
) -> DataFrame:
    """Return the value of each selectable metric for every area on the map."""
    boundaries = read_table(spark, data_dir, "boundaries")
    return map_dataset(
        read_or_build_panel(spark, data_dir, outputs), boundaries, year, metrics
    )


def ranked_stress_table(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    year: int | None = None,
) -> DataFrame:
    """Rank all areas by stress score for one year."""
    return ranked_table(read_or_build_panel(spark, data_dir, outputs), year)


def area_time_path(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    areas: Sequence[str] | None = None,
    smoothing_years: int = 3,
) -> DataFrame:
    """Return time series of news tone, return on assets and stress score for the given areas (all by default)."""
    area_filter = F.lit(True) if areas is None else F.col("stname").isin(list(areas))
    panel, tone = run_concurrently(
        spark,
        lambda: read_or_build_panel(spark, data_dir, outputs).filter(area_filter),
        lambda: materialize(yearly_area_tone(spark, data_dir).filter(area_filter)),
    )
    return area_paths(panel, tone, smoothing_years)
