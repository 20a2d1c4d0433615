"""Datasets for the dashboard's controls and charts, derived from the scored panel.

When ``year`` is omitted, views fall back to ``default_year``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.errors import InputError
from banktremor.functions.statistics import fit_linear_regression
from banktremor.operators.cleaning import available_columns, drop_null_rows
from banktremor.operators.maps import join_to_boundaries, region_centroids
from banktremor.operators.panel import AREA_YEAR, with_leads
from banktremor.operators.periods import filter_periods, filter_trailing_periods
from banktremor.operators.ranking import with_rank
from banktremor.operators.reports import bad_period_share
from banktremor.operators.reshaping import unpivot_metrics

# The metrics that the map can show, and the columns of the ranked table.
MAP_METRICS = (
    "stress_score",
    "p_bad_year",
    "sev_hat",
    "droa",
    "roa",
    "sent_neg_share",
    "news_count",
)
DISPLAY_COLUMNS = (
    "stname",
    "year",
    "roa",
    "droa",
    "bad_year",
    "severity",
    "p_bad_year",
    "sev_hat",
    "stress_score",
    "sent_mean",
    "sent_neg_share",
    "news_count",
)


class PeriodBounds(NamedTuple):
    """A panel's first, last and default year. The default is the latest scored year, or else the last year."""

    first: int
    last: int
    default: int


def period_bounds(panel: DataFrame, is_scored: Column) -> PeriodBounds:
    """Return the range and default value of the year selector."""
    first, last, last_scored = panel.select(
        F.min("year"), F.max("year"), F.max(F.when(is_scored, F.col("year")))
    ).first()
    if first is None:
        raise InputError("The panel has no valid year")
    return PeriodBounds(first, last, last_scored or last)


def _stress_score_or_null(panel: DataFrame) -> Column:
    return (
        F.col("stress_score")
        if "stress_score" in panel.columns
        else F.lit(None).cast("double")
    )


def default_year(panel: DataFrame) -> int:
    """Return the year selected when the dashboard loads."""
    return period_bounds(panel, _stress_score_or_null(panel).isNotNull()).default


def year_controls(coverage: DataFrame) -> DataFrame:
    """Add ``first_year``, ``last_year`` and ``is_default`` to a table of ``n_scored`` per year."""
    bounds = period_bounds(coverage, F.col("n_scored") > 0)
    return coverage.withColumns(
        {
            "first_year": F.lit(bounds.first),
            "last_year": F.lit(bounds.last),
            "is_default": F.col("year") == bounds.default,
        }
    )


def signal_outcome_points(
    panel: DataFrame, year: int | None = None, lookback_years: int = 5
) -> DataFrame:
    """Return all scatter points of news negativity against ROA change. ``in_window`` flags the lookback window."""
    year = year or default_year(panel)
    return drop_null_rows(panel, ["sent_neg_share", "droa"]).select(
        "stname",
        "year",
        "sent_neg_share",
        "droa",
        "roa",
        "bad_year",
        _stress_score_or_null(panel).alias("stress_score"),
        F.col("year").between(year - lookback_years, year).alias("in_window"),
    )


def distinct_sentiment_index(panel: DataFrame) -> DataFrame:
    """Extract the yearly sentiment index from the panel, including years without news."""
    return panel.select("year", "sent_mean", "sent_neg_share", "news_count").distinct()


def index_trend(
    panel: DataFrame, year: int | None = None, lookback_years: int = 10
) -> DataFrame:
    """Return both sentiment series in long format, over the lookback window ending at ``year``."""
    recent = filter_trailing_periods(panel, year or default_year(panel), lookback_years)
    return unpivot_metrics(
        distinct_sentiment_index(recent), ["year"], ["sent_mean", "sent_neg_share"]
    )


def map_dataset(
    panel: DataFrame,
    boundaries: DataFrame,
    year: int | None = None,
    metrics: Sequence[str] = MAP_METRICS,
) -> DataFrame:
    """Return one row per boundary and metric for a year. Metrics not in the panel fall back to the stress score."""
    year = year or default_year(panel)
    aliases = {metric: f"_value_{index}" for index, metric in enumerate(metrics)}
    values = [
        (
            F.col(metric) if metric in panel.columns else _stress_score_or_null(panel)
        ).alias(alias)
        for metric, alias in aliases.items()
    ]
    area_metrics = filter_periods(panel, [year]).select(
        "stname", F.lit(True).alias("matched"), *values
    )
    regions = join_to_boundaries(boundaries.select("geoid", "name"), area_metrics)
    regions = regions.withColumn("year", F.lit(year)).fillna({"matched": False})
    unpivoted = unpivot_metrics(regions, ["geoid", "name", "year", "matched"], aliases)
    return unpivoted.select("geoid", "metric", "name", "year", "matched", "value")


def share_map_dataset(panel: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each boundary's share of bad years, with label coordinates where the share is non-null."""
    regions = region_centroids(boundaries.select("geoid", "name", "stusps", "geometry"))
    has_share = F.isnotnull("bad_year_share")
    return join_to_boundaries(regions, bad_period_share(panel)).select(
        "geoid",
        "name",
        "stusps",
        F.coalesce("n_years", F.lit(0)).alias("n_years"),
        "bad_year_share",
        F.when(has_share, F.col("centroid_x")).alias("label_x"),
        F.when(has_share, F.col("centroid_y")).alias("label_y"),
    )


def ranked_table(panel: DataFrame, year: int | None = None) -> DataFrame:
    """Rank and sort all areas for one year by descending stress score, with nulls last."""
    year_df = filter_periods(panel, [year or default_year(panel)]).select(
        *available_columns(panel, DISPLAY_COLUMNS)
    )
    sort_keys = [
        *map(F.desc_nulls_last, available_columns(year_df, ["stress_score"])),
        "stname",
    ]
    return (
        with_rank(year_df, sort_keys)
        .select("rank_no", *year_df.columns)
        .orderBy("rank_no")
    )


def area_paths(
    panel: DataFrame, yearly_tone: DataFrame, smoothing_years: int
) -> DataFrame:
    """Enrich panel rows with area news tone and a per-area linear fit of next year's ROA change on that tone.

    The moving average of tone includes years missing from the panel. An area has at most one row per year, so
    its rows can safely be collected in the same aggregation that fits the regression.
    """
    panel_columns = [
        "year",
        "roa",
        "droa",
        "bad_year",
        "sent_mean",
        "p_bad_year",
        "stress_score",
    ]
    news = yearly_tone.select(
        "stname", "year", F.col("news_count").alias("area_news_count"), "tone_mean"
    )
    area_years = panel.select(
        "stname", *panel_columns, F.lit(True).alias("_in_panel")
    ).join(news, ["stname", "year"], "full")
    moving_avg = F.avg("tone_mean").over(
        AREA_YEAR.history.rangeBetween(1 - smoothing_years, 0)
    )
    area_years = with_leads(
        area_years.withColumn("tone_smooth", moving_avg), ["droa"], [1]
    ).filter("_in_panel")

    fit = fit_linear_regression(F.col("droa_f1"), F.col("tone_mean"))
    point_columns = [
        *panel_columns,
        "area_news_count",
        "tone_mean",
        "tone_smooth",
        "droa_f1",
    ]
    return (
        area_years.fillna({"area_news_count": 0})
        .groupBy("stname")
        .agg(
            F.collect_list(F.struct(*point_columns)).alias("path"),
            fit.slope.alias("slope"),
            fit.intercept.alias("level"),
        )
        .select("stname", "slope", "level", F.inline("path"))
        .select(
            "stname",
            *point_columns,
            (F.col("level") + F.col("slope") * F.col("tone_mean")).alias(
                "droa_f1_line"
            ),
        )
    )
