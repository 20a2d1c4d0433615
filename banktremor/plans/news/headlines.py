"""Headline filtering and profiling jobs that do not require a model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.functions.keywords import REGULATORY_KEYWORDS
from banktremor.operators.cleaning import drop_null_rows
from banktremor.operators.fundamentals import REQUIRED_COLUMNS, cast_fundamentals
from banktremor.operators.headlines import (
    parse_headline_dates,
    keyword_profile,
    news_attention,
    filter_regulatory_news,
)
from banktremor.operators.periods import filter_period_range
from banktremor.sources.tables import read_table
from banktremor.workspace import repartition_small_scan

# The lookback is relative to the panel's latest year. The default range applies when the panel is empty.
NEWS_LOOKBACK_YEARS = 10
DEFAULT_NEWS_YEARS = (2010, 2024)


def get_news_year_range(panel: DataFrame) -> tuple[int, int]:
    """Return the inclusive range of news years to use for a panel."""
    last_year = panel.select(F.max("year")).first()[0]
    return (
        (last_year - NEWS_LOOKBACK_YEARS, last_year)
        if last_year
        else DEFAULT_NEWS_YEARS
    )


def load_news_year_range(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """Apply ``get_news_year_range`` to the fundamentals table. Finding the latest year needs no deduplication."""
    return get_news_year_range(
        drop_null_rows(
            cast_fundamentals(read_table(spark, data_dir, "fundamentals")),
            REQUIRED_COLUMNS,
        )
    )


def regulatory_headlines(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = REGULATORY_KEYWORDS,
    years: tuple[int, int] | None = None,
    whole_word: bool = False,
) -> DataFrame:
    """Select regulatory and policy headlines in the given year range, by default the panel's last eleven years."""
    news = filter_regulatory_news(
        repartition_small_scan(read_table(spark, data_dir, "headlines")),
        keywords,
        whole_word,
    )
    first_year, last_year = years or load_news_year_range(spark, data_dir)
    return filter_period_range(news, first_year, last_year).select(
        "headline_id", "title", "stock", "news_date", "year"
    )


def yearly_news_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment index's yearly ``news_count`` without running the model."""
    return (
        regulatory_headlines(spark, data_dir)
        .groupBy("year")
        .agg(F.count("*").alias("news_count"))
    )


def keyword_match_profile(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = REGULATORY_KEYWORDS
) -> DataFrame:
    """Compare substring and whole-word matches per keyword and year to identify false positives."""
    return keyword_profile(
        parse_headline_dates(
            repartition_small_scan(read_table(spark, data_dir, "headlines"))
        ),
        keywords,
    )


def approx_news_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of stories and stocks in each year's headlines."""
    return news_attention(
        parse_headline_dates(
            repartition_small_scan(read_table(spark, data_dir, "headlines"))
        )
    )
