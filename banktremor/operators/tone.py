"""News indices by area, day and sector, built from vendor-supplied article tone scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.functions.dates import utc_date
from banktremor.functions.keywords import REGULATORY_KEYWORDS, has_keyword
from banktremor.functions.numbers import is_finite
from banktremor.functions.statistics import fraction_where
from banktremor.operators.cleaning import drop_null_rows
from banktremor.operators.joins import lookup
from banktremor.operators.mentions import tag_entities
from banktremor.operators.periods import with_rolling_aggregates

SMOOTHING_DAYS = (3, 7, 14)
REPORTED_SECTORS = ("banking", "technology", "energy")
WHOLE_YEAR = 0


def filter_valid_articles(articles_df: DataFrame) -> DataFrame:
    """Keep articles with a publication time and a finite tone, and add the UTC ``news_date``. Does not deduplicate."""
    valid_df = articles_df.filter(
        F.isnotnull("published_at") & is_finite(F.col("tone"))
    )
    return valid_df.withColumn("news_date", utc_date("published_at"))


def deduplicate_articles(articles_df: DataFrame, *required_cols: str) -> DataFrame:
    """Return the distinct ID, date, tone and ``required_cols`` of valid articles with no nulls in ``required_cols``."""
    valid_df = filter_valid_articles(drop_null_rows(articles_df, required_cols))
    return valid_df.select("article_id", "news_date", "tone", *required_cols).distinct()


def tone_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions for ``news_count`` followed by the requested tone metrics."""
    aggregates = {
        "news_count": F.count("*"),
        "tone_mean": F.avg("tone"),
        "tone_neg_share": fraction_where(F.col("tone") < 0),
        "tone_dispersion": F.stddev_samp("tone"),
    }
    return [aggregates[name].alias(name) for name in ("news_count", *names)]


def area_tone(
    articles_df: DataFrame,
    aliases_df: DataFrame,
    quarterly: bool = False,
    keywords: Sequence[str] = REGULATORY_KEYWORDS,
) -> DataFrame:
    """Compute the article count, mean tone, negative share, tone dispersion and policy news share per area and year.

    If ``quarterly`` is set, also return one row per ``quarter``; the annual row then has quarter 0.
    """
    derived_cols = {
        "year": F.year("news_date"),
        "quarter": F.quarter("news_date"),
        "is_policy": has_keyword("body", keywords),
    }
    tagged_df = tag_entities(
        filter_valid_articles(articles_df).withColumns(derived_cols),
        aliases_df,
        [*derived_cols, "tone"],
    )
    aggregates = [
        *tone_aggregates("tone_mean", "tone_neg_share", "tone_dispersion"),
        fraction_where(F.col("is_policy")).alias("policy_news_share"),
    ]
    if not quarterly:
        return tagged_df.groupBy("stname", "year").agg(*aggregates)
    exploded_df = tagged_df.withColumn(
        "quarter", F.explode(F.array(F.lit(WHOLE_YEAR), "quarter"))
    )
    return exploded_df.groupBy("stname", "year", "quarter").agg(*aggregates)


def tone_moving_average_specs(
    window_days: Sequence[int],
) -> dict[str, tuple[Column, int]]:
    """Build ``tone_<days>d`` specs for ``with_rolling_aggregates``. Only days with news count, weighted equally."""
    return {f"tone_{days}d": (F.avg("tone_mean"), days) for days in window_days}


def daily_tone(articles_df: DataFrame) -> DataFrame:
    """Compute the national article count, mean tone and tone dispersion for each day with news."""
    return (
        deduplicate_articles(articles_df)
        .groupBy("news_date")
        .agg(*tone_aggregates("tone_mean", "tone_dispersion"))
    )


def smoothed_daily_tone(
    articles_df: DataFrame, window_days: Sequence[int] = SMOOTHING_DAYS
) -> DataFrame:
    """Return ``daily_tone`` with moving averages of the mean tone."""
    return with_rolling_aggregates(
        daily_tone(articles_df), "news_date", tone_moving_average_specs(window_days)
    )


def ticker_daily_tone(articles_df: DataFrame) -> DataFrame:
    """Compute the article count and mean tone per ticker and day."""
    return (
        deduplicate_articles(articles_df, "ticker")
        .groupBy("ticker", "news_date")
        .agg(*tone_aggregates("tone_mean"))
    )


def pivot_sector_tone(
    articles_df: DataFrame,
    listings_df: DataFrame,
    sectors: Sequence[str] = REPORTED_SECTORS,
) -> DataFrame:
    """Pivot daily mean tone by ``sectors``, adding ``other_sectors`` and the first sector's gap to all the rest."""
    ticker_sectors_df = listings_df.select("ticker", "sector").filter(
        F.isnotnull("sector")
    )
    news_df = lookup(
        deduplicate_articles(articles_df, "ticker"),
        ticker_sectors_df,
        ["ticker"],
        "inner",
    )
    sector = F.col("sector")
    primary_sector = sectors[0]

    def avg_tone_if(condition: Column) -> Column:
        return F.avg(F.when(condition, F.col("tone")))

    return news_df.groupBy("news_date").agg(
        F.count("*").alias("news_count"),
        *[avg_tone_if(sector == name).alias(name) for name in sectors],
        avg_tone_if(~sector.isin(list(sectors))).alias("other_sectors"),
        (
            avg_tone_if(sector == primary_sector)
            - avg_tone_if(sector != primary_sector)
        ).alias(f"{primary_sector}_gap"),
    )
