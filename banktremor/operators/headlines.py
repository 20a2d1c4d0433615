"""Parse, filter and profile the headline log, and aggregate scored headlines into a sentiment index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.functions.dates import parse_timestamp, utc_date
from banktremor.functions.keywords import (
    REGULATORY_KEYWORDS,
    has_keyword,
    has_keyword_in_lowercase,
)
from banktremor.functions.statistics import fraction_where
from banktremor.functions.strings import has_text
from banktremor.operators.cleaning import with_column_evaluated_once
from banktremor.operators.joins import lookup

UNKNOWN_SECTOR = "unknown"

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def parse_headline_dates(headlines: DataFrame) -> DataFrame:
    """Add the UTC ``news_date`` and its ``year``, dropping headlines without a valid date."""
    parsed = with_column_evaluated_once(
        headlines, "news_date", utc_date(parse_timestamp(F.col("date")))
    )
    return parsed.filter(F.isnotnull("news_date")).withColumn(
        "year", F.year("news_date")
    )


def filter_by_keywords(
    df: DataFrame,
    text_column: str,
    keywords: Sequence[str] = REGULATORY_KEYWORDS,
    whole_word: bool = False,
) -> DataFrame:
    """Return the rows whose text contains any of the keywords."""
    lowercased = with_column_evaluated_once(df, "_lowered", F.lower(text_column))
    return lowercased.filter(
        has_keyword_in_lowercase(F.col("_lowered"), keywords, whole_word)
    ).drop("_lowered")


def filter_regulatory_news(
    headlines: DataFrame,
    keywords: Sequence[str] = REGULATORY_KEYWORDS,
    whole_word: bool = False,
) -> DataFrame:
    """Return headlines with a keyword match and a valid date. Dates are parsed only for matching rows."""
    return parse_headline_dates(
        filter_by_keywords(headlines, "title", keywords, whole_word)
    )


def keyword_profile(
    dated_headlines: DataFrame, keywords: Sequence[str] = REGULATORY_KEYWORDS
) -> DataFrame:
    """Count, per year, the headlines that each keyword matches as a substring, as a whole word and exclusively."""
    title = F.col("lowered")
    matches = {
        f"hit_{index}": has_keyword_in_lowercase(title, [keyword])
        for index, keyword in enumerate(keywords)
    }
    flagged = dated_headlines.select(
        "year", F.lower("title").alias("lowered")
    ).withColumns(matches)
    flagged = flagged.withColumn(
        "is_sole", sum(F.col(flag).cast("int") for flag in matches) == 1
    )
    counts = [
        F.struct(
            F.lit(keyword).alias("keyword"),
            F.count("*").alias("n_headlines"),
            F.count_if(flag).alias("substring_count"),
            F.count_if(
                F.col(flag)
                & has_keyword_in_lowercase(title, [keyword], whole_word=True)
            ).alias("whole_word_count"),
            F.count_if(F.col(flag) & F.col("is_sole")).alias("sole_count"),
        )
        for flag, keyword in zip(matches, keywords)
    ]
    return (
        flagged.groupBy("year")
        .agg(F.array(*counts).alias("counts"))
        .select("year", F.inline("counts"))
    )


def news_attention(
    dated_headlines: DataFrame, keywords: Sequence[str] = REGULATORY_KEYWORDS
) -> DataFrame:
    """Return exact row counts and approximate distinct title and stock counts, per year and ``is_regulatory``."""

    def approx_distinct(value: Column, condition: Column) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(condition, F.xxhash64(value)), _SKETCH_BITS)
        )

    is_regulatory = F.coalesce(has_keyword("title", keywords), F.lit(False))
    return dated_headlines.groupBy("year", is_regulatory.alias("is_regulatory")).agg(
        F.count("*").alias("news_count"),
        approx_distinct(F.lower("title"), has_text("title")).alias("distinct_titles"),
        approx_distinct(F.col("stock"), F.isnotnull("stock")).alias("distinct_stocks"),
    )


def sentiment_index(
    scored: DataFrame, by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute mean polarity, mean negativity and headline count per group, followed by any ``extra_aggs``.

    ``sent_neg_share`` is the mean negative-class probability, not the fraction of headlines classified as negative.
    """
    return scored.groupBy(*by).agg(
        F.avg("sent_score").alias("sent_mean"),
        F.avg("sent_neg_p").alias("sent_neg_share"),
        F.count("*").alias("news_count"),
        *extra_aggs,
    )


def entity_sentiment_index(
    scored: DataFrame,
    by: Sequence[Column | str],
    keywords: Sequence[str] = REGULATORY_KEYWORDS,
) -> DataFrame:
    """Compute the sentiment index of unfiltered headlines, plus sentiment dispersion and the share of policy news."""
    return sentiment_index(
        scored,
        by,
        F.stddev_samp("sent_score").alias("sent_dispersion"),
        fraction_where(has_keyword("title", keywords)).alias("policy_news_share"),
    )


def with_sector(
    df: DataFrame, listings: DataFrame, ticker_column: str = "ticker"
) -> DataFrame:
    """Add each ticker's ``sector`` from the listings, defaulting to 'unknown'."""
    sectors = listings.select(F.col("ticker").alias(ticker_column), "sector")
    return lookup(df, sectors, [ticker_column]).fillna({"sector": UNKNOWN_SECTOR})


def sector_sentiment(scored: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute mean polarity per sector and day, pre-aggregating by stock and day to avoid a skewed join."""
    stock_days = scored.groupBy("stock", "news_date").agg(
        F.count("*").alias("n"), F.sum("sent_score").alias("total")
    )
    return (
        with_sector(stock_days, listings, "stock")
        .groupBy("sector", "news_date")
        .agg(
            F.sum("n").alias("news_count"),
            (F.sum("total") / F.sum("n")).alias("sent_mean"),
        )
    )
