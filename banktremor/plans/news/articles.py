"""News indices built from the vendor's tone scores in the regional article feed."""

from pyspark.sql import DataFrame, SparkSession

from banktremor.operators.mentions import tag_entities
from banktremor.operators.tone import area_tone, pivot_sector_tone, smoothed_daily_tone
from banktremor.sources.tables import read_table
from banktremor.workspace import repartition_small_scan


def _read_articles_and_aliases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return repartition_small_scan(read_table(spark, data_dir, "articles")), read_table(
        spark, data_dir, "area_aliases"
    )


def article_area_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each article with the areas it mentions by name, city or nickname."""
    return tag_entities(*_read_articles_and_aliases(spark, data_dir))


def area_tone_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly and yearly tone index for each area. Yearly rows use quarter 0."""
    return area_tone(*_read_articles_and_aliases(spark, data_dir), quarterly=True)


def yearly_area_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the yearly rows of ``area_tone_index``."""
    return area_tone(*_read_articles_and_aliases(spark, data_dir))


def daily_tone_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily national tone and tone dispersion, with 3-, 7- and 14-day moving averages."""
    return smoothed_daily_tone(read_table(spark, data_dir, "articles"))


def sector_tone_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily tone to one column per sector to show when banking diverges from other sectors."""
    return pivot_sector_tone(
        read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "listings")
    )
