"""Ingestion jobs for CSV and GeoJSON source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.functions.dates import parse_timestamp, utc_date
from banktremor.operators.cleaning import all_not_null
from banktremor.operators.fundamentals import REQUIRED_COLUMNS, cast_fundamentals
from banktremor.operators.maps import geometry_profile
from banktremor.operators.terms import usable_sentences
from banktremor.sources.csv_files import (
    read_fundamentals,
    read_headlines,
    read_labeled_text,
)
from banktremor.sources.geojson import read_boundaries
from banktremor.sources.outputs import Outputs
from banktremor.workspace import run_concurrently, materialize

# Readers for the file-based raw tables, and the ID columns to generate if the source files lack them.
RAW_READERS = {
    "boundaries": read_boundaries,
    "fundamentals": read_fundamentals,
    "headlines": read_headlines,
    "labeled_sentences": read_labeled_text,
}
_RECORD_ID_COLUMNS = {"headlines": "headline_id", "labeled_sentences": "sentence_id"}


def load_raw_table(
    table: str, path: str, outputs: Outputs, multiline: bool = True
) -> DataFrame:
    """Load source files, without cleaning, into the raw table that the batch jobs read."""
    df = RAW_READERS[table](outputs.spark, path, multiline=multiline)
    if (id_column := _RECORD_ID_COLUMNS.get(table)) and id_column not in df.columns:
        df = df.select(F.monotonically_increasing_id().alias(id_column), "*")
    return outputs.write_parquet(df, table)


def ingest_fundamentals(spark: SparkSession, path: str) -> DataFrame:
    """Read and cast all fundamentals records; ``is_complete`` flags those eligible for the panel."""
    return cast_fundamentals(read_fundamentals(spark, path)).withColumn(
        "is_complete", all_not_null(REQUIRED_COLUMNS)
    )


def ingest_labeled_text(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Clean and deduplicate labeled sentences from Windows-1252 files, counting occurrences in ``copies``."""
    sentences = usable_sentences(read_labeled_text(spark, path, line_end=line_end))
    return sentences.groupBy("label", "text").agg(F.count("*").alias("copies"))


def ingest_headlines(spark: SparkSession, path: str, outputs: Outputs) -> DataFrame:
    """Write headlines partitioned by UTC year, quarantine rows without a valid date, and return the union of both."""
    headlines = read_headlines(spark, path, also=["headline_id"]).withColumn(
        "published_at", parse_timestamp(F.col("date"))
    )
    headlines = materialize(
        headlines.withColumn("year", F.year(utc_date("published_at")))
    )
    valid_df, quarantined_df = run_concurrently(
        spark,
        lambda: outputs.write_parquet(
            headlines.filter(F.isnotnull("year")).drop("date"),
            "headlines_by_year",
            ["year"],
        ),
        lambda: outputs.write_parquet(
            headlines.filter(F.isnull("year")), "headlines_quarantine"
        ),
    )
    return valid_df.unionByName(quarantined_df.drop("date"))


def ingest_boundaries(spark: SparkSession, path: str, outputs: Outputs) -> DataFrame:
    """Write GeoJSON features to the ``boundaries`` table and return a profile of each stored geometry."""
    boundaries = outputs.write_parquet(read_boundaries(spark, path), "boundaries")
    return geometry_profile(boundaries.drop("division"))
