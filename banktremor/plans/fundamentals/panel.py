"""Build the labelled area-year panel and its variants from raw bank fundamentals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.operators.cleaning import available_columns
from banktremor.operators.fundamentals import clean_fundamentals, rejected_fundamentals
from banktremor.operators.panel import (
    label_point_in_time,
    label_panel,
    relabel_by_calendar,
    with_leads,
)
from banktremor.sources.outputs import Outputs
from banktremor.sources.tables import read_table

# Inclusive year range for the per-area reports and maps.
REPORT_YEARS = (2014, 2020)

OUTCOMES = ("droa", "bad_year", "severity")


def fundamentals_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw fundamentals and deduplicate to the latest valid record per area and year."""
    return clean_fundamentals(read_table(spark, data_dir, "fundamentals"))


def fundamentals_rejects(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Quarantine the records excluded from the panel and return them with their rejection reasons."""
    outputs = outputs or Outputs.scratch(spark, "rejects")
    rejected_df = rejected_fundamentals(read_table(spark, data_dir, "fundamentals"))
    return outputs.write_parquet(rejected_df, "fundamentals_quarantine").drop("raw")


def labeled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive return on assets, lags, growth rates, the bad-year label and its severity per area and year."""
    return label_panel(fundamentals_clean(spark, data_dir).drop("row_id"))


def lead_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes exactly one and two years ahead for each area-year."""
    outcomes = labeled_panel(spark, data_dir).select("stname", "year", *OUTCOMES)
    return with_leads(outcomes, OUTCOMES, horizons=(1, 2)).drop(*OUTCOMES)


def calendar_strict_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute changes and labels from consecutive calendar years only, and flag labels affected by gaps."""
    relabeled_df = relabel_by_calendar(labeled_panel(spark, data_dir))
    metric_cols = available_columns(
        relabeled_df, ["roa", "droa", "droa_l1", "dasset", "ddep", "dbanks", "dnim"]
    )
    gap_years = F.col("gap").alias("gap_years")
    return relabeled_df.select(
        "stname",
        "year",
        gap_years,
        *metric_cols,
        "bad_year",
        "severity",
        "label_differs"
    )


def point_in_time_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time bad-year labels and flag full-history labels affected by look-ahead bias."""
    point_in_time_df = label_point_in_time(labeled_panel(spark, data_dir))
    return point_in_time_df.select(
        "stname",
        "year",
        "droa",
        "n_history",
        "threshold",
        "bad_year_then",
        "label_differs",
    )
