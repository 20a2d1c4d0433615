"""Per-area reports. Each job returns its report and writes it as sorted CSV under the job's name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.models.sentiment import SentimentModel
from banktremor.operators.maps import filter_to_mapped_areas
from banktremor.operators.periods import filter_period_range
from banktremor.operators.reports import (
    top_positive_news_sensitivity,
    top_negative_news_sensitivity,
    sensitivity_report,
    stress_summary,
)
from banktremor.plans.fundamentals.panel import OUTCOMES, REPORT_YEARS, labeled_panel
from banktremor.plans.news.sentiment import with_sentiment_index
from banktremor.sources.outputs import Outputs
from banktremor.sources.tables import read_table
from banktremor.workspace import materialize


def _publish(
    report: DataFrame, name: str, outputs: Outputs | None, *order: Column | str
) -> DataFrame:
    sorted_df = materialize(report).orderBy(*order)
    (outputs or Outputs.scratch(report.sparkSession, "report")).write_csv(
        sorted_df, name
    )
    return sorted_df


def _filter_to_mapped_areas(report: DataFrame, data_dir: str) -> DataFrame:
    """Keep only mapped areas. Filtering after aggregation lets the report reuse the panel's partitioning by area."""
    return filter_to_mapped_areas(
        materialize(report), read_table(report.sparkSession, data_dir, "boundaries")
    )


def stress_summary_report(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    years: tuple[int, int] = REPORT_YEARS,
) -> DataFrame:
    """Report the frequency and severity of bad years for each mapped area, highest bad-year share first."""
    report = _filter_to_mapped_areas(
        stress_summary(filter_period_range(labeled_panel(spark, data_dir), *years)),
        data_dir,
    )
    order = [F.desc("bad_year_share"), F.desc("avg_severity"), "stname"]
    return _publish(report, "stress_summary_report", outputs, *order)


def _build_sensitivity_report(
    spark: SparkSession,
    data_dir: str,
    model: SentimentModel | None,
    years: tuple[int, int],
) -> DataFrame:
    panel = filter_period_range(labeled_panel(spark, data_dir), *years).select(
        "stname", "year", *OUTCOMES
    )
    return _filter_to_mapped_areas(
        sensitivity_report(with_sentiment_index(panel, data_dir, model)), data_dir
    )


def sentiment_sensitivity_report(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    model: SentimentModel | None = None,
    years: tuple[int, int] = REPORT_YEARS,
) -> DataFrame:
    """Report the sensitivity of each mapped area's ROA change to same-year and prior-year national news sentiment."""
    report = _build_sensitivity_report(spark, data_dir, model, years)
    return _publish(
        report,
        "sentiment_sensitivity_report",
        outputs,
        F.asc_nulls_last("beta_neg_l1"),
        "stname",
    )


def most_hurt_areas(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    model: SentimentModel | None = None,
    years: tuple[int, int] = REPORT_YEARS,
    k: int = 10,
) -> DataFrame:
    """List the areas whose profitability falls most in the year after negative regulatory news."""
    return _publish(
        top_negative_news_sensitivity(
            _build_sensitivity_report(spark, data_dir, model, years), k
        ),
        "most_hurt_areas",
        outputs,
        "rank_no",
    )


def early_positive_areas(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    model: SentimentModel | None = None,
    years: tuple[int, int] = REPORT_YEARS,
    k: int = 10,
) -> DataFrame:
    """List the areas whose profitability is most sensitive to positive news in the same year."""
    top_areas = top_positive_news_sensitivity(
        _build_sensitivity_report(spark, data_dir, model, years), k
    )
    return _publish(top_areas, "early_positive_areas", outputs, "rank_no")
