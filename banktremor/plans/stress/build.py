"""Build and write the scored panel: bank fundamentals, news sentiment and the two-stage stress score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.models.features import FINANCIAL_FEATURES, SENTIMENT_FEATURES
from banktremor.models.sentiment import SentimentModel
from banktremor.models.stress import severity_score, two_stage_score
from banktremor.operators.cleaning import available_columns, drop_null_rows
from banktremor.operators.dashboard import (
    default_year,
    map_dataset,
    share_map_dataset,
    signal_outcome_points,
)
from banktremor.operators.periods import filter_period_range
from banktremor.operators.ranking import with_rank
from banktremor.plans.fundamentals.panel import REPORT_YEARS, labeled_panel
from banktremor.plans.news.sentiment import with_sentiment_index_for_panel_years
from banktremor.sources.outputs import (
    PANEL,
    Outputs,
    export_panel,
    read_panel,
    store_panel_by_year,
)
from banktremor.sources.tables import has_table, read_table
from banktremor.workspace import run_concurrently, materialize


def load_model_inputs(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Select the labeled panel's keys, features, outcomes and ``extra_columns``, so fitting materializes only those."""
    panel = labeled_panel(spark, data_dir)
    return panel.select(
        "stname",
        "year",
        *available_columns(panel, FINANCIAL_FEATURES),
        "bad_year",
        "severity",
        *extra_columns
    )


def score_with_news(
    labeled_df: DataFrame, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Add the yearly sentiment index and stress scores to a labeled panel without publishing any output."""
    panel = with_sentiment_index_for_panel_years(labeled_df, data_dir, model)
    return two_stage_score(
        panel, available_columns(panel, FINANCIAL_FEATURES + SENTIMENT_FEATURES)
    )


def stress_panel_build(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Build and write the scored panel and its chart datasets from the raw tables.

    The panel is written as year-partitioned Parquet and sorted CSV. Both maps are written if ``boundaries`` exists.
    """
    outputs = outputs or Outputs.scratch(spark, "build")
    outputs.require_writable(PANEL)
    panel = store_panel_by_year(
        score_with_news(labeled_panel(spark, data_dir), data_dir, model), outputs
    )
    year = REPORT_YEARS[-1] if panel.isEmpty() else default_year(panel)
    write_tasks = [
        lambda: export_panel(panel, outputs),
        lambda: outputs.write_parquet(
            signal_outcome_points(panel, year), "sentiment_outcome_points"
        ),
    ]
    if has_table(spark, data_dir, "boundaries"):
        boundaries = read_table(spark, data_dir, "boundaries")
        recent_panel = filter_period_range(panel, *REPORT_YEARS)
        write_tasks += [
            lambda: outputs.write_parquet(
                map_dataset(panel, boundaries, year, ["stress_score"]), "stress_map"
            ),
            lambda: outputs.write_parquet(
                share_map_dataset(recent_panel, boundaries), "bad_year_share_map"
            ),
        ]
    run_concurrently(spark, *write_tasks)
    return panel


def read_or_build_panel(
    spark: SparkSession, data_dir: str, outputs: Outputs | None
) -> DataFrame:
    """Read the scored panel from ``outputs``, or build it in a scratch directory if ``outputs`` is None."""
    if outputs is None:
        outputs = Outputs.scratch(spark, "build")
        store_panel_by_year(
            score_with_news(labeled_panel(spark, data_dir), data_dir), outputs
        )
    return read_panel(outputs)


def ordered_panel_export(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Export the scored panel as CSV sorted by area and year, then read the records back.

    ``record_no`` numbers the records across files in filename order, so it reflects the written sort order.
    """
    panel = read_or_build_panel(spark, data_dir, outputs)
    outputs = outputs or Outputs.scratch(spark, "export")
    export_panel(panel, outputs)
    output_columns = available_columns(
        panel,
        [
            "stname",
            "year",
            "roa",
            "droa",
            "bad_year",
            "severity",
            "remark",
            "stress_score",
        ],
    )
    position_columns = {
        "_file": F.input_file_name(),
        "_line": F.monotonically_increasing_id(),
    }
    records = materialize(
        outputs.read_csv(PANEL, panel.schema)
        .select(*output_columns)
        .withColumns(position_columns)
    )
    numbered_df = with_rank(records, list(position_columns), name="record_no").select(
        "record_no", *output_columns
    )
    return numbered_df.withColumns(
        {
            name: F.nullif(name, F.lit(""))
            for name in available_columns(panel, ["remark"])
        }
    )


def score_panel_without_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the panel's full history using only financial features."""
    panel = materialize(load_model_inputs(spark, data_dir))
    return two_stage_score(panel, available_columns(panel, FINANCIAL_FEATURES))


def bad_year_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each area-year's bad-year probability using only financial features (stage one)."""
    scored_df = drop_null_rows(
        score_panel_without_news(spark, data_dir), ["p_bad_year"]
    )
    return scored_df.select("stname", "year", "bad_year", "p_bad_year")


def severity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each area-year's severity conditional on a bad year, using only financial features (stage two)."""
    panel = materialize(load_model_inputs(spark, data_dir))
    scored_df = severity_score(panel, available_columns(panel, FINANCIAL_FEATURES))
    return scored_df.select("stname", "year", "bad_year", "severity", "sev_hat")
