"""Build the area-quarter panel with next-quarter stress scores from filings and article text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.functions.dates import utc_date
from banktremor.functions.statistics import exact_mean
from banktremor.models.features import (
    CURRENT_FINANCIAL_FEATURES,
    SENTIMENT_FEATURES,
    impute_median,
)
from banktremor.models.sentiment import SentimentModel
from banktremor.models.stress import NEXT_QUARTER, two_stage_score
from banktremor.operators.banks import UNASSIGNED_AREA, rollup_to_region
from banktremor.operators.cleaning import drop_null_rows
from banktremor.operators.mentions import find_area_mentions, area_phrases
from banktremor.operators.panel import AREA_QUARTER, label_panel, with_leads
from banktremor.plans.news.sentiment import train_classifier
from banktremor.sources.outputs import Outputs
from banktremor.sources.tables import read_table
from banktremor.workspace import run_concurrently, materialize, repartition_small_scan

QUARTERLY_PANEL = "area_quarter_panel"

_KEY = ["stname", "year", "quarter"]
_FINANCIAL_COLUMNS = [
    "banks",
    "asset",
    "nim",
    "roa",
    "droa",
    "dasset",
    "ddep",
    "dbanks",
    "bad_quarter",
    "severity",
]
_NEWS_COLUMNS = ["news_count", "sent_mean", "sent_neg_share"]
_OUTCOME_COLUMNS = ["droa", "bad_quarter", "severity"]


def _build_labeled_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    filings_df, institutions_df = (
        read_table(spark, data_dir, name) for name in ("filings", "institutions")
    )
    totals_df = rollup_to_region(filings_df, institutions_df, quarterly=True).filter(
        F.col("stname") != UNASSIGNED_AREA
    )
    with_period_df = totals_df.withColumn(
        AREA_QUARTER.period, 4 * F.col("year") + F.col("quarter")
    )
    panel_df = label_panel(
        drop_null_rows(with_period_df, ["asset", "netinc"]), AREA_QUARTER
    )
    target_cols = [f"{name}_f1" for name in _OUTCOME_COLUMNS]
    return with_leads(panel_df, _OUTCOME_COLUMNS, [1], AREA_QUARTER).select(
        *_KEY, *_FINANCIAL_COLUMNS, *target_cols
    )


def _compute_area_sentiment(
    spark: SparkSession, data_dir: str, model: SentimentModel | None
) -> DataFrame:
    """Aggregate article sentiment by area and quarter.

    Article bodies are scored and searched map-side. Only the mentions are shuffled, and are deduplicated in that step.
    """
    news_date = utc_date("published_at")
    articles_df = repartition_small_scan(
        read_table(spark, data_dir, "articles")
    ).dropna(subset=["published_at", "body"])
    scored_df = (model or train_classifier(spark, data_dir)).score(articles_df, "body")
    scored_df = scored_df.withColumns(
        {"year": F.year(news_date), "quarter": F.quarter(news_date)}
    )
    aliases_df = read_table(spark, data_dir, "area_aliases")
    score_cols = ["sent_score", "sent_neg_p"]
    mentions_df = find_area_mentions(
        scored_df,
        area_phrases(aliases_df),
        aliases_df.count(),
        ["article_id", "year", "quarter", *score_cols],
    )
    deduplicated_df = mentions_df.groupBy("article_id", *_KEY).agg(
        *[F.max(name).alias(name) for name in score_cols]
    )
    means = exact_mean("sent_score").alias("sent_mean"), exact_mean("sent_neg_p").alias(
        "sent_neg_share"
    )
    return deduplicated_df.groupBy(*_KEY).agg(F.count("*").alias("news_count"), *means)


def area_quarter_stress_build(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Build and write the area-quarter panel with area-level sentiment and next-quarter stress scores.

    The models train on all rows with a known next quarter and score every row, so those rows' scores are in-sample.
    """
    outputs = outputs or Outputs.scratch(spark, "quarters")
    outputs.require_writable(QUARTERLY_PANEL)
    financials_df, sentiment_df = run_concurrently(
        spark,
        lambda: materialize(_build_labeled_quarters(spark, data_dir)),
        lambda: materialize(_compute_area_sentiment(spark, data_dir, model)),
    )
    panel_df = materialize(
        financials_df.join(sentiment_df, _KEY, "left").fillna({"news_count": 0})
    )
    feature_cols = CURRENT_FINANCIAL_FEATURES + SENTIMENT_FEATURES
    is_train = F.isnotnull("droa_f1")
    imputed_df = impute_median(
        panel_df.withColumn(
            "unfilled", F.struct(*_KEY, *_FINANCIAL_COLUMNS, *_NEWS_COLUMNS)
        ),
        feature_cols,
        is_train,
    )
    scored_df = two_stage_score(imputed_df, feature_cols, NEXT_QUARTER, is_train)
    output_df = scored_df.select(
        "unfilled.*", "p_bad_next", "sev_hat_next", "stress_next"
    )
    return outputs.write_parquet(output_df, QUARTERLY_PANEL, ["year"])
