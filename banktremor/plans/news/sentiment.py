"""Train the sentiment classifier and build sentiment indices from headlines.

Each scoring job accepts a pretrained ``model``, or trains one on the labelled sentences if none is provided.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.functions.strings import has_text
from banktremor.models.sentiment import (
    STORED_NAME,
    SentimentModel,
    fit_text_classifier,
    validate_text_classifier,
)
from banktremor.operators.headlines import (
    parse_headline_dates,
    entity_sentiment_index,
    sector_sentiment,
    sentiment_index,
)
from banktremor.operators.joins import broadcast_join_by_period
from banktremor.plans.news.headlines import get_news_year_range, regulatory_headlines
from banktremor.plans.news.text import read_stop_words
from banktremor.sources.outputs import Outputs
from banktremor.sources.tables import read_table
from banktremor.workspace import run_concurrently, materialize, repartition_small_scan


def train_classifier(spark: SparkSession, data_dir: str) -> SentimentModel:
    """Fit the classifier on all labelled sentences."""
    sentences = repartition_small_scan(read_table(spark, data_dir, "labeled_sentences"))
    return fit_text_classifier(sentences, read_stop_words(spark, data_dir))


def sentiment_model_training(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Train the sentiment classifier, save it for the scoring jobs, and return the saved weights."""
    outputs = outputs or Outputs.scratch(spark, "model")
    outputs.require_writable(STORED_NAME)
    train_classifier(spark, data_dir).save(outputs)
    return SentimentModel.load(outputs).weight_table(spark)


def sentiment_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classifier's per-class metrics on held-out sentences."""
    sentences = repartition_small_scan(read_table(spark, data_dir, "labeled_sentences"))
    return validate_text_classifier(sentences, read_stop_words(spark, data_dir))


def _load_model_and_news(
    spark: SparkSession, data_dir: str, model: SentimentModel | None
) -> list:
    return run_concurrently(
        spark,
        lambda: model or train_classifier(spark, data_dir),
        lambda: regulatory_headlines(spark, data_dir),
    )


def headline_sentiment_scores(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Compute class probabilities and polarity for each regulatory headline. Duplicates are scored once."""
    model, news = _load_model_and_news(spark, data_dir, model)
    deduplicated_df = news.groupBy("headline_id", "year", "title").agg(
        F.count("*").alias("copies")
    )
    return model.score(deduplicated_df, "title").drop("title")


def news_sentiment_index(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Build the national yearly sentiment index of regulatory news. Only yearly partial aggregates are shuffled."""
    model, news = _load_model_and_news(spark, data_dir, model)
    return sentiment_index(model.score(news, "title"), ["year"])


def with_sentiment_index(
    panel: DataFrame, data_dir: str, model: SentimentModel | None, how: str = "left"
) -> DataFrame:
    """Join the yearly sentiment index to a panel. Both are materialized concurrently to avoid recomputation."""
    spark = panel.sparkSession
    index_df, panel = run_concurrently(
        spark,
        lambda: materialize(news_sentiment_index(spark, data_dir, model)),
        lambda: materialize(panel),
    )
    return broadcast_join_by_period(panel, index_df, "year", how)


def with_sentiment_index_for_panel_years(
    panel: DataFrame, data_dir: str, model: SentimentModel | None
) -> DataFrame:
    """Like ``with_sentiment_index``, but derive the news year range from an unfiltered panel to avoid an extra scan."""
    spark = panel.sparkSession

    def load_panel_and_news() -> tuple[DataFrame, DataFrame]:
        materialized_panel = materialize(panel)
        return materialized_panel, regulatory_headlines(
            spark, data_dir, years=get_news_year_range(materialized_panel)
        )

    classifier, (materialized_panel, news) = run_concurrently(
        spark, lambda: model or train_classifier(spark, data_dir), load_panel_and_news
    )
    return broadcast_join_by_period(
        materialized_panel,
        materialize(sentiment_index(classifier.score(news, "title"), ["year"])),
        "year",
    )


def _score_headlines(
    spark: SparkSession,
    data_dir: str,
    headlines: DataFrame,
    model: SentimentModel | None,
) -> DataFrame:
    parsed_df = parse_headline_dates(
        repartition_small_scan(headlines.filter(has_text("title")))
    )
    return (model or train_classifier(spark, data_dir)).score(parsed_df, "title")


def stock_quarter_sentiment_index(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Score all headlines with a stock and aggregate sentiment, dispersion and policy share by stock and quarter."""
    scored_df = _score_headlines(
        spark,
        data_dir,
        read_table(spark, data_dir, "headlines").filter(F.isnotnull("stock")),
        model,
    )
    index_df = entity_sentiment_index(
        scored_df, ["stock", "year", F.quarter("news_date").alias("quarter")]
    )
    return index_df.select(
        "stock",
        "year",
        "quarter",
        "news_count",
        "policy_news_share",
        "sent_mean",
        "sent_neg_share",
        "sent_dispersion",
    )


def sector_sentiment_heatmap(
    spark: SparkSession, data_dir: str, model: SentimentModel | None = None
) -> DataFrame:
    """Score all headlines and average their sentiment by sector and day."""
    scored_df = _score_headlines(
        spark, data_dir, read_table(spark, data_dir, "headlines"), model
    )
    return sector_sentiment(scored_df, read_table(spark, data_dir, "listings"))
