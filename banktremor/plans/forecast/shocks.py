"""Detect news tone shocks and test whether they lead or lag declines in an area's bank performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.functions.dates import to_period
from banktremor.functions.statistics import sum_of_squares
from banktremor.operators.alarms import (
    FALSE_ALARM_RATE,
    SPAN,
    detect_drops,
    expanding_variance,
)
from banktremor.operators.change_points import detect_level_shifts
from banktremor.operators.cleaning import available_columns
from banktremor.operators.event_study import event_effects
from banktremor.operators.joins import broadcast_join_by_period
from banktremor.operators.periods import explode_event_windows
from banktremor.operators.tone import WHOLE_YEAR, area_tone, deduplicate_articles
from banktremor.plans.fundamentals.panel import labeled_panel
from banktremor.plans.news.articles import area_tone_index
from banktremor.sources.outputs import Outputs
from banktremor.sources.tables import read_table
from banktremor.workspace import run_concurrently, materialize, repartition_small_scan


def _compute_tone_and_shifts(
    spark: SparkSession, data_dir: str, penalty_factor: float
) -> tuple[DataFrame, DataFrame]:
    articles_df = deduplicate_articles(read_table(spark, data_dir, "articles"))
    tone_df, (variance,) = run_concurrently(
        spark,
        lambda: materialize(area_tone_index(spark, data_dir).drop("policy_news_share")),
        articles_df.select(F.try_divide(sum_of_squares("tone"), F.count("*"))).first,
    )
    quarterly_df = tone_df.filter(F.col("quarter") != WHOLE_YEAR)
    noise_variance = penalty_factor * (variance or 0.0)
    return tone_df, detect_level_shifts(
        quarterly_df,
        ["stname"],
        ["year", "quarter"],
        "tone_mean",
        "news_count",
        noise_variance,
    )


def area_tone_shifts(
    spark: SparkSession, data_dir: str, penalty_factor: float = 1.0
) -> DataFrame:
    """Detect upward and downward level shifts in each area's quarterly news tone.

    A shift must exceed a threshold based on article-level tone variance; ``penalty_factor`` scales that threshold.
    """
    return _compute_tone_and_shifts(spark, data_dir, penalty_factor)[1]


def news_shock_event_window(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    max_offset: int = 3,
    penalty_factor: float = 1.0,
) -> DataFrame:
    """Return each area's news tone and bank outcomes for the years around each downward tone shift.

    Every shock has one row per ``year_offset``, with nulls for years without news or financials. The means per
    offset are written to ``news_shock_profile`` for charting.
    """
    tone_df, shifts_df = _compute_tone_and_shifts(spark, data_dir, penalty_factor)
    shocks_df = shifts_df.filter(
        F.col("level_after") < F.col("level_before")
    ).withColumn("shock_year", F.col("year"))
    panel_df = labeled_panel(spark, data_dir)
    join_keys = ["stname", "year"]
    outcome_cols = available_columns(panel_df, ["droa", "dnim", "bad_year"])
    event_cols = [
        "stname",
        "shock_year",
        "shock_quarter",
        "year_offset",
        "level_before",
        "level_after",
    ]
    windows_df = materialize(
        explode_event_windows(shocks_df, "year", max_offset, max_offset)
        .withColumnsRenamed({"quarter": "shock_quarter", "offset": "year_offset"})
        .join(
            tone_df.filter(F.col("quarter") == WHOLE_YEAR).select(
                *join_keys, "tone_mean"
            ),
            join_keys,
            "left",
        )
        .join(panel_df.select(*join_keys, *outcome_cols), join_keys, "left")
        .select(*event_cols, "tone_mean", *outcome_cols)
    )
    means = [F.avg(name).alias(name) for name in ("tone_mean", *outcome_cols)]
    profile_df = (
        windows_df.groupBy("year_offset")
        .agg(F.count("*").alias("n_shocks"), *means)
        .orderBy("year_offset")
    )
    (outputs or Outputs.scratch(spark, "shocks")).write_csv(
        profile_df, "news_shock_profile"
    )
    return windows_df


def news_shock_effects(
    spark: SparkSession, data_dir: str, max_offset: int = 3, penalty_factor: float = 1.0
) -> DataFrame:
    """Estimate the effect of an area's first news shock on bank outcomes, using not-yet-treated areas as controls.

    Changes are measured from the year before the shock, so a national downturn that also lowers news tone is
    differenced out. Only areas with news coverage are compared, as no others could have had a shock. ``bad_year`` is
    null for years where the ROA change is missing.

    Check the negative offsets for pre-trends first. A drop in tone may just mark the end of a strong period, which
    makes the base year unusually good. Nonzero effects at those offsets mean the areas were already diverging, so
    later effects cannot be attributed to the shock.
    """
    tone_df, shifts_df = _compute_tone_and_shifts(spark, data_dir, penalty_factor)
    shocks_df = shifts_df.filter(F.col("level_after") < F.col("level_before"))
    panel_df = labeled_panel(spark, data_dir).withColumn(
        "bad_year", F.when(F.isnotnull("droa"), F.col("bad_year"))
    )
    covered_df = panel_df.join(tone_df, "stname", "left_semi")
    effects_df = event_effects(
        covered_df,
        shocks_df,
        "stname",
        "year",
        ["roa", "severity", "bad_year"],
        max_offset,
    )
    return effects_df.withColumnsRenamed(
        {"metric": "outcome", "offset": "year_offset", "n_treated": "n_shocked"}
    )


def news_shock_alarms(
    spark: SparkSession,
    data_dir: str,
    span: int = SPAN,
    false_alarm_rate: float = FALSE_ALARM_RATE,
) -> DataFrame:
    """Flag drops in each area's news tone at every quarter end, using only the articles received by then.

    ``area_tone_shifts`` dates shocks retrospectively; this point-in-time view shows when a supervisor could have
    known. Late-arriving articles count toward the quarter they were received in, so they never change earlier rows.
    Quarters without news are omitted.
    """
    available_at = F.when(
        F.isnotnull("published_at"), F.greatest("published_at", "received_at")
    )
    articles_df = read_table(spark, data_dir, "articles").withColumn(
        "published_at", available_at
    )
    tone_df = area_tone(
        repartition_small_scan(articles_df),
        read_table(spark, data_dir, "area_aliases"),
        quarterly=True,
    )
    tone_df = tone_df.filter(F.col("quarter") != WHOLE_YEAR).select(
        "stname", "year", "quarter", "news_count", "tone_mean"
    )
    article_periods_df = deduplicate_articles(articles_df).withColumn(
        "period", to_period("news_date", "quarter")
    )
    tone_periods_df = tone_df.withColumn(
        "period", F.col("year") * 4 + F.col("quarter") - 1
    )
    quarterly_df = broadcast_join_by_period(
        tone_periods_df,
        expanding_variance(article_periods_df, "period", "tone"),
        "period",
    )
    alarms_df = detect_drops(
        quarterly_df,
        ["stname"],
        "period",
        "tone_mean",
        "news_count",
        "variance",
        span,
        false_alarm_rate,
    )
    return alarms_df.drop("period", "variance").withColumnRenamed(
        "periods_since", "quarters_since"
    )
