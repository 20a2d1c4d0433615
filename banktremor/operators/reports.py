"""Per-area stress exposure and news sensitivity reports over a period range of the labelled panel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banktremor.functions.statistics import fit_linear_regression
from banktremor.operators.panel import AREA_YEAR, panel_lag
from banktremor.operators.periods import NamedWindows, explode_named_windows
from banktremor.operators.ranking import top_k

SIGNALS = {"neg": "sent_neg_share", "pos": "sent_mean"}

# The scenario columns report the predicted ROA change for a signal increase of this size.
SIGNAL_SHOCK = 0.1


def bad_period_share(panel: DataFrame) -> DataFrame:
    """Return the year count and share of bad years for each area."""
    return panel.groupBy("stname").agg(
        F.count("*").alias("n_years"), F.avg("bad_year").alias("bad_year_share")
    )


def stress_summary(panel: DataFrame) -> DataFrame:
    """Summarize the frequency and severity of ROA declines per area. Ties for worst year go to the earliest."""
    worst_record = F.min(F.when(F.isnotnull("droa"), F.struct("droa", "year")))
    return panel.groupBy("stname").agg(
        F.count("*").alias("n_years"),
        F.sum("bad_year").alias("bad_year_count"),
        F.avg("bad_year").alias("bad_year_share"),
        *[F.avg(name).alias(f"avg_{name}") for name in ("roa", "droa", "severity")],
        F.sum("severity").alias("cumulative_negative_droa"),
        worst_record["droa"].alias("worst_droa"),
        F.avg(F.when(F.col("bad_year") == 1, F.col("severity"))).alias(
            "avg_severity_bad_year"
        ),
        worst_record["year"].alias("worst_year"),
        worst_record["droa"].alias("worst_droa_year_value"),
    )


def window_stress(scored_df: DataFrame, windows: NamedWindows) -> DataFrame:
    """Return the bad-year rate, mean severity and mean stress score per area and named window of years."""
    return (
        explode_named_windows(scored_df, windows, "year")
        .groupBy("stname", "window_name")
        .agg(
            F.count("*").alias("n_years"),
            F.avg("bad_year").alias("bad_year_rate"),
            F.avg("severity").alias("avg_severity"),
            F.count("stress_score").alias("n_scored"),
            F.avg("stress_score").alias("avg_stress"),
        )
    )


def signal_sensitivity(outcome_col: str, signal_col: str, suffix: str) -> list[Column]:
    """Build aggregates regressing outcome on signal: slope ``beta_``, correlation ``corr_`` and pair count ``n_``."""
    fit = fit_linear_regression(F.col(outcome_col), F.col(signal_col))
    stats = {"beta": fit.slope, "corr": fit.correlation, "n": fit.n_pairs}
    return [column.alias(f"{name}_{suffix}") for name, column in stats.items()]


def sensitivity_report(panel: DataFrame) -> DataFrame:
    """Regress each area's ROA change on same-year (``_t``) and prior-year (``_l1``) news sentiment.

    The panel must include the yearly sentiment index. Lags are computed from the input rows only.
    """
    regression_aggs = [
        column
        for polarity, signal in SIGNALS.items()
        for lag_suffix, source_col in (("t", signal), ("l1", f"{signal}_l1"))
        for column in signal_sensitivity("droa", source_col, f"{polarity}_{lag_suffix}")
    ]
    exposure_aggs = {
        "bad_year_share": F.avg("bad_year"),
        "cumulative_negative_droa": F.sum("severity"),
        "avg_droa": F.avg("droa"),
    }
    area_stats = (
        panel_lag(panel, list(SIGNALS.values()), AREA_YEAR)
        .groupBy("stname")
        .agg(
            F.count("*").alias("n_years"),
            *regression_aggs,
            *[column.alias(name) for name, column in exposure_aggs.items()],
        )
    )
    return area_stats.select(
        *[name for name in area_stats.columns if name not in exposure_aggs],
        (SIGNAL_SHOCK * F.col("beta_neg_l1")).alias("d_droa_if_neg_news_plus_10pp_l1"),
        (SIGNAL_SHOCK * F.col("beta_pos_t")).alias("d_droa_if_pos_sent_plus_0p1_t"),
        (F.col("beta_pos_t") - F.col("beta_pos_l1")).alias(
            "early_positive_response_score"
        ),
        *exposure_aggs,
    )


def top_negative_news_sensitivity(report: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` areas in a sensitivity report whose ROA falls most in the year after negative news."""
    ranked_df = top_k(report.dropna(subset="beta_neg_l1"), ["beta_neg_l1", "stname"], k)
    return ranked_df.select("rank_no", *report.columns)


def top_positive_news_sensitivity(report: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` areas in a sensitivity report whose ROA rises most with same-year positive news."""
    ranked_df = top_k(
        report.dropna(subset="beta_pos_t"), [F.desc("beta_pos_t"), "stname"], k
    )
    return ranked_df.select("rank_no", *report.columns)


def recovery_curve(panel: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve for the share of bad years from which ROA has not yet recovered.

    A spell ends in the first later year in which ROA regains its level from the year before the bad year. If the
    area's data ends first, the spell is at risk until then and right-censored, not treated as a permanent loss.
    """
    future_roa = F.collect_list(F.struct("year", "roa")).over(
        AREA_YEAR.history.rowsBetween(1, Window.unboundedFollowing)
    )
    spells = panel.withColumn("later", future_roa).filter(
        (F.col("bad_year") == 1) & (F.size("later") > 0)
    )
    recovery_year = F.array_min(
        F.filter("later", lambda record: record["roa"] >= F.col("roa_l1"))["year"]
    )
    years_after = F.coalesce(recovery_year, F.array_max("later.year")) - F.col("year")
    event_counts = spells.groupBy(years_after.alias("years_after")).agg(
        F.count(recovery_year).alias("n_recovered"),
        F.count_if(recovery_year.isNull()).alias("n_censored"),
    )
    n_at_risk = F.sum(F.col("n_recovered") + F.col("n_censored")).over(
        Window.orderBy(F.desc("years_after"))
    )
    survival_prob = F.product(1 - F.col("n_recovered") / F.col("n_at_risk")).over(
        Window.orderBy("years_after")
    )
    return event_counts.withColumn("n_at_risk", n_at_risk).withColumn(
        "share_unrecovered", survival_prob
    )
