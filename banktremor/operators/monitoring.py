"""Build watchlists under a limited supervisory budget and measure the bad outcomes they capture."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banktremor.operators.bootstrap import RESAMPLES, resampled_capture
from banktremor.operators.joins import broadcast_join_by_period
from banktremor.operators.panel import AREA_YEAR, PanelSpec
from banktremor.operators.ranking import with_running_totals, top_k
from banktremor.operators.reshaping import unpivot_metrics


class Policy(NamedTuple):
    """A selection rule that ranks entities by one column, ascending unless ``highest_first`` is set."""

    column: str
    highest_first: bool = False


RULE_POLICIES = {"worst_droa": Policy("droa_l1"), "lowest_roa": Policy("roa_l1")}
SCORE_POLICIES = {
    "stress_score": Policy("stress_score", highest_first=True),
    "weighted_stress": Policy("weighted_stress", highest_first=True),
}


def weighted_stress(
    panel: DataFrame, weight: str = "asset", spec: PanelSpec = AREA_YEAR
) -> DataFrame:
    """Add ``<weight>_share``, the entity's share of the period total, and the stress score weighted by it."""
    totals = panel.groupBy(spec.period).agg(F.sum(weight).alias("_total"))
    share = F.try_divide(weight, "_total")
    weighted_cols = {
        f"{weight}_share": share,
        "weighted_stress": F.col("stress_score") * share,
    }
    return (
        broadcast_join_by_period(panel, totals, spec.period)
        .withColumns(weighted_cols)
        .drop("_total")
    )


def build_watchlist(
    panel: DataFrame,
    policy: Policy,
    k: int,
    spec: PanelSpec = AREA_YEAR,
    within: Sequence[str] = (),
) -> DataFrame:
    """Select a policy's top ``k`` entities per period and ``within`` group, with ``rank_no`` and ``n_candidates``.

    Candidates are counted separately from the ranking, because a count in the same window would prevent Spark from
    applying the top-k limit before the shuffle.
    """
    group_keys = [*within, spec.period]
    candidates = panel.filter(F.isnotnull(policy.column))
    order_by = [
        F.desc(policy.column) if policy.highest_first else F.asc(policy.column),
        spec.entity,
    ]
    counts = candidates.groupBy(*group_keys).agg(F.count("*").alias("n_candidates"))
    return top_k(candidates, order_by, k, group_keys).join(counts, group_keys)


def select_top_k_by_policy(
    panel: DataFrame,
    policies: Mapping[str, Policy],
    k: int,
    spec: PanelSpec = AREA_YEAR,
) -> DataFrame:
    """Select the top ``k`` entities per policy and period, with their ``rule_value`` and outcomes."""
    policy_cols = {name: policy.column for name, policy in policies.items()}
    keep = [spec.period, spec.entity, spec.label, "severity"]
    candidates = unpivot_metrics(
        panel, keep, policy_cols, "policy", "rule_value"
    ).dropna(subset="rule_value")
    is_descending = F.col("policy").isin(
        [name for name, policy in policies.items() if policy.highest_first]
    )
    sort_key = F.when(is_descending, -F.col("rule_value")).otherwise(
        F.col("rule_value")
    )
    selected = top_k(candidates, [sort_key, spec.entity], k, ["policy", spec.period])
    return selected.select(
        "policy",
        spec.period,
        "rank_no",
        spec.entity,
        "rule_value",
        spec.label,
        "severity",
    )


def capture_at_k(
    panel: DataFrame,
    policies: Mapping[str, Policy],
    budgets: Sequence[int],
    spec: PanelSpec = AREA_YEAR,
) -> DataFrame:
    """Compute hits, captured severity and their shares of the period totals, per policy, period and budget ``k``."""
    captured = (
        select_top_k_by_policy(panel, policies, max(budgets), spec)
        .withColumn("k", F.explode(F.lit(sorted(set(budgets)))))
        .filter(F.col("rank_no") <= F.col("k"))
        .groupBy("policy", spec.period, "k")
        .agg(
            F.count("*").alias("n_picked"),
            F.sum(spec.label).alias("hits"),
            F.coalesce(F.sum("severity"), F.lit(0.0)).alias("captured_severity"),
        )
    )
    totals = panel.groupBy(spec.period).agg(
        F.sum(spec.label).alias("total_bad"), F.sum("severity").alias("total_severity")
    )
    return broadcast_join_by_period(captured, totals, spec.period).select(
        "policy",
        spec.period,
        "k",
        "n_picked",
        "hits",
        "total_bad",
        F.try_divide("hits", "total_bad").alias("recall"),
        "captured_severity",
        F.try_divide("captured_severity", "total_severity").alias("severity_share"),
    )


def captured_amounts(label_col: str, severity_col: str) -> dict[str, Column]:
    """Return a row's contribution to ``hits`` and ``captured_severity``, treating null outcomes as zero."""
    return {
        "hits": F.coalesce(label_col, F.lit(0)),
        "captured_severity": F.coalesce(severity_col, F.lit(0.0)),
    }


def capture_curves(
    df: DataFrame, scores: Mapping[str, Column], label_col: str, severity_col: str
) -> DataFrame:
    """Rank areas by descending ``score`` per policy and year, with cumulative hits, recall and captured severity.

    Nulls rank last and ties are broken by ascending name. Each year is range-partitioned, so it need not fit in a
    single task.
    """
    scored = unpivot_metrics(
        df, ["year", "stname", label_col, severity_col], scores, "policy", "score"
    )
    increments = {"rank_no": F.lit(1), **captured_amounts(label_col, severity_col)}
    ranked = with_running_totals(
        scored, ["policy", "year"], [F.desc_nulls_last("score"), "stname"], increments
    )
    ranked = broadcast_join_by_period(
        ranked, df.groupBy("year").agg(F.sum(label_col).alias("total_bad")), "year"
    )
    recall = F.try_divide("hits", "total_bad").alias("recall")
    id_cols = "policy", "year", "stname", "score", "rank_no"
    return ranked.select(
        *id_cols, label_col, severity_col, "hits", recall, "captured_severity"
    )


def resampled_policy_gains(
    curves: DataFrame,
    challenger: str,
    label_col: str,
    severity_col: str,
    budgets: Sequence[float],
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap the challenger's gain over each ``rival`` in ``capture_curves``, per budget, metric and replicate.

    A budget is a fraction of each year's areas. Resampling is clustered by area, because an area's yearly
    observations are strongly correlated.
    """
    metrics = {"recall": F.col(label_col), "severity_share": F.col(severity_col)}
    cluster_key = F.struct(F.lit(seed), "stname")
    shares = resampled_capture(
        curves, metrics, cluster_key, ["policy"], "year", budgets, resamples
    )
    group_keys = ["budget", "metric", "replicate"]
    is_challenger = F.col("policy") == challenger
    gain = F.max(F.when(is_challenger, F.col("share"))).over(
        Window.partitionBy(*group_keys)
    ) - F.col("share")
    gains = shares.withColumn("gain", gain).filter(~is_challenger)
    return gains.select(F.col("policy").alias("rival"), *group_keys, "n_rows", "gain")
