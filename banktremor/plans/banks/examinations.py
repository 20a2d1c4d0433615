"""Select banks to examine each quarter under one budget covering both area visits and bank examinations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor.models.features import BANK_FEATURES
from banktremor.models.stress import SAME_QUARTER, two_stage_score
from banktremor.operators.allocation import allocate_budget, budget_frontier
from banktremor.operators.banks import build_bank_panel, get_headquarters
from banktremor.operators.joins import broadcast_join_by_period
from banktremor.sources.outputs import Outputs
from banktremor.sources.tables import read_table
from banktremor.workspace import materialize, stage_as_parquet

BUDGET_SHARES = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.5, 0.75, 1.0)


@dataclass(frozen=True)
class ExaminationCosts:
    """Cost model with a fixed cost per area visited and a per-bank cost tiered by asset size."""

    per_area: int = 2
    by_least_asset: Mapping[int, int] = field(
        default_factory=lambda: {0: 1, 1_000_000: 2, 10_000_000: 4}
    )

    def of_bank(self) -> Column:
        """Return the cost of the highest tier whose threshold the row's ``asset`` meets."""
        tiers = sorted(self.by_least_asset.items(), reverse=True)
        return F.coalesce(
            *[F.when(F.col("asset") >= min_asset, cost) for min_asset, cost in tiers]
        )

    def of_all(self, is_examined: Column) -> Column:
        """Return an aggregate expression for the total cost of examining the flagged banks, including area visits."""
        n_areas = F.count_distinct(F.when(is_examined, F.col("stname")))
        return (
            F.sum(F.when(is_examined, F.col("cost")).otherwise(0))
            + self.per_area * n_areas
        )


def _build_candidates(
    spark: SparkSession, data_dir: str, costs: ExaminationCosts
) -> DataFrame:
    """Return each quarter's scored banks with their area, ``cost`` and ``benefit`` (asset-weighted stress)."""
    keep_cols = ["asset", "bad_quarter", "severity"]
    panel_df = build_bank_panel(read_table(spark, data_dir, "filings")).select(
        "repdte", "cert", *BANK_FEATURES, *keep_cols
    )
    scored_df = two_stage_score(
        materialize(panel_df), BANK_FEATURES, SAME_QUARTER
    ).dropna(subset="stress_score")
    with_area_df = scored_df.filter(F.col("asset") > 0).join(
        get_headquarters(read_table(spark, data_dir, "institutions")), "cert"
    )
    derived_cols = {
        "benefit": F.col("stress_score") * F.col("asset"),
        "cost": costs.of_bank(),
    }
    return stage_as_parquet(
        with_area_df.select(
            "repdte", "cert", "stname", "stress_score", *keep_cols
        ).withColumns(derived_cols)
    )


def examination_budget_plan(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs | None = None,
    budget: int | None = None,
    budget_share: float = 0.1,
    costs: ExaminationCosts = ExaminationCosts(),
) -> DataFrame:
    """Select banks each quarter to cover at least 99% of the maximum asset-weighted stress achievable within budget.

    Uses ``budget`` if given, otherwise ``budget_share`` of the cost of examining all of the quarter's scored banks,
    rounded up. Quarterly spending and coverage are written to ``examination_spending``.
    """
    candidates_df = _build_candidates(spark, data_dir, costs)
    default_budget = F.ceil(
        costs.of_all(F.lit(True)) * F.lit(Decimal(str(budget_share)))
    )
    budgets_df = candidates_df.groupBy("repdte").agg(
        F.coalesce(F.lit(budget), default_budget).cast("bigint").alias("budget")
    )
    with_budget_df = stage_as_parquet(
        broadcast_join_by_period(candidates_df, budgets_df, "repdte")
    )
    plan_df = stage_as_parquet(
        allocate_budget(with_budget_df, "repdte", "stname", "cert", costs.per_area)
    )
    (outputs or Outputs.scratch(spark, "budget")).write_csv(
        spending_report(plan_df, costs), "examination_spending"
    )
    return plan_df.select(
        "repdte",
        "cert",
        "stname",
        "asset",
        "stress_score",
        "benefit",
        "cost",
        "budget",
        "picked",
    )


def examination_budget_frontier(
    spark: SparkSession,
    data_dir: str,
    budget_shares: Sequence[float] = BUDGET_SHARES,
    costs: ExaminationCosts = ExaminationCosts(),
) -> DataFrame:
    """Compute each quarter's coverage and marginal benefit at several budget levels.

    Use this to choose a budget and ``examination_budget_plan`` to allocate it. ``recall`` and ``severity_share`` are
    the examined banks' shares of the quarter's ``bad_quarter`` cases and total severity.
    """
    candidates_df = _build_candidates(spark, data_dir, costs)
    outcome_cols = ["bad_quarter", "severity"]
    frontier_df = budget_frontier(
        candidates_df,
        "repdte",
        "stname",
        "cert",
        costs.per_area,
        budget_shares,
        outcome_cols,
    )
    return frontier_df.withColumnsRenamed(
        {"n_groups": "n_areas", "bad_quarter_share": "recall"}
    )


def spending_report(plan_df: DataFrame, costs: ExaminationCosts) -> DataFrame:
    """Summarize the plan's spending, recall, captured severity and optimality gap per quarter.

    ``benefit_bound`` is an upper bound for any plan within budget, so ``gap`` bounds the relative optimality gap.
    """
    is_picked = F.col("picked")

    def sum_picked(name: str) -> Column:
        return F.sum(F.when(is_picked, F.col(name)).otherwise(0))

    aggregates = {
        "budget": F.max("budget"),
        "spent": costs.of_all(is_picked),
        "n_candidates": F.count("*"),
        "n_picked": F.count_if(is_picked),
        "n_areas": F.count_distinct(F.when(is_picked, F.col("stname"))),
        "benefit": sum_picked("benefit"),
        "benefit_bound": F.sum("bound_part"),
        "gap": 1 - F.try_divide(sum_picked("benefit"), F.sum("bound_part")),
        "recall": F.try_divide(sum_picked("bad_quarter"), F.sum("bad_quarter")),
        "captured_severity": sum_picked("severity"),
        "severity_share": F.try_divide(sum_picked("severity"), F.sum("severity")),
    }
    return (
        plan_df.groupBy("repdte")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .orderBy("repdte")
    )
