"""Test budget allocation against brute-force subset search, and against dynamic programming for larger inputs."""

import random
from itertools import product

import numpy as np
import pytest

from banktremor import plans
from banktremor.operators.allocation import allocate_budget, budget_frontier
from banktremor.sources.outputs import Outputs
from banktremor.workspace import stage_as_parquet
from tests.comparing import assert_close, to_sorted_pandas, run_reference_sql
from tests.odd_tables import write_edge_case_tables

ITEMS_SCHEMA = (
    "period int, stname string, cert int, benefit double, cost int, budget long"
)


def _total_cost(items):
    return items.cost.sum() + 2 * items.stname.nunique()


def _brute_force_max_benefit(items):
    subsets = np.array(list(product([0, 1], repeat=len(items))))
    areas_used = (
        subsets @ (items.stname.to_numpy()[:, None] == items.stname.unique()) > 0
    )
    return (subsets @ items.benefit)[
        subsets @ items.cost + 2 * areas_used.sum(axis=1) <= items.budget.max()
    ].max()


def _best_benefit(items):
    best = np.zeros(items.budget.max() + 1)
    for _, banks in items.groupby("stname"):
        best_with_area = np.append([-np.inf] * 2, best)[: len(best)]
        for benefit, cost in zip(banks.benefit, banks.cost):
            best_with_area[cost:] = np.maximum(
                best_with_area[cost:], best_with_area[:-cost] + benefit
            )
        best = np.maximum(best, best_with_area)
    return best[-1]


def _make_items(period, count, n_areas, budget):
    """Yield skewed test items: a third share one area, and many benefits are tied or zero."""
    rng = random.Random(period)
    for cert in range(count):
        area = f"area {rng.randrange(n_areas)}" if cert % 3 else "hub"
        cost = rng.choice([1, 1, 2, 4])
        yield period, area, cert, cost * rng.choice(
            [0.0, 1.0, rng.lognormvariate(0, 1)]
        ), cost, budget


def _allocate(spark, rows, **options):
    plan = allocate_budget(
        stage_as_parquet(spark.createDataFrame(rows, ITEMS_SCHEMA)),
        "period",
        "stname",
        "cert",
        2,
        **options,
    )
    plan = to_sorted_pandas(plan, "period", "cert")
    assert len(plan) == len(rows) and (plan.benefit[plan.picked] > 0).all()
    return [(items, items[items.picked]) for _, items in plan.groupby("period")]


def test_small_budgets_are_allocated_optimally_across_many_batches(
    spark, many_partitions
):
    rows = [
        item
        for period in range(60)
        for item in _make_items(period, 1 + period % 12, 5, period % 23)
    ]
    for items, selected in _allocate(spark, rows, heat_items=1):
        assert _total_cost(selected) <= items.budget.max()
        assert (
            selected.benefit.sum()
            == pytest.approx(_brute_force_max_benefit(items))
            == _best_benefit(items)
        )
        assert selected.benefit.sum() <= items.bound_part.sum() + 1e-9


def test_budgets_above_and_below_reserve_stay_within_optimality_gap(
    spark, many_partitions
):
    budgets = [599, 600, 601, 700, 2_000, 10_000]
    rows = [
        item
        for period, budget in enumerate(budgets)
        for item in _make_items(period, 3_000, 600, budget)
    ]
    for items, selected in _allocate(spark, rows, heat_items=700):
        plan_benefit = selected.benefit.sum()
        optimum = _best_benefit(items)
        upper_bound = items.bound_part.sum()
        assert _total_cost(selected) <= items.budget.max()
        assert (
            0.99 * upper_bound <= plan_benefit <= optimum + 1e-6 <= upper_bound + 2e-6
        )


def test_examination_plan_and_spending_report(spark, tables, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    key = ["repdte", "cert"]
    plan = to_sorted_pandas(plans.examination_budget_plan(spark, tables, outputs), *key)
    banks = to_sorted_pandas(plans.bank_stress_scores(spark, tables), *key).dropna(
        subset="stress_score"
    )
    banks = banks.merge(
        run_reference_sql(tables, "filings_upsert").query("asset > 0")[[*key, "asset"]]
    )
    banks = banks.merge(run_reference_sql(tables, "bank_areas").dropna(subset="stname"))
    banks = banks.assign(
        benefit=banks.stress_score * banks.asset,
        cost=2 ** np.digitize(banks.asset, [1e6, 1e7]),
    )
    assert_close(
        plan, banks[[*key, "stname", "asset", "stress_score", "benefit", "cost"]], key
    )

    report = spark.read.csv(
        outputs.path("examination_spending", "csv"), header=True, inferSchema=True
    )
    quarters = plan.merge(run_reference_sql(tables, "bank_quarter_panel")).groupby(
        "repdte"
    )
    for (_, items), row in zip(
        quarters, to_sorted_pandas(report, "repdte").fillna(0).itertuples(), strict=True
    ):
        selected = items[items.picked]
        assert (
            row.spent
            == _total_cost(selected)
            <= row.budget
            == items.budget.min()
            == -(-_total_cost(items) // 10)
        )
        assert selected.benefit.sum() == pytest.approx(_best_benefit(items))
        recall = selected.bad_quarter.sum() / max(items.bad_quarter.sum(), 1)
        assert (row.recall, row.captured_severity) == pytest.approx(
            (recall, selected.severity.sum())
        )


def test_examination_plan_handles_fixed_budget_and_empty_input(
    spark, odd_tables, tmp_path
):
    plan = to_sorted_pandas(
        plans.examination_budget_plan(spark, odd_tables, budget=1_000), "cert"
    )
    assert set(plan.budget) == {1_000} and list(plan.picked) == list(plan.benefit > 0)
    assert (
        plans.examination_budget_plan(
            spark, write_edge_case_tables(tmp_path, empty=["filings"])
        ).collect()
        == []
    )


def test_frontier_bounds_optimum_at_every_budget(spark, many_partitions):
    rows = [
        item
        for period, count in enumerate([1, 7, 400])
        for item in _make_items(period, count, 60, 0)
    ]
    df = stage_as_parquet(spark.createDataFrame(rows, ITEMS_SCHEMA))
    shares = [0, 0.01, 0.1, 0.1, 0.35, 0.6, 1]
    frontier = to_sorted_pandas(
        budget_frontier(df, "period", "stname", "cert", 2, shares),
        "period",
        "budget_share",
    )
    for period, items in to_sorted_pandas(df, "cert").groupby("period"):
        period_frontier = frontier[frontier.period == period]
        assert list(period_frontier.budget) == [
            -(-_total_cost(items) * percent // 100)
            for percent in (0, 1, 10, 35, 60, 100)
        ]
        for row in period_frontier.itertuples():
            optimum, optimum_with_extra = (
                _best_benefit(items.assign(budget=row.budget + extra_budget))
                for extra_budget in (0, 10)
            )
            assert (
                row.spent <= row.budget
                and row.benefit <= _best_benefit(items.assign(budget=row.spent)) + 1e-9
            )
            assert (
                optimum - 1e-9
                <= row.benefit_bound
                <= row.benefit + 6 * row.unit_price + 1e-9
            )
            assert optimum_with_extra <= row.benefit_bound + 10 * row.unit_price + 1e-9
        beneficial = items[items.benefit > 0]
        assert (row.spent, row.n_picked, row.n_groups) == (
            _total_cost(beneficial),
            len(beneficial),
            beneficial.stname.nunique(),
        )
        assert (
            period_frontier.unit_price.is_monotonic_decreasing and row.unit_price == 0
        )


def test_examination_frontier_bounds_plan_benefit(spark, odd_tables):
    plan = to_sorted_pandas(plans.examination_budget_plan(spark, odd_tables), "repdte")
    plan["benefit"] *= plan.picked
    quarters = plan.groupby("repdte").agg({"budget": "max", "benefit": "sum"})
    frontier = to_sorted_pandas(
        plans.examination_budget_frontier(spark, odd_tables), "repdte", "budget_share"
    )
    frontier_10pct = frontier[frontier.budget_share == 0.1]
    plan_benefit = quarters.benefit.to_numpy()
    assert (
        list(frontier_10pct.budget) == list(quarters.budget)
        and frontier.recall.dropna().between(0, 1).all()
    )
    assert (frontier_10pct.benefit <= plan_benefit * (1 + 1e-6)).all() and (
        plan_benefit <= frontier_10pct.benefit_bound * (1 + 1e-6)
    ).all()


def test_empty_input_returns_empty_frontier(spark):
    assert budget_frontier(
        spark.createDataFrame([], ITEMS_SCHEMA).limit(0),
        "period",
        "stname",
        "cert",
        2,
        [0.5],
    ).isEmpty()
