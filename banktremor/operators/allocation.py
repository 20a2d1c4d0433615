"""Budget allocation across groups of items: the knapsack problem with a setup cost for each group used.

1. **Greedy phase.** At a given shadow price per unit of budget, a group is opened once its best items together cover
   their costs and the setup cost, and each further item must cover its own cost. A period's items are ranked by the
   highest price at which they are selected. Following that ranking until the budget runs out gives the Lagrangian
   upper bound, with a gap smaller than one item's cost plus setup, valued at the last price.
2. **Exact phase.** The greedy phase leaves a reserve, which is allocated by dynamic programming over all remaining
   items. This can only improve the result. The solution is therefore optimal for a budget no larger than the
   reserve, and within the tolerance for a larger one.

The exact phase is a tree reduction. Each hash bucket holds whole groups and emits only the items it would select for
some capacity up to the reserve, which preserves the optimum. Neither a period nor a huge group has to fit in one task.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.operators.joins import broadcast_join_by_period, lookup
from banktremor.operators.ranking import with_running_totals, top_k
from banktremor.workspace import stage_as_parquet

TOLERANCE = 0.01
ITEMS_PER_BUCKET = 8_192

_BUCKETS_PER_MERGE = 8


def allocate_budget(
    items: DataFrame,
    period: str,
    group: str,
    key: str,
    setup_cost: int,
    tolerance: float = TOLERANCE,
    heat_items: int = ITEMS_PER_BUCKET,
) -> DataFrame:
    """Flag as ``picked`` a set of items that fits each period's budget, with an optimality gap within ``tolerance``.

    Items need a ``benefit``, a positive integer ``cost``, their period's integer ``budget`` and a ``key`` that is
    unique within the period, all non-null. Only items with a positive benefit are picked. ``bound_part`` sums, per
    period, to an upper bound on the benefit. ``items`` is read several times, so it should be materialised.
    """
    benefit = F.col("benefit")
    cost = F.col("cost")
    charge = F.col("_charge")
    spent = F.col("_spent")
    max_charge = setup_cost + (items.select(F.max(cost)).first()[0] or 0)
    reserve = math.ceil(max_charge / tolerance)

    ranked = _rank_by_price(items, period, group, key, setup_cost)
    ranked = stage_as_parquet(
        ranked.withColumn("_sure", (spent <= F.col("budget") - reserve) & (benefit > 0))
    )

    capacity = F.max("budget") - F.coalesce(
        F.max(F.when(F.col("_sure"), spent)), F.lit(0)
    )
    open_groups = ranked.filter(F.col("_sure") & (charge > cost)).select(
        period, group, F.lit(0).alias("setup")
    )
    remaining = ranked.filter(~F.col("_sure") & (benefit > 0)).select(
        period, group, key, benefit, cost
    )
    remaining = top_k(
        remaining, [benefit.desc(), key], reserve + max_charge, [period, group, "cost"]
    )
    remaining = broadcast_join_by_period(
        remaining, ranked.groupBy(period).agg(capacity.alias("room")), period
    )
    remaining = lookup(
        remaining.filter(F.col("rank_no") * cost <= F.col("room")),
        open_groups,
        [period, group],
    )
    setup = F.coalesce("setup", F.lit(setup_cost))
    candidates = remaining.select(period, group, key, benefit, cost, setup, "room")
    selected = _solve_knapsack(
        candidates.toDF("period", "group", "key", "benefit", "cost", "setup", "room"),
        heat_items,
    )

    flagged = lookup(
        ranked,
        selected.select("period", "key", F.lit(True)).toDF(period, key, "_won"),
        [period, key],
    )
    return flagged.select(
        *items.columns,
        F.coalesce("_won", "_sure").alias("picked"),
        _fractional_benefit().alias("bound_part"),
    )


def budget_frontier(
    items: DataFrame,
    period: str,
    group: str,
    key: str,
    setup_cost: int,
    shares: Sequence[float],
    amount_cols: Sequence[str] = (),
) -> DataFrame:
    """Summarise the greedy allocation for each ``budget_share`` of a period's total cost, rounded up to ``budget``.

    The ranking does not depend on the budget, so it is computed once and reused. Each allocation reports ``spent``,
    ``n_picked``, ``n_groups``, ``benefit``, and a ``<name>_share`` for the benefit and each of ``amount_cols``.
    ``benefit_bound`` is an upper bound for any allocation and grows by at most ``unit_price`` per extra unit of budget.
    The gap to the bound is at most that price times the sum of the maximum item cost and the setup cost. ``items`` has
    the same requirements as in ``allocate_budget``, but needs no ``budget`` column.
    """
    if not shares or not all(0 <= share <= 1 for share in shares):
        raise ValueError("Give at least one budget share, each from 0 to 1")
    items = items.select(period, group, key, "benefit", "cost", *amount_cols)
    ranked = stage_as_parquet(_rank_by_price(items, period, group, key, setup_cost))
    spent = F.col("_spent")
    budgets = {
        float(share): F.ceil(F.max(spent) * F.lit(Decimal(str(share)))).cast("bigint")
        for share in shares
    }
    options = [
        F.struct(F.lit(share).alias("budget_share"), expr.alias("budget"))
        for share, expr in budgets.items()
    ]
    with_budgets = broadcast_join_by_period(
        ranked, ranked.groupBy(period).agg(F.array(*options).alias("_options")), period
    )
    is_picked = (spent <= F.col("budget")) & (F.col("benefit") > 0)

    def sum_picked(name: str) -> Column:
        return F.coalesce(F.sum(F.when(is_picked, F.col(name))), F.lit(0))

    metrics = {
        "spent": sum_picked("_charge"),
        "n_picked": F.count_if(is_picked),
        "n_groups": F.count_if(is_picked & (F.col("_cost") == F.col("cost"))),
        "benefit": sum_picked("benefit"),
        "benefit_bound": F.sum(_fractional_benefit()),
        "unit_price": F.max(
            F.when(spent > F.col("budget"), F.col("_price")).otherwise(0.0)
        ),
        **{
            f"{name}_share": F.try_divide(sum_picked(name), F.sum(name))
            for name in ("benefit", *amount_cols)
        },
    }
    by_budget = with_budgets.select("*", F.inline("_options")).groupBy(
        period, "budget_share", "budget"
    )
    return by_budget.agg(*[expr.alias(name) for name, expr in metrics.items()])


def _rank_by_price(
    items: DataFrame, period: str, group: str, key: str, setup_cost: int
) -> DataFrame:
    """Add each item's ``_price``, its ``_charge`` including any setup cost, and the running total ``_spent`` by rank."""
    benefit = F.col("benefit")
    cost = F.col("cost")
    charge = F.col("_charge")
    with_ratio = items.withColumn("_rate", benefit / cost)
    sums = {"_benefit": benefit, "_cost": cost}
    cumulative = stage_as_parquet(
        with_running_totals(with_ratio, [period, group], [F.desc("_rate"), key], sums)
    )
    entry_price = F.max(F.col("_benefit") / (F.col("_cost") + setup_cost)).alias(
        "_entry"
    )
    priced = lookup(
        cumulative, cumulative.groupBy(period, group).agg(entry_price), [period, group]
    ).withColumns(
        {
            "_price": F.greatest(F.least("_rate", "_entry"), F.lit(0.0)),
            "_charge": cost + F.when(F.col("_cost") == cost, setup_cost).otherwise(0),
        }
    )
    return with_running_totals(
        stage_as_parquet(priced),
        [period],
        [F.desc("_price"), group, "_cost"],
        {"_spent": charge},
    )


def _fractional_benefit() -> Column:
    """Return a ranked item's price times the part of its charge that fits in the remaining budget."""
    charge = F.col("_charge")
    return F.col("_price") * F.greatest(
        F.least(F.col("budget") - F.col("_spent") + charge, charge), F.lit(0)
    )


def _solve_knapsack(candidates: DataFrame, heat_items: int) -> DataFrame:
    """Select optimal items for each period's capacity (``room``), starting from buckets of about ``heat_items`` rows."""
    candidates = stage_as_parquet(candidates)
    max_period_size = (
        candidates.groupBy("period").count().select(F.max("count")).first()[0]
    )
    n_buckets = math.ceil((max_period_size or 1) / heat_items)
    while n_buckets > 1:
        candidates = stage_as_parquet(_solve_buckets(candidates, n_buckets))
        n_buckets = math.ceil(n_buckets / _BUCKETS_PER_MERGE)
    return _solve_buckets(candidates, 1)


def _solve_buckets(candidates: DataFrame, n_buckets: int) -> DataFrame:
    buckets = candidates.groupBy(
        "period", F.pmod(F.xxhash64("group"), F.lit(n_buckets)).alias("heat")
    )
    return buckets.applyInArrow(
        lambda items: _select_optimal_items(items, is_final=n_buckets == 1),
        candidates.schema,
    )


def _select_optimal_items(items: pa.Table, is_final: bool) -> pa.Table:
    """Return the optimal items for the full capacity if ``is_final``, else their union over all capacities up to it."""
    items = items.sort_by([("group", "ascending"), ("key", "ascending")])
    groups, benefits, costs, setup_costs = (
        items[name].to_numpy() for name in ("group", "benefit", "cost", "setup")
    )
    capacity = items["room"][0].as_py()

    def shift_by_cost(values: np.ndarray, cost: int) -> np.ndarray:
        return np.concatenate([np.full(cost, -np.inf), values])[: capacity + 1]

    best, decisions = np.zeros(capacity + 1), []
    take_item = np.zeros((len(items), capacity + 1), bool)
    for group_items in np.split(
        np.arange(len(items)), np.flatnonzero(groups[1:] != groups[:-1]) + 1
    ):
        with_group = shift_by_cost(best, setup_costs[group_items[0]])
        for item in group_items:
            with_item = shift_by_cost(with_group, costs[item]) + benefits[item]
            take_item[item], with_group = with_item > with_group, np.maximum(
                with_item, with_group
            )
        decisions.append((group_items, with_group > best))
        best = np.maximum(with_group, best)

    selected = np.zeros(len(items), bool)
    remaining = np.arange(capacity if is_final else 0, capacity + 1)
    for group_items, take_group in reversed(decisions):
        if (group_mask := take_group[remaining]).any():
            for item in group_items[::-1]:
                item_mask = group_mask & take_item[item, remaining]
                selected[item], remaining = (
                    item_mask.any(),
                    remaining - costs[item] * item_mask,
                )
            remaining = remaining - setup_costs[group_items[0]] * group_mask
    return items.filter(selected)
