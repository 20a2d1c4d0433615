"""Level shift detection across many series, by penalised segmentation with PELT (Killick, Fearnhead and Eckley 2012).

The search is exact and runs as a single fold over each series, inside the JVM. The accumulator holds the
*candidates*: possible start positions of the last segment, each with its optimal preceding change points. Splitting
never increases the squared error, so a candidate whose cost exceeds the minimum by more than one penalty can never
become optimal and is pruned.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative tolerance for tied costs. Its square, scaled by the weighted sum of squared values, is the absolute one.
_TIE = 1e-12


def detect_level_shifts(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value: str,
    weight: str,
    variance: float,
) -> DataFrame:
    """Return one row per change point, with ``by``, the next row's ``order``, ``level_before`` and ``level_after``.

    Each input row is the mean ``value`` of ``weight`` observations, each with the given ``variance``. A segment's
    level is its weighted mean. The segmentation minimises the weighted squared error plus the Schwarz (BIC) penalty,
    ``2 * variance * ln(N)`` per change point for ``N`` observations. Ties favour fewer change points, then earlier
    ones. Rows without a value or a positive weight are dropped. Each series is collected into a single array, so it
    should have one row per period.
    """
    point = F.struct(
        *order,
        F.col(value).cast("double").alias("value"),
        F.col(weight).cast("double").alias("weight")
    )
    series = (
        df.filter(F.isnotnull(value) & (F.col(weight) > 0))
        .groupBy(*by)
        .agg(
            F.sort_array(F.collect_list(point)).alias("points"),
            (2 * variance * F.greatest(F.ln(F.sum(weight)), F.lit(0.0))).alias(
                "penalty"
            ),
            (_TIE**2 * F.sum(F.col(weight) * F.col(value) ** 2)).alias("noise"),
        )
    )
    points = F.col("points")
    bounds = F.col("bounds")
    index = F.col("number")
    change_points = (
        series.withColumn(
            "bounds", _segment_bounds(points, F.col("penalty"), F.col("noise"))
        )
        .select(*by, points, bounds, F.posexplode_outer(bounds).alias("number", "cut"))
        .filter(index.between(1, F.size(bounds) - 2))
    )

    def segment_mean(segment: Column) -> Column:
        segment_points = F.slice(
            points, bounds[segment] + 1, bounds[segment + 1] - bounds[segment]
        )
        return F.aggregate(
            segment_points, _segment_candidate(F.lit(0.0), bounds), _extended
        )["level"]

    order_columns = [points[F.col("cut")][name].alias(name) for name in order]
    return change_points.select(
        *by,
        *order_columns,
        segment_mean(index - 1).alias("level_before"),
        segment_mean(index).alias("level_after")
    )


def _segment_candidate(
    cost: Column,
    bounds: Column,
    weight: Column | float = 0.0,
    level: Column | float = 0.0,
) -> Column:
    fields = {
        "cost": cost,
        "bounds": bounds,
        "weight": F.lit(weight),
        "level": F.lit(level),
    }
    return F.struct(*[field.alias(name) for name, field in fields.items()])


def _extended(opening: Column, point: Column) -> Column:
    """Add a point to the last segment of the candidate ``opening``, using the incremental update of West (1979)."""
    weight = opening["weight"] + point["weight"]
    delta = point["value"] - opening["level"]
    mean_update = delta * (point["weight"] / weight)
    cost = opening["cost"] + opening["weight"] * delta * mean_update
    return _segment_candidate(
        cost, opening["bounds"], weight, opening["level"] + mean_update
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def _segment_bounds(points: Column, penalty: Column, abs_tolerance: Column) -> Column:
    """Return the start index of each optimal segment, followed by the number of points."""

    def update_candidates(candidates: Column, min_cost: Column, end: Column) -> Column:
        tie_threshold = min_cost + _TIE * (min_cost + penalty) + abs_tolerance
        best_bounds = F.filter(
            candidates, lambda opening: opening["cost"] <= tie_threshold
        )["bounds"]
        simplest = F.array_min(
            F.transform(
                best_bounds,
                lambda bounds: F.struct(F.size(bounds), bounds.alias("bounds")),
            )
        )
        retained = F.filter(
            candidates, lambda opening: opening["cost"] <= tie_threshold + penalty
        )
        return F.concat(
            retained,
            F.array(
                _segment_candidate(
                    min_cost + penalty, F.concat(simplest["bounds"], F.array(end))
                )
            ),
        )

    def add_point(candidates: Column, end: Column) -> Column:
        return _evaluate_once(
            F.transform(
                candidates, lambda opening: _extended(opening, points[end - 1])
            ),
            lambda extended: _evaluate_once(
                F.array_min(extended["cost"]),
                lambda min_cost: update_candidates(extended, min_cost, end),
            ),
        )

    initial = F.array(_segment_candidate(F.lit(0.0), F.array(F.lit(0))))
    return F.element_at(
        F.aggregate(F.sequence(F.lit(1), F.size(points)), initial, add_point), -1
    )["bounds"]
