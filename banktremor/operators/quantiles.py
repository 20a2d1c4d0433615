"""Exact and approximate column quantiles, computed without moving a whole column to one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from banktremor.operators.reshaping import unpivot_metrics

# A quantile sketch has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
MAX_MEDIAN_CANDIDATES = 500_000

_GRID_STEPS = 1_000
_MAX_BRACKET_WIDTH = 5 / _GRID_STEPS

Bracket = tuple[float, float]


def exact_medians(
    df: DataFrame,
    columns: Sequence[Column],
    max_candidates: int = MAX_MEDIAN_CANDIDATES,
    n_rows: int | None = None,
) -> list[float | None]:
    """Return the exact median of each column's non-null values, or None if there are none.

    Spark's ``median`` buffers every distinct value in one task. To limit memory use, quantile sketches first
    narrow a bracket around each median, about 200-fold per pass, until it has at most ``max_candidates`` values.
    Clamping a column to its bracket preserves the median and reduces cardinality. No pass shuffles input rows.
    Pass ``n_rows``, if known, to skip the count.
    """
    if not columns:
        return []
    value_array = F.array(*[column.cast("double") for column in columns])
    long_df = df.select(F.posexplode(value_array).alias("series", "value")).dropna()
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    in_bracket = (value > low) & (value < high)
    brackets = [(-math.inf, math.inf)] * len(columns)

    n_candidates = df.count() if n_rows is None else n_rows
    while n_candidates > max_candidates:
        probabilities = [step / _GRID_STEPS for step in range(_GRID_STEPS + 1)]
        sketches = (
            _with_brackets(long_df, brackets)
            .groupBy("series")
            .agg(
                F.count("*").alias("total"),
                F.count_if(value <= low).alias("below"),
                F.count_if(in_bracket).alias("inside"),
                F.percentile_approx(
                    F.when(in_bracket, value), probabilities, SKETCH_ACCURACY
                ).alias("grid"),
            )
            .filter(F.col("inside") > 0)
            .collect()
        )
        for sketch in sketches:
            brackets[sketch.series] = _narrow_bracket(brackets[sketch.series], sketch)
        n_candidates = (
            max((sketch.inside for sketch in sketches), default=0) * _MAX_BRACKET_WIDTH
        )
        long_df = _with_brackets(long_df, brackets).withColumn(
            "value", F.least(F.greatest(value, low), high)
        )

    medians = dict(long_df.groupBy("series").agg(F.median("value")).collect())
    return [medians.get(series) for series in range(len(columns))]


def _with_brackets(long_df: DataFrame, brackets: Sequence[Bracket]) -> DataFrame:
    lower_bound, upper_bound = (
        F.lit(list(bounds))[F.col("series")] for bounds in zip(*brackets)
    )
    return long_df.withColumns({"low": lower_bound, "high": upper_bound})


def _narrow_bracket(bracket: Bracket, sketch: Row) -> Bracket:
    """Narrow the bracket to the grid points around the two median ranks, padded by one step for sketch error."""
    lower_rank = (sketch.total + 1) // 2 - sketch.below
    upper_rank = sketch.total // 2 + 1 - sketch.below
    lower_idx = math.floor(lower_rank * _GRID_STEPS / sketch.inside) - 1
    upper_idx = math.ceil(upper_rank * _GRID_STEPS / sketch.inside) + 1
    return (
        sketch.grid[min(lower_idx, _GRID_STEPS)] if lower_idx >= 0 else bracket[0],
        sketch.grid[max(upper_idx, 0)] if upper_idx <= _GRID_STEPS else bracket[1],
    )


def sketch_quantiles(
    df: DataFrame, features: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Approximate each percentile ``pct`` of each feature in one pass. Each ``estimate`` is an observed value."""
    long_df = unpivot_metrics(df, [], features, "feature", list_all=True)
    sketches = long_df.groupBy("feature").agg(
        F.count("value").alias("n_values"),
        F.percentile_approx(
            "value", [pct / 100 for pct in percents], SKETCH_ACCURACY
        ).alias("estimates"),
    )
    return sketches.select(
        "*", F.posexplode(F.lit(list(percents))).alias("position", "pct")
    ).select(
        "feature", "pct", "n_values", F.get("estimates", "position").alias("estimate")
    )
