"""Spatial autocorrelation: global Moran's I (Moran 1950) and local Moran's I (Anselin 1995).

``units`` has a ``geoid`` and a non-null value. ``adjacency`` lists each pair of neighbours in both directions.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banktremor.functions.statistics import sum_of_squares, has_variation
from banktremor.operators.joins import broadcast_join_by_period, lookup
from banktremor.operators.ranking import with_running_totals, with_rank
from banktremor.workspace import materialize

SIGNIFICANCE_LEVEL = 0.025
DRAWS = 5_000
MIN_TESTED_UNITS = 10

# Floating-point tolerance, so that sums differing only in summation order count as ties.
_TIE_TOLERANCE = 1e-9


def _with_neighbors(
    units: DataFrame, adjacency: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add each unit's neighbour count and the sum of its neighbours' ``z``."""
    edge_scores = lookup(
        adjacency.select("geoid", "neighbor_geoid"),
        units.select("geoid", *by, "z"),
        ["geoid"],
        "inner",
    )
    neighbor_stats = edge_scores.groupBy(
        F.col("neighbor_geoid").alias("geoid"), *by
    ).agg(F.count("*").alias("n_neighbors"), F.sum("z").alias("neighbor_total"))
    return units.join(neighbor_stats, ["geoid", *by], "left").fillna({"n_neighbors": 0})


def global_moran(
    units: DataFrame, adjacency: DataFrame, value: str, period: str = "year"
) -> DataFrame:
    """Compute Moran's I per period with binary weights, its expected value, and its z-score under normality."""
    units = materialize(units.select("geoid", period, value))
    period_stats = units.groupBy(period).agg(
        F.avg(value).alias("mean"), sum_of_squares(value).alias("squares")
    )
    centered = broadcast_join_by_period(units, period_stats, period).withColumn(
        "z", F.col(value) - F.col("mean")
    )
    sums = (
        _with_neighbors(centered, adjacency, [period])
        .groupBy(period)
        .agg(
            F.count("*").alias("n_areas"),
            F.sum("n_neighbors").alias("n_links"),
            F.sum(F.col("n_neighbors") ** 2).alias("squared_degrees"),
            F.sum(F.col("z") * F.col("neighbor_total")).alias("products"),
            F.max("squares").alias("squares"),
        )
    )
    n = F.col("n_areas").cast("double")
    n_links = F.col("n_links").cast("double")
    is_defined = (n_links > 0) & (F.col("squares") > 0)
    moran = n / n_links * F.col("products") / F.col("squares")
    expected = -1 / (n - 1)
    second_moment = (
        2 * n_links * n**2 - 4 * n * F.col("squared_degrees") + 3 * n_links**2
    ) / ((n**2 - 1) * n_links**2)
    z_score = F.try_divide(moran - expected, F.sqrt(second_moment - expected**2))
    return sums.select(
        period,
        "n_areas",
        "n_links",
        F.when(is_defined, moran).alias("moran_i"),
        F.when(is_defined, expected).alias("expected_i"),
        F.when(is_defined & (n_links < n * (n - 1)), z_score).alias("z_score"),
    )


def neighbor_spillover(units: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Compute the ``bad_year_f1`` rate by a unit's own ``bad_year`` and the share of its neighbours with a bad year."""
    units = materialize(
        units.select("geoid", "year", F.col("bad_year").alias("z"), "bad_year_f1")
    )
    share = F.try_divide("neighbor_total", "n_neighbors")
    exposure = (
        F.when(share == 0, "none")
        .when(share <= 0.5, "some")
        .when(share > 0.5, "most")
        .otherwise("isolated")
    )
    return (
        _with_neighbors(units, adjacency, ["year"])
        .dropna(subset="bad_year_f1")
        .groupBy(F.col("z").alias("bad_year"), exposure.alias("bad_neighbors"))
        .agg(
            F.count("*").alias("n_observations"),
            F.avg("bad_year_f1").alias("next_bad_rate"),
        )
    )


def local_moran(units: DataFrame, adjacency: DataFrame, value: str) -> DataFrame:
    """Compute each unit's z-score, spatial lag (mean neighbour z-score) and ``quadrant``, where 'HH' is a hot spot."""
    units = materialize(units.select("geoid", value))
    mean, stddev = units.select(
        F.avg(value), F.when(has_variation(value), F.stddev_pop(value))
    ).first()
    scored = units.withColumn("z", F.try_divide(F.col(value) - mean, F.lit(stddev)))
    lag = F.try_divide("neighbor_total", "n_neighbors")
    quadrant_codes = [
        F.when(score > 0, "H").when(score <= 0, "L") for score in (F.col("z"), lag)
    ]
    return _with_neighbors(scored, adjacency).select(
        "geoid",
        value,
        "z",
        "n_neighbors",
        lag.alias("spatial_lag"),
        (F.col("z") * lag).alias("local_i"),
        F.concat(*quadrant_codes).alias("quadrant"),
    )


def equal_weight_moran(units: DataFrame, edges: DataFrame, value: str) -> DataFrame:
    """Compute global and local Moran's I over directed ``edges``, where every unit has the same out-degree.

    ``lag_score`` standardises a unit's ``spatial_lag`` against neighbours sampled without replacement from all other
    units, and is null if their values are all equal. ``moran_z`` standardises ``moran_i`` against independent normal
    values (Cliff and Ord 1981). Both need at least ten units and a graph that is not complete. If the value is
    constant, all statistics are null. Both inputs are read several times, so they should be materialised.
    """
    x = F.col(value)
    z = F.col("z")
    lag = F.col("spatial_lag")
    aggs = (
        F.count("*"),
        F.avg(x),
        F.when(has_variation(x), F.stddev_pop(x)),
        F.min(x),
        F.max(x),
    )
    n, mean, stddev, min_value, max_value = units.select(*aggs).first()
    n_at_min, n_at_max = units.select(
        F.count_if(x == min_value), F.count_if(x == max_value)
    ).first()
    scored = units.select(
        "geoid", value, F.try_divide(x - mean, F.lit(stddev)).alias("z")
    )
    edge_scores = lookup(
        edges,
        scored.select(F.col("geoid").alias("neighbor_geoid"), z),
        ["neighbor_geoid"],
        "inner",
    )
    lags = edge_scores.groupBy("geoid").agg(
        F.avg(z).alias("spatial_lag"), F.count("*").alias("k")
    )
    local_stats = materialize(
        scored.join(lags, "geoid", "left").withColumn("local_i", z * lag)
    )
    moran, k = local_stats.select(F.avg("local_i"), F.max("k")).first()

    lag_score = moran_z = F.lit(None)
    if n >= MIN_TESTED_UNITS and moran is not None and k < n - 1:
        others_mean = -z / (n - 1)
        lag_variance = ((n - z * z) / (n - 1) - others_mean**2) * (
            (n - 1 - k) / (k * (n - 2))
        )
        others_equal = (
            F.when(x == min_value, n_at_max)
            .when(x == max_value, n_at_min)
            .eqNullSafe(n - 1)
        )
        lag_score = F.when(
            ~others_equal & (lag_variance > 0),
            (lag - others_mean) / F.sqrt(lag_variance),
        )
        moran_z = F.lit((moran + 1 / (n - 1)) / math.sqrt(_moran_variance(edges, n, k)))
    statistics = {"lag_score": lag_score, "moran_i": F.lit(moran), "moran_z": moran_z}
    return local_stats.drop("k").withColumns(
        {name: column.cast("double") for name, column in statistics.items()}
    )


def _moran_variance(edges: DataFrame, n: int, k: int) -> float:
    """Compute the variance of Moran's I under normality from the reciprocal pair count and the units' in-degrees."""
    endpoints = F.least("geoid", "neighbor_geoid"), F.greatest(
        "geoid", "neighbor_geoid"
    )
    n_reciprocal = edges.groupBy(*endpoints).count().filter(F.col("count") > 1).count()
    squared_in_degrees = (
        edges.groupBy("neighbor_geoid")
        .count()
        .select(F.sum(F.col("count") ** 2))
        .first()[0]
    )
    pair_sum = (n * k + 2 * n_reciprocal) / k**2
    unit_sum = 3 * n + squared_in_degrees / k**2
    return (pair_sum - unit_sum / n + 3) / (n**2 - 1) - 1 / (n - 1) ** 2


def local_significance(
    local_stats: DataFrame, draws: int = DRAWS, seed: int = 0
) -> DataFrame:
    """Run a permutation test on ``local_moran`` output, estimating how often random neighbours score at least as high.

    All units share the same random draws, so the cost scales with units plus draws rather than their
    product. The first ``k`` units of a draw serve as ``k`` random neighbours. If the tested unit is among
    them, it is replaced by the next one, which makes each draw an exact sample of the other units.
    """
    threshold = F.col("spatial_lag") * F.col("n_neighbors") - _TIE_TOLERANCE
    units = materialize(
        with_rank(local_stats.withColumn("target", threshold), ["geoid"])
    )
    samples = materialize(_sample_units(units, draws, seed))
    testable_units = units.filter(F.isnotnull("target"))

    simulated = samples.select(
        F.col("k").alias("n_neighbors"), "total", F.lit(1).alias("is_draw")
    )
    observed = testable_units.select(
        "geoid", "n_neighbors", "local_i", F.col("target").alias("total")
    )
    cumulative = with_running_totals(
        observed.withColumn("is_draw", F.lit(0)).unionByName(
            simulated, allowMissingColumns=True
        ),
        ["n_neighbors"],
        [F.desc("total"), F.desc("is_draw"), "geoid"],
        {"as_high": F.col("is_draw")},
    )
    tail_counts = cumulative.filter(F.col("is_draw") == 0).join(
        _self_draw_corrections(samples), "geoid", "left"
    )
    p_upper = (F.col("as_high") + F.coalesce("correction", F.lit(0))) / draws
    p_value = F.least(p_upper, 1 - p_upper)
    return tail_counts.select(
        "geoid",
        "n_neighbors",
        "local_i",
        p_upper.alias("p_upper"),
        p_value.alias("p_value"),
        (p_value < SIGNIFICANCE_LEVEL).alias("is_significant"),
    )


def _sample_units(units: DataFrame, draws: int, seed: int) -> DataFrame:
    """Sample units without replacement for each ``draw``, with their position ``k`` and running ``total`` of ``z``."""
    n_units, max_neighbors = units.select(F.count("*"), F.max("n_neighbors")).first()
    length = min(n_units, (max_neighbors or 0) + 1)

    def sample_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for draw in batch["id"].to_pylist():
                ranks = (
                    np.random.default_rng([seed, draw]).choice(
                        n_units, length, replace=False
                    )
                    + 1
                )
                yield pa.record_batch(
                    {
                        "draw": np.full(length, draw),
                        "k": np.arange(1, length + 1),
                        "rank_no": ranks,
                    }
                )

    sampled_ranks = units.sparkSession.range(draws).mapInArrow(
        sample_ranks, "draw long, k long, rank_no long"
    )
    samples = sampled_ranks.join(
        units.select("rank_no", "geoid", "z", "n_neighbors", "target"), "rank_no"
    )
    return samples.withColumn(
        "total", F.sum("z").over(Window.partitionBy("draw").orderBy("k"))
    )


def _self_draw_corrections(samples: DataFrame) -> DataFrame:
    """Return the change in each unit's upper-tail count after replacing the unit in the draws that include it."""
    next_total = F.lead("total").over(Window.partitionBy("draw").orderBy("k"))
    totals = samples.select(
        "draw", F.col("k").alias("n_neighbors"), "total", next_total.alias("next_total")
    )
    self_draws = (
        samples.filter(F.col("k") <= F.col("n_neighbors"))
        .drop("total")
        .join(totals, ["draw", "n_neighbors"])
    )
    in_tail_before = (F.col("total") >= F.col("target")).cast("int")
    in_tail_after = (F.col("next_total") - F.col("z") >= F.col("target")).cast("int")
    return self_draws.groupBy("geoid").agg(
        F.sum(in_tail_after - in_tail_before).alias("correction")
    )
