"""Spatial cluster detection using the Bernoulli scan statistic (Kulldorff 1997).

Moran's I detects clustering without locating it, and per-unit tests produce false positives on any large map. The
scan locates clusters while correcting for multiple testing. A *circle* is a unit together with its k nearest
neighbours, for varying k. Each circle is scored by the likelihood ratio of a separate case rate against a single
global rate, then compared with the map-wide maximum score in simulations under the null of no clustering.

Simulated cases are drawn by hashing the unit and replicate, so overlapping circles see the same draws in every task.
Among circles of equal size, the one with the most cases scores highest. Each task therefore returns one count per
period, replicate and circle size, regardless of the number of units.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banktremor.operators.bootstrap import hashed_draws
from banktremor.operators.joins import broadcast_join_by_period, lookup
from banktremor.workspace import materialize

SIMULATIONS = 999

_DRAWS_PER_STEP = 1 << 16
_SIMULATION_SCHEMA = (
    "period long, replicate long, n_units long, n_cases long, centre_cases long"
)

# Round scores so that floating-point error does not break ties between scores computed from different counts.
_SCORE_DIGITS = 9


def scan_circles(
    units: DataFrame,
    links: DataFrame,
    case_col: str,
    period_col: str,
    simulations: int = SIMULATIONS,
    seed: int = 0,
) -> DataFrame:
    """Return the highest-scoring circle with an elevated case rate, if any, for each period and centre unit.

    ``units`` has one row per ``geoid`` and period, with ``case_col`` 0 or 1; rows with nulls are dropped. ``links``
    ranks a bounded number of neighbours per unit, as returned by ``nearest_areas``. A circle extends to neighbour
    ``rank_no`` at ``radius_m``; ties go to the smaller circle. ``p_value`` is the probability that any circle in the
    period scores at least this ``log_ratio`` when cases occur independently at the period's rate. ``is_peak`` flags
    circles that share no unit with a higher-scoring one, with ties going to the lower ``geoid``. Peaks never overlap.
    """
    units = units.select(
        "geoid",
        F.col(period_col).alias("period"),
        F.col(case_col).cast("long").alias("case"),
    )
    units = materialize(units.dropna())
    totals = materialize(
        units.groupBy("period").agg(
            F.count("*").alias("all_units"), F.sum("case").alias("all_cases")
        )
    )
    neighborhoods = materialize(
        broadcast_join_by_period(
            _build_neighborhoods(units, links), totals, "period", "inner"
        )
    )

    best_circles = materialize(_find_best_circles(neighborhoods))
    peaks = broadcast_join_by_period(
        _with_peaks(best_circles),
        _simulate_max_scores(neighborhoods, totals, simulations, seed),
        "period",
    )
    n_exceedances = F.size(
        F.filter("maxima", lambda max_score: max_score >= F.col("log_ratio"))
    )
    return peaks.select(
        F.col("period").alias(period_col),
        "geoid",
        "rank_no",
        "radius_m",
        "n_units",
        "n_cases",
        (F.col("n_units") * F.col("all_cases") / F.col("all_units")).alias(
            "expected_cases"
        ),
        "log_ratio",
        ((1 + n_exceedances) / (1 + simulations)).alias("p_value"),
        "is_peak",
    )


def _log_likelihood_ratio() -> Column:
    """Return the circle's Bernoulli log-likelihood ratio, or zero unless its case rate exceeds the global rate."""

    def log_likelihood(n_cases: Column, n_units: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.ln(count / n_units)).otherwise(0.0)
            for count in (n_cases, n_units - n_cases)
        )

    n_cases, n_units, all_cases, all_units = map(
        F.col, ("n_cases", "n_units", "all_cases", "all_units")
    )
    alt_log_likelihood = log_likelihood(n_cases, n_units) + log_likelihood(
        all_cases - n_cases, all_units - n_units
    )
    log_ratio = F.round(
        alt_log_likelihood - log_likelihood(all_cases, all_units), _SCORE_DIGITS
    )
    return F.when(n_cases * all_units > all_cases * n_units, log_ratio).otherwise(0.0)


def _build_neighborhoods(units: DataFrame, links: DataFrame) -> DataFrame:
    """Build ``members`` per period and unit: the unit, then its neighbours present in that period, nearest first."""
    neighbors = lookup(
        links,
        units.withColumnRenamed("geoid", "neighbor_geoid"),
        ["neighbor_geoid"],
        "inner",
    )
    self_links = units.withColumns(
        {
            "rank_no": F.lit(0),
            "neighbor_geoid": F.col("geoid"),
            "distance_m": F.lit(0.0),
        }
    )
    members = F.sort_array(
        F.collect_list(F.struct("rank_no", "neighbor_geoid", "distance_m", "case"))
    )
    neighborhoods = (
        self_links.unionByName(neighbors.select(*self_links.columns))
        .groupBy("period", "geoid")
        .agg(members.alias("members"))
    )
    return neighborhoods.filter(F.col("members")[0]["rank_no"] == 0)


def _find_best_circles(neighborhoods: DataFrame) -> DataFrame:
    """Return the circle with the highest positive score for each period and centre unit.

    Only circles whose outermost unit is a case are evaluated, since adding a non-case cannot raise the score.
    """
    circle_members = F.slice("members", 1, F.col("place") + 1)
    circle_cols = {
        "rank_no": F.col("edge.rank_no"),
        "radius_m": F.col("edge.distance_m"),
        "n_units": F.size(circle_members).cast("long"),
        "n_cases": F.size(F.array_remove(circle_members["case"], 0)).cast("long"),
        "inside": circle_members["neighbor_geoid"],
    }
    centre_window = Window.partitionBy("period", "geoid").orderBy(
        F.desc("log_ratio"), "rank_no"
    )
    return (
        neighborhoods.select("*", F.posexplode("members").alias("place", "edge"))
        .filter(F.col("edge.case") == 1)
        .withColumns(circle_cols)
        .select(
            "period",
            "geoid",
            "all_units",
            "all_cases",
            *circle_cols,
            _log_likelihood_ratio().alias("log_ratio"),
        )
        .filter(F.col("log_ratio") > 0)
        .withColumn("choice", F.row_number().over(centre_window))
        .filter(F.col("choice") == 1)
    )


def _with_peaks(circles: DataFrame) -> DataFrame:
    """Add ``is_peak``, true if the circle is the highest-scoring one for every unit it contains."""
    sort_key = F.struct((-F.col("log_ratio")).alias("weakness"), "geoid").alias("claim")
    memberships = circles.select(
        "period", sort_key, F.explode("inside").alias("member")
    )
    assignments = memberships.groupBy("period", "member").agg(
        F.min("claim")["geoid"].alias("geoid")
    )
    assignment_counts = assignments.groupBy("period", "geoid").agg(
        F.count("*").alias("n_won")
    )
    is_peak = F.col("n_won").eqNullSafe(F.col("n_units"))
    return circles.join(assignment_counts, ["period", "geoid"], "left").withColumn(
        "is_peak", is_peak
    )


def _simulate_max_scores(
    neighborhoods: DataFrame, totals: DataFrame, simulations: int, seed: int
) -> DataFrame:
    """Return ``maxima`` per period: each replicate's maximum score, based on its own simulated case total."""
    member_hashes = F.transform(
        "members",
        lambda member: F.xxhash64(F.lit(seed), "period", member["neighbor_geoid"]),
    )
    rate = F.col("all_cases") / F.col("all_units")
    hashed_df = neighborhoods.filter((rate > 0) & (rate < 1)).select(
        "period", rate.alias("rate"), member_hashes.alias("lots")
    )
    max_counts = (
        hashed_df.mapInArrow(partial(_simulate, simulations), _SIMULATION_SCHEMA)
        .groupBy("period", "replicate", "n_units")
        .agg(
            F.max("n_cases").alias("n_cases"),
            F.sum("centre_cases").alias("centre_cases"),
        )
        .withColumn(
            "all_cases",
            F.sum("centre_cases").over(Window.partitionBy("period", "replicate")),
        )
    )
    by_replicate = broadcast_join_by_period(
        max_counts, totals.drop("all_cases"), "period"
    ).groupBy("period", "replicate")
    return (
        by_replicate.agg(F.max(_log_likelihood_ratio()).alias("best"))
        .groupBy("period")
        .agg(F.collect_list("best").alias("maxima"))
    )


def _simulate(
    simulations: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's maximum simulated case count per period, replicate and circle size.

    Rows for size 1 also report the total cases across the partition's centre units in ``centre_cases``.
    """
    replicates = np.arange(1, simulations + 1)
    chunk_size = max(_DRAWS_PER_STEP // simulations, 1)
    case_stats: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        periods = batch["period"].to_numpy()
        rates = batch["rate"].to_numpy()
        offsets = batch["lots"].offsets.to_numpy()
        member_hashes = batch["lots"].values.to_numpy()
        for period in np.unique(periods).tolist():
            row_indices = np.flatnonzero(periods == period)
            threshold = np.uint64(rates[row_indices[0]] * 2.0**64)
            for centres in np.split(
                row_indices, range(chunk_size, len(row_indices), chunk_size)
            ):
                counts = np.zeros((len(centres), simulations), np.int32)
                sizes = offsets[centres + 1] - offsets[centres]
                for size in range(1, sizes.max() + 1):
                    if not (size_mask := sizes >= size).all():
                        centres = centres[size_mask]
                        counts = counts[size_mask]
                        sizes = sizes[size_mask]
                    counts += (
                        hashed_draws(
                            member_hashes[offsets[centres] + size - 1], replicates
                        )
                        < threshold
                    )
                    max_cases, centre_cases = case_stats.setdefault(
                        (period, size), np.zeros((2, simulations), np.int64)
                    )
                    np.maximum(max_cases, counts.max(axis=0), out=max_cases)
                    centre_cases += counts.sum(axis=0) if size == 1 else 0
    for (period, size), (max_cases, centre_cases) in case_stats.items():
        keys = {
            "period": np.full(simulations, period),
            "replicate": replicates,
            "n_units": np.full(simulations, size),
        }
        yield pa.record_batch(
            {**keys, "n_cases": max_cases, "centre_cases": centre_cases}
        )
