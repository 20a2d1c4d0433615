"""Tests for the spatial scan statistic against brute-force scoring of every circle in every simulation."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from banktremor import plans
from banktremor.operators.bootstrap import hashed_draws
from banktremor.operators.scan import scan_circles
from tests.comparing import assert_close, to_sorted_pandas, run_reference_sql

CIRCLE_COLUMNS = [
    "year",
    "geoid",
    "rank_no",
    "radius_m",
    "n_units",
    "n_cases",
    "expected_cases",
    "log_ratio",
    "is_peak",
]


def _make_grid_links(grid_size, k):
    points = np.indices((grid_size, grid_size)).reshape(2, -1).T
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, 1 : k + 1]
    rows = [
        (i, rank, j, distances[i, j])
        for i, neighbors in enumerate(nearest)
        for rank, j in enumerate(neighbors, 1)
    ]
    return pd.DataFrame(
        rows, columns=["geoid", "rank_no", "neighbor_geoid", "distance_m"]
    )


def _scan(spark, cases, links, simulations):
    years, geoids = np.indices(cases.shape).reshape(2, -1)
    units = pd.DataFrame(
        {"geoid": geoids, "year": years, "bad": cases.ravel().astype(float)}
    )
    dfs = [spark.createDataFrame(pa.Table.from_pandas(pdf)) for pdf in (units, links)]
    return dfs[0], to_sorted_pandas(
        scan_circles(*dfs, "bad", "year", simulations), "year", "geoid"
    )


def _log_likelihood_ratio(inside, outside):
    def log_likelihood(cases):
        return np.log(np.where(cases, cases.mean(), 1 - cases.mean())).sum()

    if not len(outside) or inside.mean() <= outside.mean():
        return 0
    return round(
        log_likelihood(inside)
        + log_likelihood(outside)
        - log_likelihood(np.r_[inside, outside]),
        9,
    )


def _enumerate_circles(geoids, links):
    """Yield each circle's center, outermost neighbor rank, radius and membership mask over `geoids`."""
    for center in geoids:
        inside = np.zeros(len(geoids), bool)
        neighbors = links[links.geoid == center].sort_values("rank_no")
        for rank, member, radius in [
            (0, center, 0.0),
            *zip(neighbors.rank_no, neighbors.neighbor_geoid, neighbors.distance_m),
        ]:
            if member in geoids:
                inside = inside | (geoids == member)
                yield center, rank, radius, inside


def _find_best_circles(units, links):
    rows = []
    for year, year_units in units.groupby("year"):
        cases, best_by_center = year_units.bad.to_numpy(), {}
        for center, rank, radius, inside in _enumerate_circles(
            year_units.geoid.to_numpy(), links
        ):
            if (
                score := _log_likelihood_ratio(cases[inside], cases[~inside])
            ) > best_by_center.get(center, [0])[0]:
                best_by_center[center] = score, rank, radius, inside
        covered = np.zeros(len(year_units), bool)
        for center in sorted(
            best_by_center, key=lambda center: (-best_by_center[center][0], center)
        ):
            score, rank, radius, inside = best_by_center[center]
            counts = inside.sum(), cases[inside].sum(), inside.sum() * cases.mean()
            rows.append(
                (
                    year,
                    center,
                    rank,
                    radius,
                    *counts,
                    score,
                    not (covered & inside).any(),
                )
            )
            covered |= inside
    return pd.DataFrame(rows, columns=CIRCLE_COLUMNS)


def test_detects_injected_cluster_with_missing_values_and_constant_years(
    spark, many_partitions, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    links = _make_grid_links(7, 8)
    rng = np.random.default_rng(0)
    cases = np.vstack([rng.random((2, 49)) < 0.1, np.zeros(49), np.ones(49)])
    cases[0, [24, *links.neighbor_geoid[links.geoid == 24]]], cases[1, ::5] = 1, np.nan
    units, result = _scan(spark, cases, links, 29)
    units = to_sorted_pandas(
        units.withColumn("lot", F.xxhash64(F.lit(0), "year", "geoid")), "geoid"
    ).dropna()
    assert_close(result, _find_best_circles(units, links), ["year", "geoid"])
    clusters = result[result.is_peak & (result.p_value < 0.05)]
    assert clusters[["year", "geoid", "n_cases"]].values.tolist() == [[0, 24, 9]]

    for year, year_result in result.groupby("year"):
        year_units = units[units.year == year]
        circles = [
            inside
            for *_, inside in _enumerate_circles(year_units.geoid.to_numpy(), links)
        ]
        simulated = (
            hashed_draws(year_units.lot.to_numpy(), np.arange(1, 30)).T / 2.0**64
            < year_units.bad.mean()
        )
        maxima = np.array(
            [
                max(
                    _log_likelihood_ratio(sample[inside], sample[~inside])
                    for inside in circles
                )
                for sample in simulated
            ]
        )
        assert list(year_result.p_value) == pytest.approx(
            [(1 + sum(maxima >= score)) / 30 for score in year_result.log_ratio]
        )


def test_false_positive_rate_is_close_to_significance_level(spark):
    cases = np.random.default_rng(1).random((300, 100)) < 0.2
    min_p_values = (
        _scan(spark, cases, _make_grid_links(10, 6), 99)[1]
        .groupby("year")
        .p_value.min()
    )
    assert len(min_p_values) == 300 and 0.04 < (min_p_values <= 0.1).mean() < 0.15


def test_scan_is_empty_when_all_values_are_missing(spark):
    assert _scan(spark, np.full((1, 4), np.nan), _make_grid_links(2, 2), 9)[1].empty


def test_bad_year_scan_matches_brute_force_over_nearest_areas(spark, tables):
    areas = run_reference_sql(tables, "named_boundaries")[["geoid", "name"]].merge(
        run_reference_sql(tables, "area_centroids"), on="geoid"
    )
    panel = (
        run_reference_sql(tables, "labeled_panel")
        .dropna(subset="droa")
        .rename(columns={"stname": "name", "bad_year": "bad"})
    )
    units = areas.dropna(subset="centroid_x").merge(panel[["name", "year", "bad"]])
    expected = _find_best_circles(
        units, run_reference_sql(tables, "area_nearest_neighbors")
    )
    result = to_sorted_pandas(
        plans.bad_year_scan(spark, tables, k=8, simulations=99), "year", "log_ratio"
    )
    assert_close(
        result.drop(columns="p_value").set_axis(CIRCLE_COLUMNS, axis=1),
        expected,
        ["year", "geoid"],
    )
    assert (
        result.p_value.between(0.01, 1).all()
        and (result.groupby("year").p_value.diff().dropna() <= 0).all()
    )
