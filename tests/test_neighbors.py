"""Tests for nearest-neighbor search against brute force, and for Moran's I against enumeration and simulation."""

from itertools import combinations

import numpy as np
import pytest

from banktremor.operators import neighbors
from banktremor.operators.autocorrelation import equal_weight_moran
from banktremor.operators.neighbors import nearest_neighbors
from banktremor.workspace import materialize
from tests.comparing import to_sorted_pandas, rows_of

LINKS_SCHEMA = "geoid long, rank_no int, neighbor_geoid long, distance_m double"


def _brute_force_neighbors(points, k):
    points, links = np.reshape(points, (-1, 2)), []
    for i, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = [
            j for j in np.argsort(distances, kind="stable")[: k + 1].tolist() if j != i
        ][:k]
        links += [
            (i, rank, j, float(distances[j])) for rank, j in enumerate(nearest, 1)
        ]
    return links


def _search_neighbors(spark, points, k, *edge_case_rows):
    rows = [(point_id, *map(float, point)) for point_id, point in enumerate(points)]
    df = spark.createDataFrame(
        [*rows, *edge_case_rows], "id long, east double, north double"
    )
    return rows_of(nearest_neighbors(df, k, "id", "east", "north"))


def test_search_is_exact_and_linear_with_clusters_outliers_ties_and_duplicates(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    joined_dfs = []
    original_lookup = neighbors.lookup
    monkeypatch.setattr(
        neighbors,
        "lookup",
        lambda *args: joined_dfs.append(original_lookup(*args)) or joined_dfs[-1],
    )
    lattice = [(x, y) for x in range(-7, 8) for y in range(-7, 8)]
    clustered = rng.normal(3e5, 1e-4, (1_000, 2))
    scattered = rng.uniform(-1e6, 1e6, (700, 2))
    points = rng.permutation(
        [
            *lattice,
            *clustered,
            *scattered,
            *[(2.5, -4e4)] * 1_000,
            (9e6, -9e6),
            (-0.0, 0.0),
        ]
    )
    assert _search_neighbors(
        spark, points, 8, (-1, None, 1.0), (-2, 1.0, np.nan)
    ) == _brute_force_neighbors(points, 8)
    assert sum(
        pairs.count() for pairs in joined_dfs if "to_x" in pairs.columns
    ) < 60 * len(points)


@pytest.mark.parametrize("points", [[], [(0, 0)], [(-5, 1), (4, -1e7), (4, 2)]])
def test_all_other_points_are_neighbors_when_fewer_than_k(spark, points):
    assert _search_neighbors(spark, points, 8) == _brute_force_neighbors(points, 8)


def _compute_moran(spark, values, k):
    links = _brute_force_neighbors(np.random.default_rng(1).random((len(values), 2)), k)
    units = materialize(
        spark.createDataFrame(list(enumerate(values)), "geoid long, share double")
    )
    return (
        to_sorted_pandas(
            equal_weight_moran(
                units, materialize(spark.createDataFrame(links, LINKS_SCHEMA)), "share"
            ),
            "geoid",
        ),
        links,
    )


def test_moran_z_scores_match_neighbor_enumeration_and_normal_simulation(spark):
    result, links = _compute_moran(
        spark, np.random.default_rng(2).random(12).tolist(), 3
    )
    for i, unit in result.iterrows():
        lags = np.mean(list(combinations(result.z.drop(i), 3)), axis=1)
        assert unit.lag_score == pytest.approx(
            (unit.spatial_lag - lags.mean()) / lags.std()
        )
    values = np.random.default_rng(3).normal(size=(12, 200_000))
    z = (values - values.mean(axis=0)) / values.std(axis=0)
    simulated = np.mean([z[i] * z[j] for i, _, j, _ in links], axis=0)
    assert result.moran_z[0] == pytest.approx(
        (result.moran_i[0] - simulated.mean()) / simulated.std(), abs=0.01
    )


def test_moran_returns_nulls_for_constant_values_or_too_few_units(spark):
    def count_non_null(values):
        return (
            _compute_moran(spark, values, 8)[0]
            .drop(columns=["geoid", "share"])
            .count()
            .tolist()
        )

    assert count_non_null([0.1] * 11) == count_non_null([]) == [0] * 6
    assert count_non_null([0.1] * 11 + [0.7]) == [12, 12, 12, 11, 12, 12]
    assert count_non_null([0.1, 0.2, 0.4] * 3) == [9, 9, 9, 0, 9, 0]
