"""Test connected components and spatial autocorrelation statistics against brute-force results."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from banktremor import plans
from banktremor.operators.autocorrelation import (
    global_moran,
    local_moran,
    local_significance,
)
from banktremor.operators.clusters import connected_components
from tests.comparing import assert_close, to_sorted_pandas, rows_of, run_reference_sql


def _make_adjacency_df(spark, edges):
    return spark.createDataFrame(
        [*edges, *(edge[::-1] for edge in edges)], "geoid long, neighbor_geoid long"
    )


def test_connected_components_of_long_chain_star_and_disjoint_pairs(
    spark, settings, many_partitions
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    chain = np.random.default_rng(0).permutation(1500).tolist()
    edges = [(1, a, b) for a, b in zip(chain, chain[1:])]
    edges += [(2, n, 2**40) for n in range(700)] + [
        (3, n, n + 1) for n in range(0, 100, 2)
    ]
    result = to_sorted_pandas(
        connected_components(
            spark.createDataFrame(edges, "period int, a long, b long"), 150
        ),
        "node",
    )
    components = sorted(
        (period, list(group.node))
        for (period, _), group in result.groupby(["period", "leader"])
    )
    assert components == [
        (1, list(range(1500))),
        (2, [*range(700), 2**40]),
        *[(3, [n, n + 1]) for n in range(0, 100, 2)],
    ]


def test_empty_edge_list_returns_no_components(spark):
    assert (
        connected_components(
            spark.createDataFrame([], "period int, a long, b long")
        ).collect()
        == []
    )


def test_global_moran_in_degenerate_years(spark):
    values_by_year = {
        1: {1: 1.0, 2: 2.0, 3: 4.0},
        2: {1: 0.1, 2: 0.1, 3: 0.1, 4: 0.1},
        3: {1: 1.0, 4: 2.0},
        4: {1: 5.0},
    }
    rows = [
        (geoid, year, x)
        for year, values in values_by_year.items()
        for geoid, x in values.items()
    ]
    triangle_df = _make_adjacency_df(spark, [(1, 2), (2, 3), (1, 3)])
    result = global_moran(
        spark.createDataFrame(rows, "geoid long, year int, x double"), triangle_df, "x"
    )
    assert rows_of(result) == [
        (1, 3, 6, pytest.approx(-0.5), -0.5, None),
        (2, 4, 6, None, None, None),
        (3, 2, 0, None, None, None),
        (4, 1, 0, None, None, None),
    ]


def test_constant_values_have_no_hot_spots(spark):
    moran_df = local_moran(
        spark.range(9).selectExpr("id AS geoid", "0.1d AS x"),
        _make_adjacency_df(spark, [(1, 2)]),
        "x",
    )
    assert set(rows_of(moran_df, "z", "spatial_lag", "quadrant")) == {
        (None, None, None)
    }
    assert local_significance(moran_df, draws=10).collect() == []


def test_local_significance_matches_exact_permutation_test_on_small_graph(spark):
    values = [40.0, 1.0, 1.0, 0.0, 0.0, 2.0, 3.0]
    edges = [(0, 1), (0, 2), (0, 3), (3, 4), *[(6, n) for n in range(6)]]
    moran_df = local_moran(
        spark.createDataFrame(enumerate(values), "geoid long, x double"),
        _make_adjacency_df(spark, edges),
        "x",
    )
    expected = []
    for geoid in range(7):
        neighbor_values = [values[a + b - geoid] for a, b in edges if geoid in (a, b)]
        samples = combinations(
            values[:geoid] + values[geoid + 1 :], len(neighbor_values)
        )
        expected.append(
            {
                "geoid": geoid,
                "p_upper": np.mean(
                    [sum(sample) >= sum(neighbor_values) for sample in samples]
                ),
            }
        )
    result = local_significance(moran_df)
    assert_close(result, pd.DataFrame(expected), ["geoid"], atol=0.025)
    assert rows_of(result, "geoid", "p_upper") == rows_of(
        local_significance(moran_df.repartition(3)), "geoid", "p_upper"
    )


def test_local_significance_matches_independent_permutations_per_area(spark, tables):
    moran_stats = run_reference_sql(tables, "local_moran_hot_spots")
    rng = np.random.default_rng(0)
    expected = moran_stats.dropna(subset="spatial_lag")[
        ["geoid", "n_neighbors", "local_i"]
    ]
    for area in moran_stats.dropna(subset="spatial_lag").itertuples():
        samples = rng.permuted(
            np.tile(moran_stats.z.drop(area.Index), (4000, 1)), axis=1
        )[:, : area.n_neighbors]
        expected.loc[area.Index, "p_upper"] = (
            samples.mean(axis=1) >= area.spatial_lag - 1e-10
        ).mean()
    result = to_sorted_pandas(plans.local_moran_significance(spark, tables), "geoid")
    assert_close(result, expected, ["geoid"], atol=0.05)
    assert list(result.is_significant) == list(
        np.minimum(result.p_upper, 1 - result.p_upper) < 0.025
    )
