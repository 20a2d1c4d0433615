"""Check level shift detection against exhaustive segmentation using exact rational arithmetic."""

import math
import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from banktremor import plans
from banktremor.operators.change_points import detect_level_shifts
from banktremor.sources.outputs import Outputs
from tests.comparing import assert_close, shared_tables_dir, to_sorted_pandas, rows_of
from tests.odd_tables import write_edge_case_tables


def _brute_force_change_points(series, variance):
    penalty = Fraction(2 * variance * math.log(sum(weight for _, weight in series)))
    means, costs = {}, {}
    for start, end in combinations(range(len(series) + 1), 2):
        points = [(Fraction(value), weight) for value, weight in series[start:end]]
        means[start, end] = sum(value * weight for value, weight in points) / sum(
            weight for _, weight in points
        )
        costs[start, end] = sum(
            weight * (value - means[start, end]) ** 2 for value, weight in points
        )
    candidates = (
        breakpoints
        for count in range(len(series))
        for breakpoints in combinations(range(1, len(series)), count)
    )
    segmentations = (
        list(pairwise([0, *breakpoints, len(series)])) for breakpoints in candidates
    )
    best = min(
        segmentations,
        key=lambda segments: sum(costs[segment] + penalty for segment in segments),
    )
    return [
        (after[0], float(means[before]), float(means[after]))
        for before, after in pairwise(best)
    ]


@pytest.mark.parametrize("variance", [0.0, 0.7, 3.0])
def test_change_points_are_optimal_and_ties_prefer_fewer_then_earlier(spark, variance):
    rng = random.Random(variance)
    series = [
        [(rng.gauss(0, 3), rng.randint(1, 9)) for _ in range(rng.randint(1, 10))]
        for _ in range(60)
    ]
    series += [
        [(3.0 * rng.randrange(3), 1) for _ in range(rng.randint(2, 8))]
        for _ in range(200)
    ]
    series += [
        [(0.1, weight) for weight in (3, 7, 11, 1)],
        [(0.0, 1), (3.0, 1), (6.0, 1)],
    ]
    rows = [
        (series_id, 2 * idx, *point)
        for series_id, points in enumerate(series)
        for idx, point in enumerate(points)
    ]
    df = spark.createDataFrame(
        [*rows, (0, 1, None, 5), (0, 3, 99.0, 0)], "id int, at int, x double, n int"
    )
    actual = rows_of(detect_level_shifts(df, ["id"], ["at"], "x", "n", variance))
    shifts = [
        (series_id, *shift)
        for series_id, points in enumerate(series)
        for shift in _brute_force_change_points(points, variance)
    ]
    assert actual == [
        (series_id, 2 * idx, pytest.approx(old), pytest.approx(new))
        for series_id, idx, old, new in shifts
    ]


def test_news_shock_profile_contains_means_per_offset(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    windows = to_sorted_pandas(
        plans.news_shock_event_window(spark, shared_tables_dir("sf0.01"), outputs),
        "stname",
    )
    means = windows.groupby("year_offset", as_index=False)[
        ["tone_mean", "droa", "dnim", "bad_year"]
    ].mean()
    stored = spark.read.csv(
        outputs.path("news_shock_profile", "csv"), header=True, inferSchema=True
    )
    assert_close(stored, means, ["year_offset"])


def test_empty_articles_table_produces_no_shocks(spark, tmp_path):
    assert (
        plans.news_shock_event_window(
            spark, write_edge_case_tables(tmp_path, empty=["articles"])
        ).collect()
        == []
    )
