"""Test distributions against tables and closed forms, q-values against a worked example, and robust standard errors against NumPy."""

import math

import numpy as np
import pyarrow as pa
import pytest

from banktremor.functions.distributions import (
    normal_p_value,
    student_p_value,
    student_quantile,
    student_two_sided_tail,
)
from banktremor.operators.significance import (
    fit_driscoll_kraay,
    fit_newey_west,
    with_q_values,
    with_student_test,
)
from tests.comparing import to_sorted_pandas, rows_of

# Two-sided 5% critical values of Student's t-distribution by degrees of freedom, from published statistical tables.
CRITICAL_VALUES = {
    1: 12.706205,
    2: 4.302653,
    5: 2.570582,
    10: 2.228139,
    30: 2.042272,
    120: 1.979930,
    1e14: 1.959964,
}


def test_critical_values_match_published_tables():
    dof, critical_values = np.array(list(CRITICAL_VALUES.items())).T
    assert student_quantile(dof, 0.05) == pytest.approx(critical_values, abs=1e-6)
    assert student_two_sided_tail(-critical_values, dof) == pytest.approx(
        0.05, abs=1e-7
    )


def test_tail_probabilities_match_closed_forms_at_extreme_values():
    t = np.array([0, 1e-9, 0.3, 1, 1.7, 1.8, 5, 30, 1e4, 1e100])
    ones, root = np.ones(len(t)), np.sqrt(2 + t * t)
    assert student_two_sided_tail(t, ones) == pytest.approx(
        2 / np.pi * np.arctan2(1, t), rel=1e-12, abs=0
    )
    assert student_two_sided_tail(t, 2 * ones) == pytest.approx(
        2 / (root * (root + t)), rel=1e-12, abs=0
    )
    assert student_two_sided_tail(t, 1e9 * ones)[:7] == pytest.approx(
        [math.erfc(x / 2**0.5) for x in t[:7]], rel=1e-6, abs=0
    )


def test_p_values_propagate_nulls_and_do_not_underflow_to_zero(spark):
    input_df = spark.createDataFrame(
        [(0.0, 3), (1e9, 500), (None, 3), (0.0, None)], "t double, degrees int"
    )
    result = input_df.select(student_p_value("t", "degrees"), normal_p_value("t"))
    assert rows_of(result) == [(None, None), (None, 1.0), (1e-300, 1e-300), (1.0, 1.0)]


def test_q_values_match_benjamini_hochberg_for_small_and_large_families(
    spark, many_partitions
):
    large_family = np.sort(
        np.append(np.random.default_rng(0).random(2_000) ** 3, [0.2] * 1_000)
    )
    families = {
        "a": [0.04, 0.01, None, 0.03, 0.03, 0.9],
        "b": large_family.tolist(),
        "c": [None],
    }
    rows = [
        (name, i, p)
        for name, p_values in families.items()
        for i, p in enumerate(p_values)
    ]
    tests_df = spark.createDataFrame(rows, "family string, n int, p_value double")
    large_family_q_values = np.minimum.accumulate(
        (large_family * 3_000 / np.arange(1, 3_001))[::-1]
    )[::-1]
    actual = to_sorted_pandas(
        with_q_values(tests_df, ["family"], ["n"]), "family", "n"
    ).q_value
    assert list(actual) == pytest.approx(
        [0.05, 0.05, np.nan, 0.05, 0.05, 0.9, *large_family_q_values, np.nan],
        nan_ok=True,
    )


def test_newey_west_errors_account_for_overlapping_windows(spark):
    x, y = (
        np.convolve(noise, np.ones(20), "valid")
        for noise in np.random.default_rng(0).normal(size=(2, 300))
    )
    rows = [
        ("overlapping", 3 * day, float(a), float(b))
        for day, (a, b) in enumerate(zip(x, y))
    ]
    rows += [
        ("overlapping", 4, None, 9.0),
        ("overlapping", 5, 9.0, None),
        ("unpaired", 0, None, None),
    ]
    rows += [
        (name, n, float(n), slope * n)
        for name, slope in (("perfect", 0.1), ("flat", 0.0))
        for n in (1, 2, 4)
    ]
    pairs_df = spark.createDataFrame(rows, "name string, day int, x double, y double")
    fits = to_sorted_pandas(
        fit_newey_west(pairs_df, ["name"], "day", 19), "name"
    ).set_index("name")

    design = np.column_stack([np.ones(len(x)), x])
    design_pinv = np.linalg.pinv(design)
    influence = design_pinv[1] * (y - design @ design_pinv @ y)
    days = np.arange(len(x))
    robust_se = np.sqrt(
        influence @ np.maximum(1 - np.abs(days[:, None] - days) / 20, 0) @ influence
    )
    assert list(fits.n_pairs) == [3, len(x), 3, 0] and robust_se > 2 * np.linalg.norm(
        influence
    )
    assert fits.std_error.dropna().to_dict() == {
        "overlapping": pytest.approx(robust_se)
    }
    assert list(fits.p_value.dropna()) == [
        pytest.approx(math.erfc(abs(design_pinv[1] @ y) / robust_se / 2**0.5))
    ]


def test_fixed_effects_fit_matches_dummy_variable_regression(spark, many_partitions):
    rng = np.random.default_rng(1)
    units, days = np.nonzero(rng.random((9, 80)) < 0.8)
    x = rng.normal(size=80)[days] + rng.normal(size=len(days))
    y = 0.5 * x + 10 * units + rng.normal(size=80)[days] + rng.normal(size=len(days))
    rows = [
        ("panel", *row)
        for row in zip(units.tolist(), (2 * days).tolist(), x.tolist(), y.tolist())
    ]
    rows += [
        ("panel", 0, 1, None, 9.0),
        ("panel", 99, 3, 9.0, None),
        ("unpaired", 0, 0, None, None),
    ]
    rows += [("perfect", 0, n, float(n), 0.1 * n) for n in range(9)] + [
        ("flat", 0, n, 0.1, 1.0 * n) for n in range(9)
    ]
    rows += [("short", 0, n, float(n), float(n % 2)) for n in range(4)]
    pairs_df = spark.createDataFrame(
        rows, "name string, unit int, day int, x double, y double"
    )
    fits = to_sorted_pandas(
        fit_driscoll_kraay(pairs_df, ["name"], "unit", "day", 4), "name"
    ).set_index("name")

    design = np.column_stack([x, np.eye(9)[units]])
    design_pinv = np.linalg.pinv(design)
    residuals = y - design @ design_pinv @ y
    influence = design_pinv[0] * residuals
    robust_se = np.sqrt(
        influence @ np.maximum(1 - np.abs(days[:, None] - days) / 5, 0) @ influence
    )
    naive_se = (
        np.linalg.norm(design_pinv[0])
        * np.linalg.norm(residuals)
        / np.sqrt(len(y) - 10)
    )
    assert list(fits.loc["panel"]) == pytest.approx(
        [9, 80, len(y), design_pinv[0] @ y, naive_se, robust_se, 24]
    )
    assert (
        list(fits.index) == ["flat", "panel", "perfect", "short"]
        and fits.std_error.count() == 1
    )
    assert list(fits.slope.isna()) == [True, False, False, False]


def test_driscoll_kraay_limits_false_positives_for_correlated_units(spark):
    rng = np.random.default_rng(2)
    trials, units, days = np.indices((300, 10, 120)).reshape(3, -1)
    news, market = np.apply_along_axis(
        np.convolve, 2, rng.normal(size=(2, 300, 123)), np.ones(4), "valid"
    )
    x = news[trials, days]
    y = market[trials, days] + rng.normal(size=len(days))
    pairs_df = spark.createDataFrame(
        pa.table({"trial": trials, "unit": units, "day": days, "x": x, "y": y})
    )
    fits_df = fit_driscoll_kraay(pairs_df, ["trial"], "unit", "day", 11)
    result = to_sorted_pandas(
        with_student_test(fits_df, "slope", "std_error", "degrees"), "trial"
    )
    assert (result.p_value < 0.05).mean() < 0.12 and (
        result.slope.abs() > 1.96 * result.naive_error
    ).mean() > 0.5
