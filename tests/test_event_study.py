"""Test difference-in-differences on synthetic panels with a known effect and on a hand-computed example."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from banktremor.operators.event_study import event_effects
from tests.comparing import to_sorted_pandas, rows_of


def _estimate_effects(spark, values, starts, max_offset):
    """Estimate effects from ``values[unit, period]`` and first event periods (inf if untreated), adding repeat events."""
    units, periods = np.indices(values.shape).reshape(2, -1)
    panel = pa.Table.from_pandas(
        pd.DataFrame({"area": units, "year": periods, "y": values.ravel()})
    )
    treated = np.flatnonzero(np.isfinite(starts))
    events = pa.table(
        {
            "area": np.tile(treated, 3),
            "year": np.r_[starts[treated], starts[treated], starts[treated] + 2].astype(
                int
            ),
        }
    )
    return event_effects(
        spark.createDataFrame(panel),
        spark.createDataFrame(events),
        "area",
        "year",
        ["y"],
        max_offset,
    )


def _reference_effect(values, starts, offset):
    unit_effects = []
    for cohort in np.unique(starts[np.isfinite(starts)]).astype(int):
        change = values[:, cohort + offset] - values[:, cohort - 1]
        unit_effects += list(
            change[starts == cohort]
            - np.nanmean(change[starts > max(cohort, cohort + offset)])
        )
    return np.nanmean(unit_effects)


def test_recovers_treatment_effect_despite_common_shock(spark, many_partitions):
    rng = np.random.default_rng(0)
    starts = rng.choice([3, 4, 6, np.inf], 300, p=[0.4, 0.1, 0.2, 0.3])
    common_shock = -10.0 * (np.arange(9) >= 3)
    fixed_effects = rng.normal(0, 5, (300, 1))
    values = (
        fixed_effects
        + common_shock
        - np.clip(np.arange(9) - starts[:, None] + 1, 0, None)
        + rng.normal(0, 0.5, (300, 9))
    )
    values[rng.random(values.shape) < 0.05] = np.nan

    result = to_sorted_pandas(_estimate_effects(spark, values, starts, 2), "offset")
    assert list(result.offset) == [-2, 0, 1, 2]
    assert list(result.effect) == pytest.approx([0, -1, -2, -3], abs=0.25)
    assert list(result.p_value < 0.001) == [False, True, True, True]
    for row in result.itertuples():
        jackknife_effects = [
            _reference_effect(
                np.delete(values, n, axis=0), np.delete(starts, n), row.offset
            )
            for n in range(300)
        ]
        assert row.effect == pytest.approx(
            _reference_effect(values, starts, row.offset)
        )
        assert row.std_error == pytest.approx(
            np.std(jackknife_effects) * np.sqrt(299), rel=0.03
        )


def test_two_treated_and_two_control_units(spark):
    values = np.array([[0, 5.0], [1, 8], [2, 2], [3, 5]])
    starts = np.array([1, 1, np.inf, np.inf])
    p_value = 1 - 2 * np.arctan(5) / np.pi
    (actual,) = rows_of(_estimate_effects(spark, values, starts, 1))
    assert actual == pytest.approx(
        ("y", 0, 2, 2, 5, 1, 5 - 12.706205, 5 + 12.706205, p_value)
    )


@pytest.mark.parametrize(
    ("starts", "expected"),
    [
        ([1, 1, 1, 1], []),
        ([np.inf] * 4, []),
        (
            [1, np.inf, np.inf, 0],
            [("y", 0, 1, 2, pytest.approx(0.15), None, None, None, None)],
        ),
        (
            [1, 1, np.inf, np.inf],
            [("y", 0, 2, 2, pytest.approx(0.3), None, None, None, None)],
        ),
    ],
    ids=["no control", "no event", "one treated unit", "no scatter"],
)
def test_degenerate_panels_return_no_rows_or_null_statistics(spark, starts, expected):
    values = np.array([[0.1, 0.5], [0.7, 1.1], [0.2, 0.3], [0.6, 0.7]])
    assert (
        rows_of(_estimate_effects(spark, values, np.array(starts, float), 1))
        == expected
    )
