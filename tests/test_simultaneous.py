"""Check joint tests against a reference step-down procedure, and bootstrapped watchlists against explicitly repeated rows."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from banktremor import plans
from banktremor.operators.bootstrap import poisson_weights, resampled_capture
from banktremor.operators.simultaneous import joint_gain_tests
from banktremor.plans.news.sentiment import train_classifier
from tests.comparing import assert_close, shared_tables_dir, to_sorted_pandas


def _make_gains_df(spark, gains_by_name):
    gains = (
        pd.DataFrame(gains_by_name)
        .rename_axis("replicate")
        .reset_index()
        .melt("replicate", None, "name", "gain")
    )
    return spark.createDataFrame(pa.Table.from_pandas(gains.assign(n_rows=9)))


def _step_down(gains_by_name):
    gains = pd.DataFrame(gains_by_name)
    t = gains.loc[0] / gains[1:].std()
    bootstrap_t = (gains[1:] - gains.loc[0]) / gains[1:].std()
    margins = bootstrap_t.abs().max(axis=1).quantile(0.95) * gains[1:].std()
    rows = []
    p_adjusted = 0
    for name in t.sort_values(ascending=False).index:
        max_t = bootstrap_t.loc[:, t <= t[name]].max(axis=1)
        p_adjusted = max(p_adjusted, (1 + (max_t >= t[name]).sum()) / len(gains))
        p_single = (1 + (bootstrap_t[name] >= t[name]).sum()) / len(gains)
        gain = gains.loc[0, name]
        rows.append(
            (
                name,
                t[name],
                gain - margins[name],
                gain + margins[name],
                p_single,
                p_adjusted,
                p_adjusted < 0.05,
            )
        )
    columns = [
        "name",
        "t_value",
        "band_low",
        "band_high",
        "p_single",
        "p_adjusted",
        "is_significant",
    ]
    return pd.DataFrame(rows, columns=columns)


def test_spurious_gain_is_not_significant_after_adjustment(spark, many_partitions):
    rng = np.random.default_rng(0)
    observed = {"real": 5, "lucky": 2, **{f"noise{n}": n / 5 - 1 for n in range(10)}}
    gains_by_name = {
        name: gain + np.r_[0, rng.normal(size=600)] for name, gain in observed.items()
    }
    untestable = {"flat": np.ones(601), "unknown": np.full(601, np.nan)}
    result = to_sorted_pandas(
        joint_gain_tests(_make_gains_df(spark, gains_by_name | untestable), ["name"]),
        "name",
    )
    assert_close(result.dropna(), _step_down(gains_by_name), ["name"])
    assert list(result.name[result.p_single < 0.05]) == ["lucky", "real"]
    assert list(result.name[result.is_significant]) == ["real"]
    assert list(result.name[result.p_adjusted.isna()]) == list(untestable)


def test_perfectly_correlated_gains_have_no_multiple_testing_penalty(spark):
    gains = 2 + np.r_[0, np.random.default_rng(1).normal(size=400)]
    gains_df = _make_gains_df(spark, {"a": gains, "b": gains, "c": 4 * gains})
    result = to_sorted_pandas(joint_gain_tests(gains_df, ["name"]), "name")
    assert (
        list(result.p_adjusted) == list(result.p_single) and result.is_significant.all()
    )
    assert joint_gain_tests(gains_df.limit(0), ["name"]).collect() == []


def _capture_rate(ranked, amount_col, budget):
    """Return the share of `amount_col` in the top `budget` fraction of each year's rows, which must be sorted by rank."""
    by_year = ranked.groupby("year")
    inclusion_weights = np.clip(
        budget * by_year.year.transform("size").to_numpy()
        - by_year.cumcount().to_numpy(),
        0,
        1,
    )
    return (inclusion_weights * ranked[amount_col]).sum() / ranked[amount_col].sum()


@pytest.mark.parametrize("block_rows", [7, 1_000])
def test_resampled_capture_applies_budget_to_repeated_rows(
    spark, many_partitions, block_rows
):
    outcome_exprs = (
        "if(id = 5, NULL, int(pmod(hash(id), 3) = 0)) AS bad",
        "pmod(hash(id, 1), 50) / 7 AS loss",
    )
    watchlist_exprs = (
        "id % 2 AS policy",
        "id div 2 % 2 AS year",
        "1 + id div 4 AS rank_no",
        "(7 * (id div 4) + id) % 41 AS area",
    )
    watchlists_df = spark.range(162).selectExpr(*watchlist_exprs, *outcome_exprs)
    ranked = to_sorted_pandas(
        watchlists_df.withColumn("lot", F.xxhash64("area")), "rank_no"
    )
    expected = []
    for replicate, weights in enumerate(
        poisson_weights(ranked.lot.to_numpy(), np.arange(11)).T
    ):
        for policy, sample in ranked.loc[ranked.index.repeat(weights)].groupby(
            "policy"
        ):
            for budget in (0.1, 0.5, 1):
                rates = {
                    "bad": _capture_rate(sample, "bad", budget),
                    "loss": _capture_rate(sample, "loss", budget),
                    "none": np.nan,
                }
                expected += [
                    (policy, replicate, len(sample), budget, *metric_rate)
                    for metric_rate in rates.items()
                ]
    amounts = {"bad": F.col("bad"), "loss": F.col("loss"), "none": F.lit(0)}
    result = resampled_capture(
        watchlists_df,
        amounts,
        F.col("area"),
        ["policy"],
        "year",
        [1, 0.5, 0.1, 0.5],
        10,
        block_rows,
    )
    assert_close(
        result,
        pd.DataFrame(expected, columns=result.columns),
        ["policy", "replicate", "budget", "metric"],
    )


def test_watchlist_gains_match_rankings_and_direct_resampling(spark):
    tables = shared_tables_dir("sf0.01")
    rng = np.random.default_rng(0)
    watchlists = dict(
        list(
            to_sorted_pandas(
                plans.out_of_time_watchlists(spark, tables), "rank_no"
            ).groupby("policy")
        )
    )
    result = to_sorted_pandas(
        plans.watchlist_gain_significance(spark, tables, [0.2], resamples=1_000),
        "rival",
    )
    areas = watchlists["stress_next"].stname.unique()
    metric_cols = {"recall": "bad_next", "severity_share": "severity_f1"}

    def compute_gains(counts):
        count_by_area = dict(zip(areas, counts))
        samples = {
            policy: ranked.loc[ranked.index.repeat(ranked.stname.map(count_by_area))]
            for policy, ranked in watchlists.items()
        }
        return [
            _capture_rate(samples["stress_next"], metric_cols[metric], 0.2)
            - _capture_rate(samples[baseline], metric_cols[metric], 0.2)
            for baseline, metric in zip(result.rival, result.metric)
        ]

    bootstrap_gains = [
        compute_gains(counts)
        for counts in rng.multinomial(
            len(areas), np.full(len(areas), 1 / len(areas)), 200
        )
    ]
    assert len(result) == 4 and set(result.n_area_years) == {
        len(watchlists["stress_next"])
    }
    assert list(result.gain) == pytest.approx(compute_gains([1] * len(areas)))
    assert list(result.std_error) == pytest.approx(
        np.std(bootstrap_gains, axis=0), rel=0.2
    )


def test_joint_tests_are_more_conservative_than_individual_tests(spark, tables):
    model = train_classifier(spark, tables)
    key_cols = ["horizon", "metric"]
    individual = to_sorted_pandas(
        plans.news_gain_significance(spark, tables, model, resamples=300), *key_cols
    )
    joint = to_sorted_pandas(
        plans.news_gain_joint_tests(spark, tables, model, resamples=300), *key_cols
    )
    assert_close(
        joint, individual[[*key_cols, "n_test", "gain", "std_error"]], key_cols
    )
    tested = joint.dropna()
    assert len(tested) > 0 and (tested.p_adjusted >= tested.p_single).all()
    assert (
        tested.band_high - tested.band_low
        > (individual.ci_high - individual.ci_low)[tested.index]
    ).all()
