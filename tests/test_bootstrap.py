"""Check the Poisson bootstrap against explicit row replication and direct resampling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from banktremor import plans
from banktremor.models.evaluation import gain_significance, paired_predictions
from banktremor.operators.bootstrap import (
    poisson_weights,
    resampled_classification_metrics,
    resampled_r_squared,
)
from banktremor.plans.news.sentiment import train_classifier
from banktremor.workspace import materialize
from tests import brute_force
from tests.comparing import (
    assert_close,
    shared_tables_dir,
    to_sorted_pandas,
    rows_of,
    run_reference_sql,
)

BANK = ["roa", "droa", "dasset", "ddep", "dbanks", "nim"]
NEWS_FEATURES = [
    "news_count",
    "tone_mean",
    "tone_neg_share",
    "tone_dispersion",
    "policy_news_share",
]
HIGHER_IS_BETTER = {
    "roc_auc": brute_force.roc_auc,
    "average_precision": brute_force.average_precision,
    "brier": lambda labels, p: -np.mean((labels - p) ** 2),
    "r2": brute_force.r_squared,
}


def test_weights_are_independent_poisson_counts():
    weights = poisson_weights(np.arange(-1_000, 1_000), np.arange(501))
    samples = weights[:, 1:]
    assert (weights[:, 0] == 1).all()
    assert [samples.mean(), samples.var(), np.mean(samples == 0)] == pytest.approx(
        [1, 1, 1 / np.e], abs=0.01
    )
    assert (
        np.abs(np.corrcoef(samples.T) - np.eye(500)).max()
        < 0.15
        > np.abs(np.corrcoef(samples[:9]) - np.eye(9)).max()
    )


@pytest.mark.parametrize("block_rows", [7, 1_000])
def test_weighted_metrics_match_row_replication(spark, many_partitions, block_rows):
    score_expr = "CASE WHEN id % 3 = 0 THEN 0.5d WHEN id != 7 THEN pmod(hash(id), 40) / 40 END AS p"
    df = spark.range(240).selectExpr(
        "id", "id % 2 AS part", "int(pmod(hash(id, 1), 3) = 0) AS bad", score_expr
    )
    scored = to_sorted_pandas(df.withColumn("lot", F.xxhash64("id")), "id").dropna()
    expected = []
    for replicate, weights in enumerate(
        poisson_weights(scored.lot.to_numpy(), np.arange(21)).T
    ):
        for part, sample in scored.loc[scored.index.repeat(weights)].groupby("part"):
            auc, precision, neg_brier, r2 = (
                metric(sample.bad, sample.p) for metric in HIGHER_IS_BETTER.values()
            )
            expected.append(
                (part, replicate, len(sample), auc, precision, -neg_brier, r2)
            )
    key = ["part", "replicate", "n_rows"]
    args = (df, "bad", "p", F.col("id"), ["part"], 20, block_rows)
    result = resampled_classification_metrics(*args).join(
        resampled_r_squared(*args), key
    )
    assert_close(result, pd.DataFrame(expected, columns=result.columns), key)


def _build_comparisons(spark, tables, model):
    """Yield ``(horizon, data, label column, target column, base features, full features)`` for each horizon."""
    sentiment_index = to_sorted_pandas(
        plans.news_sentiment_index(spark, tables, model=model), "year"
    )
    panel = (
        run_reference_sql(tables, "labeled_panel")
        .dropna(subset="severity")
        .merge(sentiment_index, on="year")
    )
    yield 0, panel, "bad_year", "severity", brute_force.FINANCIAL_FEATURES, brute_force.FINANCIAL_FEATURES + brute_force.SENTIMENT_FEATURES
    table = run_reference_sql(tables, "forecast_feature_table")
    labels = run_reference_sql(tables, "point_in_time_labels").dropna(subset="droa")
    for horizon in (1, 2):
        lead_labels = labels[["stname", "bad_year_then"]].assign(
            year=labels.year - horizon
        )
        yield horizon, table.merge(
            lead_labels, how="left"
        ), "bad_year_then", f"droa_f{horizon}", BANK, BANK + NEWS_FEATURES


def test_intervals_match_direct_resampling(spark):
    tables = shared_tables_dir("sf0.01")
    rng = np.random.default_rng(0)
    model = train_classifier(spark, tables)
    result = to_sorted_pandas(
        plans.news_gain_significance(spark, tables, model), "horizon"
    ).set_index(["horizon", "metric"])
    assert len(result) == 12
    for horizon, pdf, label, target, base_cols, full_cols in _build_comparisons(
        spark, tables, model
    ):
        for name, metric in HIGHER_IS_BETTER.items():
            fit, outcome = (
                (brute_force.ridge, target)
                if name == "r2"
                else (brute_force.logistic, label)
            )
            labeled = pdf.dropna(subset=outcome)
            year_gap = labeled.year.max() - labeled.year
            train, test = brute_force.impute_medians(
                labeled[year_gap >= max(horizon, 1)], labeled[year_gap == 0], full_cols
            )
            floor, y_true = -np.inf if horizon else 0, test[outcome].to_numpy()
            base_pred, full_pred = (
                np.maximum(fit(train[cols], train[outcome], test[cols]), floor)
                for cols in (base_cols, full_cols)
            )
            sample_indices = [
                np.arange(len(test)),
                *rng.integers(len(test), size=(2_000, len(test))),
            ]
            gain, *gains = (
                metric(y_true[idx], full_pred[idx])
                - metric(y_true[idx], base_pred[idx])
                for idx in sample_indices
            )

            actual = result.loc[horizon, name]
            std_error = np.std(gains)
            assert (actual.n_test, actual.gain) == (
                len(test),
                pytest.approx(gain, abs=1e-4),
            )
            assert actual.std_error == pytest.approx(std_error, rel=0.1)
            assert [actual.ci_low, actual.ci_high] == pytest.approx(
                np.quantile(gains, [0.025, 0.975]), abs=0.5 * std_error
            )
            assert actual.p_value == pytest.approx(
                np.mean(np.less_equal(gains, 0)), abs=0.05
            )


def test_gain_significance_handles_degenerate_inputs(spark):
    columns = (
        "string(id % 20) stname",
        "int(id div 20) year",
        "hash(id) / 1e9 x",
        "1.0d flat",
        "0 never",
        "id % 7 y",
    )
    df = materialize(spark.range(60).selectExpr(*columns))
    targets = {"logistic": {1: "never"}, "ridge": {1: "y"}}
    result = gain_significance(
        materialize(paired_predictions(df, ["x"], ["flat"], targets)), resamples=50
    )
    zero_gain = (*[pytest.approx(0)] * 4, 1.0)
    all_null = [None] * 5
    expected = {
        "average_precision": all_null,
        "brier": zero_gain,
        "r2": zero_gain,
        "roc_auc": all_null,
    }
    assert rows_of(result) == [
        (1, metric, 20, *values) for metric, values in expected.items()
    ]
    assert (
        gain_significance(
            paired_predictions(df.where("year = 0"), ["x"], ["flat"], targets)
        ).collect()
        == []
    )
