"""Check forecasting models against brute-force references or by their holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from banktremor import plans
from banktremor.models.boosted import boosted_score
from banktremor.models.stress import NEXT_YEAR
from tests import brute_force
from tests.comparing import assert_close, to_sorted_pandas, run_reference_sql
from tests.odd_tables import write_edge_case_tables

BANK = ["roa", "droa", "dasset", "ddep", "dbanks", "nim"]
FEATURES = [
    *BANK,
    "news_count",
    "tone_mean",
    "tone_neg_share",
    "tone_dispersion",
    "policy_news_share",
]
OUTPUT_COLUMNS = ["stname", "year", "bad_year_f1"]


def _split_train_test(table):
    labeled = table.dropna(subset="droa_f1")
    test_year = labeled.year.max()
    return brute_force.impute_medians(
        labeled[labeled.year < test_year],
        to_sorted_pandas(table[table.year == test_year], "stname"),
        FEATURES,
    )


@pytest.fixture(scope="module")
def table(tables):
    return run_reference_sql(tables, "forecast_feature_table")


def test_nested_model_gain(spark, tables, table):
    expected = []
    for horizon in (1, 2):
        target = f"droa_f{horizon}"
        labeled = table.dropna(subset=target)
        test_year = labeled.year.max()
        train, test = brute_force.impute_medians(
            labeled[labeled.year <= test_year - horizon],
            labeled[labeled.year == test_year],
            FEATURES,
        )
        base_r2, full_r2 = (
            brute_force.r_squared(
                test[target],
                brute_force.ridge(train[features], train[target], test[features]),
            )
            for features in (BANK, FEATURES)
        )
        expected.append(
            (
                horizon,
                test_year,
                len(train),
                len(test),
                base_r2,
                full_r2,
                full_r2 - base_r2,
            )
        )
    result = plans.nested_model_gain(spark, tables)
    assert_close(result, pd.DataFrame(expected, columns=result.columns), ["horizon"])


@pytest.mark.parametrize("score", [boosted_score])
def test_nonlinear_models_learn_feature_interaction(spark, score):
    x, y = np.random.default_rng(0).normal(size=(2, 6000))
    outcomes = {"bad_year_f1": (x * y > 0.2).astype(int), "severity_f1": np.abs(x)}
    pdf = pd.DataFrame(
        {
            "stname": (np.arange(6000) % 300).astype(str),
            "year": np.arange(6000) // 300,
            "x": x,
            "y": y,
        }
    )
    scored = score(
        spark.createDataFrame(pdf.assign(**outcomes)),
        ["x", "y"],
        NEXT_YEAR,
        F.col("year") < 18,
    )
    holdout = to_sorted_pandas(scored.where("year >= 18"), "x")
    positives = holdout[holdout.bad_year_f1 == 1]
    assert brute_force.roc_auc(holdout.bad_year_f1, holdout.p_bad_next) > 0.9
    assert brute_force.r_squared(positives.severity_f1, positives.sev_hat_next) > 0.6


@pytest.mark.parametrize(
    "job",
    [
        plans.nested_model_gain,
    ],
)
def test_empty_training_set_returns_no_rows(spark, tmp_path, job):
    assert (
        job(spark, write_edge_case_tables(tmp_path, empty=["articles"])).collect() == []
    )
