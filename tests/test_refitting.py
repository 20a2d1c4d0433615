"""Tests for the bootstrap with refitting against ridge models fitted on explicitly repeated rows."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from banktremor import plans
from banktremor.models.evaluation import refitted_gain_significance
from banktremor.models.linear import FitSpec, fit_linear_models
from banktremor.models.refitting import refitted_gains
from banktremor.operators.bootstrap import poisson_weights
from tests import brute_force
from tests.comparing import assert_close, to_sorted_pandas, run_reference_sql

BANK = ["roa", "droa", "dasset", "ddep", "dbanks", "nim"]
NEWS_FEATURES = [
    "news_count",
    "tone_mean",
    "tone_neg_share",
    "tone_dispersion",
    "policy_news_share",
]


def _gain(train, test, target, base_features, all_features):
    if train.empty or test[target].nunique() < 2:
        return np.nan
    predictions = (
        brute_force.ridge(train[cols], train[target], test[cols])
        for cols in (base_features, all_features)
    )
    base_r2, full_r2 = (
        brute_force.r_squared(test[target], predicted) for predicted in predictions
    )
    return full_r2 - base_r2


def _repeat_rows(pdf, weights):
    return pdf.loc[pdf.index.repeat(np.asarray(weights, int))]


@pytest.mark.parametrize("n_areas", [2, 40])
def test_each_replicate_matches_fit_on_repeated_rows(spark, n_areas):
    """One feature varies in only one area, so it is constant in many resamples. With two areas, some are empty."""
    rng, (area, year) = np.random.default_rng(0), np.indices((n_areas, 7)).reshape(
        2, -1
    )
    big, news, noise = rng.normal(size=(3, len(area)))
    columns = {
        "big": 1e9 + 1e6 * big,
        "rare": (area == 0) * noise**2,
        "news": pa.array(news, mask=year == 2),
    }
    df = spark.createDataFrame(
        pa.table({"area": area, "year": year, **columns, "y": big + news + noise})
    )
    df = df.repartition(3)
    is_train = F.col("year") < 6
    base_features = ["big", "rare"]
    (model,) = fit_linear_models(
        df, [FitSpec("ridge", list(columns), "y", is_train, {"news": 0.25})]
    )
    result = refitted_gains(
        df.where(is_train),
        df.where(~is_train),
        F.col("y"),
        model,
        base_features,
        F.col("area"),
        40,
    )

    pdf = to_sorted_pandas(df.withColumn("lot", F.xxhash64("area")), "area").fillna(
        0.25
    )
    expected = []
    for replicate, weights in enumerate(
        poisson_weights(pdf.lot.to_numpy(), np.arange(41)).T
    ):
        resample = _repeat_rows(pdf, weights)
        for name, train, test in (
            ("test", pdf, resample),
            ("training", resample, pdf),
            ("both", resample, resample),
        ):
            train = train[train.year < 6]
            test = test[test.year == 6]
            expected.append(
                (
                    name,
                    replicate,
                    len(test),
                    _gain(train, test, "y", base_features, list(columns)),
                )
            )
    expected = pd.DataFrame(expected, columns=result.columns)
    assert expected.gain.isna().any() == (n_areas == 2)
    assert_close(result, expected, ["resampled", "replicate"])


def test_refitted_news_gain_matches_brute_force_area_bootstrap(spark, tables):
    result = to_sorted_pandas(
        plans.refitted_news_gain(spark, tables), "horizon"
    ).set_index(["horizon", "resampled"])
    feature_table = run_reference_sql(tables, "forecast_feature_table")
    rng = np.random.default_rng(0)
    assert len(result) == 6
    for horizon in (1, 2):
        target = f"droa_f{horizon}"
        pdf = to_sorted_pandas(feature_table.dropna(subset=target), "stname", "year")
        pdf, test_year = pdf.assign(area=pd.factorize(pdf.stname)[0]), pdf.year.max()
        splits = brute_force.impute_medians(
            pdf[pdf.year <= test_year - horizon],
            pdf[pdf.year == test_year],
            BANK + NEWS_FEATURES,
        )
        replicate_weights = rng.poisson(size=(300, pdf.area.nunique()))
        resamples = (
            [_repeat_rows(split, weights[split.area]) for split in splits]
            for weights in replicate_weights
        )
        gains = pd.Series(
            [
                _gain(*resample, target, BANK, BANK + NEWS_FEATURES)
                for resample in resamples
            ]
        ).dropna()

        row = result.loc[horizon, "both"]
        assert [row.test_year, row.n_train, row.n_test] == [
            test_year,
            *map(len, splits),
        ]
        assert list(result.gain[horizon]) == pytest.approx(
            [_gain(*splits, target, BANK, BANK + NEWS_FEATURES)] * 3
        )
        assert gains.between(row.ci_low, row.ci_high).mean() == pytest.approx(
            0.95, abs=0.04
        )
        assert row.p_value == pytest.approx((gains <= 0).mean(), abs=0.09)


def test_gain_significance_is_empty_for_single_year(spark):
    df = spark.range(5).selectExpr(
        "string(id) AS stname", "2020 AS year", "id / 2 AS a", "1d AS b", "id / 5 AS y"
    )
    assert refitted_gain_significance(df, ["a"], ["b"], {1: "y"}).collect() == []
