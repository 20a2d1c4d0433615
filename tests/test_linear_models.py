"""Tests for dense linear model fitting on edge-case data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from banktremor.errors import ConvergenceError
from banktremor.models.descent import ObjectiveEvaluation, minimize
from banktremor.models.linear import FitSpec, fit_linear_models
from banktremor.models.stress import two_stage_score
from tests import brute_force
from tests.comparing import assert_close, rows_of


def test_fits_handle_heavy_tails_constant_features_collinearity_and_separation(spark):
    rng, n = np.random.default_rng(3), 400
    x = rng.normal(size=n)
    features = pd.DataFrame(
        {"x": x, "copy": 3 * x, "huge": 1e12 * rng.standard_cauchy(n), "constant": 0.1}
    )
    pdf = features.assign(
        id=range(n),
        separable=(x > 1.5).astype(int),
        y=x / 100 + rng.normal(size=n) / 100,
    )
    df = spark.createDataFrame(pdf).repartition(40)
    specs = [
        FitSpec("logistic", list(features), "separable"),
        FitSpec("ridge", list(features), "y", F.col("x") > 0),
    ]
    classifier, regressor = fit_linear_models(df, specs)
    expected = pdf[["id"]].assign(
        p=brute_force.logistic(features, pdf.separable, features),
        guess=brute_force.ridge(features[x > 0], pdf.y[x > 0], features),
    )
    assert_close(
        df.withColumns({"p": classifier.probability(), "guess": regressor.margin()}),
        expected,
        ["id"],
    )
    assert classifier.weights[-1] == regressor.weights[-1] == 0


def test_logistic_weights_match_mllib(spark):
    df = spark.range(2000).selectExpr(
        "randn(1) AS a", "randn(2) * 5 + 3 AS b", "randn(3) AS noise"
    )
    df = df.selectExpr("a", "b", "int(a - b / 9 + noise > 0) AS label")
    stddevs = df.select(F.stddev_pop("a"), F.stddev_pop("b")).first()
    scaled_df = df.withColumns(
        {name: F.col(name) / stddev for name, stddev in zip("ab", stddevs)}
    )
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(scaled_df)
    mllib_model = LogisticRegression(
        regParam=1 / 2000, standardization=False, tol=1e-12
    ).fit(assembled_df)
    (model,) = fit_linear_models(df, [FitSpec("logistic", ["a", "b"], "label")])
    assert model.weights * stddevs == pytest.approx(
        mllib_model.coefficients.toArray(), rel=1e-5
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_predicts_that_label_and_fits_severity_on_all_rows(spark, label):
    df = spark.createDataFrame(
        [(1.0, label, 0.0), (3.0, label, 3.0)],
        "x double, bad_year int, severity double",
    )
    scores = rows_of(two_stage_score(df, ["x"]), "p_bad_year", "sev_hat")
    assert scores == [(label, pytest.approx(0.5)), (label, pytest.approx(2.5))]


def test_scores_are_null_without_complete_rows(spark):
    df = spark.createDataFrame(
        [(None, 1, 0.5), (1.0, 0, None)], "x double, bad_year int, severity double"
    )
    assert (
        rows_of(two_stage_score(df, ["x"]), "p_bad_year", "sev_hat", "stress_score")
        == [(None, None, None)] * 2
    )


def test_minimize_raises_when_max_passes_is_exceeded():
    def quadratic_objective(point):
        return ObjectiveEvaluation(
            1 + point @ point / 2, point, lambda gradient: gradient / 100
        )

    assert minimize(quadratic_objective, np.ones(3), 1e-12) == pytest.approx(
        np.zeros(3), abs=1e-5
    )
    with pytest.raises(ConvergenceError, match="in 2 passes"):
        minimize(quadratic_objective, np.ones(3), 1e-12, max_passes=2)
