"""Walk-forward forecasts: models are refitted for each period using only data known before that period.

Models for all periods are fitted in a few shared passes. The input is scanned several times, so it should be
materialized.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.functions.numbers import clamp_non_negative
from banktremor.models.features import compute_fill_medians
from banktremor.models.linear import (
    FitSpec,
    Moments,
    fit_linear_models,
    moments_by_period,
    ridge_coefficients,
)
from banktremor.models.stress import (
    StressColumns,
    attach_no_scores,
    attach_scores,
    severity_fit_specs,
)
from banktremor.operators.joins import broadcast_join_by_period
from banktremor.operators.periods import (
    lookup_by_period,
    distinct_periods,
    filter_periods,
)


def yearly_stress_forecasts(
    df: DataFrame, features: Sequence[str], cols: StressColumns
) -> DataFrame:
    """Add two-stage stress scores trained on earlier years, dropping years with no earlier labelled rows."""
    year_counts = (
        df.groupBy("year")
        .agg(F.count(cols.label).alias("labelled"), F.count("*").alias("rows"))
        .collect()
    )
    years = [
        row.year
        for row in year_counts
        if any(other.labelled and other.year < row.year for other in year_counts)
    ]
    if not years:
        return attach_no_scores(df.limit(0), cols)

    folds = [F.isnotnull(cols.label) & (F.col("year") < year) for year in years]
    medians = compute_fill_medians(
        df, features, folds, sum(row.rows for row in year_counts)
    )
    specs = [
        replace(spec, fills=fills)
        for is_train, fills in zip(folds, medians)
        for spec in (
            FitSpec("logistic", features, cols.label, is_train),
            *severity_fit_specs(features, cols, is_train),
        )
    ]
    models = fit_linear_models(df, specs)
    probabilities = [classifier.probability() for classifier in models[::3]]
    severities = [
        (bad_rows_model or fallback).margin()
        for bad_rows_model, fallback in zip(models[1::3], models[2::3])
    ]
    stages = (
        lookup_by_period(dict(zip(years, stage)))
        for stage in (probabilities, severities)
    )
    return attach_scores(filter_periods(df, years), *stages, cols)


def ridge_forecasts(
    df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    target: str,
    period_col: str,
    known_period_col: str,
) -> DataFrame:
    """Add one forecast column per feature set, named after the set and floored at zero.

    Each period's models are trained on rows whose target became known in an earlier period, as given by
    ``known_period_col``. Periods with no training rows are dropped. Rows are aggregated once into moments by
    ``known_period_col``; models are fitted on the cumulative moments and their coefficients joined back by period.
    """
    col_names = list(dict.fromkeys([*chain(*feature_sets.values()), target]))
    moments = moments_by_period(df, col_names, known_period_col)
    known_periods = list(moments)
    cumulative_moments = list(accumulate(moments.values()))

    def fit_coefficients(
        train_moments: Moments, features: Sequence[str]
    ) -> list[float]:
        selected_moments = train_moments.of_variables(
            [col_names.index(name) for name in (*features, target)]
        )
        model = selected_moments.model(
            features, {}, ridge_coefficients(selected_moments)
        )
        return [
            float(model.intercept - model.weights @ model.centres),
            *model.weights.tolist(),
        ]

    model_rows = [
        (
            period,
            [
                fit_coefficients(cumulative_moments[n_earlier - 1], features)
                for features in feature_sets.values()
            ],
        )
        for period in distinct_periods(df, period_col)
        if (n_earlier := bisect_left(known_periods, period))
    ]
    schema = f"{period_col} {df.schema[period_col].dataType.simpleString()}, _models array<array<double>>"
    forecasts = {}
    for model_index, (name, features) in enumerate(feature_sets.items()):
        coefs = F.col("_models")[model_index]
        forecasts[name] = clamp_non_negative(
            coefs[0] + sum(coefs[i] * F.col(x) for i, x in enumerate(features, 1))
        )
    models_df = df.sparkSession.createDataFrame(model_rows, schema)
    return (
        broadcast_join_by_period(df, models_df, period_col, "inner")
        .withColumns(forecasts)
        .drop("_models")
    )
