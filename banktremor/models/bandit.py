"""Watchlist selection with LinUCB (Li et al. 2010), a contextual bandit that learns only from its own selections.

Each year's candidates are scored and ranked on the executors. Only the selected rows are collected to update the model.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.functions.statistics import exact_mean, has_variation
from banktremor.models.descent import invert_symmetric
from banktremor.models.features import compute_fill_medians
from banktremor.models.linear import LinearModel
from banktremor.operators.joins import broadcast_join_by_period
from banktremor.operators.periods import (
    lookup_by_period,
    distinct_periods,
    filter_periods,
)
from banktremor.workspace import materialize


def standardize_by_year(
    df: DataFrame, features: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Within each year, impute nulls with the median and scale each feature to zero mean and unit variance."""
    fill_values = dict(
        zip(
            years,
            compute_fill_medians(
                df, features, [F.col("year") == year for year in years]
            ),
        )
    )
    medians = {
        name: lookup_by_period({year: F.lit(fill_values[year][name]) for year in years})
        for name in features
    }
    imputed_df = df.withColumns(
        {name: F.coalesce(name, medians[name]).cast("double") for name in features}
    )
    means = [exact_mean(name).alias(name) for name in features]
    stddevs = [
        F.when(has_variation(name), F.stddev_pop(name)).otherwise(1).alias(name)
        for name in features
    ]
    stats_df = imputed_df.groupBy("year").agg(
        F.struct(*means).alias("_mean"), F.struct(*stddevs).alias("_sd")
    )
    scaled = {
        name: (F.col(name) - F.col("_mean")[name]) / F.col("_sd")[name]
        for name in features
    }
    return (
        broadcast_join_by_period(imputed_df, stats_df, "year")
        .withColumns(scaled)
        .drop("_mean", "_sd")
    )


def select_linucb_top_k(
    candidates: DataFrame, features: Sequence[str], reward_col: str, k: int
) -> DataFrame:
    """Select each year's top ``k`` areas by ``expected_reward`` plus exploration ``bonus``, ranked in ``rank_no``.

    Ties are broken by ascending ``stname``. Null rewards do not update the model. Feature columns are dropped.
    """
    years = distinct_periods(candidates)
    scaled_df = materialize(standardize_by_year(candidates, features, years))
    precision, reward_vector = np.eye(len(features) + 1), np.zeros(len(features) + 1)

    def with_estimates(df: DataFrame) -> DataFrame:
        covariance = invert_symmetric(precision)
        expected_reward, *bonus_terms = (
            LinearModel(
                features, {}, np.zeros(len(features)), weights[1:], weights[0]
            ).margin()
            for weights in (
                covariance @ reward_vector,
                *np.linalg.cholesky(covariance).T,
            )
        )
        return df.withColumns(
            {
                "expected_reward": expected_reward,
                "bonus": F.sqrt(sum(term**2 for term in bonus_terms)),
            }
        )

    selections = []
    for year in years:
        upper_bound = F.col("expected_reward") + F.col("bonus")
        top_rows = (
            with_estimates(filter_periods(scaled_df, [year]))
            .orderBy(upper_bound.desc(), "stname")
            .take(k)
        )
        selections += [(*row, rank_no) for rank_no, row in enumerate(top_rows, 1)]
        for row in top_rows:
            if row[reward_col] is not None:
                context = np.array([1, *(row[name] for name in features)])
                precision += np.outer(context, context)
                reward_vector += row[reward_col] * context
    schema = (
        f"{scaled_df.schema.toDDL()}, expected_reward double, bonus double, rank_no int"
    )
    return scaled_df.sparkSession.createDataFrame(selections, schema).drop(*features)
