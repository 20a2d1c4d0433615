"""Least squares with cluster-robust standard errors, clustered by area (Liang and Zeger 1986).

All targets share two passes over the areas' histories: one for the moments and one for the residuals.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.models.area_effects import area_histories, unpack_histories
from banktremor.models.blocks import cached_blocks
from banktremor.models.descent import invert_symmetric
from banktremor.models.features import compute_fill_medians
from banktremor.models.linear import Moments

_SCHEMA = "target string, feature string, n_rows bigint, n_areas bigint, coefficient double, std_error double"

# Standardised features are considered collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


class _Regression(NamedTuple):
    """A fit on standardised features. ``bread`` is the inverse Gram matrix used by the sandwich estimator."""

    moments: Moments
    bread: np.ndarray
    weights: np.ndarray

    def variances(self, areas: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum the squared influence of each area on each weight. ``values`` must hold all rows of its areas."""
        design = self.moments.design(values)[1:]
        residuals = values[-1] - self.moments.means[-1] - self.weights @ design
        return np.array(
            [
                np.square(np.bincount(areas, influence * residuals)).sum()
                for influence in self.bread @ design
            ]
        )


def _solve_regression(moments: Moments, n_areas: int) -> _Regression | None:
    if n_areas < 2 or not moments.target_varies:
        return None
    scales = moments.scales
    has_variance = moments.scales > 0
    gram = (
        moments.products[:-1, :-1] * np.outer(scales, scales)
        + np.diag(~has_variance) * moments.count
    )
    if (
        moments.count <= 1 + has_variance.sum()
        or np.linalg.eigvalsh(gram)[0] < _COLLINEARITY_TOLERANCE * moments.count
    ):
        return None
    gram_inverse = invert_symmetric(gram)
    return _Regression(
        moments, gram_inverse, gram_inverse @ (moments.products[:-1, -1] * scales)
    )


def fit_clustered_regressions(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Regress each target on all features, returning ``coefficient``, area-clustered ``std_error`` and ``t_value``.

    The result has one row per target and feature. Each regression uses the rows where its target is not null, with
    null features imputed with their medians. All three statistics are null for a constant feature or target, fewer
    than two areas, no more rows than parameters, or collinear features.
    """
    fill_values = compute_fill_medians(
        df, features, [F.isnotnull(target) for target in targets]
    )
    fill_values, n_features = np.array(
        [[*medians.values(), np.nan] for medians in fill_values]
    ), len(features)

    def build_samples(
        block: tuple[np.ndarray, np.ndarray],
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        areas, values = block
        matrices = [
            values[[*range(n_features), n_features + target_index]]
            for target_index in range(len(targets))
        ]
        matrices = [
            np.where(np.isnan(matrix), medians[:, None], matrix)
            for matrix, medians in zip(matrices, fill_values)
        ]
        return [
            (areas[~np.isnan(matrix[-1])], matrix[:, ~np.isnan(matrix[-1])])
            for matrix in matrices
        ]

    def summarize_block(block: tuple) -> list[tuple[Moments, int]]:
        return [
            (Moments.of(values), len(set(areas)))
            for areas, values in build_samples(block)
        ]

    def compute_variances(block: tuple) -> list:
        return [
            model.variances(*sample) if model else 0
            for model, sample in zip(regressions, build_samples(block))
        ]

    variables = [*features, *targets]
    nan_filled_df = df.withColumns(
        {name: F.coalesce(name, F.lit(np.nan)) for name in variables}
    )
    with cached_blocks(
        area_histories(nan_filled_df, variables), unpack_histories
    ) as blocks:
        summaries = blocks.total(summarize_block) or summarize_block(
            (np.zeros(0, int), np.zeros((len(variables), 0)))
        )
        regressions = [_solve_regression(*summary) for summary in summaries]
        variances = blocks.total(compute_variances)

    results = []
    for target_index, (target, (moments, n_areas), model) in enumerate(
        zip(targets, summaries, regressions)
    ):
        estimates = [(None, None)] * n_features
        if model:
            n_rows, scales = moments.count, moments.scales
            correction = (
                n_areas
                / (n_areas - 1)
                * (n_rows - 1)
                / (n_rows - 1 - np.count_nonzero(scales))
            )
            coef_and_stderr = (
                np.column_stack(
                    [model.weights, np.sqrt(correction * variances[target_index])]
                )
                * scales[:, None]
            )
            estimates = [
                pair if scale else (None, None)
                for pair, scale in zip(coef_and_stderr.tolist(), scales)
            ]
        results += [
            (target, name, moments.count, n_areas, *pair)
            for name, pair in zip(features, estimates)
        ]
    estimates_df = df.sparkSession.createDataFrame(results, _SCHEMA)
    return estimates_df.withColumn("t_value", F.try_divide("coefficient", "std_error"))
