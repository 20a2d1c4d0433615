"""Poisson bootstrap that refits ridge models in every replicate.

Resampling only the test rows treats the fitted models as fixed. That ignores the sampling variance of the
coefficients, through which extra features can reduce accuracy. A ridge fit and its test error depend on the data
only through its cross products, so one pass sums those using hash-based Poisson weights for all replicates, leaving
a small linear system to solve for each. The size of each task's result is independent of the row count.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.models.blocks import cached_blocks
from banktremor.models.features import fill_features
from banktremor.models.linear import LinearModel
from banktremor.operators.bootstrap import RESAMPLES, poisson_weights

_WEIGHTS_PER_BATCH = 1 << 19

# A centred sum of squares below this fraction of the raw sum is rounding error; treat the variable as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-10


def refitted_gains(
    train_df: DataFrame,
    test_df: DataFrame,
    target: Column,
    model: LinearModel,
    base_cols: Sequence[str],
    cluster_key: Column,
    resamples: int = RESAMPLES,
) -> DataFrame:
    """Return the test R-squared gain of a ridge ``model`` over one using only ``base_cols``, per ``replicate``.

    ``resampled`` indicates which split is weighted: 'test', 'training' or 'both'. Rows sharing a ``cluster_key`` get
    the same weight in both splits, which preserves their dependence across years. Scales are refitted, but fill values
    are fixed. ``gain`` is null if no training row was sampled or the sampled test targets are all equal.
    """
    train_sums, test_sums = (
        _cross_products(df, target, model, cluster_key, resamples)
        for df in (train_df, test_df)
    )
    base_mask = np.isin(model.features, base_cols)
    base_coefs, full_coefs = (
        _residual_coefficients(train_sums, mask)
        for mask in (base_mask, np.ones_like(base_mask))
    )

    replicates = np.arange(resamples + 1)
    original = np.zeros(resamples + 1, int)
    tables = []
    for name, train_idx, test_idx in (
        ("test", original, replicates),
        ("training", replicates, original),
        ("both", replicates, replicates),
    ):
        gain = _r_squared(full_coefs[train_idx], test_sums[test_idx]) - _r_squared(
            base_coefs[train_idx], test_sums[test_idx]
        )
        meta = {
            "resampled": [name] * len(replicates),
            "replicate": replicates,
            "n_rows": test_sums[test_idx, 0, 0].astype(np.int64),
        }
        tables.append(
            pa.table(
                {
                    **meta,
                    "gain": pa.array(
                        gain, mask=np.isnan(gain) | (train_sums[train_idx, 0, 0] == 0)
                    ),
                }
            )
        )
    return train_df.sparkSession.createDataFrame(pa.concat_tables(tables))


def _cross_products(
    df: DataFrame,
    target: Column,
    model: LinearModel,
    cluster_key: Column,
    resamples: int,
) -> np.ndarray:
    """Return weighted cross products of a constant 1, the features and the target, indexed ``[replicate, i, j]``.

    The features and target are centred on the model's training means.
    """
    features = [
        F.col(name) - float(centre)
        for name, centre in zip(model.features, model.centres)
    ]
    centred_df = fill_features(df, model.fills).select(
        F.xxhash64(cluster_key), F.lit(1.0), *features, target - model.intercept
    )

    def pack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes, *values = (column.to_numpy() for column in batch.columns)
        return hashes, np.column_stack(values)

    n_vars = len(features) + 2
    with cached_blocks(
        centred_df.toDF(*(f"line_{i}" for i in range(n_vars + 1))).dropna(), pack_batch
    ) as blocks:
        sums = blocks.total(partial(_weighted_sums, resamples))
    products, (row_idx, col_idx) = np.zeros(
        (resamples + 1, n_vars, n_vars)
    ), np.triu_indices(n_vars)
    if sums is not None:
        products[:, row_idx, col_idx] = products[:, col_idx, row_idx] = sums
    return products


def _weighted_sums(resamples: int, block: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    hashes, values = block
    row_idx, col_idx = np.triu_indices(values.shape[1])
    products = values[:, row_idx] * values[:, col_idx]
    replicates = np.arange(resamples + 1)
    step = max(_WEIGHTS_PER_BATCH // max(len(hashes), 1), 1)
    return np.vstack(
        [
            poisson_weights(hashes, batch).T @ products
            for batch in np.split(replicates, replicates[step::step])
        ]
    )


def _centred_moments(products: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the means, centred cross products and non-zero variance mask of the features and target, per replicate."""
    sums = products[:, 0, 1:]
    raw = products[:, 1:, 1:]
    means = sums / np.maximum(products[:, :1, 0], 1)
    centred = raw - sums[:, :, None] * means[:, None, :]
    return (
        means,
        centred,
        np.einsum("rii->ri", centred)
        > _ZERO_VARIANCE_TOLERANCE * np.einsum("rii->ri", raw),
    )


def _residual_coefficients(
    products: np.ndarray, feature_mask: np.ndarray
) -> np.ndarray:
    """Fit ridge on the selected features per replicate, returning coefficients that map a row to its residual."""
    means, centred, has_variance = _centred_moments(products)
    variances = np.einsum("rii->ri", centred)[:, :-1] / np.maximum(
        products[:, :1, 0], 1
    )
    scales = np.where(has_variance[:, :-1] & feature_mask, variances, np.inf) ** -0.5
    normal_matrix = centred[:, :-1, :-1] * scales[:, :, None] * scales[
        :, None, :
    ] + np.eye(len(feature_mask))
    weights = (
        np.linalg.solve(normal_matrix, (centred[:, :-1, -1] * scales)[:, :, None])[
            :, :, 0
        ]
        * scales
    )
    intercepts = means[:, -1] - (weights * means[:, :-1]).sum(axis=1)
    return np.column_stack([-intercepts, -weights, np.ones(len(products))])


def _r_squared(coefs: np.ndarray, products: np.ndarray) -> np.ndarray:
    _, centred, has_variance = _centred_moments(products)
    return 1 - np.einsum("ri,rij,rj->r", coefs, products, coefs) / np.where(
        has_variance[:, -1], centred[:, -1, -1], np.nan
    )
