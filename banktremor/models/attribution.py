"""Feature attribution for the two-stage stress score using exact Shapley values.

The score is the product of a logistic model and a linear model clipped at zero, so features interact and there is no
closed form. Both margins are additive in the features, though, so a task evaluates all coalitions for a batch of rows.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banktremor.models.descent import sigmoid
from banktremor.models.linear import LinearModel

MAX_FEATURES = 20
DRIVER_SCHEMA = (
    "feature string, feature_value double, baseline_value double, contribution double, base_stress double, "
    "stress double"
)

_COALITION_VALUES_PER_BATCH = 1 << 17


def stress_drivers(
    rows: DataFrame,
    key_cols: Sequence[str],
    classifier: LinearModel,
    severity: LinearModel,
    baseline: Mapping[str, float],
) -> DataFrame:
    """Return one row per input row and feature, with ``key_cols`` and the ``DRIVER_SCHEMA`` columns.

    A coalition is scored using the row's values for its features and the ``baseline`` for all others. A row's
    contributions sum to ``stress`` minus ``base_stress``. Nulls are imputed with the baseline, and a feature at its
    baseline contributes zero. No shuffle is needed, but the cost doubles with each feature.
    """
    features = list(classifier.features)
    if len(features) > MAX_FEATURES:
        raise ValueError(
            f"Exact Shapley values are offered for up to {MAX_FEATURES} features"
        )
    baseline_values = np.array([baseline[name] for name in features], float)
    explain_chunk = partial(shapley_values, classifier, severity, baseline_values)
    chunk_size = max(_COALITION_VALUES_PER_BATCH >> len(features), 1)

    def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.flatten().to_numpy().reshape(-1, len(features))
            chunks = (
                values[start : start + chunk_size]
                for start in range(0, len(values), chunk_size)
            )
            yield pa.array(
                [result for chunk in chunks for result in explain_chunk(chunk)],
                pa.list_(pa.float64()),
            )

    values = F.array(
        *[
            F.coalesce(F.col(name).cast("double"), F.lit(baseline[name]))
            for name in features
        ]
    )
    explained_df = rows.withColumns(
        {"_values": values, "_parts": F.arrow_udf(explain, "array<double>")(values)}
    )
    feature_index = F.col("_place")
    explanation = F.col("_parts")
    return explained_df.select(
        *key_cols, explanation, F.posexplode("_values").alias("_place", "feature_value")
    ).select(
        *key_cols,
        F.lit(features)[feature_index].alias("feature"),
        "feature_value",
        F.lit(baseline_values.tolist())[feature_index].alias("baseline_value"),
        explanation[feature_index].alias("contribution"),
        explanation[len(features)].alias("base_stress"),
        explanation[len(features) + 1].alias("stress"),
    )


def shapley_values(
    classifier: LinearModel,
    severity: LinearModel,
    typical: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Return each row's Shapley values, followed by the score at the baseline ``typical`` and the row's own score.

    Coalitions are indexed by bitmask, so those with and without a given feature are two halves of a reshaped array.
    """
    n_features = len(typical)

    def subset_sums(terms: np.ndarray, initial: float) -> np.ndarray:
        sums = np.full((1, terms.shape[1]), initial)
        for term in terms:
            sums = np.vstack([sums, sums + term])
        return sums

    log_odds, losses = (
        subset_sums(
            ((rows - typical) * model.weights).T,
            model.intercept + (typical - model.centres) @ model.weights,
        )
        for model in (classifier, severity)
    )
    coalition_values = sigmoid(log_odds) * np.maximum(losses, 0)
    shapley_weights = np.array(
        [
            1 / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
        ]
    )
    shapley_weights = shapley_weights[
        subset_sums(np.ones((n_features - 1, 1), int), 0).ravel()
    ]
    splits = (
        coalition_values.reshape(-1, 2, 1 << feature_index, len(rows))
        for feature_index in range(n_features)
    )
    contributions = [
        np.einsum(
            "s,sr", shapley_weights, (split[:, 1] - split[:, 0]).reshape(-1, len(rows))
        )
        for split in splits
    ]
    return np.column_stack([*contributions, coalition_values[0], coalition_values[-1]])
