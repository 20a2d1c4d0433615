"""The two-stage stress model with gradient-boosted trees in both stages."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.models.stress import StressColumns, attach_no_scores, attach_scores
from banktremor.workspace import run_concurrently

# Use shallow trees and a large minimum leaf size, because yearly bank results are mostly noise.
TREE_SETTINGS = {
    "maxIter": 10,
    "maxDepth": 3,
    "stepSize": 0.25,
    "minInstancesPerNode": 25,
    "seed": 1,
}


def boosted_score(
    rows: DataFrame, features: Sequence[str], names: StressColumns, is_train: Column
) -> DataFrame:
    """Score already imputed rows like ``two_stage_score``. With one training class, the probability is that label."""
    rows = rows.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )
    train_df = rows.filter(is_train)
    min_label, max_label = train_df.select(
        F.min(names.label), F.max(names.label)
    ).first()
    if max_label is None:
        return attach_no_scores(rows.drop("features"), names)

    def fit(estimator: Estimator, df: DataFrame) -> Transformer:
        return estimator.setParams(**TREE_SETTINGS).fit(df)

    severity_train_df = train_df.filter(F.col(names.label) == max_label)
    fit_jobs = [
        lambda: fit(
            GBTRegressor(labelCol=names.severity, predictionCol="_severity"),
            severity_train_df,
        )
    ]
    probability = F.lit(float(max_label))
    if min_label < max_label:
        fit_jobs.append(lambda: fit(GBTClassifier(labelCol=names.label), train_df))
        probability = vector_to_array(F.col("probability"))[1]
    for model in run_concurrently(rows.sparkSession, *fit_jobs):
        rows = model.transform(rows)
    scored_df = attach_scores(rows, probability, F.col("_severity"), names)
    return scored_df.drop(
        "features", "_severity", "rawPrediction", "probability", "prediction"
    )
