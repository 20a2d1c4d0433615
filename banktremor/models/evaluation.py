"""Out-of-time evaluation of feature sets. Test rows never leak into imputation, scaling or fitting.

Models for all folds and feature sets are fitted together in a few shared passes over the data.
The input is scanned several times, so it should be persisted or materialized.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.errors import InputError
from banktremor.functions.numbers import clamp_non_negative
from banktremor.models.features import compute_fill_medians
from banktremor.models.linear import FitSpec, LinearModel, fit_linear_models
from banktremor.models.refitting import refitted_gains
from banktremor.operators.bootstrap import (
    RESAMPLES,
    gain_intervals,
    resampled_classification_metrics,
    resampled_r_squared,
)
from banktremor.operators.metrics import (
    classification_metrics,
    r_squared,
    regression_metrics,
)
from banktremor.operators.periods import (
    lookup_by_period,
    filter_periods,
    require_two_periods,
)
from banktremor.operators.ranking import with_rank
from banktremor.operators.reshaping import unpivot_metrics
from banktremor.workspace import materialize

IMPORTANCE_SCHEMA = "feature string, n_test bigint, base_auc double, shuffled_auc double, importance double"
_COMPARISON_SCHEMA = (
    "setup string, train_years string, test_year int, n_train bigint, n_test bigint, auc_bad_year double, "
    "average_precision double, brier double, r2_severity double"
)
_GAIN_SCHEMA = (
    "horizon int, test_year int, n_train bigint, n_test bigint, r2_base double, r2_with_news double, "
    "r2_gain double"
)
_PREDICTION_SCHEMA = "kind string, horizon int, test_year int, n_train bigint, stname string, actual double, setup int, predicted double"
_REFIT_SCHEMA = "horizon int, test_year int, n_train bigint, resampled string, replicate bigint, n_rows bigint, gain double"

# Model kind -> horizon -> target column.
Targets = Mapping[str, Mapping[int, str]]


def compare_feature_sets(
    df: DataFrame, feature_sets: Mapping[str, Sequence[str]], last_year_only: bool
) -> DataFrame:
    """Backtest each non-empty feature set with an expanding training window.

    Every year after the first is a test year. With ``last_year_only``, only the last year is tested, which requires
    at least two years of data. Unlike the stress score, this trains the severity model on all training rows
    regardless of label, and imputes null features instead of dropping them.
    """
    features = list(
        dict.fromkeys(name for names in feature_sets.values() for name in names)
    )
    non_null_counts = [F.count(name).alias(name) for name in features]
    year_counts = sorted(
        df.groupBy("year").agg(F.count("*").alias("_rows"), *non_null_counts).collect()
    )
    years = [row.year for row in year_counts]
    if last_year_only and not years:
        raise InputError("No labelled row of the panel has news sentiment")
    test_years = require_two_periods(years)[-1:] if last_year_only else years[1:]
    if not test_years or not features:
        return df.sparkSession.createDataFrame([], _COMPARISON_SCHEMA)

    folds = {year: F.col("year") < year for year in test_years}
    cols_with_nulls = [
        name
        for name in features
        if any(row[name] < row["_rows"] for row in year_counts)
    ]
    n_rows = sum(row["_rows"] for row in year_counts)
    fill_values = dict(
        zip(
            folds,
            compute_fill_medians(df, cols_with_nulls, list(folds.values()), n_rows),
        )
    )
    specs = {
        (setup, year, kind): FitSpec(kind, names, target, is_train, fill_values[year])
        for setup, names in feature_sets.items()
        for year, is_train in folds.items()
        for kind, target in (("logistic", "bad_year"), ("ridge", "severity"))
        if names
    }
    models = dict(zip(specs, fit_linear_models(df, list(specs.values()))))

    predictions = [
        F.struct(
            F.lit(setup).alias("setup"),
            lookup_by_period(
                {year: models[setup, year, "logistic"].probability() for year in folds}
            ).alias("p"),
            lookup_by_period(
                {year: models[setup, year, "ridge"].margin() for year in folds}
            ).alias("sev_hat"),
        )
        for setup, names in feature_sets.items()
        if names
    ]
    scored_df = filter_periods(df, test_years).select(
        "year", "bad_year", "severity", F.inline(F.array(*predictions))
    )
    scored_df = materialize(
        scored_df.withColumn("sev_hat", clamp_non_negative(F.col("sev_hat")))
    )
    keys = ["setup", "year"]
    n_train = {
        year: F.lit(sum(row["_rows"] for row in year_counts if row.year < year))
        for year in folds
    }
    train_ranges = {
        year: F.lit(f"{years[0]}-{years[years.index(year) - 1]}") for year in folds
    }
    return (
        classification_metrics(scored_df, "bad_year", "p", keys)
        .join(
            regression_metrics(scored_df, "severity", "sev_hat", keys).select(
                *keys, "r2"
            ),
            keys,
        )
        .select(
            "setup",
            lookup_by_period(train_ranges).alias("train_years"),
            F.col("year").alias("test_year"),
            lookup_by_period(n_train).cast("bigint").alias("n_train"),
            F.col("n_rows").alias("n_test"),
            F.col("roc_auc").alias("auc_bad_year"),
            "average_precision",
            "brier",
            F.col("r2").alias("r2_severity"),
        )
    )


class _HorizonExperiment(NamedTuple):
    """The model kind, train/test split, metadata columns and models without and with news for one horizon."""

    kind: str
    train: DataFrame
    test: DataFrame
    description: list[Column]
    target: Column
    without_news: LinearModel
    with_news: LinearModel

    def predictions(self) -> Column:
        """Explode each row into ``setup`` (0 without news, 1 with) and the ``predicted`` value or probability."""
        predict = (
            LinearModel.probability if self.kind == "logistic" else LinearModel.margin
        )
        return F.posexplode(
            F.array(predict(self.without_news), predict(self.with_news))
        ).alias("setup", "predicted")


def _build_horizon_experiments(
    df: DataFrame, base_cols: Sequence[str], news_cols: Sequence[str], targets: Targets
) -> list[_HorizonExperiment]:
    """Split the data and fit models without and with news for each horizon that has training rows.

    The test year is the last year with a non-null target. Training ends ``max(horizon, 1)`` years earlier, so that
    all training targets were known by the test year.
    """
    tasks = [
        (kind, horizon, target)
        for kind, by_horizon in targets.items()
        for horizon, target in by_horizon.items()
    ]
    non_null_counts = [F.count(target).alias(target) for _, _, target in tasks]
    year_counts = (
        df.groupBy("year").agg(F.count("*").alias("_rows"), *non_null_counts).collect()
    )
    splits, folds = [], []
    for kind, horizon, target in tasks:
        test_year = max((row.year for row in year_counts if row[target]), default=0)
        last_train_year = test_year - max(horizon, 1)
        if n_train := sum(
            row[target] for row in year_counts if row.year <= last_train_year
        ):
            meta = {
                "horizon": F.lit(horizon),
                "test_year": F.lit(test_year),
                "n_train": F.lit(n_train).cast("bigint"),
            }
            test_df = filter_periods(df.dropna(subset=target), [test_year])
            is_train = F.isnotnull(target) & (F.col("year") <= last_train_year)
            meta_cols = [column.alias(name) for name, column in meta.items()]
            splits.append(
                (kind, df.filter(is_train), test_df, meta_cols, F.col(target))
            )
            folds.append(FitSpec(kind, base_cols, target, is_train))
    if not folds:
        return []

    features = [*base_cols, *news_cols]
    n_rows = sum(row["_rows"] for row in year_counts)
    medians = compute_fill_medians(df, features, [fold.where for fold in folds], n_rows)
    specs = [
        replace(fold, features=names, fills=fills)
        for fold, fills in zip(folds, medians)
        for names in (base_cols, features)
    ]
    models = fit_linear_models(df, specs)
    return [
        _HorizonExperiment(*split, *pair)
        for split, *pair in zip(splits, models[::2], models[1::2])
    ]


def _gain_aggregates() -> tuple[Column, Column, Column]:
    """Return aggregate expressions for a ``metric`` without news, with news, and the improvement from adding news."""
    without_news, with_news = (
        F.max(F.when(F.col("setup") == setup, F.col("value"))) for setup in (0, 1)
    )
    gain = F.when(F.col("metric") == "brier", without_news - with_news).otherwise(
        with_news - without_news
    )
    return without_news, with_news, gain


def paired_predictions(
    df: DataFrame, base_cols: Sequence[str], news_cols: Sequence[str], targets: Targets
) -> DataFrame:
    """Return the ``actual`` and ``predicted`` outcome of each test area, per model ``kind`` and ``setup``."""
    prediction_dfs = [
        experiment.test.select(
            F.lit(experiment.kind),
            *experiment.description,
            "stname",
            experiment.target,
            experiment.predictions(),
        )
        for experiment in _build_horizon_experiments(df, base_cols, news_cols, targets)
    ]
    return reduce(
        DataFrame.union,
        prediction_dfs,
        df.sparkSession.createDataFrame([], _PREDICTION_SCHEMA).limit(0),
    )


def resampled_gains(
    predictions_df: DataFrame, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Return the ``gain`` from news per horizon, ``metric`` and bootstrap replicate, resampling by area.

    Expects the persisted output of ``paired_predictions``.
    """
    keys = ["horizon", "setup"]
    area_key = F.struct(F.lit(seed), "stname")
    unpivoted_dfs = []
    for kind, resample in (
        ("logistic", resampled_classification_metrics),
        ("ridge", resampled_r_squared),
    ):
        metrics_df = resample(
            predictions_df.filter(F.col("kind") == kind),
            "actual",
            "predicted",
            area_key,
            keys,
            resamples,
        )
        id_cols = [*keys, "replicate", "n_rows"]
        unpivoted_dfs.append(
            unpivot_metrics(metrics_df, id_cols, metrics_df.drop(*id_cols).columns)
        )
    return (
        DataFrame.union(*unpivoted_dfs)
        .groupBy("horizon", "metric", "replicate", "n_rows")
        .agg(_gain_aggregates()[-1].alias("gain"))
    )


def gain_significance(
    predictions_df: DataFrame, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Return the gain from news and its bootstrap interval per horizon and ``metric``, resampling by area.

    Expects the persisted output of ``paired_predictions``.
    """
    gains_df = resampled_gains(predictions_df, resamples, seed)
    return gain_intervals(gains_df, ["horizon", "metric"]).withColumnRenamed(
        "n_rows", "n_test"
    )


def refitted_gain_significance(
    df: DataFrame,
    base_cols: Sequence[str],
    news_cols: Sequence[str],
    targets: Mapping[int, str],
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap the ``compare_nested_regressors`` gains by area, resampling the test set, training set and both."""
    area_key = F.struct(F.lit(seed), "stname")
    gains_df = df.sparkSession.createDataFrame([], _REFIT_SCHEMA).limit(0)
    for experiment in _build_horizon_experiments(
        df, base_cols, news_cols, {"ridge": targets}
    ):
        replicates_df = refitted_gains(
            experiment.train,
            experiment.test,
            experiment.target,
            experiment.with_news,
            base_cols,
            area_key,
            resamples,
        )
        gains_df = gains_df.union(replicates_df.select(*experiment.description, "*"))
    return gain_intervals(
        gains_df, ["horizon", "resampled", "test_year", "n_train"]
    ).withColumnRenamed("n_rows", "n_test")


def compare_nested_regressors(
    df: DataFrame,
    base_cols: Sequence[str],
    news_cols: Sequence[str],
    targets: Mapping[int, str],
) -> DataFrame:
    """Compare the out-of-time R-squared of ridge models without and with news, per horizon."""
    result_dfs = [
        experiment.test.select(
            *experiment.description,
            F.count("*").alias("n_test"),
            r_squared(experiment.target, experiment.without_news.margin()).alias(
                "r2_base"
            ),
            r_squared(experiment.target, experiment.with_news.margin()).alias(
                "r2_with_news"
            ),
        )
        for experiment in _build_horizon_experiments(
            df, base_cols, news_cols, {"ridge": targets}
        )
    ]
    if not result_dfs:
        return df.sparkSession.createDataFrame([], _GAIN_SCHEMA)
    return reduce(DataFrame.unionByName, result_dfs).withColumn(
        "r2_gain", F.col("r2_with_news") - F.col("r2_base")
    )


def compare_nested_classifiers(
    df: DataFrame,
    base_cols: Sequence[str],
    news_cols: Sequence[str],
    labels: Mapping[int, str],
) -> DataFrame:
    """Compare logistic models without and with news, per horizon and ``metric``. Positive ``gain`` means news helps."""
    keys = ["horizon", "test_year", "n_train"]
    predictions_df = materialize(
        paired_predictions(df, base_cols, news_cols, {"logistic": labels})
    )
    metrics_df = classification_metrics(
        predictions_df, "actual", "predicted", [*keys, "setup"]
    )
    unpivoted_df = unpivot_metrics(
        metrics_df,
        [*keys, "setup", "n_rows", "n_bad"],
        ["roc_auc", "average_precision", "brier"],
    )
    without_news, with_news, gain = _gain_aggregates()
    return unpivoted_df.groupBy(
        "horizon",
        "metric",
        "test_year",
        "n_train",
        F.col("n_rows").alias("n_test"),
        "n_bad",
    ).agg(
        without_news.alias("value_base"),
        with_news.alias("value_with_news"),
        gain.alias("gain"),
    )


def permutation_importance(
    model: LinearModel,
    test_df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    repeats: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Measure the drop in a logistic model's ROC AUC when each feature in turn is permuted across all test rows.

    Rows are ranked by a seeded hash of ``keys``, once per repeat and once for the unpermuted baseline (repeat 0).
    Joining on rank gives each baseline row the feature value of the row with the same rank in the repeat. The
    resulting permutation is uniform, deterministic across runs and shared by all features.
    """
    features = list(model.features)
    repeated_df = test_df.select(
        *keys,
        label_col,
        *features,
        F.explode(F.sequence(F.lit(0), F.lit(repeats))).alias("repeat"),
    )
    hashed_df = repeated_df.withColumn("lot", F.xxhash64(F.lit(seed), "repeat", *keys))
    ranked_df = with_rank(hashed_df, ["lot", *keys], by=["repeat"])
    baseline_df = ranked_df.filter(F.col("repeat") == 0).select(
        "rank_no", label_col, *features
    )
    permuted_df = ranked_df.select(
        "rank_no", "repeat", F.array(*features).cast("array<double>").alias("donated")
    )

    exploded_df = (
        baseline_df.join(permuted_df, "rank_no")
        .select("*", F.posexplode("donated").alias("position", "value"))
        .filter((F.col("repeat") > 0) | (F.col("position") == 0))
    )
    position = F.col("position")
    value = F.col("value")
    permuted_cols = {
        name: F.when(position == i, value).otherwise(F.col(name))
        for i, name in enumerate(features)
    }
    scored_df = exploded_df.withColumns(permuted_cols).withColumn(
        "p", model.probability()
    )
    metrics_df = materialize(
        classification_metrics(scored_df, label_col, "p", ["position", "repeat"])
    )

    base_auc = metrics_df.filter(F.col("repeat") == 0).select("roc_auc").scalar()
    return (
        metrics_df.filter(F.col("repeat") > 0)
        .withColumns(
            {
                "feature": F.lit(features)[position],
                "n_test": F.col("n_rows"),
                "base_auc": base_auc,
            }
        )
        .groupBy("feature", "n_test", "base_auc")
        .agg(F.avg(F.col("base_auc") - F.col("roc_auc")).alias("importance"))
        .withColumn("shuffled_auc", F.col("base_auc") - F.col("importance"))
        .select("feature", "n_test", "base_auc", "shuffled_auc", "importance")
    )
