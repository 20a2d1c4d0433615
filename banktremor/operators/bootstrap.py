"""Poisson bootstrap (Hanley and MacGibbon 2006) of evaluation metrics, computing all resamples in shared passes.

Each resample assigns every unit a Poisson(1) weight, derived by hashing the unit and the ``replicate`` number. Rows
are therefore never duplicated, weights are deterministic across tasks and reruns, and a unit has the same weight in
every group, which makes model comparisons paired. Replicate 0 is the original sample, with all weights set to one.

Rows are packed into blocks of bounded size, and each block is reduced to a few partial aggregates per replicate.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banktremor.operators.joins import lookup
from banktremor.operators.ranking import with_running_totals
from banktremor.workspace import materialize

RESAMPLES = 4_000
BLOCK_ROWS = 8_192

_WEIGHTS_PER_BATCH = 1 << 17
_UNIFORM_BITS = 16
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])

# Gains this small are floating-point noise from summing the same errors in a different order.
ZERO_GAIN_TOLERANCE = 1e-14


def hashed_draws(unit_hashes: np.ndarray, replicates: np.ndarray) -> np.ndarray:
    """Return uniform 64-bit ``draws[unit, replicate]`` by mixing the unit hashes with SplitMix64."""
    mixed = unit_hashes.astype(np.uint64)[:, None] + replicates.astype(
        np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed


def poisson_weights(unit_hashes: np.ndarray, replicates: np.ndarray) -> np.ndarray:
    """Return Poisson(1) ``weights[unit, replicate]`` for 64-bit unit hashes. Replicate 0 is all ones."""
    bucket_sizes = np.diff(
        np.round(_POISSON_CDF * 2**_UNIFORM_BITS), prepend=0
    ).astype(int)
    uniform = (
        hashed_draws(unit_hashes, replicates) >> np.uint64(64 - _UNIFORM_BITS)
    ).view(np.int64)
    weights = np.repeat(np.arange(len(bucket_sizes), dtype=np.uint8), bucket_sizes)[
        uniform
    ].astype(float)
    weights[:, replicates == 0] = 1
    return weights


def resampled_classification_metrics(
    rows: DataFrame,
    label: str,
    score: str,
    unit: Column,
    by: Sequence[str],
    resamples: int = RESAMPLES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute exact weighted ``n_rows``, ``roc_auc``, ``average_precision`` and ``brier`` per group and replicate.

    The ranking is the same in every replicate, so it is split into blocks once. The first pass sums class weights
    per block, and the second sweeps each block's thresholds, offset by the cumulative weight of higher-ranked blocks.
    A group of tied scores larger than a block is hash-partitioned into pieces that all share the group's cumulative
    bounds. The input is scanned twice.
    """
    columns = (
        F.col(score).cast("double").alias("score"),
        F.col(label).alias("label"),
        F.xxhash64(unit).alias("lot"),
    )
    rows = rows.select(*by, *columns).dropna(subset=["score", "label"])
    tie_size = F.col("count")
    ties = with_running_totals(
        rows.groupBy(*by, "score").count(), by, [F.desc("score")], {"so_far": tie_size}
    )
    block_id = 2 * F.floor((F.col("so_far") - tie_size) / block_rows) + (
        tie_size > block_rows
    ).cast("int")
    ties = ties.select(
        *by,
        "score",
        block_id.alias("block"),
        F.ceil(tie_size / block_rows).alias("pieces"),
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("score", "label", "lot")), asc=False
    ).alias("rows")
    pieces = lookup(rows, ties, [*by, "score"], "inner").groupBy(
        *by, "block", F.pmod("lot", "pieces").alias("piece")
    )
    pieces = materialize(pieces.agg(sorted_rows))

    totals = _aggregate_per_replicate(
        pieces, [*by, "block"], _class_weights, ["bad", "all"], resamples
    )
    totals = totals.groupBy(*by, "block", "replicate").agg(
        F.sum("bad").alias("bad"), F.sum("all").alias("all")
    )
    positives, total = (
        F.sum(name).over(Window.partitionBy(*by, "replicate").orderBy("block"))
        for name in ("bad", "all")
    )
    bounds = totals.select(
        *by,
        "block",
        F.array("replicate", positives - F.col("bad"), positives, total).alias("edges"),
    )
    bounds = bounds.groupBy(*by, "block").agg(
        F.flatten(F.sort_array(F.collect_list("edges"))).alias("edges")
    )

    sum_columns = ["bad", "all", "won", "precision", "errors"]
    partial_sums = _aggregate_per_replicate(
        lookup(pieces, bounds, [*by, "block"], "inner"),
        by,
        _sweep_thresholds,
        sum_columns,
        resamples,
        "edges",
    )
    positives, total, concordant, precision, errors = map(F.sum, sum_columns)
    return partial_sums.groupBy(*by, "replicate").agg(
        total.cast("bigint").alias("n_rows"),
        F.try_divide(concordant, positives * (total - positives)).alias("roc_auc"),
        F.try_divide(precision, positives).alias("average_precision"),
        F.try_divide(errors, total).alias("brier"),
    )


def resampled_r_squared(
    rows: DataFrame,
    target: str,
    prediction: str,
    unit: Column,
    by: Sequence[str],
    resamples: int = RESAMPLES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute ``n_rows`` and ``r2`` per group and replicate. ``r2`` is null if the sampled targets are constant."""
    rows = rows.dropna(subset=[target, prediction])
    actual = F.col(target).cast("double")
    unit_hash = F.xxhash64(unit)
    row = F.struct(
        actual.alias("target"),
        (actual - F.col(prediction)).alias("error"),
        unit_hash.alias("lot"),
    )
    block_id = F.pmod(
        unit_hash, F.lit(math.ceil(max(rows.count(), 1) / block_rows))
    ).alias("block")
    blocks = rows.groupBy(*by, block_id).agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    moments = _aggregate_per_replicate(
        blocks,
        by,
        _moments,
        ["n", "mean", "squares", "errors", "least", "greatest"],
        resamples,
    )

    n = F.col("n")
    mean = F.col("mean")
    window = Window.partitionBy(*by, "replicate")
    mean_delta = mean - F.try_divide(
        F.sum(n * mean).over(window), F.sum(n).over(window)
    )
    r_squared = F.when(
        F.min("least") < F.max("greatest"),
        1 - F.try_divide(F.sum("errors"), F.sum("squares")),
    )
    pooled = moments.withColumn(
        "squares", F.col("squares") + n * mean_delta**2
    ).groupBy(*by, "replicate")
    return pooled.agg(F.sum(n).cast("bigint").alias("n_rows"), r_squared.alias("r2"))


def resampled_capture(
    ranked: DataFrame,
    amounts: Mapping[str, Column],
    unit: Column,
    by: Sequence[str],
    period: str,
    budgets: Sequence[float],
    resamples: int = RESAMPLES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute the ``share`` of each amount (``metric``) captured over all periods, per group, ``budget`` and replicate.

    ``rank_no`` ranks the rows within each group and period. A budget selects that fraction of the top-ranked rows,
    prorating the row at the cutoff. The cutoff is recomputed for each resample, so all groups always select the same
    number of rows. Null amounts count as zero, and the share is null when the total is zero.
    """
    ranking_keys, budgets = [*by, period], sorted(set(map(float, budgets)))
    values = [
        F.coalesce(amount.cast("double"), F.lit(0.0)).alias(name)
        for name, amount in amounts.items()
    ]
    row = F.struct("rank_no", *values, F.xxhash64(unit).alias("lot"))
    block_id = F.floor((F.col("rank_no") - 1) / block_rows).alias("block")
    blocks = materialize(
        ranked.groupBy(*ranking_keys, block_id).agg(
            F.sort_array(F.collect_list(row)).alias("rows")
        )
    )

    block_weights = _aggregate_per_replicate(
        blocks,
        [*ranking_keys, "block"],
        lambda weights, *_: [weights.sum(axis=0)],
        ["all"],
        resamples,
    )
    window = Window.partitionBy(*ranking_keys, "replicate")
    weight_before = F.sum("all").over(window.orderBy("block")) - F.col("all")
    bounds = block_weights.select(
        *ranking_keys,
        "block",
        F.array("replicate", weight_before, F.sum("all").over(window)).alias("edges"),
    )
    bounds = bounds.groupBy(*ranking_keys, "block").agg(
        F.flatten(F.sort_array(F.collect_list("edges"))).alias("edges")
    )

    sum_columns = [
        "all",
        *amounts,
        *(f"{name}_{index}" for index in range(len(budgets)) for name in amounts),
    ]
    blocks = lookup(blocks, bounds, [*ranking_keys, "block"], "inner")
    captured = _aggregate_per_replicate(
        blocks, by, partial(_capture_sums, budgets), sum_columns, resamples, "edges"
    )
    shares = [
        F.struct(
            F.lit(budget).alias("budget"),
            F.lit(name).alias("metric"),
            F.try_divide(F.sum(f"{name}_{index}"), F.sum(name)).alias("share"),
        )
        for index, budget in enumerate(budgets)
        for name in amounts
    ]
    totals = F.sum("all").cast("bigint").alias("n_rows"), F.array(*shares).alias(
        "shares"
    )
    return (
        captured.groupBy(*by, "replicate")
        .agg(*totals)
        .select(*by, "replicate", "n_rows", F.inline("shares"))
    )


def gain_intervals(gains: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's observed ``gain`` with its bootstrap standard error, 95% interval and one-sided p-value.

    Resamples with a null gain are skipped. If the observed gain is null, so is the gain of every resample.
    """
    is_original = F.col("replicate") == 0
    resampled_gain = F.when(~is_original, F.col("gain"))
    return gains.groupBy(*by).agg(
        F.max(F.when(is_original, F.col("n_rows"))).alias("n_rows"),
        F.max(F.when(is_original, F.col("gain"))).alias("gain"),
        F.stddev_samp(resampled_gain).alias("std_error"),
        F.percentile(resampled_gain, 0.025).alias("ci_low"),
        F.percentile(resampled_gain, 0.975).alias("ci_high"),
        F.avg((resampled_gain <= ZERO_GAIN_TOLERANCE).cast("int")).alias("p_value"),
    )


def _aggregate_per_replicate(
    blocks: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    output_names: Sequence[str],
    resamples: int,
    *extra_columns: str,
) -> DataFrame:
    """Apply ``agg_func`` to each block's weights and fields, returning one row per block and replicate.

    ``extra_columns`` names flattened arrays with a fixed number of values per replicate. Each is reshaped to one row
    per replicate, and its columns are passed to ``agg_func`` as additional arguments.
    """

    def reduce_block(rows: pa.ListScalar, *extra_arrays: pa.ListScalar) -> np.ndarray:
        *fields, unit_hashes = (values.to_numpy() for values in rows.values.flatten())
        extra_args = [
            arg
            for array in extra_arrays
            for arg in array.values.to_numpy().reshape(resamples + 1, -1).T
        ]
        batch_size = max(_WEIGHTS_PER_BATCH // len(unit_hashes), 1)
        replicates = np.arange(resamples + 1)
        batches = np.split(replicates, replicates[batch_size::batch_size])
        return np.hstack(
            [
                agg_func(
                    poisson_weights(unit_hashes, batch),
                    *fields,
                    *(arg[batch] for arg in extra_args),
                )
                for batch in batches
            ]
        )

    def reduce_blocks(*columns: pa.Array) -> pa.Array:
        sums = pa.StructArray.from_arrays(
            list(np.hstack(list(map(reduce_block, *columns)))), list(output_names)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(sums) + 1, resamples + 1, dtype=np.int32), sums
        )

    return_type = (
        f"array<struct<{', '.join(f'`{name}`: double' for name in output_names)}>>"
    )
    exploded = F.posexplode(
        F.arrow_udf(reduce_blocks, return_type)("rows", *extra_columns)
    ).alias("replicate", "sums")
    return blocks.select(*keys, exploded).select(*keys, "replicate", "sums.*")


def _class_weights(
    weights: np.ndarray, _: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    return [weights[labels == 1].sum(axis=0), weights.sum(axis=0)]


def _sweep_thresholds(
    weights: np.ndarray, scores: np.ndarray, labels: np.ndarray, *edges: np.ndarray
) -> list[np.ndarray]:
    """Compute partial metric sums over one piece's distinct scores, in descending order.

    ``edges`` holds the replicate number, the cumulative positive weight before and after the piece's block, and the
    cumulative total weight after it.
    """
    _, pos_before, pos_after, total_after = edges
    tie_ends = np.flatnonzero(np.append(scores[1:] != scores[:-1], True))
    cum_pos, cum_total = (
        np.cumsum(matrix, axis=0)[tie_ends]
        for matrix in (weights * labels[:, None], weights)
    )
    positives = np.diff(cum_pos, axis=0, prepend=0)
    total = np.diff(cum_total, axis=0, prepend=0)
    true_pos = cum_pos + (pos_after - cum_pos[-1])
    predicted_pos = cum_total + (total_after - cum_total[-1])
    concordant = (
        (total - positives) * (np.vstack([pos_before, true_pos[:-1]]) + true_pos) / 2
    )
    precision = positives * true_pos / np.maximum(predicted_pos, 1)
    errors = np.einsum("i,ij", (scores - labels) ** 2, weights)
    return [
        cum_pos[-1],
        cum_total[-1],
        concordant.sum(axis=0),
        precision.sum(axis=0),
        errors,
    ]


def _capture_sums(
    budgets: Sequence[float], weights: np.ndarray, _: np.ndarray, *fields: np.ndarray
) -> list[np.ndarray]:
    """Sum a block's weights, amounts and captured amounts per budget, given the weight of higher-ranked blocks."""
    *amounts, _, weight_before_block, total_weight = fields
    weight_before_row = weight_before_block + np.cumsum(weights, axis=0) - weights
    selections = [
        weights,
        *(
            np.clip(budget * total_weight - weight_before_row, 0, weights)
            for budget in budgets
        ),
    ]
    return [
        weights.sum(axis=0),
        *(
            np.einsum("i,ij", amount, selected)
            for selected in selections
            for amount in amounts
        ),
    ]


def _moments(
    weights: np.ndarray, targets: np.ndarray, errors: np.ndarray
) -> list[np.ndarray]:
    n, is_sampled = weights.sum(axis=0), weights > 0
    mean = np.einsum("i,ij", targets, weights) / np.maximum(n, 1)
    y = targets[:, None]
    extrema = np.where(is_sampled, y, np.inf).min(axis=0), np.where(
        is_sampled, y, -np.inf
    ).max(axis=0)
    return [
        n,
        mean,
        (weights * (y - mean) ** 2).sum(axis=0),
        np.einsum("i,ij", errors**2, weights),
        *extrema,
    ]
