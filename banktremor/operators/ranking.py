"""Distributed ranks and running aggregates for groups too large for a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banktremor.workspace import materialize

SortOrder = Sequence[Column | str]


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: SortOrder, value_cols: Mapping[str, Column]
) -> DataFrame:
    """Add the cumulative sum of each value column within each group. ``order`` must break all ties."""
    return _with_running_aggregates(
        df,
        by,
        order,
        value_cols,
        F.sum,
        lambda total, offset: total + F.coalesce(offset, F.lit(0)),
    )


def with_running_minima(
    df: DataFrame, by: Sequence[str], order: SortOrder, value_cols: Mapping[str, Column]
) -> DataFrame:
    """Add the cumulative minimum of each value column within each group. ``order`` must break all ties."""
    return _with_running_aggregates(df, by, order, value_cols, F.min, F.least)


def _with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    value_cols: Mapping[str, Column],
    agg_fn: Callable[[Column | str], Column],
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add running aggregates, using evenly sized range partitions to spread large groups across tasks.

    Each partition is aggregated locally, then merged with an offset from the preceding partitions. Only one group
    can cross a partition boundary, so the broadcast has at most one row per partition. The partitioned data is
    materialized because both steps must see the same boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    segment_keys = ["_range", *by]
    prior_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(*segment_keys)
        .agg(*[agg_fn(column).alias(name) for name, column in value_cols.items()])
        .select(
            F.struct(*segment_keys).alias("_piece"),
            *[agg_fn(name).over(prior_window).alias(name) for name in value_cols]
        )
        .dropna(how="all", subset=list(value_cols))
    )
    running_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        name: merge_fn(agg_fn(column).over(running_window), F.col(name))
        for name, column in value_cols.items()
    }
    return (
        partitioned_df.repartitionById(
            max(partitioned_df.rdd.getNumPartitions(), 1), "_range"
        )
        .join(F.broadcast(offsets), F.struct(*segment_keys) == F.col("_piece"), "left")
        .withColumns(running_cols)
        .drop("_range", "_piece")
    )


def with_rank(
    df: DataFrame, order: SortOrder, by: Sequence[str] = (), name: str = "rank_no"
) -> DataFrame:
    """Add a consecutive row number within each group, starting at 1."""
    return with_running_totals(df, by, order, {name: F.lit(1)})


def top_k(df: DataFrame, order: SortOrder, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_no``.

    For ``k`` up to the window group limit threshold, Spark applies the limit per task before the shuffle. Above it,
    a window would move an entire group to one task, so range-partitioned ranking is used instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "rank_no", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked_df = with_rank(df, order, by)
    return ranked_df.filter(F.col("rank_no") <= k).withColumn(
        "rank_no", F.col("rank_no").cast("int")
    )
