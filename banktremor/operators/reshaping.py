"""Helpers for unpivoting DataFrames and splitting them into batches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_metrics(
    df: DataFrame,
    id_cols: Sequence[str],
    metrics: Sequence[str] | Mapping[str | int, Column | str],
    metric_col: str = "metric",
    value_col: str = "value",
    list_all: bool = False,
) -> DataFrame:
    """Unpivot to one row per input row and metric, casting values to double and keeping nulls.

    ``metrics`` is a list of column names or a mapping from metric label to column. ``list_all`` appends a null
    placeholder row so that reports that ignore nulls still include every metric when the input is empty.
    """
    if not isinstance(metrics, Mapping):
        metrics = {metric: metric for metric in metrics}
    columns = {
        label: F.col(column) if isinstance(column, str) else column
        for label, column in metrics.items()
    }
    metric_structs = [
        F.struct(F.lit(label).alias(metric_col), column.cast("double").alias(value_col))
        for label, column in columns.items()
    ]
    return (append_null_row(df) if list_all else df).select(
        *id_cols, F.inline(F.array(*metric_structs))
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append one all-null row."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def split_into_batches(df: DataFrame, order: Column, n_batches: int) -> list[DataFrame]:
    """Split rows into roughly equal batches by consecutive ranges of ``order``, a non-null numeric column."""
    probabilities = [step / n_batches for step in range(1, n_batches + 1)]
    boundaries = (
        df.select(F.percentile_approx(order, probabilities)).first()[0] or []
    )[:-1]
    lower_filters = [F.lit(True), *(order > boundary for boundary in boundaries)]
    upper_filters = [*(order <= boundary for boundary in boundaries), F.lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
