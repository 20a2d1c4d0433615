"""Helpers for casting, validating and deduplicating raw rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.errors import InputError
from banktremor.functions.numbers import finite_or_null, parse_number
from banktremor.functions.strings import clean_name


def require_columns(df: DataFrame, columns: Sequence[str], dataset_name: str) -> None:
    """Raise an ``InputError`` listing any required columns that are missing."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(
            f"Required columns are missing from {dataset_name}: {', '.join(missing)}"
        )


def available_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that exist in ``df``, in the requested order."""
    return [name for name in columns if name in df.columns]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark does not parse dots as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(and_, [F.isnotnull(name) for name in columns], F.lit(True))


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(all_not_null(columns))


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double, with null for unparsable values. Missing columns are skipped."""
    return df.withColumns(
        {name: parse_number(F.col(name)) for name in available_columns(df, columns)}
    )


def normalize_strings(
    df: DataFrame, columns: Sequence[str], lower: bool = False
) -> DataFrame:
    """Trim and optionally lowercase the given columns. Blank values become null."""
    return df.withColumns(
        {name: clean_name(F.lower(name) if lower else name) for name in columns}
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: finite_or_null(F.col(quoted(name))) for name in float_columns}
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate its expression only once per row.

    Predicate pushdown inlines a column's expression into every condition of a downstream filter, which can
    repeat the same parsing several times. Spark cannot inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order``. Tied rows must be exact duplicates.

    Using an aggregation means that heavily duplicated keys are reduced before the shuffle, and that
    unused columns are pruned from the scan.
    """
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    latest_values = [
        F.max_by(quoted(name), sort_key).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(*map(quoted, df.columns))
