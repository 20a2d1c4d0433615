"""Join helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.operators.cleaning import drop_null_rows, quoted

BROADCAST_BYTES = 32 * 1024 * 1024


def size_in_bytes(*columns: str) -> Column:
    """Return an aggregate of the columns' JSON-serialized size, used to check a table before broadcasting it."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*columns)))), F.lit(0))


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table of any size with few rows per key.

    Spark broadcasts the table if it is small, and otherwise splits skewed partitions. Skew join optimization only
    applies if both sides come directly from the join's own shuffle and nothing downstream relies on its
    partitioning. Joining on a struct of the keys guarantees this, even next to an aggregation on the same keys.
    """
    lookup_df = (
        drop_null_rows(table, keys).withColumn("_key", F.struct(*keys)).drop(*keys)
    )
    return rows.join(lookup_df, F.struct(*keys) == F.col("_key"), how).drop("_key")


def broadcast_join_by_period(
    rows: DataFrame, period_df: DataFrame, period: str, how: str = "left"
) -> DataFrame:
    """Broadcast join a table with one row per year, quarter or day, to avoid shuffling ``rows``.

    The table's size is bounded by the number of periods regardless of data volume, so it is safe to broadcast.
    """
    columns = [*rows.columns, *(name for name in period_df.columns if name != period)]
    return rows.join(F.broadcast(period_df), period, how).select(*map(quoted, columns))
