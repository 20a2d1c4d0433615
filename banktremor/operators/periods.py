"""Period-based filters, train/test splits, rolling aggregates and event windows."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banktremor.errors import InputError
from banktremor.operators.reshaping import append_null_row

Period = int | date
NamedWindows = Mapping[str, tuple[Period, Period] | None]

_BLOCK_DAYS = 512


def filter_period_range(
    df: DataFrame,
    start: Period | Column,
    end: Period | Column,
    period_col: str = "year",
) -> DataFrame:
    """Return rows with a period between ``start`` and ``end``, inclusive."""
    return df.filter(F.col(period_col).between(start, end))


def filter_trailing_periods(
    df: DataFrame, end: int | Column, lookback: int, period_col: str = "year"
) -> DataFrame:
    """Return rows in the ``end`` period and the ``lookback`` periods before it."""
    return filter_period_range(df, end - lookback, end, period_col)


def filter_periods(
    df: DataFrame, periods: Sequence[Period], period_col: str = "year"
) -> DataFrame:
    """Return rows in the given periods."""
    return df.filter(F.col(period_col).isin(list(periods)))


def distinct_periods(df: DataFrame, period_col: str = "year") -> list[Period]:
    """Return the sorted distinct non-null periods. The date range bounds the result, so it is safe to collect."""
    return sorted(
        value for (value,) in df.select(period_col).dropna().distinct().collect()
    )


def lookup_by_period(
    values: Mapping[Period, Column], period_col: str = "year"
) -> Column:
    """Return the value mapped to the row's period, or null if there is none."""
    return F.coalesce(
        *[F.when(F.col(period_col) == key, value) for key, value in values.items()],
        F.lit(None),
    )


def require_two_periods(periods: list[Period]) -> list[Period]:
    """Return the periods, or raise ``InputError`` if there are too few for a train/test split."""
    if len(periods) < 2:
        raise InputError(
            f"A split in time needs at least two usable periods, but found {len(periods)}"
        )
    return periods


def temporal_split(df: DataFrame, period_col: str = "year") -> DataFrame:
    """Add ``split``: 'test' in the last period and 'train' in all earlier ones."""
    test_period = require_two_periods(distinct_periods(df, period_col))[-1]
    return df.withColumn(
        "split", F.when(F.col(period_col) == test_period, "test").otherwise("train")
    )


def explode_named_windows(
    df: DataFrame, windows: NamedWindows, period_col: str
) -> DataFrame:
    """Emit each row once per matching window, tagged with ``window_name``. A ``None`` window is unbounded."""
    window_names = [
        F.when(F.col(period_col).between(*bounds), name) if bounds else F.lit(name)
        for name, bounds in windows.items()
    ]
    return df.withColumn("window_name", F.explode(F.array(*window_names))).filter(
        F.isnotnull("window_name")
    )


def with_rolling_aggregates(
    daily_df: DataFrame,
    date_col: str,
    aggregates: Mapping[str, tuple[Column, int]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each ``(aggregate, span)`` over a trailing window of ``span`` calendar days, including the row's date.

    Each series is partitioned into date blocks, with lookback rows duplicated across block boundaries. This
    avoids a single-task window even when the input is one national series.
    """
    lookback = max(span for _, span in aggregates.values()) - 1
    block_size = max(_BLOCK_DAYS, lookback)
    epoch_day = F.unix_date(date_col)
    block_id = F.floor(epoch_day / block_size)
    blocks_df = daily_df.withColumns(
        {
            "_day": epoch_day,
            "_block": F.explode(
                F.sequence(block_id, F.floor((epoch_day + lookback) / block_size))
            ),
        }
    )
    block_window = Window.partitionBy(*by, "_block").orderBy("_day")
    rolling_cols = {
        name: agg.over(block_window.rangeBetween(1 - span, 0))
        for name, (agg, span) in aggregates.items()
    }
    return (
        blocks_df.withColumns(rolling_cols)
        .filter(F.col("_block") == block_id)
        .drop("_day", "_block")
    )


def explode_event_windows(
    events: DataFrame, period_col: str, before: int, after: int
) -> DataFrame:
    """Emit one row per event and window ``offset``, with ``period_col`` shifted by that offset."""
    offsets = F.explode(F.sequence(F.lit(-before), F.lit(after)))
    return events.withColumn("offset", offsets).withColumn(
        period_col, F.col(period_col) + F.col("offset")
    )


def event_window(
    observations: DataFrame,
    events: DataFrame,
    entity_col: str,
    period_col: str,
    before: int,
    after: int,
) -> DataFrame:
    """Return the observations around each distinct event, with their ``offset`` from it in integer periods.

    Observations in overlapping windows appear once per event. Each offset also gets a null placeholder row
    so that it always appears in downstream aggregations.
    """
    spine_df = explode_event_windows(
        append_null_row(events.select(entity_col, period_col).distinct()),
        period_col,
        before,
        after,
    )
    joined_df = spine_df.join(
        observations.withColumn("_found", F.lit(True)), [entity_col, period_col], "left"
    )
    return joined_df.filter(F.col("_found") | F.isnull(entity_col)).drop("_found")
