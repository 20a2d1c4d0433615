"""Append-only, deduplicated stream history, stored as plain Parquet partitioned by period.

A stream that must deduplicate or join arbitrarily late rows cannot use a watermark to evict state. These jobs
therefore use a ledger instead of the state store. Each batch reads only the few ledger partitions that its rows
fall in, so its cost scales with those partitions rather than with the full history.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banktremor import filesystem
from banktremor.workspace import materialize

_PERIOD_COLUMN = "period"

# Tasks commit their files directly. Otherwise the next write would also commit files left by an interrupted one.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class IncomingBatch(NamedTuple):
    """A batch's deduplicated rows, including any already stored, and their distinct dates as epoch days."""

    rows: DataFrame
    days: list[int]


@dataclass(frozen=True)
class Ledger:
    """An append-only table with one row per ``key``, partitioned by ``day`` into periods of ``period_days``.

    ``day`` must be non-null and identical across duplicates of a key. Only new keys are appended, so replaying an
    interrupted batch is idempotent. Concurrent writers are not supported. ``tasks`` sets the number of write tasks.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    day: Column
    period_days: int
    tasks: int | None = None

    def admit(self, df: DataFrame) -> IncomingBatch:
        """Append rows with new keys and return the deduplicated batch. Duplicates are reduced before any shuffle."""
        df = materialize(df.dropDuplicates(list(self.key)))
        epoch_day = F.unix_date(self.day)
        days, min_key, max_key = df.select(
            F.collect_set(epoch_day), F.min(self.key[0]), F.max(self.key[0])
        ).first()
        if days:
            existing_df = self.around(days).filter(
                F.col(self.key[0]).between(min_key, max_key)
            )
            new_df = df.join(existing_df, list(self.key), "left_anti")
            new_df = new_df.repartition(self.tasks, *self.key) if self.tasks else new_df
            output_df = new_df.select(
                *existing_df.columns,
                F.floor(epoch_day / self.period_days).alias(_PERIOD_COLUMN),
            )
            output_df.write.options(**_COMMITTER_V2_OPTIONS).parquet(
                self.folder, "append", _PERIOD_COLUMN
            )
        return IncomingBatch(df, days)

    def read(self) -> DataFrame:
        """Read all rows stored so far."""
        return self._scan(self._periods())

    def around(
        self, epoch_days: Collection[int], before: int = 0, after: int = 0
    ) -> DataFrame:
        """Read every partition that overlaps ``[day - before, day + after]`` for any day in ``epoch_days``."""
        periods = {
            (day + offset) // self.period_days
            for day in epoch_days
            for offset in range(-before, after + 1)
        }
        return self._scan(self._periods() & periods)

    def since(self, epoch_day: int) -> DataFrame:
        """Read the partition containing ``epoch_day`` and all later partitions."""
        return self._scan(
            {
                period
                for period in self._periods()
                if period >= epoch_day // self.period_days
            }
        )

    def _periods(self) -> set[int]:
        name_parts = (
            name.partition("=")
            for name in filesystem.list_directory(self.spark, self.folder)
        )
        return {
            int(value) for column, _, value in name_parts if column == _PERIOD_COLUMN
        }

    def _scan(self, periods: Collection[int]) -> DataFrame:
        partition_paths = [
            f"{self.folder}/{_PERIOD_COLUMN}={period}" for period in sorted(periods)
        ]
        return self.spark.read.schema(self.schema).parquet(*partition_paths)
