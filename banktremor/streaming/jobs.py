"""Shared utilities for streaming jobs: file source, directory layout and query lifecycle."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from banktremor.sources.tables import SCHEMAS
from banktremor.streaming.ledger import Ledger


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of a raw table."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """Base streaming job. ``folder`` holds its results, checkpoints and ledgers; reusing it resumes the job.

    Without a trigger ``interval`` such as "1 minute", the job processes the available data and stops.
    ``state_partitions`` is the number of partitions for state and ledger writes, defaulting to the session config.
    ``period_days`` cannot change after the first run. Choose it so that one ledger partition is cheap to read.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    state_partitions: int | None = None
    period_days: int = 32

    def ledger(self, name: str, schema: str, key: Sequence[str], day: Column) -> Ledger:
        """Return the ledger stored in the subdirectory ``name``."""
        return Ledger(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            key,
            day,
            self.period_days,
            self.state_partitions,
        )

    def each_batch(
        self, stream: DataFrame, batch_fn: Callable[[DataFrame], object], name: str
    ) -> StreamingQuery:
        """Call ``batch_fn`` on each micro-batch's new or updated rows. A restart may replay the last batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(lambda df, _: batch_fn(df))
            .trigger(**trigger)
        )
        overrides = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        with _override_session_settings(self.spark, overrides):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress/{name}"
            ).start()


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at start, so they can be restored right after."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
