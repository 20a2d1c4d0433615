"""A versioned Parquet table that supports upserts."""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from banktremor import filesystem
from banktremor.operators.cleaning import get_latest_rows
from banktremor.operators.joins import BROADCAST_BYTES, size_in_bytes
from banktremor.workspace import materialize

_PARTITION_COLUMN = "stored_part"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null ``key``, partitioned by ``period``, a number or date derived from the key.

    Each period is hash-partitioned by key into ``buckets`` partitions; neither setting may change once data is
    written. Upserts are copy-on-write: they write the affected partitions to a new folder, then commit a versioned
    manifest mapping every partition to its folder. Existing data files are never modified or deleted, so a job can
    be interrupted at any point and readers never see a partial upsert. Concurrent writers are not supported.

    For each key, the latest row by the ``recency`` columns is kept. If ``recency`` is empty, an incoming row always
    replaces the existing one, and a batch must not contain duplicate keys.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    key: Sequence[str]
    period: Column
    recency: Sequence[str] = ()
    buckets: int = 1

    def read(self) -> DataFrame:
        """Read the current snapshot, which remains valid after later upserts."""
        return self._scan(self._last_version()[1].values())

    def upsert(self, df: DataFrame) -> None:
        """Merge rows into the table idempotently, reading and writing only the affected partitions.

        The keys of a small batch are broadcast so that existing rows are copied without a shuffle.
        """
        partition_expr = F.concat_ws(
            "_", self.period, F.pmod(F.hash(*self.key), F.lit(self.buckets))
        )
        updates_df = materialize(
            get_latest_rows(df, self.key, self.recency) if self.recency else df
        )
        key_bytes_by_partition = dict(
            updates_df.groupBy(partition_expr).agg(size_in_bytes(*self.key)).collect()
        )
        if not key_bytes_by_partition:
            return
        version, manifest = self._last_version()
        existing_df = self._scan(
            manifest[name] for name in key_bytes_by_partition if name in manifest
        )
        keys_df = updates_df.select(*self.key)
        if sum(key_bytes_by_partition.values()) <= BROADCAST_BYTES:
            keys_df = F.broadcast(keys_df)
        if self.recency:
            matched_df = existing_df.join(keys_df, list(self.key), "left_semi")
            updates_df = get_latest_rows(
                updates_df.unionByName(matched_df), self.key, self.recency
            )
        unchanged_df = existing_df.join(
            keys_df, list(self.key), "left_anti"
        ).withColumn(_PARTITION_COLUMN, partition_expr)
        merged_df = unchanged_df.unionByName(
            updates_df.withColumn(_PARTITION_COLUMN, partition_expr).hint(
                "rebalance", _PARTITION_COLUMN
            )
        )

        write_dir = f"rows/{version + 1:010}-{uuid.uuid4().hex}"
        merged_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{self.folder}/{write_dir}"
        )
        manifest |= {
            name: f"{write_dir}/{_PARTITION_COLUMN}={name}"
            for name in key_bytes_by_partition
        }
        filesystem.write_text(self.spark, self._hint_path(), str(version), replace=True)
        filesystem.write_text(
            self.spark, self._version_path(version + 1), json.dumps(manifest)
        )

    def superseded_folders(self) -> list[str]:
        """List partition folders that were superseded, or orphaned by an interrupted upsert, for external cleanup."""
        version, manifest = self._last_version()
        write_dirs = filesystem.list_directory(self.spark, f"{self.folder}/rows")
        finished_dirs = (
            f"rows/{name}" for name in write_dirs if int(name.split("-")[0]) <= version
        )
        paths = {
            f"{write_dir}/{name}"
            for write_dir in finished_dirs
            for name in filesystem.list_directory(
                self.spark, f"{self.folder}/{write_dir}"
            )
        }
        return [
            f"{self.folder}/{path}"
            for path in sorted(paths - set(manifest.values()))
            if _PARTITION_COLUMN in path
        ]

    def _last_version(self) -> tuple[int, dict[str, str]]:
        """Return the latest version and its manifest, probing from the hint's committed version to avoid a listing."""
        has_hint = filesystem.exists(self.spark, self._hint_path())
        version = (
            int(filesystem.read_text(self.spark, self._hint_path())) if has_hint else 0
        )
        while filesystem.exists(self.spark, self._version_path(version + 1)):
            version += 1
        return version, (
            json.loads(filesystem.read_text(self.spark, self._version_path(version)))
            if version
            else {}
        )

    def _hint_path(self) -> str:
        return f"{self.folder}/version-hint.txt"

    def _version_path(self, version: int) -> str:
        return f"{self.folder}/versions/{version:010}.json"

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.folder}/{folder}" for folder in folders]
        )
