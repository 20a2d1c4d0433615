"""Shared scratch space and execution helpers used by all jobs."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from banktremor.operators.cleaning import quoted

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="banktremor-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_root(spark)}/banktremor/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so the result survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, so Spark uses its actual size instead of an estimate.

    Use this instead of ``materialize`` for iterative joins: a checkpoint keeps the estimate, which then compounds.
    """
    staging_path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores, ahead of expensive per-row work.

    Rows are hash-partitioned by the first column, the record ID. A large table already has enough splits
    and is returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, quoted(df.columns[0]))
        if 2 * df.rdd.getNumPartitions() <= n_cores
        else df
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit independent steps to the cluster concurrently and return their results in order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(wrap_target(step)) for step in steps]
        return [future.result() for future in futures]
