"""Training data cached on the executors as NumPy blocks for iterative model fitting."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

_MERGE_FAN_IN = 64
_MAX_COLLECTED_SUMS = 2
_TASKS_PER_CORE = 2
_LEAST_BYTES_PER_TASK = 4 * 1024 * 1024


def add(a: Any, b: Any) -> Any:
    """Add two numbers or arrays, recursing element-wise into identically nested lists and tuples."""
    return [add(x, y) for x, y in zip(a, b)] if isinstance(a, (list, tuple)) else a + b


def _sum_partials(parts: Iterable[Any]) -> list[Any]:
    """Sum the non-None partial results into a single-element list, or return an empty list if there are none."""
    non_null = (part for part in parts if part is not None)
    first = next(non_null, None)
    return [] if first is None else [reduce(add, non_null, first)]


def _tree_reduce_level(sums: RDD) -> RDD:
    """Run one tree-reduce level on the executors, summing in partition order so that rounding is deterministic."""
    indexed = sums.mapPartitionsWithIndex(
        lambda partition_id, parts: ((partition_id, part) for part in parts)
    )
    n_partitions = math.ceil(sums.getNumPartitions() / _MERGE_FAN_IN)
    repartitioned = indexed.repartitionAndSortWithinPartitions(
        n_partitions, lambda partition_id: partition_id // _MERGE_FAN_IN
    )
    return repartitioned.values().mapPartitions(_sum_partials)


class Blocks:
    """A distributed collection of pickled blocks. Partitions lost with an executor are recomputed from lineage.

    Each task emits a full gradient per pass, so the partition count is capped by data size and available cores.
    """

    def __init__(self, cached_rdd: RDD):
        partitions_by_size = 1 + cached_rdd.map(len).sum() // _LEAST_BYTES_PER_TASK
        n_partitions = min(
            partitions_by_size,
            cached_rdd.getNumPartitions(),
            _TASKS_PER_CORE * cached_rdd.context.defaultParallelism,
        )
        self._blocks = cached_rdd.coalesce(max(n_partitions, 1)).map(pickle.loads)

    def total(self, map_func: Callable[[Any], Any]) -> Any:
        """Apply ``map_func`` to every block in one pass and sum the results. Return None if there are no rows.

        Partial sums are tree-reduced on the executors, so the data collected does not grow with row or task count.
        """
        sums = self._blocks.map(map_func).mapPartitions(_sum_partials)
        while sums.getNumPartitions() > _MAX_COLLECTED_SUMS:
            sums = _tree_reduce_level(sums)
        return next(iter(_sum_partials(sums.collect())), None)


@contextmanager
def cached_blocks(
    rows: DataFrame, pack: Callable[[pa.RecordBatch], Any]
) -> Iterator[Blocks]:
    """Convert each Arrow batch of ``rows`` to arrays once with ``pack``, and cache them until the context exits."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"block": [pickle.dumps(pack(batch))]})

    cached_rdd = rows.mapInArrow(pack_batches, "block binary").rdd.map(
        lambda row: bytes(row.block)
    )
    cached_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield Blocks(cached_rdd)
    finally:
        cached_rdd.unpersist()
