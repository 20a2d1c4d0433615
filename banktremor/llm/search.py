"""Exact top-k inner-product search over an impact-ordered index, using score-at-a-time traversal (Anh and Moffat 2006).

A posting is one non-zero component of an integer vector. Its impact is its magnitude, quantised to a power of
two, and postings with the same impact form a segment. A search adds whole segments to its accumulators, highest
impact first, and after each one bounds the contribution of the remaining postings. It terminates early only when
those bounds exclude all but a few vectors from the top ``k``, then rescores the remaining candidates exactly.

The index is split into shards and the queries into blocks, both of bounded size. Query blocks are broadcast one
at a time, so the shards are never shuffled. A search shuffles only its queries and each task's top ``k`` rows
per query, and ties and duplicate vectors do not create hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banktremor.llm.frames import column, cast_id_to_long
from banktremor.operators.ranking import top_k
from banktremor.workspace import new_scratch_path, stage_as_parquet

RESCORED_PER_RESULT = 8

_QUERIES_PER_BATCH = 128
_ROW_COMPONENTS = 64
_TASKS_PER_CORE = 64
_RESULT_SCHEMA = "query_id long, vec_id long, score long"
_SEGMENT_SCHEMA = "struct<impact: int, slots: array<int>, dimensions: array<int>, weights: array<long>>"


@dataclass(frozen=True)
class ImpactIndex:
    """An index with one row per shard, holding ``ids`` in ascending order and ``segments`` by descending impact."""

    shards: DataFrame
    n_shards: int


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    is_valid = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(
        is_valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def build_impact_index(
    vectors: DataFrame,
    *,
    shard_rows: int = 16_384,
    id_col: str = "vec_id",
    vector: str = "vector",
) -> ImpactIndex:
    """Build an index of integer vectors, dropping rows with a null id, vector or vector component.

    Rows are deduplicated and other columns are ignored. Empty input produces an index without shards.
    """
    rows, n_shards = _assign_hash_groups(vectors, id_col, vector, shard_rows)
    shards = rows.groupBy("group").applyInArrow(
        _build_shard, f"shard int, ids array<long>, segments array<{_SEGMENT_SCHEMA}>"
    )
    return ImpactIndex(stage_as_parquet(shards), n_shards)


def search_top_k(
    index: ImpactIndex,
    queries: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_rows: int = 32_768,
    id_col: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Ties go to the smaller id. Vectors of different lengths are zero-padded, so an empty vector scores 0. Queries
    are deduplicated and invalid ones are dropped, as in the index. Empty input produces an empty result. A top
    score that overflows 64 bits raises an error. Shard and block sizes do not affect the result.

    A block takes about 512 bytes per ``block_rows`` (16 MiB by default) regardless of the query count, unless a
    single vector is larger. Each block's result is written and its broadcast released before the next is sent.
    """
    spark = queries.sparkSession
    output_path = new_scratch_path(queries.sparkSession, "search")
    rows, n_blocks = _assign_hash_groups(queries, id_col, vector, block_rows)
    blocks = stage_as_parquet(rows.sortWithinPartitions("group"))
    for block_id in range(n_blocks):
        block = spark.sparkContext.broadcast(
            blocks.filter(F.col("group") == block_id).select("id", "vector").toArrow()
        )
        shard_results = index.shards.select("ids", "segments").mapInArrow(
            partial(_search_shards, block, k, skip_own_id), _RESULT_SCHEMA
        )
        top_results = top_k(shard_results, [F.desc("score"), "vec_id"], k, ["query_id"])
        top_results = top_results.select(
            "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
        )
        top_results.write.parquet(output_path, "append")
        block.unpersist()
    return spark.read.schema(top_results.schema).parquet(output_path)


def _assign_hash_groups(
    vectors: DataFrame, id_col: str, vector_col: str, group_size: int
) -> tuple[DataFrame, int]:
    """Hash distinct valid rows into groups of about ``group_size``. Return them with ``group``, and the group count.

    A group holds vectors of similar length, and its row count halves for each doubling beyond 64 components. This
    keeps memory per group from growing with the dimension or with a single long vector.
    """
    rows = vectors.select(
        cast_id_to_long(id_col).alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    rows = stage_as_parquet(rows.dropna().distinct()).filter(
        ~F.exists("vector", lambda x: x.isNull())
    )
    doublings = F.ceil(
        F.log2(F.greatest(F.size("vector") / _ROW_COMPONENTS, F.lit(1.0)))
    )
    group_id, total_groups = F.lit(0), 0
    for n_doublings, n_rows in sorted(rows.groupBy(doublings).count().collect()):
        n_groups = min(-(-(n_rows << n_doublings) // group_size), n_rows)
        group_id = F.when(
            doublings == n_doublings,
            total_groups + F.pmod(F.hash("id", "vector"), F.lit(n_groups)),
        ).otherwise(group_id)
        total_groups += n_groups
    n_tasks = min(
        max(total_groups, 1),
        _TASKS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.withColumn("group", group_id).repartitionById(n_tasks, "group"), max(
        total_groups, 1
    )


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    value_mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape, np.int64)
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _build_shard(key: tuple, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    matrix = _to_padded_matrix(rows["vector"])
    impacts = np.frexp(matrix)[1]
    segments = []
    for impact in np.unique(impacts[impacts > 0])[::-1]:
        slots, dimensions = np.nonzero(impacts == impact)
        segments.append(
            (
                impact,
                slots.astype(np.int32),
                dimensions.astype(np.int32),
                matrix[slots, dimensions],
            )
        )
    indices_type = pa.list_(pa.int32())
    weights_type = pa.list_(pa.int64())
    segments_type = pa.list_(
        pa.struct(
            {
                "impact": pa.int32(),
                "slots": indices_type,
                "dimensions": indices_type,
                "weights": weights_type,
            }
        )
    )
    return pa.table(
        {
            "shard": [key[0]],
            "ids": [rows["id"].to_numpy()],
            "segments": pa.array([segments], segments_type),
        }
    )


def _search_shards(
    block: Broadcast, k: int, skip_own_id: bool, shards: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in shards:
        if block.value.num_rows:
            for ids, segments in zip(batch["ids"], batch["segments"]):
                yield from _search_shard(
                    block.value, ids.values.to_numpy(), segments.values, k, skip_own_id
                )


def _search_shard(
    block: pa.Table,
    ids: np.ndarray,
    segments: pa.StructArray,
    k: int,
    skip_own_id: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield one shard's exact top ``k`` for each query in a block. Only shared dimensions contribute to scores."""
    postings = [
        [segment[name].values.to_numpy() for name in ("slots", "dimensions", "weights")]
        for segment in segments
    ]
    query_ids = block["id"].to_numpy()
    n_dimensions = max(
        (dimensions.max() + 1 for _, dimensions, _ in postings), default=1
    )
    queries = _to_padded_matrix(block["vector"])[:, :n_dimensions]
    postings = [
        [values[segment[1] < queries.shape[1]] for values in segment]
        for segment in postings
    ]
    vectors = np.zeros((len(ids), queries.shape[1]), np.int64)
    segment_matrices = np.zeros((len(postings), *vectors.T.shape), np.float32)
    for matrix, (slots, dimensions, weights) in zip(segment_matrices, postings):
        vectors[slots, dimensions] = matrix[dimensions, slots] = weights
    if (
        np.linalg.norm(queries, axis=1).max() * np.linalg.norm(vectors, axis=1).max()
        >= 2.0**63
    ):
        vectors = vectors.astype(object)

    squared_norms = np.square(segment_matrices, dtype=float).sum(axis=1)
    suffix_norms = np.sqrt(
        np.cumsum(np.vstack([squared_norms, np.zeros(len(ids))])[::-1], axis=0)[::-1]
    )
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch_slice = slice(start, start + _QUERIES_PER_BATCH)
        is_excluded = (query_ids[batch_slice, None] == ids) & skip_own_id
        results = []
        for query_idx, candidates in _find_top_k_candidates(
            queries[batch_slice], is_excluded, segment_matrices, suffix_norms, k
        ):
            scores = vectors[candidates] @ queries[start + query_idx]
            top_indices = np.argsort(-scores, kind="stable")[:k]
            result_query_ids = np.full(len(top_indices), query_ids[start + query_idx])
            results.append(
                (
                    result_query_ids,
                    ids[candidates[top_indices]],
                    scores[top_indices].astype(np.int64),
                )
            )
        yield pa.record_batch(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )


def _find_top_k_candidates(
    queries: np.ndarray,
    is_excluded: np.ndarray,
    segment_matrices: np.ndarray,
    suffix_norms: np.ndarray,
    k: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index and the slots that the score bounds cannot prune from its top ``k``.

    ``segment_matrices[i]`` holds segment ``i``, and ``suffix_norms[i]`` each vector's norm over segments ``i`` onward.
    By Cauchy-Schwarz, the remaining postings change a score by at most that norm times the query's norm. The bound
    is widened by the worst-case rounding error of the accumulators, which are normalised by the query's norm.
    """
    unit_queries = (
        queries / np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1)
    ).astype(np.float32)
    rounding_error = (
        suffix_norms[0]
        * (queries.shape[1] + len(segment_matrices) + 8)
        * np.finfo(np.float32).eps
    )
    accumulators = np.where(is_excluded, np.float32(-np.inf), np.float32(0))
    pending = np.arange(len(queries))
    is_candidate = ~is_excluded
    kth = max(is_excluded.shape[1] - k, 0)
    for matrix, error_bound in zip(
        segment_matrices, (suffix_norms[1:] + rounding_error).astype(np.float32)
    ):
        accumulators += unit_queries[pending] @ matrix
        threshold = np.partition(accumulators - error_bound, kth, axis=1)[:, kth, None]
        is_candidate = (accumulators + error_bound >= threshold) & ~is_excluded[pending]
        is_done = np.count_nonzero(is_candidate, axis=1) <= RESCORED_PER_RESULT * k
        if is_done.any():
            yield from zip(pending[is_done], map(np.flatnonzero, is_candidate[is_done]))
            pending = pending[~is_done]
            accumulators = accumulators[~is_done]
            is_candidate = is_candidate[~is_done]
    yield from zip(pending, map(np.flatnonzero, is_candidate))
