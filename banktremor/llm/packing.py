"""Pack tokenized documents into as few fixed-capacity training sequences as possible.

Only the histogram of chunk lengths is collected to the driver, where ``patterns`` builds the packing plan. Chunks are
then ranked by length across balanced range partitions, which avoids a hot key even if a third of them have the same
length. A chunk's rank determines its slot in the plan.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from banktremor.llm.frames import column, settle, temp_column_name
from banktremor.llm.patterns import PackingPlan, plan_packing
from banktremor.operators.ranking import with_rank

HISTOGRAM_BINS = 2048

_CHUNK_TYPE = pa.struct(
    {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)


def split_into_chunks(
    docs: DataFrame, capacity: int, end_id: int, ids: str = "ids"
) -> DataFrame:
    """Append ``end_id`` to each document's token IDs and split them into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be partial. Each output row holds one chunk's IDs, plus ``piece`` (zero-based
    chunk index), ``start`` (token offset in the document) and ``length``, replacing existing columns with these
    names. A null ID array is treated as empty, so every document has at least one chunk.
    """
    all_ids_col = temp_column_name()
    terminated_ids = F.array_append(F.coalesce(column(ids), F.array()), end_id)
    n_tokens = F.size(all_ids_col)
    last_index = F.floor((n_tokens - 1) / capacity).cast("int")
    chunks = (
        docs.withColumn(all_ids_col, terminated_ids)
        .drop(ids)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), last_index)))
    )
    end = (n_tokens - capacity * (last_index - F.col("piece"))).cast("long")
    start = F.greatest(end - capacity, F.lit(0))
    chunk_ids = F.slice(all_ids_col, (start + 1).cast("int"), (end - start).cast("int"))
    return chunks.withColumns(
        {"start": start, "length": end - start, ids: chunk_ids}
    ).drop(all_ids_col)


def build_chunk_metadata(ids: Column, capacity: int, end_id: int) -> Column:
    """Return the chunks of ``split_into_chunks`` as one array per document, with ``ids_crc32`` instead of token IDs.

    The checksum is computed over the IDs as little-endian 32-bit integers. When applied directly to ``bpe.encode``,
    both UDFs run in the same Python worker and the IDs never leave it.
    """

    def describe_chunks(document: pa.ListScalar) -> list[tuple]:
        terminated_ids = np.append(
            document.values if document.is_valid else [], end_id
        ).astype("<u4")
        bounds = pairwise([0, *range(len(terminated_ids), 0, -capacity)[::-1]])
        return [
            (index, start, end - start, zlib.crc32(terminated_ids[start:end]))
            for index, (start, end) in enumerate(bounds)
        ]

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for documents in batches:
            yield pa.array(list(map(describe_chunks, documents)), pa.list_(_CHUNK_TYPE))

    return F.arrow_udf(process_batches, from_arrow_type(pa.list_(_CHUNK_TYPE)))(ids)


def pack_chunks(
    chunks: DataFrame, capacity: int, length: str = "length", grain: int | None = None
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Every row is assigned once, including duplicates. Length ties are broken by a row hash, so the result does not
    depend on partitioning. Rows whose length is null or outside 1 to ``capacity`` get nulls. Existing columns with
    either name are replaced. Empty input gives empty output.

    The plan rounds lengths up to multiples of ``grain``. A grain of 1 is exact but slower for large capacities; the
    default is the smallest grain that gives at most 2048 distinct lengths.
    """
    grain = grain or -(-capacity // HISTOGRAM_BINS)
    n_bins = capacity // grain
    size = column(length).cast("long")
    bin_expr = F.when(
        size.between(1, capacity), F.least(F.ceil(size / grain), F.lit(n_bins))
    )
    chunks = chunks.drop("sequence_id", "offset")
    binned = settle(
        chunks.select(
            F.struct("*").alias("row"), size.alias("size"), bin_expr.alias("bin")
        )
    )

    valid_chunks = binned.dropna(subset="bin").withColumn(
        "lot", F.xxhash64(F.col("row").cast("string"))
    )
    histogram = np.zeros(n_bins + 1, np.int64)
    for bin_index, count in valid_chunks.groupBy("bin").count().collect():
        histogram[bin_index] = count
    ranked = with_rank(valid_chunks, ["bin", "lot"])
    assigned = ranked.withColumn(
        "sequence_id",
        _assign_sequence_id(F.col("rank_no") - 1, plan_packing(histogram)),
    )

    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("rank_no"))
    assigned = assigned.select(
        "row.*",
        "sequence_id",
        (F.sum("size").over(sequence_window) - F.col("size")).alias("offset"),
    )
    return assigned.unionByName(
        binned.where(F.isnull("bin")).select("row.*"), allowMissingColumns=True
    )


def assemble_sequences(packed: DataFrame, ids: str = "ids") -> DataFrame:
    """Return one row per sequence, with its ``ids`` in order and its chunk ``offsets`` for attention masking."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", column(ids).alias("ids")))
    ).alias("parts")
    sequences = (
        packed.dropna(subset="sequence_id").groupBy("sequence_id").agg(sorted_chunks)
    )
    return sequences.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _assign_sequence_id(rank: Column, plan: PackingPlan) -> Column:
    """Map each chunk's rank to a sequence ID.

    The plan's slots are sorted by length, and each slot of a pattern repeated ``n`` times takes the next ``n`` ranks.
    """
    slots_per_pattern = np.array([len(pattern) for pattern, _ in plan], np.int64)
    repeats = np.array([count for _, count in plan], np.int64)
    slot_order = np.argsort(
        [size for pattern, _ in plan for size in pattern], kind="stable"
    )
    first_sequence = np.repeat(np.cumsum(repeats) - repeats, slots_per_pattern)[
        slot_order
    ]
    ranks_per_slot = np.repeat(repeats, slots_per_pattern)[slot_order]
    first_rank = np.cumsum(ranks_per_slot) - ranks_per_slot

    def lookup_sequence_ids(ranks: pa.Array) -> pa.Array:
        slots = first_rank.searchsorted(ranks.to_numpy(), side="right") - 1
        return pa.array(first_sequence[slots] + ranks.to_numpy() - first_rank[slots])

    return F.arrow_udf(lookup_sequence_ids, "long")(rank)
