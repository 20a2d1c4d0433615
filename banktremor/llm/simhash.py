"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and pigeonring filtering (Qin and Xiao 2018).

Split the bits of two fingerprints into a ring of ``d + 1`` segments. If they differ in at most ``d`` bits, there
is a segment from which every chain of ``l`` consecutive segments differs in at most ``l * d / (d + 1)`` bits.
The first segment of such a chain matches exactly, so it serves as the bucket key. The longer chains then
prune a bucket's candidates before the full Hamming distance check.

Fingerprints are deduplicated before comparison. Oversized buckets are split recursively, never truncated: their
members agree on the bits fixed so far, so the same principle applies to a ring over the remaining bits.
"""

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from banktremor.llm.frames import cast_id_to_long, settle, temp_column_name
from banktremor.llm.texts import apply_text_udf, chunk_ranges, utf8_bytes, word_ngrams
from banktremor.operators.clusters import connected_components
from banktremor.operators.joins import lookup

HASH_SEED = 42

_ALL_BITS = -1
_BUCKET_KEYS = ["ring", "start", "fixed"]
_MEMBERS_PER_BATCH = 1 << 18
_VOTES_PER_BATCH = 1 << 15


def simhash(text: str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a whole text as a signed integer, after ASCII lowercasing.

    A bit is set if it is set in the XXH64 of more than half of the word shingles, duplicates included. A text
    with too few words forms a single shingle. A null text, or one without words, has the fingerprint 0.
    """

    def compute_fingerprint(body: bytes) -> int:
        words = body.lower().split()
        shingles = map(b" ".join, word_ngrams(words, min(shingle_words, len(words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _VOTES_PER_BATCH].view(np.uint8)
            )
            votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(votes > len(hashes) // 2), "little", signed=True
        )

    return apply_text_udf(text, lambda: compute_fingerprint, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1_024,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint``, ``text_hash``, ``component_id`` and per-component ``is_first`` flag.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected component is labelled
    with its minimum id. Texts without words are matched like any other. Rows with a null id are matched too but
    sort last, so ``component_id`` is null only if all ids in the component are. ``bucket_size`` bounds the
    comparisons per bucket and does not affect the result.
    """
    columns = [
        cast_id_to_long(id_col),
        simhash(text, shingle_words),
        F.xxhash64(utf8_bytes(text)),
    ]
    fingerprints = settle(docs.select(*columns).toDF("id", "fingerprint", "text_hash"))
    sort_key = F.struct(F.isnull("id").alias("nameless"), "id", "text_hash")
    distinct_fingerprints = settle(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = find_hamming_edges(
        distinct_fingerprints, max_distance, bucket_size
    ).withColumn("period", F.lit(0))
    components = connected_components(edges).select(
        F.col("node").alias("fingerprint"), "leader"
    )
    labelled = distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "fingerprint")
    )
    representatives = lookup(
        labelled.drop("first"),
        labelled.groupBy("leader").agg(F.min("first").alias("first")),
        ["leader"],
        "inner",
    )
    return lookup(fingerprints, representatives, ["fingerprint"], "inner").select(
        F.col("id").alias(id_col),
        "fingerprint",
        "text_hash",
        F.col("first.id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    Exact duplicates collapse to one row. Rows with a null id are dropped if their group has a non-null id. The
    texts are shuffled once, after map-side deduplication.
    """
    groups = find_near_duplicate_groups(docs, id_col=id_col, text=text, **options)
    join_keys = [temp_column_name(), temp_column_name()]
    row_number_col = temp_column_name()
    id_or_zero = F.coalesce(cast_id_to_long(id_col), F.lit(0))
    representatives = (
        groups.filter("is_first")
        .select(id_or_zero, "text_hash")
        .toDF(*join_keys)
        .distinct()
    )
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, [id_or_zero, F.xxhash64(utf8_bytes(text))]))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(cast_id_to_long(id_col).asc_nulls_last())
    )
    return (
        keyed_docs.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .join(representatives, join_keys)
        .drop(*join_keys, row_number_col)
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct values of ``fingerprint``.

    The edges produce the same connected components as all pairs within ``max_distance`` would. Each edge joins two
    members of one component, and there are never more edges than bucket members.
    """
    bucket_size = max(bucket_size, 2**max_distance)
    pending = fingerprints.select(
        "fingerprint", F.lit(_ALL_BITS).cast("long").alias("ring")
    )
    edges = None
    while True:
        bucketed = pending.mapInArrow(
            _deal(max_distance),
            "fingerprint long, ring long, start int, fixed long, rest long",
        )
        bucketed = settle(bucketed)
        sizes = (
            bucketed.groupBy(*_BUCKET_KEYS)
            .agg(F.count("*").alias("size"))
            .filter("size > 1")
        )
        members = settle(lookup(bucketed, sizes, _BUCKET_KEYS, "inner"))
        small_bucket_members = members.filter(F.col("size") <= bucket_size)
        buckets = small_bucket_members.groupBy(*_BUCKET_KEYS).agg(
            F.collect_list("fingerprint").alias("members")
        )
        new_edges = buckets.mapInArrow(
            _make_edge_builder(max_distance), "a long, b long"
        )
        edges = new_edges if edges is None else edges.union(new_edges)
        pending = members.filter(F.col("size") > bucket_size).select(
            "fingerprint", F.col("rest").alias("ring")
        )
        if pending.isEmpty():
            return edges.distinct()
        pending = pending.distinct()


def _segment_masks(ring: int, max_distance: int) -> list[np.uint64]:
    """Split the ring's bits into masks for ``max_distance + 1`` consecutive segments of nearly equal width."""
    bits = np.array([1 << bit for bit in range(64) if ring >> bit & 1], np.uint64)
    return [segment.sum() for segment in np.array_split(bits, max_distance + 1)]


def _deal(max_distance: int) -> Callable:
    """Return a ``mapInArrow`` function that assigns each fingerprint to one bucket per segment of its ring.

    Fingerprints share a bucket if they match on that segment and on all bits outside the ring.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ring in batch["ring"].unique():
                rows = batch.filter(pc.equal(batch["ring"], ring))
                for start, segment_mask in enumerate(
                    _segment_masks(ring.as_py(), max_distance)
                ):
                    remaining_mask = rows["ring"].to_numpy() & ~segment_mask.view(
                        np.int64
                    )
                    bucket_columns = [
                        np.full(len(rows), start, np.int32),
                        rows["fingerprint"].to_numpy() & ~remaining_mask,
                        remaining_mask,
                    ]
                    yield pa.record_batch(
                        [*rows.columns, *bucket_columns],
                        [*rows.schema.names, "start", "fixed", "rest"],
                    )

    return assign_buckets


def _make_edge_builder(max_distance: int) -> Callable:
    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rings = batch["ring"].to_numpy()
            starts = batch["start"].to_numpy()
            for ring, start in set(zip(rings.tolist(), starts.tolist())):
                chain_masks = np.roll(_segment_masks(ring, max_distance), -start)
                buckets = batch["members"].filter((rings == ring) & (starts == start))
                sizes = pc.list_value_length(buckets).to_numpy()
                for chunk_start, chunk_end in chunk_ranges(sizes, _MEMBERS_PER_BATCH):
                    members = buckets[chunk_start:chunk_end].flatten().to_numpy()
                    roots = _find_bucket_components(
                        members.view(np.uint64),
                        sizes[chunk_start:chunk_end],
                        chain_masks,
                        max_distance,
                    )
                    is_non_root = members != members[roots]
                    yield pa.record_batch(
                        [members[is_non_root], members[roots[is_non_root]]], ["a", "b"]
                    )

    return build_edges


def _find_bucket_components(
    members: np.ndarray, sizes: np.ndarray, chain_masks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Run union-find over concatenated buckets and return the smallest index in each member's component.

    Each iteration compares members ``offset`` positions apart, so memory stays linear in the number of members.
    """
    roots = np.arange(len(members))
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    active = roots.copy()
    for offset in range(1, sizes.max()):
        left = active = active[active + offset < bucket_end[active]]
        diff_bits = members[left] ^ members[left + offset]
        for length in range(2, len(chain_masks)):
            is_viable = np.bitwise_count(
                diff_bits & chain_masks[:length].sum()
            ) <= length * max_distance // len(chain_masks)
            left = left[is_viable]
            diff_bits = diff_bits[is_viable]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        while len(left := left[roots[left] != roots[left + offset]]):
            endpoint_roots = roots[left], roots[left + offset]
            np.minimum.at(
                roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots
