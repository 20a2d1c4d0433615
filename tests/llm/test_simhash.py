"""Test SimHash fingerprints and near-duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from banktremor.llm import queries
from banktremor.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)
from tests.comparing import shared_tables_dir, rows_of, run_sql
from tests.llm.corpora import make_df, edge_case_rows, random_words


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def _groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return _connected_components(fingerprints, edges)


def test_job_matches_brute_force(spark):
    tables_dir = shared_tables_dir("sf0.001")
    fingerprints = {
        row["doc_id"]: _fingerprint(row["text"])
        for row in run_sql(tables_dir, "FROM documents").to_pylist()
    }
    expected = sorted(
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in _groups(fingerprints, 3).items()
    )
    assert rows_of(queries.simhash_groups(spark, tables_dir)) == expected


@pytest.mark.parametrize(("distance", "bucket_size"), [(3, 1_024), (3, 60), (6, 1_024)])
def test_skewed_buckets_preserve_connected_components(spark, distance, bucket_size):
    rng, fingerprints = random.Random(distance), []
    for size in (300, 40, 40, 1, 1):
        cluster = [rng.getrandbits(64)]
        while len(cluster) < size:
            cluster.append(
                rng.choice(cluster[:20])
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
            )
        fingerprints += cluster
    signed = {
        value: value
        for value in np.array(fingerprints, np.uint64).view(np.int64).tolist()
    }
    df = make_df(spark, zip(signed), pa.schema({"fingerprint": pa.int64()}))
    assert _connected_components(
        signed, rows_of(find_hamming_edges(df, distance, bucket_size))
    ) == _groups(signed, distance)


def test_groups_edge_case_rows(spark):
    rows = edge_case_rows()
    groups = _groups({n: _fingerprint(text) for n, text in rows if n is not None}, 3)
    result = find_near_duplicate_groups(
        make_df(spark, rows).withColumn("fingerprint", F.lit("taken"))
    ).collect()
    assert len(result) == len(rows) and groups[1_002] == 1_000
    for row in result:
        assert row.fingerprint % 2**64 == _fingerprint(dict(rows)[row.doc_id])
        assert row.component_id == groups.get(row.doc_id)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    words = random_words(1, 3_000)
    rows = [(n, " ".join([*words, f"ending{n}"])) for n in (7, 3, 5)]
    rows += [
        (3, rows[1][1]),
        (None, rows[0][1]),
        (9, "alone"),
        (None, "no id"),
        (None, "NO  ID"),
        (None, "other text"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows).withColumn("component_id", F.lit("mine"))
    )
    assert deduplicated_df.columns == ["doc_id", "text", "component_id"]
    assert rows_of(deduplicated_df, "doc_id", "component_id") == [
        (None, "mine"),
        (None, "mine"),
        (3, "mine"),
        (9, "mine"),
    ]
