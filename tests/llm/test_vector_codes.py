"""Test slicing search and product quantisation against brute-force integer implementations."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from banktremor.llm import queries
from banktremor.llm.slicing import CodebookIndex
from banktremor.llm.vector_codes import encode_vectors, fit_product_quantizer
from tests.comparing import rows_of, run_sql
from tests.llm.corpora import make_df

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def _nearest_codeword(codebook, subvector):
    return min(
        (sum((a - b) ** 2 for a, b in zip(subvector, codeword)), code)
        for code, codeword in enumerate(codebook)
    )


def _brute_force_encode(rows):
    valid_rows = sorted(
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    vectors = [[math.floor(4096 * x) for x in row[1]] for row in valid_rows]
    nearest_by_subspace = []
    components = []
    for subspace in range(8):
        subvectors = [
            vector[len(vector) // 8 * subspace : len(vector) // 8 * (subspace + 1)]
            for vector in vectors
        ]
        codebook = subvectors[:16]
        for _ in range(6):
            assignments = [
                _nearest_codeword(codebook, subvector)[1] for subvector in subvectors
            ]
            clusters = [
                [
                    subvector
                    for subvector, assigned in zip(subvectors, assignments)
                    if assigned == code
                ]
                for code in range(len(codebook))
            ]
            codebook = [
                [sum(axis) // len(cluster) for axis in zip(*cluster)] or previous
                for cluster, previous in zip(clusters, codebook)
            ]
        nearest_by_subspace.append(
            [_nearest_codeword(codebook, subvector) for subvector in subvectors]
        )
        components += [x for codeword in codebook for x in codeword]
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    error_by_label = Counter()
    encoded = [
        (
            "".join(f"{code:02x}" for _, code in matches),
            sum(error for error, _ in matches),
        )
        for matches in zip(*nearest_by_subspace)
    ]
    for (_, _, label), (_, error) in zip(valid_rows, encoded):
        error_by_label[label] += error
    return [
        (vec_id, *encoding, error_by_label[label], digest)
        for (vec_id, _, label), encoding in zip(valid_rows, encoded)
    ]


@settings(deadline=None, database=None)
@given(
    strategies.integers(0, 10**6),
    strategies.sampled_from([1, 16, 64, 65, 200]),
    strategies.integers(1, 3_000),
)
def test_slicing_finds_nearest_codeword_and_breaks_ties_by_lowest_index(
    seed, n_codewords, bound
):
    rng = np.random.default_rng(seed)
    codewords, points = (
        rng.integers(-bound, bound, (count, 1 + seed % 5))
        for count in (n_codewords, 20)
    )
    indices, distances = CodebookIndex(codewords).nearest(points)
    assert list(zip(distances, indices)) == [
        _nearest_codeword(codewords.tolist(), point) for point in points.tolist()
    ]


def test_candidate_masks_match_codewords_inside_hypercube():
    rng = np.random.default_rng(0)
    codewords = rng.integers(0, 30, (100, 3))
    points = rng.integers(0, 30, (50, 3))
    radii = rng.integers(0, 12, 50)
    masks = CodebookIndex(codewords).candidates(points, radii)
    inside = (np.abs(points[:, None] - codewords) <= radii[:, None, None]).all(axis=2)
    assert [
        [int(mask[n // 64]) >> n % 64 & 1 for n in range(100)] for mask in masks
    ] == inside.tolist()


def test_job_matches_brute_force(spark, corpus):
    rows = zip(
        *run_sql(corpus, "SELECT vec_id, embedding, label FROM embeddings")
        .to_pydict()
        .values()
    )
    assert rows_of(queries.vector_codes(spark, corpus)) == _brute_force_encode(
        list(rows)
    )


@pytest.mark.parametrize("count", [0, 5, 150])
def test_handles_duplicates_ties_large_components_and_invalid_rows(
    spark, tmp_path, count
):
    rng = np.random.default_rng(count)
    vectors = [
        (rng.integers(-3, 3, 16) / 4096).tolist() if n % 3 else [-0.25] * 16
        for n in range(count)
    ]
    vectors += [[2.0**26] * 16] if count else []
    vectors += [None, [0.5] * 15 + [None], [math.nan] * 16, [-math.inf] * 16]
    rows = [(50 - n, vector, [None, 1, 2][n % 3]) for n, vector in enumerate(vectors)]
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
    )
    pq.write_table(
        table.append_column("error", table["label"]), tmp_path / "embeddings.parquet"
    )
    assert rows_of(queries.vector_codes(spark, str(tmp_path))) == _brute_force_encode(
        rows
    )


def test_error_is_squared_distance_to_decoded_vector_for_any_length(spark):
    rng = np.random.default_rng(1)
    rows = [(n, rng.integers(-99, 99, 7).tolist()) for n in range(60)]
    rows += [
        rows[0],
        (None, [1] * 7),
        (70, []),
        (71, [5, 6]),
        (72, [3] * 5_000),
        (73, None),
        (74, [1, None]),
    ]
    df = make_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"codes": F.lit("taken"), "id": F.lit(0)}
    )
    quantizer = fit_product_quantizer(df, parts=2, entries=4, passes=2)
    encoded = (
        encode_vectors(df, quantizer)
        .withColumn("decoded", quantizer.decode(F.col("codes")))
        .collect()
    )
    assert quantizer.codebooks.shape == (2, 4, 4) and len(encoded) == len(rows)
    for row in encoded:
        if row.vec_id in (73, 74):
            assert (row.codes, row.error, row.decoded) == (None, None, None)
        else:
            original, decoded = (
                np.pad(values, (0, 5_000 - len(values)))
                for values in (row.vector, row.decoded)
            )
            assert row.error == ((original - decoded) ** 2).sum()

    overflow_row = encode_vectors(
        make_df(spark, [(1, [2**62] * 7)], VECTORS_SCHEMA), quantizer
    ).first()
    assert len(overflow_row.codes) == 2 and overflow_row.error is None
    unfitted = encode_vectors(df, fit_product_quantizer(df.limit(0)))
    assert rows_of(unfitted.select("codes", "error").distinct()) == [(None, None)]
