"""Test sequence packing: pattern fitting, exact plan coverage, and round trips through packed sequences."""

import math
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from banktremor.llm import queries
from banktremor.llm.packing import (
    assemble_sequences,
    split_into_chunks,
    build_chunk_metadata,
    pack_chunks,
)
from banktremor.llm.patterns import (
    best_fit_decreasing,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_packing,
    round_repeat_counts,
)
from tests.comparing import to_sorted_pandas, rows_of
from tests.llm.corpora import make_df, edge_case_rows


def assert_gapless(chunks, capacity):
    chunks = to_sorted_pandas(chunks, "sequence_id", "offset")
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert (
        list(chunks.offset) == list(end_offsets - chunks.length)
        and end_offsets.max() <= capacity
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.sampled_from([0, 0, 1, 2, 7, 500, 10**11]), min_size=1, max_size=24
    )
)
def test_plan_covers_histogram_exactly(counts):
    planned_counts = Counter()
    for pattern, repeats in plan_packing(np.array([0, *counts])):
        assert 0 < sum(pattern) <= len(counts) and repeats > 0
        for length in pattern:
            planned_counts[length] += repeats
    assert [planned_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_pattern_fitting_finds_perfect_packing_missed_by_best_fit_decreasing():
    histogram = np.zeros(101, np.int64)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1_200
    histogram[[40, 30]] = 300, 600
    patterns = enumerate_full_patterns(histogram)
    repeats = dict(
        zip(map(tuple, patterns.T.tolist()), fit_repeat_counts(patterns, histogram))
    )
    assert repeats[40, 30, 30] == pytest.approx(300) and min(repeats.values()) >= 0
    assert sum(count for _, count in plan_packing(histogram)) < sum(
        count for _, count in best_fit_decreasing(histogram)
    )


def test_patterns_fill_most_sequences_with_minimal_padding():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 100_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049)
    patterns = enumerate_full_patterns(histogram)
    fitted, residual = round_repeat_counts(
        patterns, fit_repeat_counts(patterns, histogram), histogram
    )
    n_fitted, n_residual = (
        sum(count for _, count in plan)
        for plan in (fitted, best_fit_decreasing(residual))
    )
    assert (
        n_fitted > 3 * n_residual
        and n_fitted + n_residual < 1.001 * lengths.sum() / 2048
    )


def test_documents_round_trip_through_packed_sequences(spark, many_partitions):
    sizes = [None, 0, 1, 6, 7, 8, 15, 16, 30, *range(2, 6), *[3] * 40]
    rows = [
        (doc_id, None if size is None else [100 * doc_id + i + 1 for i in range(size)])
        for doc_id, size in enumerate(sizes)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, ids array<int>").withColumn(
        "offset", F.lit("taken")
    )
    packed = pack_chunks(split_into_chunks(docs, 8, 0), 8)
    chunks = to_sorted_pandas(packed, "doc_id", "piece")
    sequences = dict(rows_of(assemble_sequences(packed), "sequence_id", "ids"))
    assert_gapless(chunks, 8)
    for doc_id, doc_chunks in chunks.groupby("doc_id"):
        ids = [
            token_id
            for row in doc_chunks.itertuples()
            for token_id in sequences[row.sequence_id][
                row.offset : row.offset + row.length
            ]
        ]
        assert ids == [*(rows[doc_id][1] or []), 0]
        assert (
            list(doc_chunks.start)
            == list(doc_chunks.length.cumsum() - doc_chunks.length)
            and (doc_chunks.length[1:] == 8).all()
        )


def test_handles_large_capacity_duplicate_rows_and_invalid_lengths(spark):
    chunks = spark.range(300).selectExpr(
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 5001 ELSE id % 101 * 50 END AS length"
    )
    packed = to_sorted_pandas(pack_chunks(chunks, 5_000), "length")
    assert len(packed) == 300 and list(packed.sequence_id.notna()) == list(
        packed.length.between(1, 5_000)
    )
    assert_gapless(packed.dropna(), 5_000)


def test_chunk_metadata_matches_split_chunks(spark):
    id_lists = [None, *(list(range(70_000, 70_000 + size)) for size in range(10))]
    docs = make_df(
        spark,
        enumerate(id_lists),
        pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())}),
    )
    chunks = (
        split_into_chunks(docs, 4, end_id=7)
        .select("doc_id", "piece", "start", "length", "ids")
        .collect()
    )
    expected = sorted(
        (*row[:-1], zlib.crc32(np.array(row.ids, "<u4"))) for row in chunks
    )
    assert (
        rows_of(
            docs.select(
                "doc_id", F.inline(build_chunk_metadata(F.col("ids"), 4, end_id=7))
            )
        )
        == expected
    )


def test_manifest_handles_edge_case_rows_and_empty_input(spark):
    chunks = to_sorted_pandas(
        queries.packing_manifest(make_df(spark, edge_case_rows())), "doc_id"
    )
    assert (chunks.piece == 0).sum() == len(edge_case_rows())
    assert_gapless(chunks, 2048)
    assert queries.packing_manifest(make_df(spark, [])).collect() == []


def test_job_matches_library_token_ids_with_minimal_padding(spark, corpus, documents):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
    expected = []
    for doc_id, encoding in zip(
        documents.doc_id, tokenizer.encode_batch(documents.text)
    ):
        ids = np.array([*encoding.ids, 0], "<u4")
        for chunk_index, end in enumerate(sorted(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                [doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end])]
            )
    chunks = to_sorted_pandas(queries.pattern_packing(spark, corpus), "doc_id", "piece")
    assert (
        chunks[["doc_id", "piece", "start", "length", "ids_crc32"]].values.tolist()
        == expected
    )
    assert_gapless(chunks, 2048)
    assert chunks.sequence_id.nunique() <= math.ceil(1.005 * chunks.length.sum() / 2048)


@pytest.mark.parametrize(
    ("capacity", "grain", "n_sequences"),
    [(2048, None, 8), (2050, 1, 8), (2050, None, 12)],
)
def test_unit_granularity_fills_long_sequences_exactly(
    spark, capacity, grain, n_sequences
):
    chunks = spark.range(16).withColumn(
        "length", F.when(F.col("id") < 8, 801).otherwise(capacity - 801)
    )
    packed = to_sorted_pandas(pack_chunks(chunks, capacity, grain=grain), "id")
    assert_gapless(packed, capacity)
    assert (
        list(packed.id) == list(range(16))
        and packed.sequence_id.nunique() == n_sequences
    )
