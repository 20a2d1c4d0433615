"""Test top-k search against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from banktremor.llm import queries
from banktremor.llm.plain_sql import TOP_INNER_PRODUCTS_SQL
from banktremor.llm.search import (
    _find_top_k_candidates,
    build_impact_index,
    quantize,
    search_top_k,
)
from tests.comparing import assert_same_rows, rows_of, run_sql
from tests.llm.corpora import make_df

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def _brute_force_search(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[n])), n)
            for n in vectors
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def test_job_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.impact_ordered_search(spark, corpus),
        run_sql(corpus, TOP_INNER_PRODUCTS_SQL),
    )


@pytest.mark.parametrize(("k", "shard_rows"), [(3, 150), (500, 40)])
def test_handles_ties_duplicates_ragged_and_large_vectors(spark, k, shard_rows):
    rng = np.random.default_rng(k)
    vectors = {
        n - 20: rng.integers(-40, 40, 12).tolist() if n % 3 else [5, -3] * 6
        for n in range(300)
    }
    vectors |= {
        300: [],
        301: [0] * 12,
        302: [7],
        303: [1] * 20,
        304: [2**30 + 1, 3],
        305: [2**30, 4],
        310: [2**30, -9],
    }
    vectors |= {311: [0, 0, 3_200_000_000], 312: [1] * 100_000}
    rows = [
        *vectors.items(),
        (5, vectors[5]),
        (None, [1]),
        (320, None),
        (330, [1, None]),
    ]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"score": F.lit("taken"), "group": F.lit(1)}
    )
    index = build_impact_index(vectors_df, shard_rows=shard_rows)
    assert [312] in [shard.ids for shard in index.shards.select("ids").collect()]
    result_df = search_top_k(
        index, vectors_df.filter("vec_id % 10 = 0 OR vec_id > 300"), k, block_rows=15
    )
    assert rows_of(result_df) == _brute_force_search(
        vectors, [n for n in vectors if n % 10 == 0 or n > 300], k
    )


def test_index_is_not_shuffled_and_broadcast_size_is_bounded(spark, monkeypatch):
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-9, 9, (400, 64)).tolist())
    )
    vectors_df = make_df(spark, vectors.items(), VECTORS_SCHEMA)
    plans = []
    broadcast_sizes = []
    index = build_impact_index(vectors_df, shard_rows=100)
    df_cls = type(vectors_df)
    map_in_arrow = df_cls.mapInArrow
    broadcast = spark.sparkContext.broadcast

    def spy_map_in_arrow(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return map_in_arrow(df, *args)

    def spy_broadcast(block):
        broadcast_sizes.append(block.num_rows)
        return broadcast(block)

    monkeypatch.setattr(df_cls, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    assert rows_of(
        search_top_k(index, vectors_df, 2, block_rows=100)
    ) == _brute_force_search(vectors, vectors, 2)
    assert len(plans) == 4 and not any(
        "Exchange" in plan or "Join" in plan for plan in plans
    )
    assert sum(broadcast_sizes) == 400 and max(broadcast_sizes) < 150


def test_empty_query_set_returns_no_rows(spark):
    index = build_impact_index(make_df(spark, [(1, [1]), (2, [2])], VECTORS_SCHEMA))
    assert search_top_k(index, make_df(spark, [], VECTORS_SCHEMA), 5).collect() == []


def test_search_terminates_early_when_bounds_prune_remaining_candidates():
    vectors = np.array([[100, 1]] + [[1, 1]] * 30, np.float32)
    layers = np.array([np.where(vectors > 1, vectors, 0).T, np.full((2, 31), np.nan)])
    residual_norms = np.array(
        [
            np.linalg.norm(vectors, axis=1),
            np.linalg.norm(vectors == 1, axis=1),
            np.zeros(31),
        ]
    )
    ((_, candidates),) = _find_top_k_candidates(
        np.array([[1, 1]]), np.zeros((1, 31), bool), layers, residual_norms, 1
    )
    assert list(candidates) == [0]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    cases = [[0.5, -0.001], [], None, [1.0, None], [float("nan")], [float("-inf")]]
    df = make_df(
        spark,
        enumerate(cases),
        pa.schema({"n": pa.int64(), "embedding": pa.list_(pa.float32())}),
    )
    assert rows_of(df.select("n", quantize(F.col("embedding"), 64))) == list(
        enumerate([[32, -1], [], *[None] * 4])
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_empty_candidate_set_returns_no_rows(spark, rows):
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA)
    assert search_top_k(build_impact_index(vectors_df), vectors_df, 5).collect() == []
