"""Tests for the physical plan properties that determine performance at scale."""

import pickle
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from banktremor import plans
from banktremor.models.blocks import Blocks, cached_blocks
from banktremor.operators.joins import broadcast_join_by_period, lookup
from banktremor.operators.mentions import area_phrases, candidate_phrases, tag_entities
from banktremor.operators.ranking import top_k
from banktremor.workspace import (
    CHECKPOINT_SETTING,
    run_concurrently,
    new_scratch_path,
    get_shared_root,
    repartition_small_scan,
    stage_as_parquet,
)


@pytest.fixture
def plan_of(settings, capsys):
    """Disable automatic broadcast joins and return a function that captures a DataFrame's physical plan."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def _required_shuffles(plan):
    """Count the shuffles required by operators, excluding the explicit repartition of a small scan."""
    return plan.count("ENSURE_REQUIREMENTS")


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (plans.area_centroids, 0),
        (plans.boundary_projection, 0),
        (plans.regulatory_headlines, 0),
        (plans.sentence_terms, 0),
        (plans.keyword_match_profile, 1),
        (plans.approx_news_attention, 1),
        (plans.labeled_panel, 2),
        (plans.calendar_strict_panel, 2),
        (plans.point_in_time_labels, 2),
        (plans.lead_labels, 2),
        (plans.bank_quarter_panel, 2),
        (plans.market_volatility, 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs(
    spark, odd_tables, plan_of, job, shuffles
):
    plan = plan_of(job(spark, odd_tables))
    assert _required_shuffles(plan) == shuffles
    assert not re.search("Python|MapInArrow|MapInPandas", plan)


@pytest.mark.parametrize(
    "job",
    [
        plans.area_adjacency,
        plans.article_area_tags,
        plans.daily_tone_smoothing,
        plans.failure_event_window,
        plans.headline_market_reaction,
        plans.price_tone_overlay,
        plans.rule_watchlists,
        plans.volatility_signal_comparison,
    ],
)
def test_plan_has_no_cross_join_or_single_partition(spark, odd_tables, plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", plan_of(job(spark, odd_tables))
    )


def test_unused_columns_are_pruned(spark, odd_tables, plan_of):
    assert "body" not in plan_of(plans.price_tone_overlay(spark, odd_tables))
    assert not re.search("remark|numemp", plan_of(plans.lead_labels(spark, odd_tables)))


def test_deduplication_and_top_k_reduce_rows_before_shuffle(spark, odd_tables, plan_of):
    plan = plan_of(plans.rule_watchlists(spark, odd_tables, k=1000))
    assert "partial_max_by" in plan
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_broadcast_join_by_period_avoids_shuffle(spark, plan_of):
    assert (
        _required_shuffles(
            plan_of(
                broadcast_join_by_period(
                    spark.range(9).toDF("year"), spark.range(3).toDF("year"), "year"
                )
            )
        )
        == 0
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_uses_skew_join_between_aggregations(spark, settings, plan_of, how):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    joined = lookup(df, df.groupBy("key").count(), ["key"], how)
    result = (
        joined.groupBy("key")
        .agg(F.max("count").alias("n"), F.max("load"))
        .where("n > 1")
    )
    assert [row.n for row in result.collect()] == [30_000]
    assert "skew=true" in plan_of(result)


def test_candidate_phrases_stay_bounded_as_alias_count_grows(spark, plan_of):
    body = "array_join(transform(sequence(0, 49), n -> 'w' || pmod(hash(id, n), 500)), ' ') || ' w7 town7'"
    articles = spark.range(400).selectExpr("id AS article_id", f"{body} AS body")
    for alias_count in (1_000, 300_000):
        aliases = spark.range(alias_count).selectExpr(
            "'w' || id % 500 || ' town' || id AS phrase", "string(id) AS stname"
        )
        candidates = candidate_phrases(
            articles, area_phrases(aliases), alias_count, ["article_id"]
        )
        assert 400 <= candidates.count() < 400 + 0.01 * 400 * 50
        assert "SortMergeJoin" not in plan_of(candidates)
    assert list(
        map(tuple, tag_entities(articles, aliases).groupBy("stname").count().collect())
    ) == [("7", 400)]


def test_parquet_staging_reports_actual_size_statistics(spark, capsys):
    df = spark.range(1000)
    stage_as_parquet(df.join(df, "id").join(df, "id")).explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ KiB", capsys.readouterr().out)


def test_training_blocks_are_recomputed_after_cache_eviction(spark):
    with cached_blocks(
        spark.range(50_000, numPartitions=4), lambda batch: batch["id"].to_numpy()
    ) as blocks:
        before = blocks.total(lambda block: block.sum())
        for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        assert blocks.total(lambda block: block.sum()) == before == sum(range(50_000))


@pytest.mark.parametrize("fan_in", [64, 3])
def test_blocks_total_collects_one_aggregate_regardless_of_task_count(
    spark, monkeypatch, fan_in
):
    monkeypatch.setattr("banktremor.models.blocks._LEAST_BYTES_PER_TASK", 1)
    monkeypatch.setattr("banktremor.models.blocks._TASKS_PER_CORE", 9)
    monkeypatch.setattr("banktremor.models.blocks._MERGE_FAN_IN", fan_in)
    gradients = list(np.random.default_rng(0).normal(size=(8, 1_000)))
    blocks = Blocks(
        spark.sparkContext.parallelize(
            [pickle.dumps(gradient) for gradient in gradients], 9
        )
    )
    collected, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    count, total = blocks.total(lambda block: (1, block))
    assert count == 8 and total == pytest.approx(sum(gradients), abs=1e-12)
    assert len(pickle.dumps(collected)) < 1.1 * total.nbytes


def test_top_k_avoids_global_sort(spark, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        top_k(spark.range(99).selectExpr("-id AS x"), ["x"], 10)
    )


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(99, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(cluster_session)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
