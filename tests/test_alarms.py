"""Test alarms against a brute-force change-point search and on simulated series with and without a drop."""

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from banktremor import plans
from banktremor.operators.alarms import detect_drops, expanding_variance
from banktremor.sources.tables import read_table
from tests.comparing import assert_close, to_sorted_pandas, rows_of
from tests.odd_tables import write_edge_case_tables


def _best_split(points, current_period, variance):
    candidates = []
    for split in range(1, len(points)):
        segments = points[:split], points[split:]
        sizes = [sum(n for _, _, n in segment) for segment in segments]
        mean_before, mean_after = (
            sum(x * n for _, x, n in segment) / size
            for segment, size in zip(segments, sizes)
        )
        score = (mean_before - mean_after) / math.sqrt(
            variance / sizes[0] + variance / sizes[1]
        )
        candidates.append(
            (
                round(score, 9),
                current_period - points[split][0],
                mean_before,
                mean_after,
                score,
            )
        )
    return max(candidates)[1:] if candidates else (np.nan,) * 4


def test_finds_best_split_in_each_trailing_window_with_gaps(spark, many_partitions):
    rng, rows, expected = random.Random(0), [], []
    for series_id in range(80):
        periods = sorted(rng.sample(range(30), rng.randint(1, 20)))
        points = [
            (period, 3.0 * rng.randrange(3), rng.choice([1, 1, 1, 5]))
            for period in periods
        ]
        rows += [(series_id, *point, 2.0) for point in points]
        expected += [
            (
                series_id,
                period,
                *_best_split(
                    [p for p in points if period - 6 < p[0] <= period], period, 2.0
                ),
            )
            for period in periods
        ]
    rows += [(0, 40, None, 5, 2.0), (0, 41, 99.0, 0, 2.0)]
    df = spark.createDataFrame(rows, "id int, at int, x double, n int, noise double")
    columns = ["id", "at", "periods_since", "level_before", "level_after", "drop_score"]
    alarms = detect_drops(df, ["id"], "at", "x", "n", "noise", 6)
    assert_close(alarms, pd.DataFrame(expected, columns=columns), columns[:2])


def test_detects_drop_and_change_point_with_few_false_alarms(spark):
    rng, (series_ids, periods) = np.random.default_rng(0), np.indices(
        (900, 30)
    ).reshape(2, -1)
    n = rng.integers(4, 12, len(periods))
    level_shift = (series_ids % 3 - 1) * (periods >= 20)
    table = pa.table(
        {
            "id": series_ids,
            "at": periods,
            "n": n,
            "x": 4 * level_shift + rng.normal(size=len(periods)) * 3 / np.sqrt(n),
        }
    )
    df = spark.createDataFrame(table).withColumn("noise", F.lit(9.0))
    alarms = to_sorted_pandas(
        detect_drops(df, ["id"], "at", "x", "n", "noise"), "id", "at"
    )
    assert (
        0.001 < alarms.is_alarm[series_ids % 3 == 1].mean() < 0.01
        and alarms.is_alarm[level_shift > 0].mean() < 0.001
    )
    after_drop = alarms[(level_shift < 0) & (periods == 22)]
    assert (
        after_drop.is_alarm.mean() > 0.95
        and (after_drop.periods_since == 2).mean() > 0.85
    )
    assert 0.95 < alarms.is_new_alarm[level_shift < 0].sum() / 300 < 1.1


def test_constant_values_have_zero_variance_which_suppresses_alarms(spark):
    df = spark.createDataFrame(
        [(1, 0.1), (1, 0.1), (2, 0.1), (2, None), (4, 4.1)], "at int, x double"
    )
    assert rows_of(expanding_variance(df, "at", "x")) == [
        (1, 0.0),
        (2, 0.0),
        (4, pytest.approx(3.0)),
    ]
    decreasing_df = spark.range(3).selectExpr(
        "0 AS series", "id", "-9d * id AS x", "1 AS n", "0d AS noise"
    )
    alarms = detect_drops(decreasing_df, ["series"], "id", "x", "n", "noise")
    assert rows_of(alarms, "drop_score", "is_alarm") == [(None, False)] * 3


def test_late_arriving_articles_do_not_change_earlier_quarters(
    spark, odd_tables, tmp_path
):
    articles_before_cutoff = read_table(spark, odd_tables, "articles").where(
        "received_at < timestamp'2018-01-01 00:00:00Z'"
    )
    articles_before_cutoff.write.parquet(str(tmp_path / "articles.parquet"))
    read_table(spark, odd_tables, "area_aliases").write.parquet(
        str(tmp_path / "area_aliases.parquet")
    )
    key = ["stname", "year", "quarter"]
    alarms_at_cutoff = to_sorted_pandas(
        plans.news_shock_alarms(spark, str(tmp_path)).where("year < 2018"), *key
    )
    assert_close(
        plans.news_shock_alarms(spark, odd_tables).where("year < 2018"),
        alarms_at_cutoff,
        key,
    )
    assert ["Hub", 2017, 1] in alarms_at_cutoff[alarms_at_cutoff.is_new_alarm][
        key
    ].values.tolist()


def test_empty_articles_table_returns_no_alarms(spark, tmp_path):
    assert (
        plans.news_shock_alarms(
            spark, write_edge_case_tables(tmp_path, empty=["articles"])
        ).collect()
        == []
    )
