"""Tests for operators against hand-computed and brute-force results, using multi-partition input."""

import math
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from banktremor import plans
from banktremor.errors import InputError
from banktremor.models.features import fit_feature_statistics
from banktremor.operators import banks, cleaning, dashboard, mentions, reports, terms
from banktremor.operators.fundamentals import clean_fundamentals
from banktremor.operators.inference import (
    compare_group_means,
    compare_with_rest,
    distribution_shift,
)
from banktremor.operators.maps import join_to_boundaries
from banktremor.operators.metrics import (
    classification_metrics,
    regression_metrics,
    sketch_roc_auc,
)
from banktremor.operators.panel import AREA_YEAR, label_panel, panel_lag
from banktremor.operators.periods import with_rolling_aggregates
from banktremor.operators.quantiles import exact_medians
from banktremor.operators.ranking import with_running_totals, top_k
from banktremor.operators.reshaping import split_into_batches
from tests import brute_force
from tests.comparing import assert_close, rows_of, run_reference_sql


def test_label_panel_matches_known_values(spark):
    complete_rows = [
        ("A", 2014 + n, 1024.0, float(income))
        for n, income in enumerate([10, 12, 9, 9, 14, 6, 7])
    ]
    rows_with_gaps = [
        ("B", 2014, 128.0, 2.0),
        ("B", 2015, 0.0, 1.0),
        ("B", 2016, 256.0, 2.0),
        ("B", 2019, 512.0, 2.0),
    ]
    panel = label_panel(
        spark.createDataFrame(
            complete_rows + rows_with_gaps,
            "stname string, year int, asset double, netinc double",
        )
    )
    assert rows_of(
        panel.selectExpr(
            "stname", "year", "droa * 1024", "dasset", "bad_year", "severity * 1024"
        )
    ) == [
        ("A", 2014, None, None, 0, None),
        ("A", 2015, 2, 0, 0, 0),
        ("A", 2016, -3, 0, 0, 3),
        ("A", 2017, 0, 0, 0, 0),
        ("A", 2018, 5, 0, 0, 0),
        ("A", 2019, -8, 0, 1, 8),
        ("A", 2020, 1, 0, 0, 0),
        ("B", 2014, None, None, 0, None),
        ("B", 2015, None, -1, 0, None),
        ("B", 2016, None, None, 0, None),
        ("B", 2019, -4, 1, 0, 4),
    ]


def test_multi_period_lag_supports_row_and_calendar_offsets(spark):
    df = spark.createDataFrame(
        [("A", year, year) for year in (1, 2, 4)], "stname string, year int, x int"
    )
    assert rows_of(panel_lag(df, ["x"], n=2), "year", "x_l2")[-1] == (4, 1)
    assert rows_of(
        panel_lag(df, ["x"], replace(AREA_YEAR, calendar_strict=True), 2),
        "year",
        "x_l2",
    )[-1] == (4, 2)


@pytest.mark.parametrize("column", ["stname", "year", "asset", "netinc"])
def test_clean_fundamentals_raises_on_missing_required_column(spark, column):
    raw_df = spark.createDataFrame(
        [], "stname string, year string, asset string, netinc string"
    )
    with pytest.raises(InputError, match=column):
        clean_fundamentals(raw_df.drop(column))


def test_deduplication_is_order_independent_for_typed_input_without_record_numbers(
    spark,
):
    records = [("A", 2020, 1.2e7, float(income)) for income in range(9)]
    schema = "stname string, year int, asset double, netinc double"
    dfs = [spark.createDataFrame(rows, schema) for rows in (records, records[::-1])]
    forward, backward = (rows_of(clean_fundamentals(df)) for df in dfs)
    assert forward == backward and [row[:3] for row in forward] == [("A", 2020, 1.2e7)]


def test_nullify_non_finite(spark):
    rows = [("inf", math.inf, 1.0), ("nan", math.nan, -math.inf)]
    df = spark.createDataFrame(rows, "a string, `b.c` double, d float")
    assert rows_of(cleaning.nullify_non_finite(df)) == [
        ("inf", None, 1.0),
        ("nan", None, None),
    ]


def test_get_latest_rows_keeps_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(1, 1, "old", 5), (1, 2, None, 6), (1, 2, None, 6)],
        "k int, v int, a string, b int",
    )
    assert rows_of(cleaning.get_latest_rows(df, ["k"], ["v"])) == [(1, 2, None, 6)]


def test_boundary_join_can_ignore_case(spark):
    boundaries = spark.createDataFrame([(" District of Oak",)], "name string")
    metrics = spark.createDataFrame([("District Of Oak", 1)], "stname string, x int")
    assert rows_of(join_to_boundaries(boundaries, metrics)) == [
        ("District of Oak", None)
    ]
    assert rows_of(join_to_boundaries(boundaries, metrics, ignore_case=True)) == [
        ("District of Oak", 1)
    ]


def test_ranked_table_omits_columns_missing_from_panel(spark):
    rows = [("B", 2020, 0.1), ("A", 2020, 0.2), ("A", 2019, 0.3)]
    panel = spark.createDataFrame(rows, "stname string, year int, roa double")
    assert rows_of(dashboard.ranked_table(panel)) == [
        (1, "A", 2020, 0.2),
        (2, "B", 2020, 0.1),
    ]
    with pytest.raises(InputError, match="no valid year"):
        dashboard.ranked_table(panel.where("year > 2020"))


def test_tfidf_matches_known_values(spark):
    sentences = ["bank profit rises", "Bank, the profit falls", "bank loss"]
    texts = spark.createDataFrame(enumerate(sentences), "id int, text string")
    documents = terms.with_terms(texts, "text", ["the"])
    weights = terms.tfidf(texts, "id", "text", ["the"], terms.fit_vocabulary(documents))
    weights = weights.withColumn("weight", F.round("weight", 6))
    shared_terms = [
        ("bank", 0, 0.481334),
        ("bank profit", 1, 0.619805),
        ("profit", 2, 0.619805),
    ]
    assert rows_of(weights) == [
        (n, *entry) for n in (0, 1) for entry in shared_terms
    ] + [(2, "bank", 0, 1.0)]
    assert rows_of(terms.fit_vocabulary(documents, max_terms=2), "term") == [
        ("bank",),
        ("bank profit",),
    ]


def test_vocabulary_limit_breaks_ties_alphabetically_without_global_merge(
    spark, many_partitions, capsys
):
    documents = spark.range(600).selectExpr(
        "array('common', format_string('t%03d', id % 300)) AS terms"
    )
    vocabulary = terms.fit_vocabulary(documents, max_terms=101)
    assert rows_of(vocabulary, "term") == [
        ("common",),
        *[(f"t{n:03}",) for n in range(100)],
    ]
    assert rows_of(terms.fit_vocabulary(documents, max_terms=300), "term")[-1] == (
        "t298",
    )
    vocabulary.explain()
    assert "TakeOrdered" not in capsys.readouterr().out


def test_area_tags_are_exact_when_all_first_words_hash_to_one_bucket(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(mentions, "OPENING_BUCKETS", 1)
    expected = run_reference_sql(odd_tables, "article_area_tags")
    assert_close(
        plans.article_area_tags(spark, odd_tables), expected, ["article_id", "stname"]
    )


def test_regulatory_headlines_accepts_custom_keywords_and_years(spark, odd_tables):
    headlines = run_reference_sql(odd_tables, "timed_headlines")
    expected = headlines[
        headlines.title.str.contains("Oil", na=False)
        & headlines.year.between(2011, 2014)
    ][["headline_id", "year"]]
    assert_close(
        plans.regulatory_headlines(spark, odd_tables, ["OIL"], (2011, 2014)),
        expected,
        ["headline_id"],
    )


def test_approx_news_attention_is_close_to_exact_counts(spark, tables):
    headlines = run_reference_sql(tables, "timed_headlines").dropna(subset="year")
    headlines = headlines.assign(
        is_regulatory=headlines.found.str.len() > 0,
        title=headlines.title.str.lower().mask(headlines.title == ""),
    )
    aggs = {f"distinct_{name}s": (name, "nunique") for name in ("title", "stock")} | {
        "news_count": ("title", "size")
    }
    key = ["year", "is_regulatory"]
    expected = headlines.groupby(key, as_index=False).agg(**aggs)
    result = plans.approx_news_attention(spark, tables)
    assert_close(result, expected, key, rtol=0.03)
    assert_close(result, expected[[*key, "news_count"]], key)


def test_running_totals_across_range_partitions(spark, many_partitions):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "g": rng.choice(["hot", "hot", "hot", "b", None], 900),
            "n": rng.permutation(900),
        }
    )
    expected = pdf.sort_values("n", ascending=False)
    expected["total"] = expected.groupby("g", dropna=False).n.cumsum()
    result = with_running_totals(
        spark.createDataFrame(pdf), ["g"], [F.desc("n")], {"total": F.col("n")}
    )
    assert_close(result, expected, ["n"], rtol=0)


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_below_and_above_partial_limit_threshold(spark, many_partitions, k):
    result = top_k(spark.range(4000).selectExpr("id", "id % 2 AS g"), ["id"], k, ["g"])
    assert rows_of(result) == [(n, n % 2, n // 2 + 1) for n in range(2 * k)]


def test_exact_medians_of_edge_case_distributions(spark):
    rng, n = np.random.default_rng(0), 60_000
    pdf = pd.DataFrame(
        {
            "heavy": rng.standard_cauchy(n),
            "tied": np.where(rng.random(n) < 0.4, 0.0, rng.normal(size=n)),
            "split": np.arange(n) % 2 * 1e9 + rng.random(n),
            "sparse": np.where(np.arange(n) < 7, rng.random(n), np.nan),
        }
    )
    df = cleaning.nullify_non_finite(spark.createDataFrame(pdf)).repartition(5)
    assert exact_medians(df, [*map(F.col, pdf), F.lit(None)], max_candidates=1) == [
        *pdf.median(),
        None,
    ]


@hypothesis_settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    series=st.lists(
        st.lists(st.integers(-4, 4), min_size=1, max_size=9), min_size=10, max_size=10
    )
)
def test_candidate_pruning_preserves_exact_medians(spark, series):
    df = spark.createDataFrame(
        [(n, value) for n, values in enumerate(series) for value in values],
        "n int, x int",
    )
    columns = [F.when(F.col("n") == n, F.col("x")) for n in range(len(series))]
    assert exact_medians(df, columns, max_candidates=1) == [
        np.median(values) for values in series
    ]


def test_feature_statistics_match_known_values(spark):
    df = spark.createDataFrame(
        [(x, 0.1, None) for x in (1, 2, 3, 10, None)], "a int, b double, c double"
    )
    statistics = rows_of(fit_feature_statistics(df, ["a", "b", "c"]))
    assert statistics[0] == ("a", 5, 1, 2.5, pytest.approx(np.std([1, 2, 3, 10, 2.5])))
    assert statistics[1:] == [("b", 5, 0, 0.1, 1.0), ("c", 5, 5, 0.0, 1.0)]


def test_classification_metrics_match_known_values(spark, many_partitions):
    rows = [("mixed", 0, 0.1), ("mixed", 0, 0.5), ("mixed", 1, 0.5), ("mixed", 1, 0.9)]
    rows += [("one", 0, 0.5), ("void", 1, None)]
    metrics = classification_metrics(
        spark.createDataFrame(rows, "g string, y int, p double"), "y", "p", ["g"]
    )
    assert rows_of(metrics, "g", "n_rows", "roc_auc", "average_precision", "brier") == [
        ("mixed", 4, 0.875, pytest.approx(5 / 6), pytest.approx(0.13)),
        ("one", 1, None, None, 0.25),
        ("void", 0, None, None, None),
    ]


def test_sketch_roc_auc_handles_heavy_tails_and_ties(spark, many_partitions):
    scores_expr = "stack(2, 'heavy', exp(9 * (randn(1) + y)), 'tied', round(randn(2) + y)) AS (g, x)"
    df = (
        spark.range(200_000, numPartitions=8)
        .selectExpr("int(id % 5 = 0) AS y")
        .selectExpr("y", scores_expr)
    )
    exact = classification_metrics(df, "y", "x", ["g"]).selectExpr(
        "g", "n_bad", "n_other", "roc_auc AS auc_estimate"
    )
    assert_close(
        sketch_roc_auc(df, "y", "x", ["g"]), exact.toPandas(), ["g"], rtol=0, atol=0.003
    )


def test_r_squared_can_be_negative_and_is_null_for_constant_target(spark):
    rows = [("a", 1.0, 3.0), ("a", 2.0, 2.0), ("a", 3.0, 1.0)] + [("b", 0.1, 0.2)] * 30
    metrics = regression_metrics(
        spark.createDataFrame(rows, "g string, y double, p double"), "y", "p", ["g"]
    )
    assert rows_of(metrics, "g", "r2") == [
        ("a", brute_force.r_squared([1, 2, 3], [3, 2, 1])),
        ("b", None),
    ]


@pytest.mark.parametrize(
    "groups",
    [
        {"a": [0.1] * 3, "b": [0.7] * 5, "c": [0.7] * 3},
        {"a": [0.1] * 3, "b": [0.1] * 7},
        {"a": [1e9, 3e9, 2e9], "b": [0.001, 0.002], "c": [0.004], "d": [0.003, 0.003]},
        {"a": [1.0, 2.0]},
    ],
)
def test_compare_with_rest_handles_degenerate_groups(spark, groups):
    pdf = pd.DataFrame(
        [(name, x) for name, values in groups.items() for x in values],
        columns=["g", "x"],
    )
    expected = []
    for name in groups:
        group = pdf.x[pdf.g == name]
        rest = pdf.x[pdf.g != name]
        std_error = (
            np.hypot(group.sem(), rest.sem())
            if group.nunique() > 1 or rest.nunique() > 1
            else np.nan
        )
        expected.append(
            {
                "g": name,
                "rest_mean": rest.mean(),
                "welch_t": (group.mean() - rest.mean()) / std_error,
            }
        )
    result = compare_with_rest(spark.createDataFrame(pdf), "g", "x")
    assert_close(result, pd.DataFrame(expected), ["g"], rtol=1e-9, atol=0)


def test_welch_statistics_are_null_for_two_constant_groups(spark):
    df = spark.createDataFrame(
        [("a", 0.1)] * 9 + [("b", 0.7)] * 9 + [("c", 0.2)], "g string, x double"
    )
    pairs = rows_of(
        compare_group_means(df, "g", "x"),
        "g_a",
        "g_b",
        "std_error",
        "welch_t",
        "welch_df",
    )
    assert pairs == [
        ("a", "b", 0.0, None, None),
        ("a", "c", None, None, None),
        ("b", "c", None, None, None),
    ]


def test_rolling_aggregates_across_block_boundaries(spark):
    offsets = [n for n in range(-600, 700) if n % 7 != 3]
    daily_df = spark.createDataFrame(
        [(date(1970, 1, 1) + timedelta(n), n) for n in offsets], "day date, n int"
    )
    result = with_rolling_aggregates(
        daily_df, "day", {"short": (F.sum("n"), 3), "long": (F.sum("n"), 14)}
    )
    expected = [
        (n, *[sum(m for m in offsets if n - window < m <= n) for window in (3, 14)])
        for n in offsets
    ]
    assert rows_of(result.drop("day")) == expected


@pytest.mark.parametrize("n_rows", [0, 1, 100])
def test_split_into_batches_covers_every_row_in_order(spark, n_rows):
    batches = split_into_batches(spark.range(n_rows), F.col("id"), 3)
    assert [row for batch in batches for row in rows_of(batch)] == [
        (n,) for n in range(n_rows)
    ]


def test_recovery_curve_censors_areas_whose_data_ends_before_recovery(spark):
    histories = {
        "quick": [5, 1, 5],
        "slow": [5, 1, 2, 3, 6],
        "ends": [5, 1, 2, 2],
        "just fell": [5, 1],
    }
    rows = [
        (name, year, roa, 5, int(year == 1))
        for name, roas in histories.items()
        for year, roa in enumerate(roas)
    ]
    panel = spark.createDataFrame(
        rows, "stname string, year int, roa int, roa_l1 int, bad_year int"
    )
    two_thirds = pytest.approx(2 / 3)
    expected = [(1, 1, 0, 3, two_thirds), (2, 0, 1, 2, two_thirds), (3, 1, 0, 1, 0)]
    assert rows_of(reports.recovery_curve(panel)) == expected


def test_distribution_shift_groups_ties_and_skips_year_gaps(spark, many_partitions):
    values_by_year = {2018: [1, 2, 2, 3], 2019: [2, 2, 4, 4, None], 2021: [9]}
    df = spark.createDataFrame(
        [(year, x) for year, values in values_by_year.items() for x in values],
        "year int, value int",
    )
    assert rows_of(distribution_shift(df, [])) == [(2019, 4, 4, 0.5)]


def test_concentration_ignores_banks_without_deposits(spark):
    df = spark.createDataFrame(
        [("a", 30), ("a", 10), ("a", 0), ("a", None), ("b", 2**40)],
        "area string, dep long",
    )
    expected = [("a", 2, 40, 0.75, 6_250), ("b", 1, 2**40, 1, 10_000)]
    assert rows_of(banks.market_concentration(df, "dep", ["area"])) == expected
