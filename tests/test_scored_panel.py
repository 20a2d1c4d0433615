"""Tests for the panel build and downstream jobs against brute-force results that reuse the panel's sentiment index."""

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from banktremor import plans
from banktremor.errors import InputError, MissingDataError
from banktremor.plans.news.sentiment import train_classifier
from banktremor.plans.plain_sql import plain_sql
from banktremor.plans.stress.evaluation import evaluate_holdout
from banktremor.sources.outputs import Outputs, read_panel
from tests import brute_force
from tests.brute_force import FINANCIAL_FEATURES, SENTIMENT_FEATURES
from tests.comparing import (
    assert_close,
    assert_same_rows,
    to_sorted_pandas,
    rows_of,
    run_sql,
    run_reference_sql,
)
from tests.odd_tables import write_edge_case_tables

KEY = ["stname", "year"]


@pytest.fixture(scope="module")
def model(spark, tables):
    return train_classifier(spark, tables)


@pytest.fixture(scope="module")
def outputs(spark, tables, model, tmp_path_factory):
    outputs = Outputs(spark, str(tmp_path_factory.mktemp("build")), overwrite=True)
    plans.stress_panel_build(spark, tables, outputs, model)
    return outputs


@pytest.fixture(scope="module")
def panel(outputs):
    return to_sorted_pandas(read_panel(outputs), *KEY)


@pytest.fixture(scope="module")
def last_year(panel):
    return int(panel.year[panel.stress_score.notna()].max())


def _read_csv(outputs, name):
    return pd.concat(
        map(pd.read_csv, sorted(Path(outputs.path(name, "csv")).glob("part-*")))
    )


def _with_scores(panel, features):
    complete = panel.dropna(subset=[*features, "severity"])
    p, severity = brute_force.predict_two_stage(
        complete, complete, features, "bad_year", "severity"
    )
    return panel.merge(
        complete[KEY].assign(p_bad_year=p, sev_hat=severity, stress_score=p * severity),
        how="left",
    )


def test_build_scores_complete_rows_and_keeps_incomplete_rows(
    spark, tables, model, panel
):
    sentiment_index = to_sorted_pandas(
        plans.news_sentiment_index(spark, tables, model), "year"
    )
    expected = _with_scores(
        run_reference_sql(tables, "labeled_panel").merge(sentiment_index, how="left"),
        FINANCIAL_FEATURES + SENTIMENT_FEATURES,
    )
    assert list(panel.columns) == list(expected.columns)
    assert_close(panel, expected, KEY, rtol=1e-4)


def test_build_writes_csv_and_chart_data(tables, outputs, panel):
    stored_panel = read_panel(outputs)
    assert rows_of(read_panel(outputs, stored_panel.schema)) == rows_of(stored_panel)
    assert outputs.read_parquet("sentiment_outcome_points").count() == len(
        panel.dropna(subset=["sent_mean", "droa"])
    )
    assert outputs.read_parquet("stress_map").count() == len(
        run_reference_sql(tables, "named_boundaries")
    )
    assert_close(
        outputs.read_parquet("bad_year_share_map"),
        run_reference_sql(tables, "bad_year_share_map"),
        ["geoid"],
    )


def test_model_stages_with_financial_features_only(spark, tables):
    scored = _with_scores(
        run_reference_sql(tables, "labeled_panel"), FINANCIAL_FEATURES
    )
    complete = scored.dropna(subset="stress_score")
    assert_close(
        plans.bad_year_probability(spark, tables),
        complete[[*KEY, "bad_year", "p_bad_year"]],
        KEY,
        rtol=1e-4,
    )
    assert_close(
        plans.severity_regression(spark, tables),
        complete[[*KEY, "bad_year", "severity", "sev_hat"]],
        KEY,
    )

    windows = {
        "2008-2010": scored.query("2008 <= year <= 2010"),
        "2023": scored.query("year == 2023"),
        "full": scored,
    }
    expected = [
        (
            area.geoid,
            name,
            len(area_rows),
            area_rows.bad_year.mean(),
            area_rows.severity.mean(),
            *area_rows.stress_score.agg(["count", "mean"]),
        )
        for area in run_reference_sql(tables, "named_boundaries").itertuples()
        for name, window_rows in windows.items()
        for area_rows in [window_rows[window_rows.stname == area.name]]
    ]
    result = plans.crisis_window_stress_map(spark, tables)
    assert_close(
        result,
        pd.DataFrame(expected, columns=result.columns),
        ["geoid", "window_name"],
        rtol=1e-4,
    )


def test_scatter_points(spark, tables, outputs, panel, last_year):
    points = panel.dropna(subset=["sent_neg_share", "droa"])[
        [*KEY, "sent_neg_share", "droa", "roa", "stress_score"]
    ]
    for requested_year, end_year in [(None, last_year), (2016, 2016)]:
        expected = points.assign(in_window=points.year.between(end_year - 5, end_year))
        assert_close(
            plans.sentiment_outcome_points(spark, tables, outputs, requested_year),
            expected,
            KEY,
        )


def test_index_trend_keeps_years_without_news(spark, tables, outputs, panel, last_year):
    yearly_rows = panel[panel.year.between(last_year - 10, last_year)].drop_duplicates(
        "year"
    )
    expected = yearly_rows.melt("year", ["sent_mean", "sent_neg_share"], "metric")
    assert expected.value.isna().any()
    assert_close(
        plans.sentiment_index_trend(spark, tables, outputs),
        expected,
        ["year", "metric"],
    )


def test_stress_map_values(spark, tables, outputs, panel, last_year):
    latest_rows = panel[panel.year == last_year].drop(columns="year")
    regions = run_reference_sql(tables, "named_boundaries").merge(
        latest_rows, "left", left_on="name", right_on="stname"
    )
    metrics = [
        "stress_score",
        "p_bad_year",
        "sev_hat",
        "droa",
        "roa",
        "sent_neg_share",
        "news_count",
    ]
    expected = regions.assign(matched=regions.stname.notna()).melt(
        ["geoid", "name", "matched"], metrics, "metric"
    )
    assert_close(
        plans.stress_map_values(spark, tables, outputs),
        expected.assign(year=last_year),
        ["geoid", "metric"],
    )
    fallback = plans.stress_map_values(
        spark, tables, outputs, metrics=["no_such_metric"]
    )
    assert_close(
        fallback,
        expected[expected.metric == "stress_score"][["geoid", "value"]],
        ["geoid"],
    )


def test_ranked_table(spark, tables, outputs, panel, last_year, many_partitions):
    expected = panel[panel.year == last_year].sort_values(
        ["stress_score", "stname"], ascending=[False, True]
    )
    result = plans.ranked_stress_table(spark, tables, outputs).toArrow().to_pandas()
    assert list(result.stname) == list(expected.stname)
    assert_close(
        result,
        expected.assign(rank_no=range(1, len(expected) + 1))[result.columns],
        ["rank_no"],
    )


def test_monitoring_jobs_match_brute_force(spark, tables, outputs, panel):
    weighted = panel.assign(
        asset_share=panel.asset / panel.groupby("year").asset.transform("sum")
    )
    weighted["weighted_stress"] = weighted.asset_share * weighted.stress_score
    result = plans.asset_weighted_stress(spark, tables, outputs)
    assert_close(result, weighted[result.columns], KEY)

    policies = [
        ("stress_score", "stress_score", False),
        ("weighted_stress", "weighted_stress", False),
        ("worst_droa", "droa_l1", True),
        ("lowest_roa", "roa_l1", True),
    ]
    policy_metrics, watchlists = [], []
    for year, candidates in weighted.dropna(subset="stress_score").groupby("year"):
        for policy, column, ascending in policies:
            top = candidates.sort_values(
                [column, "stname"], ascending=[ascending, True]
            ).head(10)
            n_bad = candidates.bad_year.sum()
            hits = top.bad_year.sum()
            policy_metrics.append(
                (
                    policy,
                    year,
                    len(top),
                    n_bad,
                    hits,
                    hits / (n_bad or np.nan),
                    top.severity.sum(),
                )
            )
            if policy == "stress_score":
                watchlists.append(
                    top.assign(
                        rank_no=range(1, len(top) + 1), n_candidates=len(candidates)
                    )
                )
    result = plans.stress_watchlist(spark, tables, outputs)
    assert_close(result, pd.concat(watchlists)[result.columns], ["year", "rank_no"])
    result = plans.monitoring_policy_comparison(spark, tables, outputs)
    assert_close(
        result, pd.DataFrame(policy_metrics, columns=result.columns), ["policy", "year"]
    )


@pytest.mark.parametrize(
    "job", [plans.monitoring_policy_comparison, plans.sentiment_index_trend]
)
def test_jobs_recompute_panel_when_outputs_are_omitted(spark, tables, outputs, job):
    assert_same_rows(job(spark, tables), job(spark, tables, outputs).toArrow())


def test_holdout_and_walk_forward(spark, tables, outputs, model, panel):
    pdf = panel.dropna(subset=["sent_mean", "severity"])
    expected = []
    years = sorted(pdf.year.unique())
    for setup, features in {
        "FDIC_only": FINANCIAL_FEATURES,
        "FDIC_plus_sentiment": FINANCIAL_FEATURES + SENTIMENT_FEATURES,
    }.items():
        for year in years[1:]:
            train, test = brute_force.impute_medians(
                pdf[pdf.year < year], pdf[pdf.year == year], features
            )
            p = brute_force.logistic(train[features], train.bad_year, test[features])
            severity = np.maximum(
                brute_force.ridge(train[features], train.severity, test[features]), 0
            )
            ranking_metrics = brute_force.roc_auc(
                test.bad_year, p
            ), brute_force.average_precision(test.bad_year, p)
            error_metrics = ((p - test.bad_year) ** 2).mean(), brute_force.r_squared(
                test.severity, severity
            )
            expected.append(
                (setup, year, len(train), len(test), *ranking_metrics, *error_metrics)
            )
    walk_forward_df = plans.walk_forward_evaluation(spark, tables, model)
    expected = pd.DataFrame(expected, columns=walk_forward_df.columns)
    assert_close(walk_forward_df, expected, ["setup", "test_year"], rtol=1e-4)

    expected_holdout = expected[expected.test_year == years[-1]].drop(
        columns=["average_precision", "brier"]
    )
    expected_holdout = expected_holdout.assign(train_years=f"{years[0]}-{years[-2]}")
    assert_close(
        plans.holdout_evaluation(spark, tables, outputs),
        expected_holdout,
        ["setup"],
        rtol=1e-4,
    )
    assert_close(
        _read_csv(outputs, "holdout_evaluation"), expected_holdout, ["setup"], rtol=1e-4
    )


def _reference_sensitivity(area_rows):
    row = {
        "n_years": len(area_rows),
        "bad_year_share": area_rows.bad_year.mean(),
        "avg_droa": area_rows.droa.mean(),
    }
    for polarity, signal in (
        ("neg", area_rows.sent_neg_share),
        ("pos", area_rows.sent_mean),
    ):
        for lag, x in (("t", signal), ("l1", signal.shift())):
            pairs = pd.DataFrame({"x": x, "y": area_rows.droa}).dropna()
            x_varies = pairs.x.nunique() > 1
            row[f"beta_{polarity}_{lag}"] = (
                np.polyfit(pairs.x, pairs.y, 1)[0] if x_varies else np.nan
            )
            row[f"corr_{polarity}_{lag}"] = (
                pairs.x.corr(pairs.y) if x_varies and pairs.y.nunique() > 1 else np.nan
            )
            row[f"n_{polarity}_{lag}"] = len(pairs)
    return row | {
        "cumulative_negative_droa": area_rows.severity.sum(min_count=1),
        "d_droa_if_neg_news_plus_10pp_l1": row["beta_neg_l1"] / 10,
        "d_droa_if_pos_sent_plus_0p1_t": row["beta_pos_t"] / 10,
        "early_positive_response_score": row["beta_pos_t"] - row["beta_pos_l1"],
    }


def test_sensitivity_report_and_top_area_rankings(spark, tables, outputs, model, panel):
    report_rows = panel[
        panel.year.between(2014, 2020)
        & panel.stname.isin(run_reference_sql(tables, "stress_summary_report").stname)
    ]
    expected = pd.DataFrame(
        [
            {"stname": name, **_reference_sensitivity(area_rows)}
            for name, area_rows in report_rows.groupby("stname")
        ]
    )
    assert_close(
        plans.sentiment_sensitivity_report(spark, tables, outputs, model),
        expected,
        ["stname"],
    )
    assert (
        _read_csv(outputs, "sentiment_sensitivity_report")
        .beta_neg_l1.dropna()
        .is_monotonic_increasing
    )

    rankings = [
        (plans.most_hurt_areas, "beta_neg_l1", True),
        (plans.early_positive_areas, "beta_pos_t", False),
    ]
    for job, column, ascending in rankings:
        top = (
            expected.dropna(subset=column)
            .sort_values([column, "stname"], ascending=[ascending, True])
            .head(10)
        )
        assert_close(
            job(spark, tables, outputs, model),
            top.assign(rank_no=range(1, 11)),
            ["rank_no"],
        )
        assert list(_read_csv(outputs, job.__name__).stname) == list(top.stname)


def test_summary_csv_is_sorted_by_exposure_descending(
    spark, odd_tables, tmp_path, many_partitions
):
    outputs = Outputs(spark, str(tmp_path))
    plans.stress_summary_report(spark, odd_tables, outputs)
    report = _read_csv(outputs, "stress_summary_report").fillna(-1)
    exposure = list(zip(report.bad_year_share, report.avg_severity))
    assert len(exposure) > 20 and exposure == sorted(exposure, reverse=True)


def test_build_without_news_boundaries_or_optional_measures(spark, tmp_path):
    tables = write_edge_case_tables(
        tmp_path, empty=["headlines"], missing=["boundaries"]
    )
    fundamentals = pd.read_parquet(tmp_path / "fundamentals.parquet").drop(
        columns=["dep", "nim"]
    )
    fundamentals.assign(**{"extra.note": "kept"}).to_parquet(
        tmp_path / "fundamentals.parquet"
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    panel = plans.stress_panel_build(spark, tables, outputs)
    assert "dbanks" in panel.columns and "ddep" not in panel.columns
    assert rows_of(
        panel.select("`extra.note`", "news_count", "stress_score").distinct()
    ) == [("kept", None, None)]
    assert not outputs.has_parquet("stress_map")
    assert rows_of(
        plans.ranked_stress_table(spark, tables, outputs).select("year").distinct()
    ) == [(2023,)]
    with pytest.raises(InputError, match="has news sentiment"):
        plans.holdout_evaluation(spark, tables, outputs)
    with pytest.raises(MissingDataError, match="boundaries"):
        plans.stress_map_values(spark, tables, outputs)


def test_holdout_requires_at_least_two_years(outputs, last_year):
    with pytest.raises(InputError, match="at least two"):
        evaluate_holdout(read_panel(outputs).where(f"year = {last_year}"))


@pytest.mark.parametrize(
    "view",
    [
        plans.sentiment_outcome_points,
        plans.sentiment_index_trend,
        plans.stress_map_values,
        plans.ranked_stress_table,
    ],
)
def test_views_raise_when_stored_panel_is_missing(spark, odd_tables, tmp_path, view):
    with pytest.raises(MissingDataError, match="area_year_panel"):
        view(spark, odd_tables, Outputs(spark, str(tmp_path)))


def test_single_year_views_use_partition_pruning(
    spark, tables, outputs, last_year, capsys
):
    plans.stress_map_values(spark, tables, outputs).explain("formatted")
    assert re.search(
        rf"PartitionFilters: .*year#\d+ = {last_year}", capsys.readouterr().out
    )


def test_year_controls_require_only_stored_panel(spark, tables, outputs):
    expected = run_sql(tables, plain_sql("dashboard_year_controls"))
    assert_same_rows(
        plans.dashboard_year_controls(spark, "no tables here", outputs), expected
    )


def test_export_is_sorted_across_part_files(
    spark, tables, outputs, panel, many_partitions
):
    result = plans.ordered_panel_export(spark, tables, outputs)
    expected = panel.assign(
        record_no=range(1, len(panel) + 1), remark=panel.remark.replace("", None)
    )
    assert_close(result, expected[result.columns], KEY, rtol=0, atol=0)
    assert len(list(Path(outputs.path("area_year_panel", "csv")).glob("part-*"))) > 1
    assert (
        _read_csv(outputs, "area_year_panel")[KEY].values.tolist()
        == panel[KEY].values.tolist()
    )


def test_area_time_series_matches_brute_force(spark, tables, outputs, panel):
    tone = run_reference_sql(tables, "area_tone_index").query("quarter == 0")
    tone = tone[[*KEY, "news_count", "tone_mean"]].rename(
        columns={"news_count": "area_news_count"}
    )
    lagged_tone = pd.concat(tone.assign(year=tone.year + lag) for lag in range(3))
    rolling_tone = lagged_tone.groupby(KEY, as_index=False).agg(
        tone_smooth=("tone_mean", "mean")
    )
    expected = (
        panel.merge(tone, how="left")
        .merge(rolling_tone, how="left")
        .merge(run_reference_sql(tables, "lead_labels"))
    )
    expected = expected.fillna({"area_news_count": 0}).assign(droa_f1_line=np.nan)
    for name, points in expected.dropna(subset=["tone_mean", "droa_f1"]).groupby(
        "stname"
    ):
        if points.tone_mean.nunique() > 1:
            linear_fit = np.poly1d(np.polyfit(points.tone_mean, points.droa_f1, 1))
            expected.loc[expected.stname == name, "droa_f1_line"] = linear_fit(
                expected.tone_mean[expected.stname == name]
            )
    result = plans.area_time_path(spark, tables, outputs)
    assert_close(result, expected[result.columns], KEY)
    area_rows = expected[
        expected.stname == expected.dropna(subset="tone_mean").stname.iloc[0]
    ]
    assert_close(
        plans.area_time_path(spark, tables, outputs, area_rows.stname[:1]),
        area_rows[result.columns],
        KEY,
    )


@pytest.mark.parametrize(
    "job",
    [plans.area_time_path, plans.ordered_panel_export, plans.dashboard_year_controls],
)
def test_jobs_raise_when_stored_panel_is_missing(spark, odd_tables, tmp_path, job):
    with pytest.raises(MissingDataError, match="area_year_panel"):
        job(spark, odd_tables, Outputs(spark, str(tmp_path)))
