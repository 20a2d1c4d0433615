"""Tests for bank-level models and approximate statistics."""

from datetime import date

import numpy as np
import pandas as pd

from banktremor import plans
from banktremor.operators.banks import label_failures_by_horizon
from banktremor.plans.news.sentiment import train_classifier
from banktremor.sources.outputs import Outputs
from banktremor.sources.tables import read_table
from tests.brute_force import (
    average_precision,
    impute_medians,
    roc_auc,
    predict_two_stage,
)
from tests.comparing import (
    assert_close,
    to_sorted_pandas,
    rows_of,
    run_sql,
    run_reference_sql,
)

FEATURES = ["roa_l1", "droa_l1", "dasset", "ddep", "nim"]
KEY = ["cert", "repdte"]
AREA_KEY = ["stname", "year", "quarter"]


def test_stress_scores_and_failure_backtest(spark, tables):
    panel = run_reference_sql(tables, "bank_quarter_panel")
    complete = panel.dropna(subset=[*FEATURES, "severity"])
    p, severity = predict_two_stage(
        complete, complete, FEATURES, "bad_quarter", "severity"
    )
    scored = complete.assign(
        p_bad_quarter=p,
        sev_hat=severity,
        stress_score=p * severity,
        low_roa=-complete.roa,
    )
    result = plans.bank_stress_scores(spark, tables)
    assert_close(
        result, panel.merge(scored, how="left")[result.columns], KEY, rtol=1e-4
    )

    failures = run_sql(tables, "FROM failures WHERE restype = 'FAILURE'").to_pandas()
    failure_dates = pd.to_datetime(
        failures.faildate.str.strip(), format="%m/%d/%Y", errors="coerce"
    )
    failure_dt = scored.cert.map(failure_dates.groupby(failures.cert).min()).dt
    report_dt = pd.to_datetime(scored.repdte).dt
    quarters_to_failure = (
        4 * (failure_dt.year - report_dt.year) + failure_dt.quarter - report_dt.quarter
    )
    is_active = ~(quarters_to_failure <= 0)
    quarters = report_dt.to_period("Q")
    expected = [
        (
            signal,
            horizon,
            len(labels),
            labels.sum(),
            roc_auc(labels, scores),
            average_precision(labels, scores),
        )
        for signal in ("stress_score", "severity", "low_roa")
        for horizon in (1, 2, 4, 8)
        for is_observed in [
            is_active
            & ((quarters + horizon).dt.end_time.dt.normalize() <= failure_dates.max())
        ]
        for labels, scores in [
            (
                (quarters_to_failure[is_observed] <= horizon).astype(int),
                scored[signal][is_observed],
            )
        ]
        if is_observed.any()
    ]
    result = plans.bank_failure_backtest(spark, tables)
    assert_close(
        result,
        pd.DataFrame(expected, columns=result.columns),
        ["signal", "horizon"],
        atol=1e-4,
    )


def test_right_censored_horizons_are_excluded(spark):
    quarter_ends = [date(2020, 3, 31), date(2020, 6, 30), date(2020, 9, 30)]
    reports = spark.createDataFrame(
        [(cert, end) for cert in (1, 2) for end in quarter_ends],
        "cert long, repdte date",
    )
    failure_rows = [(1, "FAILURE", "8/15/2020"), (3, "ASSISTANCE", "11/2/2020")]
    failures = spark.createDataFrame(
        failure_rows, "cert long, restype string, faildate string"
    )
    windows = [(quarter_ends[0], 1), (quarter_ends[0], 2), (quarter_ends[1], 1)]
    expected = [(1, *window, label) for window, label in zip(windows, (0, 1, 1))] + [
        (2, *window, 0) for window in windows
    ]
    assert rows_of(label_failures_by_horizon(reports, failures, [1, 2])) == expected
    extended = rows_of(
        label_failures_by_horizon(reports, failures, [1, 2], "2020-12-31")
    )
    assert set(extended) - set(expected) == {
        (1, quarter_ends[1], 2, 1),
        (2, quarter_ends[1], 2, 0),
        (2, quarter_ends[2], 1, 0),
    }


def _build_area_quarter_panel(tables):
    reports = run_reference_sql(tables, "filings_upsert").merge(
        run_sql(tables, "FROM institutions").to_pandas(), on="cert"
    )
    report_dt = pd.to_datetime(reports.repdte).dt
    reports = reports.assign(
        stname=reports.stname.str.strip(),
        year=report_dt.year,
        quarter=report_dt.quarter,
        banks=1,
    )
    grouped = reports[reports.stname != ""].groupby(AREA_KEY)[
        ["banks", "asset", "dep", "netinc", "nim"]
    ]
    panel = grouped.sum(min_count=1).dropna(subset=["asset", "netinc"]).reset_index()
    panel["roa"] = (panel.netinc / panel.asset).replace([np.inf, -np.inf], np.nan)
    lagged = panel.groupby("stname").shift()
    growth = {
        f"d{name}": (panel[name] - lagged[name]) / lagged[name]
        for name in ("asset", "dep", "banks")
    }
    panel = panel.assign(droa=panel.roa - lagged.roa, **growth).replace(
        [np.inf, -np.inf], np.nan
    )
    threshold = panel.groupby("stname").droa.transform(
        lambda changes: changes.quantile(0.2)
    )
    return panel.assign(
        bad_quarter=(panel.droa < threshold).astype(int),
        severity=(-panel.droa).clip(lower=0),
    )


def test_quarterly_build(spark, tables, tmp_path):
    model = train_classifier(spark, tables)
    outputs = Outputs(spark, str(tmp_path))
    articles = to_sorted_pandas(
        model.score(read_table(spark, tables, "articles"), "body"), "article_id"
    )
    news = articles.drop_duplicates("article_id").merge(
        run_reference_sql(tables, "article_area_tags")
    )
    published_dt = news.published_at.dt.tz_convert("UTC").dt
    news_index = news.assign(
        year=published_dt.year, quarter=published_dt.quarter
    ).groupby(AREA_KEY, as_index=False)
    news_index = news_index.agg(
        news_count=("body", "size"),
        sent_mean=("sent_score", "mean"),
        sent_neg_share=("sent_neg_p", "mean"),
    )
    panel = (
        _build_area_quarter_panel(tables)
        .merge(news_index, how="left")
        .fillna({"news_count": 0})
    )
    result = plans.area_quarter_stress_build(spark, tables, outputs, model)
    assert_close(result, panel[result.columns[:-3]], AREA_KEY)

    panel = to_sorted_pandas(result, *AREA_KEY).assign(
        number=lambda pdf: 4 * pdf.year + pdf.quarter
    )
    labels = panel.dropna(subset="droa")[
        ["stname", "number", "bad_quarter", "severity"]
    ]
    train = panel.merge(
        labels.assign(number=labels.number - 1),
        on=["stname", "number"],
        suffixes=("", "_next"),
    )
    features = [
        "roa",
        "droa",
        "dasset",
        "ddep",
        "dbanks",
        "nim",
        "news_count",
        "sent_mean",
        "sent_neg_share",
    ]
    p, severity = predict_two_stage(
        *impute_medians(train, panel, features),
        features,
        "bad_quarter_next",
        "severity_next",
    )
    expected = panel.assign(
        p_bad_next=p, sev_hat_next=severity, stress_next=p * severity
    )[result.columns]
    assert_close(
        outputs.read_parquet("area_quarter_panel"), expected, AREA_KEY, rtol=1e-3
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    panel = run_reference_sql(tables, "bank_quarter_panel")
    result = to_sorted_pandas(
        plans.approx_feature_quantiles(spark, tables), "feature", "pct"
    )
    assert len(result) == 15
    for row in result.itertuples():
        values = np.sort(panel[row.feature].dropna())
        ranks = np.flatnonzero(values == row.estimate) + 1
        assert row.n_values == len(values)
        assert (
            np.abs(ranks - len(values) * row.pct / 100).min() <= 0.001 * len(values) + 1
        )


def test_approx_roc_auc_is_close_to_exact(spark, tables):
    panel = run_reference_sql(tables, "bank_quarter_panel").dropna(subset="droa")
    values = panel.melt(["repdte", "bad_quarter"], FEATURES).dropna()
    expected = [
        (
            *key,
            group.bad_quarter.sum(),
            (1 - group.bad_quarter).sum(),
            roc_auc(group.bad_quarter, group.value),
        )
        for key, group in values.groupby(["repdte", "variable"])
    ]
    result = plans.approx_indicator_auc(spark, tables)
    assert_close(
        result,
        pd.DataFrame(expected, columns=result.columns),
        ["repdte", "feature"],
        atol=0.003,
    )
