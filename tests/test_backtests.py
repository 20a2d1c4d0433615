"""Check out-of-time forecasts, watchlists and coefficient tests against brute-force reference implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from banktremor import plans
from banktremor.models.bandit import select_linucb_top_k
from banktremor.models.clustered import fit_clustered_regressions
from banktremor.models.evaluation import compare_nested_classifiers
from banktremor.models.out_of_time import ridge_forecasts
from banktremor.operators.headlines import parse_headline_dates
from banktremor.plans.forecast.watchlists import rank_out_of_time
from banktremor.plans.news.sentiment import train_classifier
from banktremor.sources.outputs import Outputs
from banktremor.sources.tables import read_table
from banktremor.workspace import materialize
from tests import brute_force
from tests.comparing import (
    assert_close,
    shared_tables_dir,
    to_sorted_pandas,
    rows_of,
    run_reference_sql,
)

BANK = ["roa", "droa", "dasset", "ddep", "dbanks", "nim"]
FEATURES = [
    *BANK,
    "news_count",
    "tone_mean",
    "tone_neg_share",
    "tone_dispersion",
    "policy_news_share",
]
KEY = ["stname", "year"]


@pytest.fixture(scope="module")
def table(tables):
    """Return the feature table with two-year-ahead severity and point-in-time labels one and two years ahead."""
    table = run_reference_sql(tables, "forecast_feature_table").merge(
        run_reference_sql(tables, "lead_labels")[[*KEY, "severity_f2"]]
    )
    labels = run_reference_sql(tables, "point_in_time_labels").dropna(subset="droa")
    for horizon, name in ((1, "bad_next"), (2, "bad_later")):
        table = table.merge(
            labels[["stname"]].assign(
                year=labels.year - horizon, **{name: labels.bad_year_then}
            ),
            how="left",
        )
    return table


def _with_rank_and_capture_totals(ranked):
    totals = {
        "hits": ranked.bad_next.fillna(0).cumsum(),
        "captured_severity": ranked.severity_f1.fillna(0).cumsum(),
    }
    return ranked.assign(rank_no=range(1, len(ranked) + 1), **totals)


def test_watchlists_use_models_trained_on_prior_years(
    spark, tables, table, tmp_path, many_partitions
):
    labeled = table.dropna(subset="bad_next")
    watchlists = []
    for year, group in table[table.year > labeled.year.min()].groupby("year"):
        train, test = brute_force.impute_medians(
            labeled[labeled.year < year], group, FEATURES
        )
        p, severity = brute_force.predict_two_stage(
            train, test, FEATURES, "bad_next", "severity_f1"
        )
        scores = {
            "stress_next": p * severity,
            "worst_droa": -group.droa,
            "lowest_roa": -group.roa,
        }
        watchlists += [
            group.assign(policy=policy, score=score) for policy, score in scores.items()
        ]

    outputs = Outputs(spark, str(tmp_path))
    key = ["policy", *KEY]
    result = plans.out_of_time_watchlists(spark, tables, outputs, k=3)
    assert_close(
        result,
        pd.concat(watchlists)[[*key, "score", "bad_next", "severity_f1"]],
        key,
        rtol=1e-3,
        atol=1e-8,
    )
    by_score = to_sorted_pandas(result, *key).sort_values(
        ["score", "stname"], ascending=[False, True]
    )
    curves = [
        _with_rank_and_capture_totals(group)
        for _, group in by_score.groupby(["policy", "year"])
    ]
    assert_close(
        result,
        pd.concat(
            curve.assign(recall=curve.hits / curve.hits.max()) for curve in curves
        ),
        key,
    )
    assert rows_of(
        outputs.read_csv("out_of_time_watchlists", result.schema)
    ) == rows_of(result.where("rank_no <= 3"))


def test_bandit_updates_only_on_selected_rows(spark, tables, table):
    precision = np.eye(12)
    reward_vector = np.zeros(12)
    selections = []
    for _, group in table.groupby("year"):
        values = brute_force.impute_medians(group, group, FEATURES)[0][FEATURES]
        x = (
            (values - values.mean()) / values.std(ddof=0).where(values.nunique() > 1, 1)
        ).assign(one=1)
        x_cov = x.values @ np.linalg.pinv(precision)
        reward = x_cov @ reward_vector
        variance = (x * x_cov).sum(axis=1)
        group = group.assign(
            expected_reward=reward,
            bonus=variance**0.5,
            bound=(reward + variance**0.5).round(10),
        )
        selections.append(
            _with_rank_and_capture_totals(
                group.sort_values(["bound", "stname"], ascending=[False, True]).head(4)
            )
        )
        observed = selections[-1].bad_next.dropna()
        precision += (x.loc[observed.index].T @ x.loc[observed.index]).values
        reward_vector += (observed @ x.loc[observed.index]).values
    result = plans.bandit_watchlists(spark, tables, k=4)
    assert_close(
        result, pd.concat(selections)[result.columns], ["year", "rank_no"], atol=1e-8
    )


def test_classification_gain_per_horizon(spark, tables, table):
    metrics = {
        "roc_auc": brute_force.roc_auc,
        "average_precision": brute_force.average_precision,
        "brier": lambda labels, p: ((labels - p) ** 2).mean(),
    }
    expected = []
    for horizon, label in ((1, "bad_next"), (2, "bad_later")):
        labeled = table.dropna(subset=label)
        year = labeled.year.max()
        train, test = brute_force.impute_medians(
            labeled[labeled.year <= year - horizon],
            labeled[labeled.year == year],
            FEATURES,
        )
        forecasts = [
            brute_force.logistic(train[cols], train[label], test[cols])
            for cols in (BANK, FEATURES)
        ]
        for name, metric in metrics.items():
            base_score, news_score = (metric(test[label], p) for p in forecasts)
            gain = (
                base_score - news_score if name == "brier" else news_score - base_score
            )
            expected.append(
                (
                    horizon,
                    name,
                    year,
                    len(train),
                    len(test),
                    test[label].sum(),
                    base_score,
                    news_score,
                    gain,
                )
            )
    result = plans.bad_year_gain_by_horizon(spark, tables)
    assert_close(
        result,
        pd.DataFrame(expected, columns=result.columns),
        ["horizon", "metric"],
        atol=1e-4,
    )


def test_coefficients_and_clustered_standard_errors(
    spark, tables, table, many_partitions
):
    expected = []
    for target, horizon in [
        (target, horizon) for target in ("droa", "severity") for horizon in (1, 2)
    ]:
        labeled = table.dropna(subset=f"{target}_f{horizon}")
        x = brute_force.impute_medians(labeled, labeled, FEATURES)[0][FEATURES]
        x = x.loc[:, x.nunique() > 1].assign(one=1.0)
        y = labeled[f"{target}_f{horizon}"]
        scales = x.abs().max()
        x_pinv, (n, k), n_clusters = (
            np.linalg.pinv(x / scales) / scales.values[:, None],
            x.shape,
            labeled.stname.nunique(),
        )
        influence = (
            pd.DataFrame(x_pinv.T, x.index, x.columns)
            .mul(y - x @ (x_pinv @ y), axis=0)
            .groupby(labeled.stname)
            .sum()
        )
        std_errors = np.sqrt(
            n_clusters / (n_clusters - 1) * (n - 1) / (n - k) * (influence**2).sum()
        ).reindex(FEATURES)
        coefs = pd.Series(x_pinv @ y, x.columns).reindex(FEATURES)
        expected += [
            (
                target,
                horizon,
                f,
                n,
                n_clusters,
                coefs[f],
                std_errors[f],
                coefs[f] / std_errors[f],
            )
            for f in FEATURES
        ]
    result = plans.news_coefficient_tests(spark, tables)
    assert_close(
        result,
        pd.DataFrame(expected, columns=result.columns),
        result.columns[:3],
        rtol=1e-5,
        atol=0,
    )


def test_degenerate_regressions_return_nulls(spark):
    columns = (
        "string(id % 5) AS stname",
        "id AS x",
        "2 * id + 1 AS twice",
        "7 AS flat",
        "id * id % 7 AS y",
    )
    df = spark.range(40).selectExpr(
        *columns, "if(id % 5 = 0, id, NULL) AS one_area", "double(NULL) AS absent"
    )
    result = fit_clustered_regressions(df, ["x", "flat"], ["y", "one_area", "absent"])
    assert (result.count(), rows_of(result.dropna(), "target", "feature")) == (
        6,
        [("y", "x")],
    )
    assert (
        rows_of(
            fit_clustered_regressions(df, ["x", "twice"], ["y"]), "n_rows", "t_value"
        )
        == [(40, None)] * 2
    )
    assert rows_of(fit_clustered_regressions(df.limit(0), ["x"], ["y"])) == [
        ("y", "x", 0, 0, None, None, None)
    ]


@pytest.fixture(scope="module")
def candidates(spark):
    noise_exprs = [
        f"hash(id, {seed}) / 1e9 AS {name}"
        for seed, name in enumerate(["roa", "droa", "severity_f1"])
    ]
    base_exprs = (
        "string(id % 30) AS stname",
        "int(2015 + id div 30) AS year",
        "int(id % 4 = 0) AS bad_next",
    )
    return materialize(spark.range(120).selectExpr(*base_exprs, *noise_exprs))


def test_final_year_outcomes_do_not_leak_into_scores_or_selections(candidates):
    changes = {
        name: F.expr(f"if(year = 2018, 1 - {name}, {name})")
        for name in ("bad_next", "severity_f1")
    }
    flipped = candidates.withColumns(changes)
    rank_cols = ["policy", *KEY, "rank_no", "score"]
    bandit_cols = [*KEY, "rank_no", "expected_reward"]
    assert_close(
        rank_out_of_time(flipped),
        to_sorted_pandas(rank_out_of_time(candidates), *rank_cols)[rank_cols],
        rank_cols[:3],
    )
    before, after = (
        select_linucb_top_k(df, ["roa", "droa"], "bad_next", 5)
        for df in (candidates, flipped)
    )
    assert_close(after, to_sorted_pandas(before, *KEY)[bandit_cols], KEY)


def test_single_year_backtest_returns_no_rows(candidates):
    first_year = candidates.where("year = 2015")
    assert rank_out_of_time(first_year).collect() == []
    assert (
        compare_nested_classifiers(
            first_year, ["roa"], ["droa"], {1: "bad_next"}
        ).collect()
        == []
    )
    assert (
        ridge_forecasts(
            first_year, {"forecast": ["roa"]}, "droa", "year", "year"
        ).collect()
        == []
    )
    assert (
        select_linucb_top_k(first_year.limit(0), ["roa"], "bad_next", 5).collect() == []
    )


def test_volatility_forecasts_train_only_on_completed_target_windows(spark, tmp_path):
    tables = shared_tables_dir("sf0.01")
    outputs = Outputs(spark, str(tmp_path))
    model = train_classifier(spark, tables)
    key = ["ticker", "trade_date"]
    headlines = parse_headline_dates(
        read_table(spark, tables, "headlines").where("title != ''")
    )
    news = to_sorted_pandas(
        model.score(headlines, "title"), "headline_id"
    ).drop_duplicates("headline_id")
    trailing_news = pd.concat(
        news.assign(ticker=news.stock, trade_date=news.news_date + pd.Timedelta(days=n))
        for n in range(7)
    )
    news_features = trailing_news.groupby(key).sent_score.agg(
        news_count="size", sent_mean="mean", sent_dispersion="std"
    )

    daily = to_sorted_pandas(run_reference_sql(tables, "market_volatility"), *key)
    by_ticker = daily.groupby("ticker")
    daily["relative_volume"] = daily.volume / by_ticker.volume.transform(
        lambda volume: volume.shift().rolling(20, 1).mean()
    )
    forward_returns = pd.concat(
        [by_ticker.daily_return.shift(-n) for n in range(1, 6)], axis=1
    )
    daily["realized_std"] = forward_returns.std(axis=1, skipna=False)
    daily["known_on"] = pd.to_datetime(by_ticker.trade_date.shift(-5))
    daily = daily.join(news_features, on=key).fillna(
        dict.fromkeys(news_features.columns, 0)
    )
    market_cols = ["rolling_std", "relative_volume"]
    monthly_forecasts = []
    daily = daily.dropna(subset=market_cols)
    for month, test in daily.groupby(
        pd.to_datetime(daily.trade_date).dt.to_period("M")
    ):
        if len(train := daily[daily.known_on < month.start_time]):
            feature_sets = {
                "forecast_market": market_cols,
                "forecast_with_news": [*market_cols, *news_features.columns],
            }
            predictions = [
                brute_force.ridge(train[cols], train.realized_std, test[cols]).clip(0)
                for cols in feature_sets.values()
            ]
            monthly_forecasts.append(
                test.assign(**dict(zip(feature_sets, predictions)))
            )

    result = plans.share_volatility_forecast(spark, tables, outputs, model)
    assert_close(result, pd.concat(monthly_forecasts)[result.columns], key)
    stored = spark.read.csv(
        outputs.path("volatility_forecast_accuracy", "csv"),
        header=True,
        inferSchema=True,
    )
    eval_sets = [pdf.dropna(subset="realized_std") for pdf in monthly_forecasts]
    expected = [
        brute_force.r_squared(pdf.realized_std, pdf.forecast_with_news)
        for pdf in eval_sets
    ]
    assert list(
        to_sorted_pandas(stored, "month_start").r2_forecast_with_news
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "job", [plans.dispersion_volatility_points, plans.price_tone_overlay]
)
def test_ticker_and_date_filters_only_remove_rows(spark, job):
    tables = shared_tables_dir("sf0.01")
    date_range = (date(2020, 3, 2), date(2020, 3, 13))
    points = run_reference_sql(tables, job.__name__)
    expected = points[
        (points.ticker == points.ticker.mode()[0])
        & points.trade_date.between(*date_range)
    ]
    assert_close(
        job(spark, tables, [expected.ticker.iloc[0], "unknown"], date_range),
        expected,
        ["trade_date"],
    )
