"""Test the sentiment classifier and its indices against an independently fitted reference model."""

import shutil

import numpy as np
import pandas as pd
import pytest

from banktremor import plans
from banktremor.errors import InputError
from banktremor.limits import require_driver_memory
from banktremor.models.blocks import Blocks
from banktremor.models.sentiment import (
    SentimentModel,
    fit_text_classifier,
    validate_text_classifier,
)
from banktremor.operators.terms import collect_stop_words
from banktremor.plans.news.sentiment import train_classifier
from banktremor.sources.outputs import Outputs
from tests.brute_force import TextClassifier
from tests.comparing import (
    assert_close,
    shared_tables_dir,
    to_sorted_pandas,
    rows_of,
    run_reference_sql,
)

INDEX_AGGREGATIONS = {
    "sent_mean": ("sent_score", "mean"),
    "sent_neg_share": ("sent_neg_p", "mean"),
    "news_count": ("title", "size"),
}


@pytest.fixture(scope="module")
def optimum(tables):
    return TextClassifier(tables)


@pytest.fixture(scope="module")
def training(spark, tables):
    outputs = Outputs.scratch(spark, "model")
    return (
        to_sorted_pandas(
            plans.sentiment_model_training(spark, tables, outputs), "label", "term"
        ),
        outputs,
    )


@pytest.fixture(scope="module")
def model(training):
    return SentimentModel.load(training[1])


@pytest.fixture(scope="module")
def scored_log(tables, optimum):
    headlines = run_reference_sql(tables, "timed_headlines").dropna(
        subset=["title", "year"]
    )
    return optimum.score(headlines[headlines.title != ""])


def test_training_converges_to_reference_optimum(training, optimum):
    weight_table = training[0]
    assert list(weight_table.term[weight_table.label == "neutral"]) == list(
        optimum.terms
    )
    intercepts = weight_table.groupby("label").intercept.first()
    assert list(intercepts.index) == list(optimum.classes)
    assert intercepts.sum() == pytest.approx(0, abs=1e-9)
    weights = np.column_stack(
        [weight_table.weight.to_numpy().reshape(len(intercepts), -1), intercepts]
    )
    assert optimum.objective(weights)[0] == pytest.approx(
        optimum.objective(optimum.weights)[0], rel=1e-5
    )


def test_training_converges_quickly_with_many_duplicates(spark, tmp_path, caplog):
    sentences = pd.read_parquet(
        f"{shared_tables_dir('sf0.01')}/labeled_sentences.parquet"
    )
    with_duplicates = pd.concat(
        [sentences.assign(text="Bank profit rises")] * 10 + [sentences]
    )
    with_duplicates.assign(sentence_id=range(len(with_duplicates))).to_parquet(
        tmp_path / "labeled_sentences.parquet", index=False
    )
    shutil.copy(f"{shared_tables_dir('sf0.01')}/stop_words.parquet", tmp_path)
    with caplog.at_level("INFO", "banktremor"):
        model = train_classifier(spark, str(tmp_path))
    loss, gradient = TextClassifier(str(tmp_path)).objective(model.coefficients)
    assert (gradient**2).sum() / 2 < 1e-5 * loss
    assert 0 < caplog.text.count("Objective after") < 30


def test_headline_scores(spark, tables, model, optimum):
    headlines = (
        run_reference_sql(tables, "regulatory_headlines")
        .groupby(["headline_id", "year", "title"], as_index=False)
        .size()
    )
    expected = to_sorted_pandas(
        optimum.score(headlines)
        .rename(columns={"size": "copies"})
        .drop(columns="title"),
        "headline_id",
    )
    actual = to_sorted_pandas(
        plans.headline_sentiment_scores(spark, tables, model), "headline_id"
    )
    assert_close(actual, expected, ["headline_id"], atol=0.01)
    assert (actual.sent_score - expected.sent_score).abs().mean() < 0.001


def test_yearly_index(spark, tables, model, optimum):
    expected = (
        optimum.score(run_reference_sql(tables, "regulatory_headlines"))
        .groupby("year", as_index=False)
        .agg(**INDEX_AGGREGATIONS)
    )
    assert_close(
        plans.news_sentiment_index(spark, tables, model), expected, ["year"], atol=0.001
    )


def test_stock_quarter_index(spark, tables, model, scored_log):
    quarters = [(day.month + 2) // 3 for day in scored_log.news_date]
    headlines = scored_log.assign(
        quarter=quarters, policy=scored_log.found.str.len() > 0
    )
    key_cols = ["stock", "year", "quarter"]
    extra_aggs = {
        "sent_dispersion": ("sent_score", "std"),
        "policy_news_share": ("policy", "mean"),
    }
    expected = headlines.groupby(key_cols, as_index=False).agg(
        **INDEX_AGGREGATIONS, **extra_aggs
    )
    assert_close(
        plans.stock_quarter_sentiment_index(spark, tables, model),
        expected,
        key_cols,
        atol=0.01,
    )


def test_sector_heatmap(spark, tables, model, scored_log):
    sector_by_ticker = dict(
        spark.read.parquet(f"{tables}/listings.parquet")
        .select("ticker", "sector")
        .collect()
    )
    headlines = scored_log.assign(
        sector=[sector_by_ticker.get(stock) or "unknown" for stock in scored_log.stock]
    )
    expected = (
        headlines.groupby(["sector", "news_date"], as_index=False)
        .agg(**INDEX_AGGREGATIONS)
        .drop(columns="sent_neg_share")
    )
    assert_close(
        plans.sector_sentiment_heatmap(spark, tables, model),
        expected,
        ["sector", "news_date"],
        atol=0.01,
    )


def test_classifier_beats_majority_baseline_on_holdout(spark):
    tables = shared_tables_dir("sf0.01")
    report = to_sorted_pandas(plans.sentiment_model_validation(spark, tables), "label")
    assert list(report.label) == ["negative", "neutral", "positive"]
    expected_test_size = len(run_reference_sql(tables, "usable_sentences")) / 5
    assert (
        report.n_test.sum()
        == report.n_predicted.sum()
        == pytest.approx(expected_test_size, rel=0.15)
    )
    assert report.n_correct.sum() > 1.3 * report.n_test.max()
    assert list(report.recall) == list(report.n_correct / report.n_test)
    assert list(report.precision) == list(report.n_correct / report.n_predicted)


def _fit(spark, rows):
    return fit_text_classifier(
        spark.createDataFrame(rows, "label string, text string"), []
    )


def _score_texts(spark, model, *texts):
    return rows_of(
        model.score(
            spark.createDataFrame([(text,) for text in texts], "text string"), "text"
        )
    )


def test_missing_class_has_zero_probability_and_reload_preserves_scores(
    spark, tmp_path
):
    model = _fit(
        spark,
        zip(
            ["positive"] * 2 + ["neutral"] * 2,
            ["big gain", "gain", "big meeting", "meeting"],
        ),
    )
    uppercase_row, lowercase_row, unknown_row = _score_texts(
        spark, model, "GAIN", "gain", "zzz"
    )
    assert uppercase_row[1:] == lowercase_row[1:]
    assert (
        lowercase_row[1] == 0 and lowercase_row[4] == lowercase_row[3] > unknown_row[3]
    )
    model.save(Outputs(spark, str(tmp_path)))
    reloaded = SentimentModel.load(Outputs(spark, str(tmp_path)))
    assert _score_texts(spark, reloaded, "GAIN", "gain", "zzz") == [
        uppercase_row,
        lowercase_row,
        unknown_row,
    ]


def test_single_class_has_probability_one(spark):
    model = _fit(spark, [("negative", "bad loss"), ("Negative", "loss")])
    assert rows_of(model.weight_table(spark)) == [("negative", "loss", 0.0, 0.0)]
    assert _score_texts(spark, model, None) == [(None, 1.0, 0.0, 0.0, -1.0)]


def test_empty_vocabulary_predicts_class_priors(spark, tmp_path):
    sentences = [
        ("negative", "aa"),
        ("positive", "bb"),
        ("positive", "cc"),
        ("positive", "x"),
    ]
    _fit(spark, sentences).save(Outputs(spark, str(tmp_path)))
    model = SentimentModel.load(Outputs(spark, str(tmp_path)))
    assert model.weight_table(spark).count() == 0
    assert _score_texts(spark, model, "aa")[0][1:] == pytest.approx(
        (0.25, 0, 0.75, 0.5), abs=0.002
    )


def test_training_rejects_empty_input(spark):
    with pytest.raises(InputError, match="at least one sentence"):
        _fit(spark, [])


def test_each_rare_label_becomes_a_class(spark):
    sentences = [("positive", "gain"), ("negative", "loss"), ("neutral", "flat")] * 50
    model = _fit(spark, sentences + [(f"label {n}", "some text") for n in range(198)])
    assert len(model.classes) == 201
    assert (
        model.classify(spark.createDataFrame([("a loss",)], "text string"), "text")
        .first()
        .guess
        == "negative"
    )


def test_stop_word_count_is_limited_only_by_driver_memory(spark):
    assert (
        len(collect_stop_words(spark.range(100_001).selectExpr("string(id) AS word")))
        == 100_001
    )
    with pytest.raises(MemoryError, match="the model would take 1,048,576 MiB"):
        require_driver_memory(spark, 2**40, "the model")


def test_validation_predicts_over_all_classes(spark):
    keyword_by_label = {
        "mixed": "however",
        "negative": "loss",
        "neutral": "flat",
        "positive": "gain",
    }
    sentences = [
        (label, f"{keyword} report number{n}")
        for label, keyword in keyword_by_label.items()
        for n in range(60)
    ]
    report = validate_text_classifier(
        spark.createDataFrame(sentences, "label string, text string"), []
    )
    assert rows_of(report, "label", "precision", "recall") == [
        (label, 1.0, 1.0) for label in keyword_by_label
    ]


def test_training_pass_omits_redundant_gradient_row(spark, monkeypatch):
    totals, original_total = [], Blocks.total
    monkeypatch.setattr(
        Blocks,
        "total",
        lambda blocks, func: totals.append(original_total(blocks, func)) or totals[-1],
    )
    model = _fit(
        spark, [("positive", "gain"), ("negative", "loss"), ("neutral", "flat")] * 5
    )
    assert totals[-1][1].shape == (2, 4)
    assert [
        model.terms[term_index].as_py()
        for term_index in model.coefficients.argmax(axis=1)
    ] == ["loss", "flat", "gain"]
