"""Test the compression classifier's held-out accuracy and edge-case handling."""

import math
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from banktremor.llm import queries
from banktremor.llm.quality import (
    _build_dictionaries,
    fit_compression_classifier,
    score_quality,
)
from banktremor.llm.samples import sample_labelled_texts
from tests.brute_force import roc_auc
from tests.comparing import to_sorted_pandas, rows_of
from tests.llm.corpora import make_df, edge_case_rows, random_words


def _make_text(seed, is_good):
    return (
        " ".join(random_words(seed % 5, 60))
        if is_good
        else "!! ".join(random_words(seed % 5, 60, "QRSTUVW#$%"))
    )


@pytest.fixture(scope="module")
def labelled(spark):
    docs_df = make_df(spark, [(n, f"{_make_text(n, n % 2)} {n}") for n in range(80)])
    return docs_df, spark.range(80).selectExpr("id AS doc_id", "int(id % 2) AS quality")


def test_held_out_predictions_are_accurate_and_calibrated(spark, corpus, documents):
    result = to_sorted_pandas(queries.compression_quality(spark, corpus), "doc_id")
    assert list(result.doc_id) == list(documents.doc_id)
    assert list(result.predicted) == list((result.score >= 0.3).astype(int))
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    test_set = result.assign(quality=documents.quality)[result.held_out].dropna()
    assert roc_auc(test_set.quality, test_set.score) > 0.97
    assert (test_set.predicted == test_set.quality).mean() > 0.95
    assert test_set.score.mean() == pytest.approx(test_set.quality.mean(), abs=0.05)


def test_held_out_labels_do_not_leak_into_scores(spark, labelled, tmp_path):
    (docs_df, labels_df), scores = labelled, []
    flipped_df = labels_df.withColumn(
        "quality", F.col("quality").bitwiseXOR(queries.in_fold(5, 0).cast("int"))
    )
    for name, variant_df in (("given", labels_df), ("flipped", flipped_df)):
        docs_df.write.parquet(str(tmp_path / name / "documents.parquet"))
        variant_df.write.parquet(str(tmp_path / name / "labels.parquet"))
        scores.append(rows_of(queries.compression_quality(spark, str(tmp_path / name))))
    assert scores[0] == scores[1]


def test_scores_match_direct_compression(spark, labelled):
    model = fit_compression_classifier(*labelled)
    texts = [_make_text(1, True), _make_text(2, False), "short"]
    compressors = [
        zstandard.ZstdCompressor(3, zstandard.ZstdCompressionDict(dictionary))
        for dictionary in model.dictionaries
    ]
    for text, score in rows_of(
        score_quality(make_df(spark, enumerate(texts)), model), "text", "score"
    ):
        bad_size, good_size = (
            len(compressor.compress(text.encode())) - 4 for compressor in compressors
        )
        size = len(text) + 128
        evidence = model.difference_weight * (
            bad_size - good_size
        ) / size + model.ratio_weight * math.log((good_size + 64) / size)
        log_odds = np.average(
            [model.base_log_odds, model.intercept + evidence], weights=[128, len(text)]
        )
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)))


@pytest.mark.parametrize("bad_bytes", [1, 1_024, 1_025, 2_100, 8_100, 8_300])
def test_majority_dictionary_samples_all_texts_despite_class_imbalance(bad_bytes):
    common_suffix = " ".join(random_words(0, 30))
    good_texts = [
        " ".join(random_words(seed, 40)) + (common_suffix if seed > 50 else "")
        for seed in range(1, 200)
    ]
    sample = [
        (" ".join(random_words(0, 2_000, "QRS#")).encode()[:bad_bytes], 0),
        *[(text.encode(), 1) for text in good_texts],
    ]
    dictionary = _build_dictionaries(sample, 1 << 20)[1]
    assert any(
        word.encode() in dictionary
        for text in good_texts[100:]
        for word in text.split()[:39]
        if len(word) > 6
    )
    assert sum(word.encode() in dictionary for word in common_suffix.split()) >= 5


def test_scores_full_text_and_edge_case_rows(spark, labelled):
    model = fit_compression_classifier(*labelled)
    good_text = _make_text(1, True)
    bad_text = _make_text(1, False)
    rows = [
        (1, good_text),
        (2, bad_text),
        (3, good_text + "".join(_make_text(n, False) for n in range(50))),
        *edge_case_rows(),
    ]
    docs_df = make_df(spark, rows).withColumns(
        {"score": F.lit("taken"), "a.b": F.lit(1)}
    )
    scored_df = score_quality(docs_df, model)
    assert sorted(scored_df.columns) == [
        "a.b",
        "compression_ratio",
        "doc_id",
        "score",
        "size_difference",
        "text",
    ]
    scores = rows_of(scored_df, "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert scores[1] > 0.9 and scores[2] < 0.1 and scores[3] < 0.3
    assert scores[1_000] == scores[1_001]
    assert score_quality(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labelled_as", "score"), [("false", 0.5), ("quality = 1", 41 / 42)]
)
def test_missing_class_falls_back_to_class_prior(labelled, labelled_as, score):
    docs_df, labels_df = labelled
    scored_df = score_quality(
        docs_df, fit_compression_classifier(docs_df, labels_df.where(labelled_as))
    )
    assert rows_of(scored_df.select("score").distinct()) == [(pytest.approx(score),)]


def test_sample_is_bounded_and_ignores_duplicates_nulls_and_partitioning(
    spark, labelled
):
    docs_df, labels_df = labelled
    sample = sample_labelled_texts(
        docs_df, labels_df, "quality", 30, 10**6, "doc_id", "text"
    )
    invalid_labels_df = spark.sql(
        "SELECT * FROM VALUES (NULL, 1), (3, NULL), (4, 7), (999, 1)"
    )
    duplicate_ids_df = docs_df.withColumn("text", F.concat("text", F.lit(" and more")))
    noisy_dfs = docs_df.union(docs_df).union(duplicate_ids_df).repartition(
        5
    ), labels_df.union(labels_df).union(invalid_labels_df)
    capped_sample = sample_labelled_texts(
        *noisy_dfs, "quality", 30, 5_000, "doc_id", "text"
    )
    assert len(sample) == 30 and capped_sample == sample[: len(capped_sample)]
    assert 4_000 < sum(len(text) for text, _ in capped_sample) <= 5_000
