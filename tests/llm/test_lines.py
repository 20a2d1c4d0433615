"""Test the line labeller and base metrics against brute force, and the quality filter on held-out data."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from banktremor.llm import queries
from banktremor.llm.crf import ChainCrf, fit_chain_crf
from banktremor.llm.lines import apply_quality_rules, fit_line_labeller
from tests.comparing import to_sorted_pandas, rows_of
from tests.llm.corpora import make_df, edge_case_rows, random_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def _compute_base_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    metrics = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return [
        *metrics,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    ]


def _score(params, features, labels):
    return features @ params[:-4] @ labels + sum(
        params[-4:][2 * a + b] for a, b in pairwise(labels)
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_label_sequence(seed):
    rng = np.random.default_rng(seed)
    params = rng.normal(size=7)
    features = rng.normal(size=(1 + seed % 7, 3))
    best_labels = max(
        product([False, True], repeat=len(features)),
        key=lambda labels: _score(params, features, labels),
    )
    assert ChainCrf(params[:-4], params[-4:].reshape(2, 2)).viterbi(features) == list(
        best_labels
    )


def test_training_minimizes_regularized_loss():
    rng = np.random.default_rng(0)
    sequences = [
        (rng.normal(size=(n, 2)), rng.integers(0, 2, n)) for n in (1, 2, 3, 4, 5, 5)
    ]

    def objective(params):
        loss = params @ params / 2
        for features, labels in sequences:
            path_scores = [
                _score(params, features, path)
                for path in product([0, 1], repeat=len(labels))
            ]
            loss += np.logaddexp.reduce(path_scores) - _score(params, features, labels)
        return loss

    model = fit_chain_crf(sequences, 2)
    fitted_params = np.append(model.weights, model.transitions)
    assert all(
        objective(fitted_params + sign * step) > objective(fitted_params)
        for step in 0.02 * np.eye(6)
        for sign in (1, -1)
    )


def test_training_uses_full_length_of_long_sequence():
    labels = [False] * 32 + [True] * 32
    transitions = fit_chain_crf([(np.zeros((64, 1)), labels)], 1).transitions

    def objective(params):
        log_partition = np.log(np.linalg.matrix_power(np.exp(params), 63).sum())
        return (
            log_partition - (params * [[31, 1], [0, 31]]).sum() + (params**2).sum() / 2
        )

    perturbations = 0.02 * np.eye(4).reshape(4, 2, 2)
    assert all(
        objective(transitions + sign * step) > objective(transitions)
        for step in perturbations
        for sign in (1, -1)
    )


def test_recurring_menus_are_learned_as_boilerplate(spark):
    menu = ["Home | News | Login", "Share >", "(c) 2020"]

    def make_page(seed, n_paragraphs, n_menus=1):
        paragraphs = [
            " ".join(random_words(9 * seed + i, 25)) + "." for i in range(n_paragraphs)
        ]
        return "\n".join([*menu[:2] * n_menus, *paragraphs, menu[2]])

    labels = spark.range(40).selectExpr("id AS doc_id", "1 AS quality")
    model = fit_line_labeller(
        make_df(
            spark, [(doc_id, make_page(doc_id, 2 + doc_id % 3)) for doc_id in range(40)]
        ),
        labels,
    )
    links = "\n".join(" | ".join(random_words(seed, 3)).title() for seed in range(30))
    result = apply_quality_rules(
        make_df(spark, [(1, make_page(99, 3)), (2, f"{links}\n{make_page(98, 1)}")]),
        model,
    )
    assert rows_of(result, "doc_id", "base_failed", "kept", "boilerplate_lines") == [
        (1, False, True, [0, 1, 5]),
        (2, False, False, [*range(32), 33]),
    ]


def test_handles_edge_case_rows_without_training_labels(spark):
    model = fit_line_labeller(
        make_df(spark, []), spark.range(0).selectExpr("id AS doc_id", "1 AS quality")
    )
    docs = make_df(spark, edge_case_rows()).withColumns(
        {"kept": F.lit("taken"), "n_words": F.lit(-1)}
    )
    result = apply_quality_rules(docs, model).collect()
    assert len(result) == len(edge_case_rows())
    for row in result:
        assert [row[column] for column in BASE_COLUMNS] == _compute_base_metrics(
            row.text or ""
        )
        assert (row.kept, row.boilerplate_lines) == (not row.base_failed, [])
    assert apply_quality_rules(make_df(spark, []), model).collect() == []


def test_job_filters_held_out_documents_by_quality(spark, corpus, documents):
    result = to_sorted_pandas(queries.line_quality(spark, corpus), "doc_id")
    assert result[BASE_COLUMNS].values.tolist() == list(
        map(_compute_base_metrics, documents.text)
    )
    eval_mask = result.held_out & ~result.base_failed & documents.quality.notna()
    assert (result.kept == documents.quality)[eval_mask].mean() > 0.98
    assert (
        not result.kept[result.base_failed].any() and not result.kept[eval_mask].all()
    )
