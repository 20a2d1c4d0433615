"""Test PPM and unigram scores against a byte-by-byte reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from banktremor.llm import ppm, queries
from banktremor.llm.ppm import compute_code_lengths, score_with_ppm
from tests.comparing import shared_tables_dir, to_sorted_pandas, rows_of, run_sql
from tests.llm.corpora import make_df, edge_case_rows, random_words

METRIC_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def _count_ngrams(text, order):
    padded = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return Counter(padded[i : i + order + 1] for i in range(len(padded) - order))


def _tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def _build_scorer(train_texts, order):
    context_counts = defaultdict(Counter)
    token_counts = Counter(token for text in train_texts for token in _tokenize(text))
    for text in train_texts:
        for ngram, count in _count_ngrams(text, order).items():
            for offset in range(order + 1):
                context_counts[ngram[offset:-1]][ngram[-1]] += count

    @cache
    def compute_probability(ngram):
        escape_prob, excluded = 1.0, set()
        for byte_counts in filter(
            None, (context_counts[ngram[offset:-1]] for offset in range(order + 1))
        ):
            total = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            if ngram[-1] in byte_counts:
                return escape_prob * byte_counts[ngram[-1]] / total
            escape_prob, excluded = escape_prob * len(
                byte_counts
            ) / total, excluded | set(byte_counts)
        return escape_prob / (256 - len(excluded))

    def score(text):
        tokens = _tokenize(text)
        n_train_tokens = token_counts.total()
        unigram_score = sum(
            math.log10(
                (token_counts[token] + 1) / (n_train_tokens + len(token_counts) + 1)
            )
            for token in tokens
        )
        ppm_score = sum(
            count * math.log10(compute_probability(ngram))
            for ngram, count in _count_ngrams(text, order).items()
        )
        return pytest.approx(
            (
                len(tokens),
                sum(token in token_counts for token in tokens),
                n_train_tokens,
                unigram_score,
                ppm_score,
            )
        )

    return score


def test_job_matches_reference_scores(spark):
    tables_dir = shared_tables_dir("sf0.001")
    docs = run_sql(tables_dir, "FROM documents ORDER BY doc_id").to_pandas()
    held_out = docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2)
    result = to_sorted_pandas(queries.ppm_scores(spark, tables_dir), "doc_id")
    assert list(result.held_out) == list(held_out)
    assert result[METRIC_COLUMNS].values.tolist() == list(
        map(_build_scorer(docs.text[~held_out], 4), docs.text)
    )


def test_scores_edge_case_rows_across_many_small_blocks(spark):
    rows = [
        (n, " ".join(random_words(n % 6, 30)).title()) for n in range(20)
    ] + edge_case_rows()
    score = _build_scorer(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3], 2
    )
    docs_df = make_df(spark, rows).withColumns(
        {"block": F.lit("taken"), "training": F.lit(0)}
    )
    result_df = score_with_ppm(
        docs_df, F.col("doc_id") % 3 != 0, order=2, block_bytes=100_000
    )
    actual = rows_of(result_df, "doc_id", *METRIC_COLUMNS)
    assert len(actual) == len(rows)
    assert [row[1:] for row in actual] == [score(dict(rows)[row[0]]) for row in actual]


def test_duplicate_rows_are_counted_but_deduplicated_before_block_assignment(
    spark, monkeypatch
):
    row_counts, assign_blocks = [], ppm._deal
    monkeypatch.setattr(
        ppm,
        "_deal",
        lambda df, n_blocks: row_counts.append(df.count())
        or assign_blocks(df, n_blocks),
    )
    rows = (
        [(1, "the same row")] * 20_001
        + [(None, "the row without an id")] * 500
        + [(1, "its id"), (2, "the rest")]
    )
    score = _build_scorer([text for doc_id, text in rows if doc_id], 2)
    result_df = score_with_ppm(make_df(spark, rows), F.col("doc_id") > 0, order=2)
    actual = rows_of(result_df.groupBy("n_bytes", "doc_id", *METRIC_COLUMNS).count())
    expected = sorted(
        (len(text), doc_id, text, count)
        for (doc_id, text), count in Counter(rows).items()
    )
    assert [(*row[:2], row[2:-1], row[-1]) for row in actual] == [
        (*row[:2], score(row[2]), row[3]) for row in expected
    ]
    assert row_counts == [4]


def test_probabilities_sum_to_one_with_escapes_and_exclusions(spark):
    counts = _count_ngrams("abracadabra", 2)
    query_ngrams = [
        context + bytes([byte])
        for context in (b"ra", b"xa", b"xx")
        for byte in range(256)
    ]
    ngram_rows = [
        (int.from_bytes(ngram), counts[ngram]) for ngram in {*query_ngrams, *counts}
    ]
    log_probs = dict(
        compute_code_lengths(
            spark.createDataFrame(ngram_rows, "gram long, n long"), 2
        ).collect()
    )
    probs = [10 ** log_probs[int.from_bytes(ngram)] for ngram in query_ngrams]
    assert [
        sum(probs[start : start + 256]) for start in (0, 256, 512)
    ] == pytest.approx([1, 1, 1])
    assert probs[ord("d")] == pytest.approx(2 / 4 * 1 / (3 + 4))


def test_handles_empty_training_set_and_empty_input(spark):
    result_df = score_with_ppm(make_df(spark, [(1, "ab c")]), F.lit(False))
    assert rows_of(result_df, *METRIC_COLUMNS) == [
        pytest.approx((3, 0, 0, 0, -5 * math.log10(256)))
    ]
    assert score_with_ppm(make_df(spark, []), F.lit(True)).collect() == []
