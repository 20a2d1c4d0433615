"""Test rank-order language profiles against a reference implementation and on held-out data."""

import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from banktremor.llm import queries
from banktremor.llm.language import fit_language_profiles, identify_language
from tests.comparing import to_sorted_pandas, rows_of
from tests.llm.corpora import make_df, edge_case_rows, random_words

LABELED_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})
ALPHABETS = {"aa": "abcdefgh", "el": "αβγδεζηθ", "zz": "stuvwxyz"}


def _build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        normalized = (
            f" {' '.join(regex.findall(r'[\p{L}\p{M}]+', text.lower()))} ".encode()
        )
        counts.update(
            normalized[start : start + n]
            for n in range(1, 5)
            for start in range(len(normalized) - n + 1)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def _identify_language(text, profiles):
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0
    doc_profile = _build_ngram_profile([text], 40)
    distance, language = min(
        (
            sum(
                abs(rank - lang_profile.index(ngram)) if ngram in lang_profile else 100
                for rank, ngram in enumerate(doc_profile)
            ),
            language,
        )
        for language, lang_profile in profiles.items()
    )
    return language, pytest.approx(1 - distance / (100 * len(doc_profile)))


def test_predictions_minimize_out_of_place_distance(spark):
    train_rows = [
        (lang, " ".join(random_words(seed, 50, alphabet)))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(4)
    ]
    train_rows += [("twin", text) for lang, text in train_rows if lang == "zz"]
    invalid_rows = [(None, "no language"), ("aa", None), ("digits", "123")]
    model = fit_language_profiles(
        make_df(spark, train_rows + invalid_rows, LABELED_SCHEMA), size=100
    )
    profiles = {
        lang: _build_ngram_profile(
            [text for label, text in train_rows if label == lang], 100
        )
        for lang in model.languages
    }
    assert model.languages == ("aa", "el", "twin", "zz")

    rows = [
        (doc_id, " ".join(random_words(9, 5, alphabet)).upper())
        for doc_id, alphabet in enumerate(ALPHABETS.values())
    ] + edge_case_rows()
    result = identify_language(
        make_df(spark, rows).withColumn("score", F.lit("taken")), model, size=40
    ).collect()
    assert len(result) == len(rows)
    assert [(row.lang_pred, row.score) for row in result] == [
        _identify_language(row.text, profiles) for row in result
    ]
    assert {row.lang_pred for row in result if row.doc_id in (0, 1, 2)} == {
        "aa",
        "el",
        "twin",
    }


def test_handles_empty_profiles_and_empty_input(spark):
    profiles = fit_language_profiles(make_df(spark, [], LABELED_SCHEMA))
    assert rows_of(identify_language(make_df(spark, [(1, "text")]), profiles)) == [
        (1, "text", "und", 0.0, 0.0)
    ]
    assert identify_language(make_df(spark, []), profiles).collect() == []


def test_held_out_accuracy(spark, corpus, documents):
    result = to_sorted_pandas(queries.rank_order_languages(spark, corpus), "doc_id")
    assert 0.28 < result.held_out.mean() < 0.38 and result.score.between(0, 1).all()
    assert (result.lang_pred == documents.lang)[result.held_out].mean() > 0.99


def test_no_leakage_from_held_out_labels_or_source_column(spark, tmp_path):
    languages = list(ALPHABETS)
    doc_ids = list(range(-5, 55))
    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in doc_ids]
    texts = [
        " ".join(random_words(doc_id + 5, 30, ALPHABETS[languages[doc_id % 3]]))
        for doc_id in doc_ids
    ]
    true_labels = [languages[doc_id % 3] for doc_id in doc_ids]
    corrupted_labels = [
        "leak" if is_held_out else label
        for label, is_held_out in zip(true_labels, held_out)
    ]
    results = []
    for source, labels in (("true", true_labels), ("spoiled", corrupted_labels)):
        (tmp_path / source).mkdir()
        table = {
            "doc_id": doc_ids,
            "text": texts,
            "lang": labels,
            "source": [source] * 60,
            "n_chars": list(map(len, texts)),
        }
        pq.write_table(pa.table(table), tmp_path / source / "documents.parquet")
        results.append(
            rows_of(queries.rank_order_languages(spark, str(tmp_path / source)))
        )
    assert results[0] == results[1]
    assert [row[:3] for row in results[0]] == list(zip(doc_ids, held_out, true_labels))
