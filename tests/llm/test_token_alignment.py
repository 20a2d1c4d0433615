"""Test cross-tokenizer alignment against both tokenizer libraries run on full texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from banktremor.llm import queries, token_alignment
from banktremor.llm.token_alignment import (
    METRIC_COLUMNS,
    align_tokenizers,
    parse_groups,
)
from banktremor.llm.tokenizer_files import (
    BYTE_LEVEL_FILE,
    SENTENCEPIECE_FILE,
    load_tokenizer,
)
from tests.comparing import rows_of
from tests.llm.corpora import make_df, edge_case_rows, random_words

FRAGMENTS = [
    *"  \n\t\xa0\x85\u2003\u3000\u2028\u180e\x1c.é银📉",
    "the",
    "'s",
    "12",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def files():
    return load_tokenizer(BYTE_LEVEL_FILE), load_tokenizer(SENTENCEPIECE_FILE)


def _brute_force_alignment(texts, files):
    """Return the metrics and serialized groups for each text, and the token ID pair counts."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    tokenizer_a = Tokenizer.from_file(str(tokenizer_dir / BYTE_LEVEL_FILE))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(tokenizer_dir / SENTENCEPIECE_FILE)
    )

    def align_text(text):
        token_ids = tokenizer_a.encode(
            " " + text, add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        token_bytes = [
            [file.tokens[token_id] for token_id in ids]
            for file, ids in zip(files, token_ids)
        ]
        if any(b"".join(tokens) != b" " + text.encode() for tokens in token_bytes):
            return []
        a, b = (
            {
                end: count
                for count, end in enumerate(accumulate(map(len, tokens), initial=0))
            }
            for tokens in token_bytes
        )
        return [
            (token_ids[0][a[i] : a[j]], token_ids[1][b[i] : b[j]])
            for i, j in pairwise(sorted(a.keys() & b.keys()))
        ]

    alignments = [align_text(text) if text else [] for text in texts]
    pair_counts = Counter((a[-1], b[-1]) for groups in alignments for a, b in groups)
    max_counts = defaultdict(int)
    rows = []
    for (_, b), count in pair_counts.items():
        max_counts[b] = max(max_counts[b], count)
    for groups in alignments:
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        group_pair_counts = [pair_counts[a[-1], b[-1]] for a, b in groups]
        n_best = sum(
            count == max_counts[b[-1]]
            for count, (_, b) in zip(group_pair_counts, groups)
        )
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        rows.append(
            (
                *token_counts,
                len(groups),
                len(groups),
                n_best,
                sum(group_pair_counts),
                serialized,
            )
        )
    return rows, sorted(
        (a, b, count, count == max_counts[b]) for (a, b), count in pair_counts.items()
    )


def test_job_matches_brute_force(spark, corpus, documents, files):
    rows, _ = _brute_force_alignment(documents.text, files)
    hashed_rows = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in rows
    ]
    expected = [(doc_id, *row) for doc_id, row in zip(documents.doc_id, hashed_rows)]
    assert rows_of(queries.tokenizer_alignment(spark, corpus)) == expected


def test_handles_edge_cases_duplicates_and_column_name_collisions(
    spark, many_partitions, files
):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3_000)
    ]
    texts = [
        *random_texts,
        " ",
        "  ",
        "end ",
        " start",
        "a \u2581 block is lost",
        *["a much copied text"] * 2_000,
    ]
    rows = [*enumerate(texts, 2_000), *edge_case_rows()]
    docs_df = make_df(spark, rows).withColumns(
        {name: F.lit("mine") for name in ("copies", "digest", "salt", "n_a")}
    )
    expected, expected_pairs = _brute_force_alignment([text for _, text in rows], files)

    aligned = align_tokenizers(docs_df, *files)
    actual = aligned.rows.select(
        "doc_id", "text", *METRIC_COLUMNS, "groups", "copies"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, *alignment, "mine") for row, alignment in zip(rows, expected)
    )
    assert rows_of(aligned.pairs) == expected_pairs
    assert expected[texts.index("a \u2581 block is lost")] == (0, 0, 0, 0, 0, 0, "")


def test_word_cache_eviction_does_not_change_results(monkeypatch, files):
    texts = [
        " ".join(random_words(seed % 7, 40) + random_words(seed, 40)).encode()
        for seed in range(60)
    ]
    batch = pa.record_batch({"text": texts, "digest": texts, "copies": [1] * 60})
    expected = pa.Table.from_batches(token_alignment._align_batches(*files, [batch]))
    monkeypatch.setattr(token_alignment, "_SLICE_BYTES", 1_000)
    monkeypatch.setattr(token_alignment, "_REMEMBERED_WORDS", 300)
    assert (
        pa.Table.from_batches(token_alignment._align_batches(*files, [batch]))
        == expected
    )


def test_parses_serialized_groups_into_token_ids(spark):
    parsed_df = make_df(spark, [(1, "1,2|3;4|5,6"), (2, "")]).select(
        "doc_id", parse_groups(F.col("text"))
    )
    assert rows_of(parsed_df) == [(1, [([1, 2], [3]), ([4], [5, 6])]), (2, [])]


def test_empty_input_returns_no_rows(spark, files):
    aligned = align_tokenizers(make_df(spark, []), *files)
    assert aligned.rows.collect() == aligned.pairs.collect() == []
