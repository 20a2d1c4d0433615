"""Test spans, value transfer and the vocabulary map against raw text bytes and plain Python loops."""

import math
from itertools import islice

import pytest
from pyspark.sql import functions as F

from banktremor.llm.token_alignment import align_tokenizers, parse_groups
from banktremor.llm.token_transfer import group_spans, transfer_values, vocabulary_map
from banktremor.llm.tokenizer_files import (
    BYTE_LEVEL_FILE,
    SENTENCEPIECE_FILE,
    TokenizerFile,
    load_tokenizer,
)
from tests.comparing import rows_of
from tests.llm.corpora import make_df, edge_case_rows


def test_spans_partition_text_and_transfer_preserves_group_sums(spark):
    tokenizer_a = load_tokenizer(BYTE_LEVEL_FILE)
    tokenizer_b = load_tokenizer(SENTENCEPIECE_FILE)
    groups = F.col("groups")
    values = F.slice(F.sequence(F.lit(0), "n_a"), 2, F.col("n_a").cast("int"))
    columns = {
        "ids": parse_groups(groups),
        "spans": group_spans(groups, tokenizer_a),
        "moved": transfer_values(groups, values, tokenizer_b),
    }
    rows = (
        align_tokenizers(make_df(spark, edge_case_rows()), tokenizer_a, tokenizer_b)
        .rows.withColumns(columns)
        .toArrow()
        .to_pylist()
    )
    assert (
        len(rows) == len(edge_case_rows())
        and sum(row["n_groups"] for row in rows) > 100_000
    )

    for row in rows:
        text_bytes = (row["text"] or "").encode()
        transferred = iter(row["moved"])
        end_offsets = (0, 0, 0)
        for group_index, (ids, span) in enumerate(
            zip(row["ids"], row["spans"], strict=True)
        ):
            tokens = [tokenizer_b.tokens[token_id] for token_id in ids["b"]]
            assert (
                b"".join(tokens)
                == b" " * (group_index == 0)
                + text_bytes[span["byte_start"] : span["byte_end"]]
            )
            assert (span["byte_start"], span["a_start"], span["b_start"]) == end_offsets
            end_offsets = (
                span["byte_end"],
                end_offsets[1] + len(ids["a"]),
                end_offsets[2] + len(tokens),
            )
            assert (span["a_end"], span["b_end"]) == end_offsets[1:]
            value_per_byte = sum(range(span["a_start"] + 1, span["a_end"] + 1)) / sum(
                map(len, tokens)
            )
            value_token_pairs = zip(
                islice(transferred, len(tokens)), tokens, strict=True
            )
            assert all(
                math.isclose(value, value_per_byte * len(token))
                for value, token in value_token_pairs
            )
        assert (
            end_offsets[1:] == (row["n_a"], row["n_b"])
            and len(row["moved"]) == row["n_b"]
        )


def test_handles_null_values_and_length_mismatches(spark):
    tokenizer = TokenizerFile([b" ", b"abc", b" abc"], None)
    serialized = "2|0,1;0,1|2"
    cases = [
        (serialized, [-8.0, 1.0, 2.0]),
        (serialized, [-8.0, None, 2.0]),
        (serialized, [1.0]),
        (serialized, None),
    ]
    cases += [(None, []), ("", [])]
    df = spark.createDataFrame(
        [(n, *case) for n, case in enumerate(cases)],
        "n int, groups string, v array<double>",
    )
    transferred = rows_of(
        df.select("n", transfer_values(F.col("groups"), F.col("v"), tokenizer))
    )
    assert transferred == list(
        enumerate([[-2, -6, 3], [-2, -6, None], None, None, None, []])
    )
    spans = rows_of(
        df.filter("n > 2").select("n", group_spans(F.col("groups"), tokenizer))
    )
    assert spans == [(3, [(0, 3, 0, 1, 0, 2), (3, 7, 1, 3, 2, 3)]), (4, None), (5, [])]


def test_vocabulary_map_selects_most_frequently_aligned_token(spark):
    pairs_df = spark.createDataFrame(
        [(9, 1, 3), (4, 1, 1), (8, 2, 5), (7, 2, 5)], "a_id long, b_id long, count long"
    )
    assert rows_of(vocabulary_map(pairs_df)) == [(1, 9, 4, 0.75), (2, 7, 10, 0.5)]
    assert vocabulary_map(pairs_df.limit(0)).collect() == []
