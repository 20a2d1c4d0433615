"""Compare the trie-based BPE encoder and the decoder with the tokenizers library."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from banktremor.llm import bpe, queries
from banktremor.llm.vocabulary import WordSplitter, load_vocabulary
from tests.comparing import to_sorted_pandas, rows_of
from tests.llm.corpora import make_df, edge_case_rows, random_words

TEXT_FRAGMENTS = [
    *"ast'd1!. \n\t\xa0 é٣́银📉\x1c",
    "re",
    "ll",
    " the",
    "  ",
    "===",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(TEXT_FRAGMENTS), max_size=14
).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def helpers(vocabulary):
    return WordSplitter(list(vocabulary.specials)), bpe.TrieWalker(vocabulary)


@settings(max_examples=400, deadline=None, database=None)
@given(
    texts=strategies.lists(
        EDGE_CASE_TEXT_STRATEGY | strategies.text(), min_size=1, max_size=6
    )
)
def test_split_and_encode_match_library_for_arbitrary_text(library, helpers, texts):
    splitter, walker = helpers
    words, offsets = splitter.split([text.encode() for text in texts])
    encoded = walker.encode(words)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            encoded[start:end].flatten().to_pylist()
            == library.encode(text, add_special_tokens=False).ids
        )


def test_shared_prefix_is_traversed_once(helpers):
    words = [b" testing", b" tester", b" test", b" team"]
    walker = helpers[1]
    visited_before = walker.nodes_visited
    walker.encode(pa.array(words))
    assert walker.nodes_visited - visited_before == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_encode_matches_library_across_multiple_slices(library, helpers):
    (splitter, walker), text = helpers, " ".join(
        f"{'interest' * 12}{word}" for word in random_words(1, 12_000)
    )
    words, _ = splitter.split([text.encode()])
    assert (
        walker.encode(words).flatten().to_pylist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_edge_case_rows_round_trip(spark, library, vocabulary):
    docs = (
        make_df(spark, edge_case_rows())
        .withColumn("ids", F.lit("taken"))
        .withColumn("ids", bpe.encode("text", vocabulary))
    )
    rows = docs.withColumn("decoded", bpe.decode("ids", vocabulary)).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert (row.ids, row.decoded) == (
            library.encode(row.text or "", add_special_tokens=False).ids,
            row.text or "",
        )
    assert make_df(spark, []).select(bpe.encode("text", vocabulary)).collect() == []
    assert rows_of(
        make_df(spark, [(1, None)]).select(bpe.encode("text", vocabulary))
    ) == [([],)]


def test_decode_matches_library_for_invalid_ids(spark, library, vocabulary):
    cases = [
        library.encode("📉").ids[:1] + [64],
        [99_999, 64, 50256],
        [],
        [None, 64, -5],
        None,
    ]
    df = make_df(
        spark,
        enumerate(cases),
        pa.schema({"n": pa.int64(), "ids": pa.list_(pa.int32())}),
    )
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in cases[:3]),
        "a",
        "",
    ]
    assert rows_of(df.select("n", bpe.decode("ids", vocabulary))) == list(
        enumerate(expected)
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        load_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def test_job_digests_match_library(spark, corpus, documents, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        [
            doc_id,
            len(encoding.ids),
            digest(",".join(map(str, encoding.ids))),
            digest(text),
        ]
        for doc_id, text, encoding in zip(
            documents.doc_id, documents.text, library.encode_batch(documents.text)
        )
    ]
    assert (
        to_sorted_pandas(
            queries.bpe_round_trip(spark, corpus), "doc_id"
        ).values.tolist()
        == expected
    )
