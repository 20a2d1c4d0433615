"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

DOCS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12345 ... !!!",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ 银行 📉 é",
    "no\xa0break\x1cor\x85other space\x00nul",
    "It's <|endoftext|> they'll  go\n\n  \n 'd ''s",
    "same line\nsame line\n\nsame line\r\n",
    "again " * 300,
    "z" * 5_000,
]


def random_words(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words that are unlikely to overlap between seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(n_words)]


def make_df(spark, rows, schema: pa.Schema = DOCS_SCHEMA):
    """Create a DataFrame with three partitions from ``rows``."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts and a very long text, plus a duplicate row and a row with a null ID."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, " ".join(random_words(0, 3_000) * 60)], 1_000)
    )
    return [*rows, rows[3], (None, "a text without an id")]


def make_arc_record(page_id: int, body: bytes) -> bytes:
    """Build an ARC v1 record for a page. A higher ``page_id`` gives a later fetch date."""
    http_response = b"HTTP/1.0 200 OK\r\n\r\n" + body
    header = f"http://example.org/{page_id} 192.0.2.1 {2000 + page_id}0101 text/html {len(http_response)}\n"
    return header.encode() + http_response + b"\n"
