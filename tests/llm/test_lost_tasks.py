"""Test that results are unchanged when every input task fails once after emitting all its rows."""

import time

import pytest
from pyspark import TaskContext

from banktremor.llm.arc import convert_arc_to_warc
from banktremor.llm.archives import read_archives
from banktremor.llm.migration import PRESERVED, audit_conversion
from banktremor.llm.token_alignment import align_tokenizers
from banktremor.llm.tokenizer_files import (
    BYTE_LEVEL_FILE,
    SENTENCEPIECE_FILE,
    load_tokenizer,
)
from banktremor.llm.vector_codes import encode_vectors, fit_product_quantizer
from tests.comparing import rows_of
from tests.llm.corpora import make_arc_record, make_df, random_words


@pytest.fixture
def dying(settings, tmp_path_factory):
    """Wrap a DataFrame so each task fails its first attempt. The sleep lets downstream operators process the emitted rows."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    failure_marker_dir = tmp_path_factory.mktemp("deaths")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            (failure_marker_dir / str(TaskContext.get().taskAttemptId())).touch()
            time.sleep(0.2)
            raise OSError("A failure made up for the test")

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert any(failure_marker_dir.iterdir())


def test_codebooks_do_not_double_count_vectors_on_retry(spark, dying):
    vector_expr = (
        "transform(sequence(1, 4), place -> pmod(xxhash64(id, place), 99)) AS vector"
    )
    vectors = spark.range(0, 90, 1, 3).selectExpr("id AS vec_id", vector_expr)
    baseline, retried = (
        fit_product_quantizer(df, 2, 4, 2) for df in (vectors, dying(vectors))
    )
    assert retried.codebooks.tolist() == baseline.codebooks.tolist()
    assert rows_of(encode_vectors(dying(vectors), retried)) == rows_of(
        encode_vectors(vectors, baseline)
    )


def test_conversion_writes_each_capture_exactly_once_on_retry(spark, dying, tmp_path):
    files = [(f"{i}.arc", make_arc_record(i, b"page %d" % (i % 40))) for i in range(60)]
    archives = spark.createDataFrame(
        files, "archive string, content binary"
    ).repartition(3)
    convert_arc_to_warc(dying(archives), str(tmp_path / "warc"), archive_bytes=1_000)
    report = audit_conversion(archives, read_archives(spark, str(tmp_path / "warc")))
    assert rows_of(report, "status") == [(PRESERVED,)] * len(files)


def test_alignment_does_not_double_count_links_on_retry(spark, dying):
    docs = make_df(
        spark,
        [(doc_id, " ".join(random_words(doc_id % 7, 20))) for doc_id in range(40)],
    )
    tokenizers = load_tokenizer(BYTE_LEVEL_FILE), load_tokenizer(SENTENCEPIECE_FILE)
    baseline, retried = (
        list(map(rows_of, align_tokenizers(df, *tokenizers)))
        for df in (docs, dying(docs))
    )
    assert retried == baseline
