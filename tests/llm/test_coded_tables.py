"""Test that stored vector codes and codebooks round-trip exactly."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from banktremor.llm import queries
from banktremor.llm.__main__ import main
from banktremor.llm.coded_tables import (
    append_encoded_vectors,
    pack_codes,
    read_encoded_vectors,
    read_quantizer,
    unpack_codes,
    write_encoded_vectors,
)
from banktremor.llm.vector_codes import ProductQuantizer, fit_product_quantizer
from tests.comparing import rows_of
from tests.llm.corpora import make_df

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


@pytest.mark.parametrize(
    ("parts", "entries", "n_bytes"),
    [(8, 16, 4), (3, 1, 2), (3, 16, 2), (2, 17, 2), (3, 257, 5)],
)
def test_packed_codes_use_minimum_nibbles(spark, parts, entries, n_bytes):
    quantizer = ProductQuantizer(np.zeros((parts, entries, 1), np.int64))
    cases = [
        [0] * parts,
        [entries - 1] * parts,
        [subspace % entries for subspace in range(parts)],
        None,
    ]
    packed = pack_codes(F.col("vector"), quantizer)
    result = make_df(spark, enumerate(cases), VECTORS_SCHEMA).select(
        "vec_id", unpack_codes(packed, quantizer), F.length(packed)
    )
    assert rows_of(result) == [
        (vec_id, codes, codes and n_bytes) for vec_id, codes in enumerate(cases)
    ]


def test_written_and_appended_rows_decode_to_nearest_centroids(spark, tmp_path):
    vectors = np.random.default_rng(0).integers(-99, 99, (60, 3, 2))
    output_dir = str(tmp_path / "coded")
    rows = [(vec_id, vector.ravel().tolist()) for vec_id, vector in enumerate(vectors)]
    batches = rows[:40], [*rows[40:], rows[59], (60, None), (61, [1, None])]
    initial_df, appended_df = (
        make_df(spark, batch, VECTORS_SCHEMA).withColumn("codes", F.lit("taken"))
        for batch in batches
    )
    quantizer = fit_product_quantizer(initial_df, parts=3, entries=5, passes=1)
    write_encoded_vectors(initial_df, quantizer, output_dir)
    append_encoded_vectors(appended_df, output_dir)

    codebooks = read_quantizer(spark, output_dir).codebooks
    expected = []
    assert np.array_equal(codebooks, quantizer.codebooks)
    for vec_id in [*range(60), 59]:
        distances = ((codebooks - vectors[vec_id][:, None]) ** 2).sum(axis=2)
        expected.append(
            (
                vec_id,
                codebooks[range(3), distances.argmin(axis=1)].ravel().tolist(),
                distances.min(axis=1).sum(),
            )
        )
    expected += [(60, None, None), (61, None, None)]
    assert (
        rows_of(read_encoded_vectors(spark, output_dir), "vec_id", "vector", "error")
        == expected
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_encoded_vectors(initial_df, quantizer, output_dir)


def test_empty_table_round_trips(spark, tmp_path):
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    output_dir = str(tmp_path / "coded")
    write_encoded_vectors(empty_df, fit_product_quantizer(empty_df), output_dir)
    assert read_encoded_vectors(spark, output_dir).collect() == []


def test_cli_writes_same_codes_as_job(spark, corpus, tmp_path):
    main(
        ["compress_vectors", "--tables", corpus, "--out", str(tmp_path / "coded")],
        spark,
    )
    stored = rows_of(
        read_encoded_vectors(spark, str(tmp_path / "coded")).dropna(subset="codes"),
        "vec_id",
        "codes",
        "error",
    )
    expected = rows_of(queries.vector_codes(spark, corpus), "vec_id", "code", "error")
    assert [
        (vec_id, bytes(codes).hex(), error) for vec_id, codes, error in stored
    ] == expected
