"""Test the banktremor.llm command-line interface."""

import pytest

from banktremor.errors import OutputExistsError
from banktremor.llm.__main__ import main
from tests.comparing import shared_tables_dir, rows_of, run_sql


def test_job_writes_output_and_fails_if_it_exists(spark, tmp_path):
    tables_dir = shared_tables_dir("sf0.001")
    args = ["license_scan", "--tables", tables_dir, "--out", str(tmp_path)]
    main(args, spark)
    output_df = spark.read.parquet(str(tmp_path / "license_scan.parquet"))
    expected = run_sql(
        tables_dir,
        "SELECT doc_id, regexp_matches(text, 'License|rights res') FROM documents ORDER BY 1",
    )
    assert rows_of(output_df.selectExpr("doc_id", "isnotnull(license)")) == list(
        zip(*expected.to_pydict().values())
    )
    with pytest.raises(OutputExistsError):
        main(args, spark)
