"""Helpers for comparing Spark results with DuckDB and pandas."""

import os
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from banktremor.plans.plain_sql import plain_sql


def shared_tables_dir(scale_factor: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement on DuckDB, with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def run_reference_sql(data_dir: str, name: str) -> pd.DataFrame:
    """Run a job's reference SQL and return the result as a pandas DataFrame."""
    return run_sql(data_dir, plain_sql(name)).to_pandas()


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance, as summation order varies."""
    got, want = _strip_timezones(actual.toArrow()), _strip_timezones(expected)
    assert list(zip(got.schema.names, got.schema.types)) == list(
        zip(want.schema.names, want.schema.types)
    )
    float_columns = [
        field.name for field in got.schema if pa.types.is_floating(field.type)
    ]
    assert all(
        pc.all(pc.is_finite(got[name]), min_count=0).as_py() for name in float_columns
    )
    sort_keys = [
        (name, "ascending")
        for name in sorted(got.schema.names, key=float_columns.__contains__)
    ]
    got, want = got.sort_by(sort_keys), want.sort_by(sort_keys)
    pd.testing.assert_frame_equal(
        got.to_pandas(), want.to_pandas(), rtol=1e-8, atol=1e-12
    )
    assert got.drop_columns(float_columns).equals(want.drop_columns(float_columns))


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = result.select(*columns) if columns else result
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_sorted_pandas(df: DataFrame | pd.DataFrame, *key: str) -> pd.DataFrame:
    """Convert ``df`` to pandas and sort it by the key columns."""
    pandas_df = df.toArrow().to_pandas() if isinstance(df, DataFrame) else df
    return pandas_df.sort_values(list(key)).reset_index(drop=True)


def assert_close(
    actual: DataFrame | pd.DataFrame,
    expected: pd.DataFrame,
    key: list[str],
    rtol=1e-6,
    atol=1e-10,
):
    """Assert that the keys match and that every column in ``expected`` matches within the tolerance."""
    got = to_sorted_pandas(actual, *key)[list(expected.columns)]
    want = to_sorted_pandas(expected, *key)
    assert len(want) > 0
    pd.testing.assert_frame_equal(
        got, want, check_dtype=False, check_exact=False, rtol=rtol, atol=atol
    )
