"""Check that every job with a reference SQL query returns exactly that query's rows."""

import pytest

from banktremor import plans
from banktremor.plans.plain_sql import plain_sql, list_statement_names
from tests.comparing import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", [name for name in list_statement_names() if name in plans.__all__]
)
def test_job_matches_reference_sql(spark, tables, name):
    expected = run_sql(tables, plain_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(getattr(plans, name)(spark, tables), expected)
