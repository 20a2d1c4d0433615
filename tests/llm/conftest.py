import pytest

from tests.comparing import shared_tables_dir, run_sql


@pytest.fixture(scope="session")
def corpus():
    return shared_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def documents(corpus):
    """Return the shared documents joined with their labels, sorted by ``doc_id``."""
    return run_sql(
        corpus, "FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id"
    ).to_pandas()
