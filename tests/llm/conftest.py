import pytest

from fitloom.operators import joins
from fitloom.sources.tables import small_table
from tests.llm.corpora import DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a three-partition DataFrame from (doc_id, text, source) rows."""
    return lambda rows: small_table(spark, rows, DOCUMENT_SCHEMA).repartition(3)


@pytest.fixture
def salted_joins(monkeypatch):
    """Force salted joins by setting the broadcast threshold to zero."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
