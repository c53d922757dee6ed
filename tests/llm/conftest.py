"""Shared fixtures for the corpus operator tests."""

import pytest

from lotmend.llm import corpus
from lotmend.llm.tokenizer import Tokenizer
from lotmend.operators import joins
from lotmend.session import work_table
from tests.llm.support import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, documents
from tests.support import configured


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, duplicate, empty and long documents, with columns that collide with internal names."""
    docs_df = documents(spark, EDGE_CASE_ROWS)
    return docs_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, docs_df["doc_id"].cast("string"))
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.named()


@pytest.fixture
def filtered_joins(spark, monkeypatch):
    """Force the Bloom filter join path, normally used when verdicts are too large to broadcast."""
    monkeypatch.setattr(corpus, "MAX_BROADCAST_VERDICTS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def shuffled_joins(filtered_joins, monkeypatch):
    """Force the shuffle join path, normally used only for the largest tables."""
    monkeypatch.setattr(corpus, "MAX_FILTERED_VERDICTS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)


@pytest.fixture
def stored_by(monkeypatch):
    """Return a function that spies on a module's work tables, capturing the latest per name."""

    def capture_work_tables(module):
        captured = {}

        def work_table_spy(df, name):
            captured[name] = work_table(df, name)
            return captured[name]

        monkeypatch.setattr(module, "work_table", work_table_spy)
        return captured

    return capture_work_tables
