import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents


@pytest.fixture
def documents(spark):
    """Return a factory that builds a documents DataFrame, with IDs starting at 0 by default."""
    return lambda texts, ids=None: make_documents(spark, texts, ids)


@pytest.fixture
def odd_documents(documents):
    """Return documents with edge-case texts, a duplicate row, an ID collision and a null ID."""
    texts = [
        *EDGE_CASE_TEXTS,
        "the same row twice",
        "the same row twice",
        "its namesake",
        "nameless",
    ]
    return documents(texts, [*range(len(EDGE_CASE_TEXTS)), 100, 100, 100, None])
