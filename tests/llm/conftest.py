"""Corpus fixtures for the training-data operator tests."""

import pytest

from newsloom.llm.documents import DOCUMENT
from newsloom.session import create_dataframe
from tests.conftest import get_sample_dir
from tests.llm.support import COLLIDING_COLUMNS, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The edge-case rows, plus columns whose names collide with the operators' internal columns."""
    schema = ", ".join([DOCUMENT, *(f"`{name}` string" for name in COLLIDING_COLUMNS)])
    rows = [(*row, *COLLIDING_COLUMNS) for row in EDGE_CASE_ROWS]
    return create_dataframe(spark, rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_dataframe(spark, [], DOCUMENT)


@pytest.fixture(scope="session")
def small_dir():
    """A corpus of 200 documents, small enough for brute-force comparisons."""
    return get_sample_dir("sf0.001")
