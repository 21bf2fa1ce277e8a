"""Fixtures for the corpus operators."""

import pytest

from tests.llm.support import documents, edge_case_rows, with_clashing_columns


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])
