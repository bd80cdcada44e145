"""Fixtures for the tokenizer and the edge-case documents that every operator must handle."""

import pytest

from pitchlab.llm.queries import corpus_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def tokenizer():
    return corpus_tokenizer()


@pytest.fixture
def odd(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture
def nothing(spark):
    return documents(spark, [])
