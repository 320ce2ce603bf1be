"""Fixtures for the corpus operators."""

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from wardline.llm.vocabularies import BYTE_BPE, get_vocabulary_path


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_vocabulary_path(BYTE_BPE)
