"""Shared fixtures for the corpus operator tests."""

import pytest

from eventmart.llm.queries import piece_vocabulary
from eventmart.sources.dataset import Dataset
from tests.builders import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(create_documents_df(spark, *EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark)


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dataset):
    return Dataset(spark, sample_dataset).table("documents")


@pytest.fixture(scope="session")
def sample_texts(sample_docs):
    return dict(collect_tuples(sample_docs, "doc_id", "text"))


@pytest.fixture(scope="session")
def vocabulary():
    return piece_vocabulary()
