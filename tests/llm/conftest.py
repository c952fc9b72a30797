"""Fixture for the sample corpus with edge-case texts added."""

import pytest

from stockpot.llm.queries import read_corpus_table
from stockpot.runtime.execution import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, SCHEMA, prose


@pytest.fixture(scope="session")
def documents(spark, sample_dir):
    texts = [*EDGE_CASE_TEXTS, prose(0, 20_000)]
    edge_cases = [(-i - 1, text, None, None) for i, text in enumerate(texts)]
    sample = read_corpus_table(spark, sample_dir).drop("n_chars")
    return sample.unionByName(create_local_df(spark, edge_cases, SCHEMA).coalesce(2))
